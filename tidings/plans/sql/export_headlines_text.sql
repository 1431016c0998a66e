WITH h AS (SELECT * FROM headlines)
SELECT id, account, url, strftime(timezone('UTC', date), '%Y-%m-%dT%H:%M:%S') || '+00:00' AS date, headline,
  CASE WHEN links IS NULL THEN NULL ELSE '{' || array_to_string(list_transform(links, lambda x: CASE WHEN x = '' OR upper(x) = 'NULL' OR regexp_matches(x, '[\s,{}"\\]') THEN '"' || replace(replace(x, '\', '\\'), '"', '\"') || '"' ELSE x END), ',') || '}' END AS links, media, replies, retweets, likes, quotes,
  CASE WHEN locations IS NULL THEN NULL ELSE '{' || array_to_string(list_transform(locations, lambda x: CASE WHEN x = '' OR upper(x) = 'NULL' OR regexp_matches(x, '[\s,{}"\\]') THEN '"' || replace(replace(x, '\', '\\'), '"', '\"') || '"' ELSE x END), ',') || '}' END AS locations, CASE WHEN persons IS NULL THEN NULL ELSE '{' || array_to_string(list_transform(persons, lambda x: CASE WHEN x = '' OR upper(x) = 'NULL' OR regexp_matches(x, '[\s,{}"\\]') THEN '"' || replace(replace(x, '\', '\\'), '"', '\"') || '"' ELSE x END), ',') || '}' END AS persons, CASE WHEN organisations IS NULL THEN NULL ELSE '{' || array_to_string(list_transform(organisations, lambda x: CASE WHEN x = '' OR upper(x) = 'NULL' OR regexp_matches(x, '[\s,{}"\\]') THEN '"' || replace(replace(x, '\', '\\'), '"', '\"') || '"' ELSE x END), ',') || '}' END AS organisations, CASE WHEN events IS NULL THEN NULL ELSE '{' || array_to_string(list_transform(events, lambda x: CASE WHEN x = '' OR upper(x) = 'NULL' OR regexp_matches(x, '[\s,{}"\\]') THEN '"' || replace(replace(x, '\', '\\'), '"', '\"') || '"' ELSE x END), ',') || '}' END AS events,
  CASE WHEN groups IS NULL THEN NULL ELSE '{' || array_to_string(list_transform(groups, lambda x: CASE WHEN x = '' OR upper(x) = 'NULL' OR regexp_matches(x, '[\s,{}"\\]') THEN '"' || replace(replace(x, '\', '\\'), '"', '\"') || '"' ELSE x END), ',') || '}' END AS groups, CASE WHEN places IS NULL THEN NULL ELSE '{' || array_to_string(list_transform(places, lambda x: CASE WHEN x = '' OR upper(x) = 'NULL' OR regexp_matches(x, '[\s,{}"\\]') THEN '"' || replace(replace(x, '\', '\\'), '"', '\"') || '"' ELSE x END), ',') || '}' END AS places, CASE WHEN objects IS NULL THEN NULL ELSE '{' || array_to_string(list_transform(objects, lambda x: CASE WHEN x = '' OR upper(x) = 'NULL' OR regexp_matches(x, '[\s,{}"\\]') THEN '"' || replace(replace(x, '\', '\\'), '"', '\"') || '"' ELSE x END), ',') || '}' END AS objects
FROM h
