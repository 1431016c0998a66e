WITH m AS (
  SELECT id, account, date, 'locations' AS label, unnest(coalesce(locations, CAST([] AS VARCHAR[]))) AS lemma FROM headlines
  UNION ALL SELECT id, account, date, 'persons' AS label, unnest(coalesce(persons, CAST([] AS VARCHAR[]))) AS lemma FROM headlines
  UNION ALL SELECT id, account, date, 'organisations' AS label, unnest(coalesce(organisations, CAST([] AS VARCHAR[]))) AS lemma FROM headlines
  UNION ALL SELECT id, account, date, 'events' AS label, unnest(coalesce(events, CAST([] AS VARCHAR[]))) AS lemma FROM headlines
  UNION ALL SELECT id, account, date, 'groups' AS label, unnest(coalesce(groups, CAST([] AS VARCHAR[]))) AS lemma FROM headlines
  UNION ALL SELECT id, account, date, 'places' AS label, unnest(coalesce(places, CAST([] AS VARCHAR[]))) AS lemma FROM headlines
  UNION ALL SELECT id, account, date, 'objects' AS label, unnest(coalesce(objects, CAST([] AS VARCHAR[]))) AS lemma FROM headlines),
j AS (SELECT CAST(timezone('UTC', m.date) AS DATE) AS day, o.country, m.lemma FROM m JOIN (SELECT DISTINCT * FROM outlets) o ON m.account = o.account)
SELECT day, lemma, count(DISTINCT country) AS n_countries, list_sort(list_distinct(list(country))) AS countries, count(*) AS n_mentions
FROM j GROUP BY 1, 2 HAVING count(DISTINCT country) >= 2
