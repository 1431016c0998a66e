WITH m AS (
  SELECT id, account, date, 'locations' AS label, unnest(coalesce(locations, CAST([] AS VARCHAR[]))) AS lemma FROM headlines
  UNION ALL SELECT id, account, date, 'persons' AS label, unnest(coalesce(persons, CAST([] AS VARCHAR[]))) AS lemma FROM headlines
  UNION ALL SELECT id, account, date, 'organisations' AS label, unnest(coalesce(organisations, CAST([] AS VARCHAR[]))) AS lemma FROM headlines
  UNION ALL SELECT id, account, date, 'events' AS label, unnest(coalesce(events, CAST([] AS VARCHAR[]))) AS lemma FROM headlines
  UNION ALL SELECT id, account, date, 'groups' AS label, unnest(coalesce(groups, CAST([] AS VARCHAR[]))) AS lemma FROM headlines
  UNION ALL SELECT id, account, date, 'places' AS label, unnest(coalesce(places, CAST([] AS VARCHAR[]))) AS lemma FROM headlines
  UNION ALL SELECT id, account, date, 'objects' AS label, unnest(coalesce(objects, CAST([] AS VARCHAR[]))) AS lemma FROM headlines),
d AS (SELECT lemma, CAST(timezone('UTC', date) AS DATE) AS day, count(*) AS n_day FROM m GROUP BY 1, 2),
b AS (SELECT a.lemma, a.day, a.n_day, coalesce((SELECT sum(p.n_day) FROM d p WHERE p.lemma = a.lemma AND p.day >= a.day - 7 AND p.day <= a.day - 1), 0) / 7.0 AS baseline FROM d a)
SELECT day, lemma, n_day, CAST(baseline AS DOUBLE) AS baseline, CASE WHEN baseline > 0 THEN n_day / baseline END AS ratio
FROM b WHERE n_day >= 5 AND n_day >= 3 * baseline
