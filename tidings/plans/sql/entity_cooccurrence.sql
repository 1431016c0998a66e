WITH m AS (
  SELECT id, account, date, 'locations' AS label, unnest(coalesce(locations, CAST([] AS VARCHAR[]))) AS lemma FROM headlines
  UNION ALL SELECT id, account, date, 'persons' AS label, unnest(coalesce(persons, CAST([] AS VARCHAR[]))) AS lemma FROM headlines
  UNION ALL SELECT id, account, date, 'organisations' AS label, unnest(coalesce(organisations, CAST([] AS VARCHAR[]))) AS lemma FROM headlines
  UNION ALL SELECT id, account, date, 'events' AS label, unnest(coalesce(events, CAST([] AS VARCHAR[]))) AS lemma FROM headlines
  UNION ALL SELECT id, account, date, 'groups' AS label, unnest(coalesce(groups, CAST([] AS VARCHAR[]))) AS lemma FROM headlines
  UNION ALL SELECT id, account, date, 'places' AS label, unnest(coalesce(places, CAST([] AS VARCHAR[]))) AS lemma FROM headlines
  UNION ALL SELECT id, account, date, 'objects' AS label, unnest(coalesce(objects, CAST([] AS VARCHAR[]))) AS lemma FROM headlines),
s AS (SELECT DISTINCT id, lemma FROM m)
SELECT a.lemma AS lemma_a, b.lemma AS lemma_b, count(*) AS n_headlines
FROM s a JOIN s b ON a.id = b.id AND a.lemma COLLATE "C" < b.lemma COLLATE "C"
GROUP BY 1, 2 HAVING count(*) >= 2
