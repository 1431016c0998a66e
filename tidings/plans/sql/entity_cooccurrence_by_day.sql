WITH m AS (
  SELECT id, account, date, unnest(flatten([coalesce(locations, CAST([] AS VARCHAR[])), coalesce(persons, CAST([] AS VARCHAR[])), coalesce(organisations, CAST([] AS VARCHAR[])), coalesce(events, CAST([] AS VARCHAR[])), coalesce(groups, CAST([] AS VARCHAR[])), coalesce(places, CAST([] AS VARCHAR[])), coalesce(objects, CAST([] AS VARCHAR[]))])) AS lemma FROM headlines),
s AS (SELECT DISTINCT id, account, date, lemma FROM m WHERE lemma IS NOT NULL),
o AS (SELECT DISTINCT account, country FROM outlets)
SELECT CAST(timezone('UTC', a.date) AS DATE) AS day, o.country, a.lemma AS lemma_a, b.lemma AS lemma_b, count(*) AS n_headlines
FROM s a JOIN s b ON a.id = b.id AND a.lemma COLLATE "C" < b.lemma COLLATE "C" JOIN o ON o.account = a.account
GROUP BY ALL
