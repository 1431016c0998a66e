WITH m AS (
  SELECT id, account, date, unnest(flatten([coalesce(locations, CAST([] AS VARCHAR[])), coalesce(persons, CAST([] AS VARCHAR[])), coalesce(organisations, CAST([] AS VARCHAR[])), coalesce(events, CAST([] AS VARCHAR[])), coalesce(groups, CAST([] AS VARCHAR[])), coalesce(places, CAST([] AS VARCHAR[])), coalesce(objects, CAST([] AS VARCHAR[]))])) AS lemma FROM headlines),
c AS (SELECT account, lemma, CAST(count(*) AS DOUBLE) AS n FROM m WHERE lemma IS NOT NULL GROUP BY ALL),
q AS (SELECT account, sqrt(sum(n * n)) AS len FROM c GROUP BY ALL)
SELECT a.account AS account_a, b.account AS account_b, count(*) AS n_shared, sum(a.n * b.n) / any_value(qa.len * qb.len) AS similarity
FROM c a JOIN c b ON a.lemma = b.lemma AND a.account COLLATE "C" < b.account COLLATE "C"
JOIN q qa ON qa.account = a.account JOIN q qb ON qb.account = b.account
GROUP BY a.account, b.account
