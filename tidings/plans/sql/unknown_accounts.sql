WITH s AS (SELECT account, count(*) AS n_stored FROM headlines GROUP BY account),
l AS (SELECT account, count(*) AS n_landed FROM feed_lines GROUP BY account),
seen AS (SELECT coalesce(s.account, l.account) AS account, coalesce(n_stored, 0) AS n_stored, coalesce(n_landed, 0) AS n_landed
         FROM s FULL OUTER JOIN l ON s.account = l.account),
k AS (SELECT DISTINCT account FROM outlets)
SELECT account, n_stored, n_landed,
       (SELECT min(k.account COLLATE "C") FROM k WHERE lower(k.account) = lower(seen.account)) AS case_match
FROM seen WHERE account NOT IN (SELECT account FROM k)
