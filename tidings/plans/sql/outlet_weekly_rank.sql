WITH c AS (
  SELECT CAST(date_trunc('week', timezone('UTC', h.date)) AS DATE) AS week, o.country, h.account, count(*) AS n_headlines
  FROM headlines h JOIN (SELECT DISTINCT * FROM outlets) o ON h.account = o.account GROUP BY 1, 2, 3)
SELECT week, country, account, n_headlines,
       CAST(dense_rank() OVER (PARTITION BY week, country ORDER BY n_headlines DESC) AS INTEGER) AS rank
FROM c
