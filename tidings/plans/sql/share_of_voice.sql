WITH c AS (
  SELECT CAST(timezone('UTC', h.date) AS DATE) AS day, o.country, h.account, count(*) AS n_headlines
  FROM headlines h JOIN (SELECT DISTINCT * FROM outlets) o ON h.account = o.account GROUP BY 1, 2, 3)
SELECT day, country, account, n_headlines, n_headlines / sum(n_headlines) OVER (PARTITION BY day, country) AS share FROM c
