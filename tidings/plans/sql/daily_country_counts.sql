WITH d AS (SELECT max(CAST(timezone('UTC', date) AS DATE)) AS day FROM headlines),
today AS (SELECT account, headline FROM headlines, d WHERE CAST(timezone('UTC', date) AS DATE) = d.day)
SELECT o.country, count(t.headline) AS n_headlines
FROM today t JOIN (SELECT DISTINCT * FROM outlets) o ON t.account = o.account
GROUP BY o.country
