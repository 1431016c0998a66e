WITH d AS (SELECT max(CAST(timezone('UTC', date) AS DATE)) AS day FROM headlines)
SELECT id, account, headline FROM headlines, d WHERE CAST(timezone('UTC', date) AS DATE) = d.day
