SELECT CAST(timezone('UTC', h.date) AS DATE) AS day, h.account, o.outlet, o.country, count(*) AS n_headlines
FROM headlines h JOIN (SELECT DISTINCT * FROM outlets) o ON h.account = o.account
GROUP BY 1, 2, 3, 4
