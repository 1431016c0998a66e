SELECT CAST(timezone('UTC', h.date) AS DATE) AS day, o.country, o.category, o.importance,
       CAST(grouping(o.country, o.category, o.importance) AS INTEGER) AS grouping_level,
       count(*) AS n_headlines
FROM headlines h JOIN (SELECT DISTINCT * FROM outlets) o ON h.account = o.account
GROUP BY CAST(timezone('UTC', h.date) AS DATE), CUBE (o.country, o.category, o.importance)
