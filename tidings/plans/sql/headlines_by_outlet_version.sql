WITH in_force AS (
  SELECT h.id, CAST(timezone('UTC', h.date) AS DATE) AS day,
         max_by({'country': o.country, 'category': o.category, 'importance': o.importance}, (o.valid_from, o.version)) FILTER (WHERE o.account IS NOT NULL) AS o
  FROM headlines h LEFT JOIN outlet_history o ON h.account = o.account AND o.valid_from <= h.date
  GROUP BY h.id, h.date)
SELECT day, o.country AS country, o.category AS category, o.importance AS importance, count(*) AS n_headlines
FROM in_force GROUP BY ALL
