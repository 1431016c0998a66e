WITH j AS (
  SELECT CAST(timezone('UTC', h.date) AS DATE) AS day, o.country, h.id, h.account, h.likes, h.headline
  FROM headlines h JOIN (SELECT DISTINCT * FROM outlets) o ON h.account = o.account),
r AS (SELECT *, row_number() OVER (PARTITION BY day, country ORDER BY likes DESC NULLS LAST, id ASC) AS rank FROM j)
SELECT day, country, CAST(rank AS INTEGER) AS rank, id, account, likes, headline FROM r WHERE rank <= 5
