WITH d AS (SELECT DISTINCT * FROM outlets),
ok AS (SELECT * FROM d WHERE outlet IS NOT NULL AND account IS NOT NULL AND category IS NOT NULL AND importance IS NOT NULL AND country IS NOT NULL)
SELECT outlet, outlet_id, account, category, importance, country FROM ok
WHERE account IN (SELECT account FROM ok GROUP BY account HAVING count(*) = 1)
