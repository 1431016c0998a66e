WITH marks AS (SELECT account, max(date) AS date FROM headlines GROUP BY account),
tracked AS (SELECT DISTINCT account FROM outlets WHERE importance IS DISTINCT FROM 'international')
SELECT account, date FROM marks
UNION ALL
SELECT account, TIMESTAMPTZ '1900-01-01 00:00:00+00' FROM tracked WHERE account NOT IN (SELECT account FROM marks)
