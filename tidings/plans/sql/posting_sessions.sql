WITH o AS (
  SELECT account, date, CASE WHEN lag(date) OVER w IS NULL OR date - lag(date) OVER w > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS new_session
  FROM headlines WINDOW w AS (PARTITION BY account ORDER BY date)),
s AS (SELECT account, date, sum(new_session) OVER (PARTITION BY account ORDER BY date ROWS UNBOUNDED PRECEDING) AS sid FROM o)
SELECT account, min(date) AS session_start, max(date) AS session_end, count(*) AS n_headlines FROM s GROUP BY account, sid
