WITH daily AS (
  SELECT o.country, CAST(timezone('UTC', h.date) AS DATE) AS day, count(*) AS n_day
  FROM headlines h JOIN (SELECT DISTINCT * FROM outlets) o ON h.account = o.account GROUP BY 1, 2),
span AS (SELECT country, min(day) AS f, max(day) AS l FROM daily GROUP BY country),
days AS (SELECT country, CAST(unnest(generate_series(f, l, INTERVAL 1 DAY)) AS DATE) AS day FROM span),
full_days AS (SELECT d.country, d.day, coalesce(x.n_day, 0) AS n_day FROM days d LEFT JOIN daily x USING (country, day))
SELECT country, day, n_day,
       sum(n_day) OVER (PARTITION BY country ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS n_7d
FROM full_days
