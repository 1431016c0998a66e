SELECT account, CAST(isodow(timezone('Europe/Amsterdam', date)) AS INTEGER) AS weekday,
       CAST(hour(timezone('Europe/Amsterdam', date)) AS INTEGER) AS hour, count(*) AS n_headlines
FROM headlines GROUP BY 1, 2, 3
