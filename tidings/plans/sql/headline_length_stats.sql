SELECT account, count(*) AS n_headlines, sum(CASE WHEN headline = '' THEN 1 ELSE 0 END) AS n_empty,
       avg(length(headline)) AS avg_chars, CAST(max(length(headline)) AS INTEGER) AS max_chars
FROM headlines GROUP BY account
