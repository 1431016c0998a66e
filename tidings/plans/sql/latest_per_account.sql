SELECT account, max(date) AS date FROM headlines GROUP BY account
