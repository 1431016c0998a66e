SELECT id, CAST(timezone('UTC', date) AS DATE) AS day, account, date, headline, likes FROM headlines
