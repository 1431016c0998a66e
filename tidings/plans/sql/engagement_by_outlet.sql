SELECT CAST(timezone('UTC', h.date) AS DATE) AS day, h.account, count(*) AS n_headlines,
       sum(h.likes) AS sum_likes, sum(h.retweets) AS sum_retweets, sum(h.replies) AS sum_replies,
       sum(h.quotes) AS sum_quotes, avg(h.likes) AS avg_likes
FROM headlines h JOIN (SELECT DISTINCT * FROM outlets) o ON h.account = o.account
GROUP BY 1, 2
