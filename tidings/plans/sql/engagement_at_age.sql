SELECT id, account, date,
  (SELECT max_by(likes, (read_at, likes)) FROM counter_readings r WHERE r.id = h.id AND likes IS NOT NULL AND read_at BETWEEN h.date AND h.date + INTERVAL 1 HOUR) AS likes_1h,
  (SELECT max_by(likes, (read_at, likes)) FROM counter_readings r WHERE r.id = h.id AND likes IS NOT NULL AND read_at BETWEEN h.date AND h.date + INTERVAL 6 HOUR) AS likes_6h,
  (SELECT max_by(likes, (read_at, likes)) FROM counter_readings r WHERE r.id = h.id AND likes IS NOT NULL AND read_at BETWEEN h.date AND h.date + INTERVAL 24 HOUR) AS likes_24h
FROM headlines h
