SELECT * FROM headlines h
WHERE NOT EXISTS (SELECT 1 FROM takedowns t WHERE t.id = h.id OR (t.id IS NULL AND t.account = h.account AND h.date <= t.noticed_at))
