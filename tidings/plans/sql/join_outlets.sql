SELECT h.id, h.account, h.date, o.outlet, o.category, o.importance, o.country
FROM headlines h JOIN (SELECT DISTINCT * FROM outlets) o ON h.account = o.account
