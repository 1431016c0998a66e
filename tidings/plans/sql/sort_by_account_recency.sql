SELECT account, date, id FROM headlines ORDER BY account, date DESC, id DESC
