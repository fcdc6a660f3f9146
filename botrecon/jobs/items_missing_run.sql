SELECT i.invoice, i.file_date, i.payer, i.process, i.bot_name FROM items i
WHERE NOT EXISTS (SELECT 1 FROM runs r WHERE r.invoice = i.invoice AND r.request_date = i.file_date AND r.bot_name = i.bot_name)
