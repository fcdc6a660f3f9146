SELECT r.* FROM runs r
WHERE NOT EXISTS (SELECT 1 FROM items i WHERE r.invoice = i.invoice AND r.request_date = i.file_date AND r.bot_name = i.bot_name)
