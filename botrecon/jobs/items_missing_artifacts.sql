SELECT i.invoice, i.file_date, i.payer, i.process, i.bot_name,
  EXISTS (SELECT 1 FROM runs r WHERE r.invoice = i.invoice AND r.request_date = i.file_date AND r.bot_name = i.bot_name) AS has_run
FROM items i
WHERE NOT EXISTS (SELECT 1 FROM counts c WHERE c.invoice = i.invoice AND c.file_date = i.file_date AND c.process = i.process)
