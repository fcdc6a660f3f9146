ir AS (
  SELECT i.*, r.reason, r.retrieval_status, r.retrieval_description, r.request_time, r.modified_time, r.request_date, r.modified_date
  FROM items i LEFT JOIN runs r ON i.invoice = r.invoice AND i.file_date = r.request_date AND i.bot_name = r.bot_name
)
SELECT ir.invoice, ir.file_date, ir.payer, ir.process, ir.bot_name, ir.reason, ir.retrieval_status, ir.retrieval_description,
  ir.request_time, ir.modified_time, p.post_date, p.code, p.code_desc,
  coalesce(c.ack, 0) AS ack, coalesce(c.form_letter, 0) AS form_letter, coalesce(c.records, 0) AS records,
  (p.code IS NULL OR coalesce(ir.request_date <= p.post_date AND p.post_date <= ir.modified_date, false)) AS in_window
FROM ir
LEFT JOIN posts p ON ir.invoice = p.invoice
LEFT JOIN counts c ON ir.invoice = c.invoice AND ir.file_date = c.file_date AND ir.process = c.process
