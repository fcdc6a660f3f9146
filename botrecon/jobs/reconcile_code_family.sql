rp AS (
  SELECT r.*, p.post_date, p.code, p.code_desc FROM runs r
  LEFT JOIN family_posts p ON r.invoice = p.invoice AND p.post_date = r.modified_date
)
SELECT i.invoice, i.file_date, i.payer, i.cpt_list, i.denied_list, i.process, i.bot_name, rp.reason, rp.retrieval_status,
  rp.retrieval_description, rp.request_time, rp.modified_time, rp.post_date, rp.code, rp.code_desc,
  coalesce(c.ack, 0) AS ack, coalesce(c.form_letter, 0) AS form_letter, coalesce(c.records, 0) AS records
FROM items i
LEFT JOIN rp ON i.invoice = rp.invoice AND i.file_date = rp.request_date AND i.bot_name = rp.bot_name
LEFT JOIN counts c ON i.invoice = c.invoice AND i.file_date = c.file_date AND i.process = c.process
