rp AS (
  SELECT r.*, p.post_date, p.code, p.code_desc FROM runs r
  LEFT JOIN posts p ON r.invoice = p.invoice AND p.post_date BETWEEN r.request_date AND r.modified_date
),
ev AS (
  SELECT i.payer, i.process, rp.retrieval_status, rp.code_desc
  FROM items i LEFT JOIN rp ON i.invoice = rp.invoice AND i.file_date = rp.request_date AND i.bot_name = rp.bot_name
),
vals AS (
  SELECT 'payer' AS "column", coalesce(payer, '0') AS value FROM ev UNION ALL SELECT 'process', coalesce(process, '0') FROM ev
  UNION ALL SELECT 'retrieval_status', coalesce(retrieval_status, '0') FROM ev UNION ALL SELECT 'code_desc', coalesce(code_desc, '0') FROM ev
),
known AS (
  SELECT 'payer' AS "column", coalesce(payer, '0') AS value FROM training UNION SELECT 'process', coalesce(process, '0') FROM training
  UNION SELECT 'retrieval_status', coalesce(retrieval_status, '0') FROM training UNION SELECT 'code_desc', coalesce(code_desc, '0') FROM training
)
SELECT "column", value, count(*) AS rows, 'unseen value' AS error FROM vals
WHERE NOT EXISTS (SELECT 1 FROM known k WHERE k."column" = vals."column" AND k.value = vals.value)
GROUP BY "column", value
