rp AS (
  SELECT r.*, p.code FROM runs r
  LEFT JOIN posts p ON r.invoice = p.invoice AND p.post_date BETWEEN r.request_date AND r.modified_date
),
per_item AS (
  SELECT i.invoice, i.file_date, i.payer, i.process,
    max(CASE WHEN rp.invoice IS NOT NULL THEN 1 ELSE 0 END) AS has_run,
    max(CASE WHEN rp.code IS NOT NULL THEN 1 ELSE 0 END) AS has_post,
    max(CASE WHEN coalesce(c.ack, 0) + coalesce(c.form_letter, 0) + coalesce(c.records, 0) > 0 THEN 1 ELSE 0 END) AS has_files
  FROM items i
  LEFT JOIN rp ON i.invoice = rp.invoice AND i.file_date = rp.request_date AND i.bot_name = rp.bot_name
  LEFT JOIN counts c ON i.invoice = c.invoice AND i.file_date = c.file_date AND i.process = c.process
  GROUP BY i.invoice, i.file_date, i.payer, i.process
)
SELECT process, file_date, count(*) AS items, CAST(sum(has_run) AS BIGINT) AS with_run,
  CAST(sum(has_post) AS BIGINT) AS with_posting, CAST(sum(has_files) AS BIGINT) AS with_files
FROM per_item GROUP BY process, file_date
