ir AS (
  SELECT i.*, r.request_date, r.modified_date, r.invoice AS run_invoice
  FROM items i LEFT JOIN runs r ON i.invoice = r.invoice AND i.file_date = r.request_date AND i.bot_name = r.bot_name
),
rows AS (
  SELECT ir.process, ir.run_invoice IS NOT NULL AS has_run,
    coalesce(ir.request_date <= p.post_date AND p.post_date <= ir.modified_date, false) AS inside
  FROM ir JOIN posts p ON ir.invoice = p.invoice
)
SELECT process, count(*) FILTER (WHERE inside) AS inside, count(*) FILTER (WHERE NOT inside AND has_run) AS outside_with_run,
  count(*) FILTER (WHERE NOT has_run) AS without_run,
  CAST(count(*) FILTER (WHERE inside) AS DOUBLE) / count(*) AS share_inside
FROM rows GROUP BY process
