m AS (
  SELECT i.invoice, i.file_date, i.payer, i.process, r.rt, r.mt, r.retrieval_status
  FROM items i
  JOIN (SELECT DISTINCT * FROM br) r ON i.invoice = r.inv AND i.file_date = CAST(r.rt AS DATE) AND i.bot_name = r.bot_name
),
ended AS (
  SELECT invoice, file_date, payer, process, count(*) AS runs,
    list(struct_pack(s := retrieval_status) ORDER BY mt DESC NULLS LAST, rt DESC NULLS LAST, retrieval_status DESC NULLS LAST)[1].s AS last_status
  FROM m GROUP BY ALL
),
posted AS (
  SELECT m.invoice, m.file_date, m.payer, m.process, count(DISTINCT p.n) AS postings, min(p.post_date) AS first_post_date
  FROM m JOIN (SELECT *, row_number() OVER () AS n FROM posts) p
    ON m.invoice = p.invoice AND p.post_date BETWEEN CAST(m.rt AS DATE) AND CAST(m.mt AS DATE)
  GROUP BY ALL
)
SELECT i.invoice, i.file_date, i.payer, i.process, coalesce(e.runs, 0) AS runs, e.last_status,
  coalesce(p.postings, 0) AS postings, p.first_post_date,
  coalesce(c.ack, 0) AS ack, coalesce(c.form_letter, 0) AS form_letter, coalesce(c.records, 0) AS records
FROM items i
LEFT JOIN ended e ON i.invoice = e.invoice AND i.file_date = e.file_date AND i.payer IS NOT DISTINCT FROM e.payer AND i.process = e.process
LEFT JOIN posted p ON i.invoice = p.invoice AND i.file_date = p.file_date AND i.payer IS NOT DISTINCT FROM p.payer AND i.process = p.process
LEFT JOIN counts c ON i.invoice = c.invoice AND i.file_date = c.file_date AND i.process = c.process
