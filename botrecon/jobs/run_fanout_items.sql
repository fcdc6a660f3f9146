rp AS (
  SELECT r.*, p.code FROM runs r
  LEFT JOIN posts p ON r.invoice = p.invoice AND p.post_date BETWEEN r.request_date AND r.modified_date
),
ev AS (
  SELECT i.invoice, i.file_date, i.payer, i.process, count(*) AS evidence_rows, count(rp.code) AS postings
  FROM items i LEFT JOIN rp ON i.invoice = rp.invoice AND i.file_date = rp.request_date AND i.bot_name = rp.bot_name
  GROUP BY i.invoice, i.file_date, i.payer, i.process
),
rc AS (
  SELECT i.invoice, i.file_date, i.payer, i.process, count(r.invoice) AS runs
  FROM items i LEFT JOIN runs r ON i.invoice = r.invoice AND i.file_date = r.request_date AND i.bot_name = r.bot_name
  GROUP BY i.invoice, i.file_date, i.payer, i.process
)
SELECT ev.invoice, ev.file_date, ev.payer, ev.process, ev.evidence_rows, rc.runs, ev.postings
FROM ev JOIN rc ON ev.invoice IS NOT DISTINCT FROM rc.invoice AND ev.file_date IS NOT DISTINCT FROM rc.file_date
  AND ev.payer IS NOT DISTINCT FROM rc.payer AND ev.process IS NOT DISTINCT FROM rc.process
WHERE ev.evidence_rows > 1
