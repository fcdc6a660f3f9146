requests AS (
  SELECT DISTINCT wl.inv AS invoice, s.process, s.bot_name, wl.file_date
  FROM wl JOIN sources s ON wl.work_folder = s.work_folder AND s.profile = 'Medical Records'
  WHERE contains(wl.source_file, 'Inbound_') AND ends_with(wl.source_file, '.xls') AND wl.inv IS NOT NULL AND wl.file_date IS NOT NULL
),
again AS (
  SELECT a.invoice, a.process, a.bot_name, a.file_date, max(b.file_date) AS previous_date, count(*) AS earlier
  FROM requests a JOIN requests b ON a.invoice = b.invoice AND a.process = b.process AND b.file_date < a.file_date
  GROUP BY ALL
)
SELECT invoice, process, file_date, previous_date, date_diff('day', previous_date, file_date) AS days, earlier,
  EXISTS (SELECT 1 FROM br WHERE br.inv = again.invoice AND br.bot_name = again.bot_name
    AND CAST(br.rt AS DATE) = again.previous_date AND br.retrieval_status = 'Completed') AS completed_before
FROM again
