requests AS (
  SELECT DISTINCT wl.inv, wl.file_date, wl.payer, s.process, s.bot_name
  FROM wl JOIN sources s ON wl.work_folder = s.work_folder AND s.profile = 'Medical Records'
  WHERE contains(wl.source_file, 'Inbound_') AND ends_with(wl.source_file, '.xls')
    AND wl.file_date >= DATE '2022-10-01' AND wl.file_date < DATE '2023-01-01'
)
SELECT strftime(q.file_date, '%Y-%m') AS period, p.line_id, p.inv AS invoice, p.post_date, p.code,
  count(DISTINCT (q.file_date, coalesce(q.payer, '<none>'), q.process)) AS items
FROM requests q
JOIN br r ON q.inv = r.inv AND q.file_date = CAST(r.rt AS DATE) AND q.bot_name = r.bot_name
JOIN po p ON p.inv = q.inv AND p.post_date > last_day(q.file_date) AND p.post_date <= CAST(r.mt AS DATE)
WHERE p.code IN (SELECT code FROM profile_codes WHERE profile = 'Medical Records')
GROUP BY ALL
