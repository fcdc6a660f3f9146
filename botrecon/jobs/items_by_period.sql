p AS (SELECT * FROM (VALUES ('2022-10'), ('2022-11'), ('2022-12')) v(period)),
procs AS (SELECT DISTINCT process FROM sources WHERE profile = 'Medical Records'),
it AS (
  SELECT DISTINCT wl.inv, wl.file_date, wl.payer, s.process
  FROM wl JOIN sources s ON wl.work_folder = s.work_folder AND s.profile = 'Medical Records'
  WHERE contains(wl.source_file, 'Inbound_') AND ends_with(wl.source_file, '.xls')
    AND wl.file_date >= DATE '2022-10-01' AND wl.file_date < DATE '2023-01-01'
),
c AS (SELECT process, strftime(file_date, '%Y-%m') AS period, count(*) AS n FROM it GROUP BY ALL),
g AS (SELECT procs.process, p.period, coalesce(c.n, 0) AS items FROM procs CROSS JOIN p
      LEFT JOIN c ON c.process = procs.process AND c.period = p.period)
SELECT process, period, items, items - lag(items) OVER (PARTITION BY process ORDER BY period) AS change FROM g
