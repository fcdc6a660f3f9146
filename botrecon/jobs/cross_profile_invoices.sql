bl AS (
  SELECT wl.* FROM wl
  WHERE wl.work_folder IN (SELECT work_folder FROM sources WHERE profile IN ('Auto Bundling', 'Manual Bundling'))
    AND (wl.file_date IS NULL OR (wl.file_date >= DATE '2022-12-01' AND wl.file_date < DATE '2023-01-01'))
    AND wl.reject_list LIKE '%UNBUNDLED%'
),
bprof AS (
  SELECT DISTINCT s.profile, bl.inv, bl.file_date, bl.payer, bl.cpt_list FROM bl JOIN (SELECT DISTINCT profile, work_folder FROM sources) s
  ON bl.work_folder = s.work_folder AND s.profile IN ('Auto Bundling', 'Manual Bundling')
),
b AS (SELECT inv AS invoice, count(*) AS n, min(file_date) AS d FROM bprof WHERE inv IS NOT NULL GROUP BY inv),
r AS (SELECT invoice, count(*) AS n, min(file_date) AS d FROM items WHERE invoice IS NOT NULL GROUP BY invoice)
SELECT b.invoice, b.n AS bundling_items, r.n AS records_items, least(b.d, r.d) AS first_date
FROM b JOIN r ON b.invoice = r.invoice
