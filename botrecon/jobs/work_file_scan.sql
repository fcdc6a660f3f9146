folders AS (
  SELECT work_folder, CASE WHEN count(DISTINCT process) = 1 THEN min(process) END AS process
  FROM sources WHERE profile = 'Medical Records' GROUP BY work_folder
)
SELECT wl.work_folder, wl.source_file, wl.row_no, wl.invoice, wl.payer, wl.cpt, wl.cpt_list, wl.reject_list, wl.file_date, f.process
FROM wl JOIN folders f ON wl.work_folder = f.work_folder
WHERE wl.source_file LIKE '%Inbound\_%' ESCAPE '\' AND wl.source_file LIKE '%.xls'
  AND (wl.file_date IS NULL OR (wl.file_date >= DATE '2022-12-01' AND wl.file_date < DATE '2023-01-01'))
