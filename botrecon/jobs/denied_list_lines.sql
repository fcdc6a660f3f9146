dl AS (SELECT * FROM wl WHERE reject_list LIKE '%UNBUNDLED%'),
g AS (SELECT inv, file_date, string_agg(cpt, ', ' ORDER BY source_file, row_no) AS denied_list FROM dl GROUP BY inv, file_date)
SELECT dl.work_folder, dl.source_file, dl.row_no, dl.inv AS invoice, dl.file_date, dl.payer, dl.cpt, g.denied_list
FROM dl JOIN g ON dl.inv IS NOT DISTINCT FROM g.inv AND dl.file_date IS NOT DISTINCT FROM g.file_date
