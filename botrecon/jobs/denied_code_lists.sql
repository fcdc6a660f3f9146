dl AS (SELECT * FROM wl WHERE reject_list LIKE '%UNBUNDLED%')
SELECT inv AS invoice, file_date, string_agg(cpt, ', ' ORDER BY source_file, row_no) AS denied_list, count(*) AS n_lines
FROM dl GROUP BY inv, file_date
