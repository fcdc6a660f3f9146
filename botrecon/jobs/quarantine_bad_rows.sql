q AS (
  SELECT 'work_lines' AS table_name,
    CASE WHEN work_folder IS NULL OR work_folder NOT IN (SELECT work_folder FROM sources) THEN 'unknown_folder'
         WHEN inv IS NULL THEN 'bad_invoice' WHEN file_date IS NULL THEN 'undated_file' END AS reason FROM wl
  UNION ALL
  SELECT 'bot_runs', CASE WHEN inv IS NULL THEN 'bad_invoice' WHEN rt IS NULL OR mt IS NULL THEN 'bad_time' END FROM br
  UNION ALL
  SELECT 'postings', CASE WHEN inv IS NULL THEN 'bad_invoice' WHEN post_date IS NULL THEN 'bad_date' END FROM po
  UNION ALL
  SELECT 'artifacts', CASE WHEN inv IS NULL THEN 'no_invoice' WHEN file_date IS NULL THEN 'no_date' END FROM af
)
SELECT table_name, reason, count(*) AS rows FROM q WHERE reason IS NOT NULL GROUP BY table_name, reason
