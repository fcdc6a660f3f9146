-- Stages of the records profile ('Medical Records') for period 2022-12.
items AS (
  SELECT DISTINCT wl.inv AS invoice, wl.file_date, wl.payer, s.process, s.bot_name
  FROM wl JOIN sources s ON wl.work_folder = s.work_folder AND s.profile = 'Medical Records'
  WHERE contains(wl.source_file, 'Inbound_') AND ends_with(wl.source_file, '.xls')
    AND (wl.file_date IS NULL OR (wl.file_date >= DATE '2022-12-01' AND wl.file_date < DATE '2023-01-01'))
),
runs AS (
  SELECT inv AS invoice, reason, bot_name, retrieval_status, retrieval_description,
    rt AS request_time, mt AS modified_time, CAST(rt AS DATE) AS request_date, CAST(mt AS DATE) AS modified_date
  FROM br
  WHERE bot_name IN (SELECT bot_name FROM sources WHERE profile = 'Medical Records')
    AND (rt IS NULL OR (CAST(rt AS DATE) >= DATE '2022-12-01' AND CAST(rt AS DATE) < DATE '2023-01-01'))
),
posts AS (
  SELECT po.inv AS invoice, po.post_date, po.code, c.code_desc, c.code_bot_type, c.code_bot_name
  FROM po LEFT JOIN codes c ON po.code = c.code
  WHERE po.code IN (SELECT code FROM profile_codes WHERE profile = 'Medical Records')
    AND (po.post_date IS NULL OR (po.post_date >= DATE '2022-12-01' AND po.post_date < DATE '2023-01-01'))
),
files AS (
  SELECT af.*, s.process FROM af JOIN sources s
    ON regexp_extract(af.np, '^(.*/)[^/]+/[^/]+/[^/]+$', 1) = s.artifact_folder || '2022/12 2022/'
   AND s.profile = 'Medical Records'
  WHERE NOT starts_with(regexp_extract(af.np, '([^/]*)$', 1), '.')
),
counts AS (
  SELECT inv AS invoice, file_date, process,
    CAST(count(*) FILTER (WHERE file_type = 'ACK') AS BIGINT) AS ack,
    CAST(count(*) FILTER (WHERE file_type = 'Form Letter') AS BIGINT) AS form_letter,
    CAST(count(*) FILTER (WHERE file_type = 'Proof') AS BIGINT) AS records
  FROM files GROUP BY inv, file_date, process
)
