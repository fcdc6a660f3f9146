-- Stages of the 'Auto Bundling' profile for period 2022-12.
lines AS (
  SELECT wl.* FROM wl
  WHERE wl.work_folder IN (SELECT work_folder FROM sources WHERE profile = 'Auto Bundling')
    AND (wl.file_date IS NULL OR (wl.file_date >= DATE '2022-12-01' AND wl.file_date < DATE '2023-01-01'))
    AND wl.reject_list LIKE '%UNBUNDLED%'
),
lists AS (
  SELECT inv, file_date, string_agg(cpt, ', ' ORDER BY source_file, row_no) AS denied_list FROM lines GROUP BY inv, file_date
),
items AS (
  SELECT d.inv AS invoice, d.file_date, d.payer, d.cpt_list, l.denied_list, pt.coding_tool AS process, pt.bot_name
  FROM (SELECT DISTINCT inv, file_date, payer, cpt_list FROM lines) d
  LEFT JOIN lists l ON d.inv IS NOT DISTINCT FROM l.inv AND d.file_date IS NOT DISTINCT FROM l.file_date
  LEFT JOIN payer_tools pt ON d.payer = pt.payer
),
runs AS (
  SELECT inv AS invoice, reason, bot_name, retrieval_status, retrieval_description,
    rt AS request_time, mt AS modified_time, CAST(rt AS DATE) AS request_date, CAST(mt AS DATE) AS modified_date
  FROM br
  WHERE bot_name IN (SELECT bot_name FROM sources WHERE profile = 'Auto Bundling')
    AND (rt IS NULL OR (CAST(rt AS DATE) >= DATE '2022-12-01' AND CAST(rt AS DATE) < DATE '2023-01-01'))
),
posts AS (
  SELECT po.inv AS invoice, po.post_date, po.code, c.code_desc, c.code_bot_type, c.code_bot_name
  FROM po LEFT JOIN codes c ON po.code = c.code
  WHERE po.code IN (SELECT code FROM profile_codes WHERE profile = 'Auto Bundling')
    AND (po.post_date IS NULL OR (po.post_date >= DATE '2022-12-01' AND po.post_date < DATE '2023-01-01'))
),
family_posts AS (
  SELECT po.inv AS invoice, po.post_date, po.code, c.code_desc, c.code_bot_type, c.code_bot_name
  FROM po JOIN codes c ON po.code = c.code
  WHERE c.code_bot_name LIKE '%Bundling%'
    AND (po.post_date IS NULL OR (po.post_date >= DATE '2022-12-01' AND po.post_date < DATE '2023-01-01'))
),
files AS (
  SELECT af.*, s.process FROM af JOIN sources s
    ON regexp_extract(af.np, '^(.*/)[^/]+/[^/]+/[^/]+$', 1) = s.artifact_folder || '2022/12 2022/'
   AND s.profile = 'Auto Bundling'
  WHERE NOT starts_with(regexp_extract(af.np, '([^/]*)$', 1), '.')
),
counts AS (
  SELECT inv AS invoice, file_date, process,
    CAST(count(*) FILTER (WHERE file_type = 'ACK') AS BIGINT) AS ack,
    CAST(count(*) FILTER (WHERE file_type = 'Form Letter') AS BIGINT) AS form_letter,
    CAST(count(*) FILTER (WHERE file_type = 'Proof') AS BIGINT) AS records
  FROM files GROUP BY inv, file_date, process
)
