raw AS (
  SELECT invoice AS raw FROM work_lines UNION SELECT invoice FROM bot_runs UNION SELECT invoice FROM postings
)
SELECT raw, CASE WHEN regexp_matches(k, '^[0-9]+$') THEN coalesce(nullif(ltrim(k, '0'), ''), '0') END AS invoice
FROM (SELECT raw, regexp_replace(regexp_replace(raw, '^\s+|\s+$', '', 'g'), '\.0$', '') AS k FROM raw WHERE raw IS NOT NULL)
