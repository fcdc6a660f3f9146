raw AS (
  SELECT invoice AS raw FROM work_lines UNION ALL SELECT invoice FROM bot_runs UNION ALL SELECT invoice FROM postings
),
k AS (
  SELECT raw, CASE WHEN regexp_matches(t, '^[0-9]+$') THEN coalesce(nullif(ltrim(t, '0'), ''), '0') END AS invoice
  FROM (SELECT raw, regexp_replace(regexp_replace(raw, '^\s+|\s+$', '', 'g'), '\.0$', '') AS t FROM raw WHERE raw IS NOT NULL)
)
SELECT invoice, count(DISTINCT raw) AS spellings, min(raw) || ' | ' || max(raw) AS sample, count(*) AS rows
FROM k WHERE invoice IS NOT NULL GROUP BY invoice HAVING count(DISTINCT raw) >= 2
