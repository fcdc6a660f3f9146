d AS (SELECT DISTINCT * FROM bot_runs),
t AS (
  SELECT d.bot_name, d.retrieval_status,
    CASE WHEN regexp_matches(k, '^[0-9]+$') THEN coalesce(nullif(ltrim(k, '0'), ''), '0') END AS inv,
    CAST(coalesce(try_strptime(d.request_time, '%m/%d/%Y %I:%M:%S %p'), try_strptime(d.request_time, '%Y-%m-%d %H:%M:%S')) AS DATE) AS request_date
  FROM (SELECT *, regexp_replace(regexp_replace(invoice, '^\s+|\s+$', '', 'g'), '\.0$', '') AS k FROM d) d
)
SELECT bot_name, request_date, count(*) AS runs, count(DISTINCT inv) AS invoices,
  count(*) FILTER (WHERE retrieval_status = 'Completed') AS completed, count(*) FILTER (WHERE retrieval_status = 'Failed') AS failed,
  count(*) FILTER (WHERE retrieval_status IS NULL) AS no_status
FROM t GROUP BY bot_name, request_date
