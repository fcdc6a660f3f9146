d AS (SELECT DISTINCT * FROM bot_runs),
t AS (
  SELECT bot_name,
    coalesce(try_strptime(request_time, '%m/%d/%Y %I:%M:%S %p'), try_strptime(request_time, '%Y-%m-%d %H:%M:%S')) AS rt,
    coalesce(try_strptime(modified_time, '%m/%d/%Y %I:%M:%S %p'), try_strptime(modified_time, '%Y-%m-%d %H:%M:%S')) AS mt
  FROM d
),
h AS (SELECT bot_name, date_diff('second', rt, mt) / 3600.0 AS hours FROM t
      WHERE mt IS NOT NULL AND CAST(rt AS DATE) >= DATE '2022-12-01' AND CAST(rt AS DATE) < DATE '2023-01-01')
SELECT bot_name, count(*) AS runs, min(hours) AS min_hours, avg(hours) AS avg_hours, max(hours) AS max_hours,
  count(*) FILTER (WHERE hours > 168) AS late
FROM h GROUP BY bot_name
