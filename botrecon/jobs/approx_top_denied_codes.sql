SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, cpt) AS INTEGER) AS rank, cpt, count(*) AS lines_est
FROM work_lines WHERE reject_list LIKE '%UNBUNDLED%' AND cpt IS NOT NULL
GROUP BY cpt ORDER BY count(*) DESC, cpt LIMIT 20
