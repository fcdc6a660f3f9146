g AS (SELECT inv, file_date, payer, count(*) AS n FROM wl WHERE inv IS NOT NULL AND file_date IS NOT NULL GROUP BY ALL)
SELECT inv AS invoice, file_date, count(payer) AS payers, string_agg(payer, ' | ' ORDER BY payer) AS payer_list, CAST(sum(n) AS BIGINT) AS lines
FROM g GROUP BY inv, file_date HAVING count(payer) >= 2
