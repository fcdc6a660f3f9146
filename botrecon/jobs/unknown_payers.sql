bl AS (
  SELECT * FROM wl WHERE work_folder IN (SELECT work_folder FROM sources WHERE variant = 'bundling')
    AND (file_date IS NULL OR (file_date >= DATE '2022-12-01' AND file_date < DATE '2023-01-01'))
),
g AS (SELECT payer, count(*) AS lines, count(DISTINCT inv) AS invoices FROM bl GROUP BY payer),
n AS (SELECT upper(regexp_replace(payer, '^\s+|\s+$', '', 'g')) AS norm, min(payer) AS lookup_match FROM payer_tools GROUP BY 1)
SELECT g.payer, g.lines, g.invoices, n.lookup_match
FROM g LEFT JOIN n ON upper(regexp_replace(g.payer, '^\s+|\s+$', '', 'g')) = n.norm
WHERE g.payer IS NULL OR g.payer NOT IN (SELECT payer FROM payer_tools)
