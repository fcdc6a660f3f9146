d AS (SELECT wl.*, pt.coding_tool AS process FROM wl LEFT JOIN payer_tools pt ON wl.payer = pt.payer
      WHERE wl.reject_list LIKE '%UNBUNDLED%' AND wl.cpt IS NOT NULL)
SELECT process, cpt, count(*) AS lines, count(DISTINCT inv) AS invoices, count(DISTINCT strftime(file_date, '%Y-%m')) AS periods
FROM d GROUP BY process, cpt
