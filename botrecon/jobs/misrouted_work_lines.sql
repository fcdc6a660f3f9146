fp AS (SELECT DISTINCT work_folder, profile FROM sources WHERE variant = 'bundling'),
handled AS (SELECT DISTINCT fp.work_folder, s.process FROM fp JOIN sources s ON s.profile = fp.profile),
bl AS (SELECT wl.*, pt.coding_tool FROM wl JOIN payer_tools pt ON wl.payer = pt.payer
       WHERE wl.work_folder IN (SELECT work_folder FROM fp))
SELECT bl.work_folder, bl.coding_tool, count(*) AS lines, count(DISTINCT bl.inv) AS invoices
FROM bl WHERE NOT EXISTS (SELECT 1 FROM handled h WHERE h.work_folder = bl.work_folder AND h.process = bl.coding_tool)
GROUP BY bl.work_folder, bl.coding_tool
