SELECT 'bundling' AS variant, work_folder, source_file, row_no, invoice, payer, cpt, cpt_list, reject_list FROM work_lines
WHERE work_folder IN (SELECT work_folder FROM sources WHERE variant = 'bundling')
UNION ALL
SELECT 'records', work_folder, source_file, row_no, invoice, payer, NULL, NULL, NULL FROM work_lines
WHERE work_folder IN (SELECT work_folder FROM sources WHERE variant = 'records')
