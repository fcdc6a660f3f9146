SELECT work_folder, source_file, row_no, invoice, payer, cpt, cpt_list, reject_list FROM work_lines WHERE reject_list LIKE '%UNBUNDLED%'
