SELECT c.invoice, c.file_date, c.process, c.ack, c.form_letter, c.records, c.ack + c.form_letter + c.records AS files
FROM counts c
WHERE NOT EXISTS (SELECT 1 FROM items i WHERE c.invoice = i.invoice AND c.file_date = i.file_date AND c.process = i.process)
