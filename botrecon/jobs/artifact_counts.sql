SELECT invoice, file_date, process, ack, form_letter, records FROM counts
