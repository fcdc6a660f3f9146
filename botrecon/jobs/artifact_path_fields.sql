SELECT path, file_name, inv AS invoice, file_date, file_type FROM af
