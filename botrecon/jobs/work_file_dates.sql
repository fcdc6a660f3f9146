SELECT work_folder, source_file, file_date, strftime(file_date, '%Y-%m') AS period, count(*) AS rows
FROM wl GROUP BY work_folder, source_file, file_date
