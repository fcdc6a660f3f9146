SELECT invoice, file_date, payer, process, bot_name FROM items
