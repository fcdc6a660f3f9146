SELECT invoice, file_date, payer, cpt_list, denied_list, process, bot_name FROM items
