SELECT line_id, post_text, post_date FROM po
