SELECT invoice, reason, bot_name, retrieval_status, retrieval_description, request_time, modified_time, count(*) AS copies
FROM bot_runs GROUP BY ALL HAVING count(*) >= 2
