SELECT coalesce(payer, '0') AS payer, coalesce(process, '0') AS process, coalesce(retrieval_status, '0') AS retrieval_status,
  coalesce(code_desc, '0') AS code_desc, coalesce(ack, 0) AS ack, coalesce(form_letter, 0) AS form_letter,
  coalesce(records, 0) AS records, status, category, comment
FROM training
