t AS (
  SELECT coalesce(payer, '0') AS payer, coalesce(process, '0') AS process, coalesce(retrieval_status, '0') AS retrieval_status,
    coalesce(code_desc, '0') AS code_desc, coalesce(ack, 0) AS ack, coalesce(form_letter, 0) AS form_letter,
    coalesce(records, 0) AS records, status, category, comment FROM training
),
l AS (SELECT payer, process, retrieval_status, code_desc, ack, form_letter, records, count(*) AS n FROM t
      GROUP BY payer, process, retrieval_status, code_desc, ack, form_letter, records, status, category, comment)
SELECT payer, process, retrieval_status, code_desc, ack, form_letter, records,
  CAST(sum(n) AS BIGINT) AS rows, count(*) AS labelings, max(n) AS majority_rows
FROM l GROUP BY payer, process, retrieval_status, code_desc, ack, form_letter, records HAVING count(*) > 1
