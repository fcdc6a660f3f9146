t AS (
  SELECT coalesce(payer, '0') AS payer, coalesce(process, '0') AS process, coalesce(retrieval_status, '0') AS retrieval_status,
    coalesce(code_desc, '0') AS code_desc, status, category, comment FROM training
),
v AS (
  SELECT DISTINCT 'payer' AS "column", payer AS value FROM t UNION SELECT 'process', process FROM t
  UNION SELECT 'retrieval_status', retrieval_status FROM t UNION SELECT 'code_desc', code_desc FROM t
  UNION SELECT 'status', status FROM t UNION SELECT 'category', category FROM t UNION SELECT 'comment', comment FROM t
)
SELECT "column", value, CAST(row_number() OVER (PARTITION BY "column" ORDER BY value) - 1 AS BIGINT) AS code FROM v
