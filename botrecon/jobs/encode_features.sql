rp AS (
  SELECT r.*, p.post_date, p.code, p.code_desc FROM runs r
  LEFT JOIN posts p ON r.invoice = p.invoice AND p.post_date BETWEEN r.request_date AND r.modified_date
),
ev AS (
  SELECT DISTINCT coalesce(i.payer, '0') AS payer, coalesce(i.process, '0') AS process,
    coalesce(rp.retrieval_status, '0') AS retrieval_status, coalesce(rp.code_desc, '0') AS code_desc
  FROM items i LEFT JOIN rp ON i.invoice = rp.invoice AND i.file_date = rp.request_date AND i.bot_name = rp.bot_name
),
t AS (
  SELECT coalesce(payer, '0') AS payer, coalesce(process, '0') AS process, coalesce(retrieval_status, '0') AS retrieval_status,
    coalesce(code_desc, '0') AS code_desc FROM training
),
vp AS (SELECT payer AS v, row_number() OVER (ORDER BY payer) - 1 AS c FROM (SELECT DISTINCT payer FROM t)),
vr AS (SELECT process AS v, row_number() OVER (ORDER BY process) - 1 AS c FROM (SELECT DISTINCT process FROM t)),
vs AS (SELECT retrieval_status AS v, row_number() OVER (ORDER BY retrieval_status) - 1 AS c FROM (SELECT DISTINCT retrieval_status FROM t)),
vd AS (SELECT code_desc AS v, row_number() OVER (ORDER BY code_desc) - 1 AS c FROM (SELECT DISTINCT code_desc FROM t))
SELECT ev.payer, ev.process, ev.retrieval_status, ev.code_desc,
  CAST(coalesce(vp.c, (SELECT count(*) FROM vp)) AS BIGINT) AS payer_code,
  CAST(coalesce(vr.c, (SELECT count(*) FROM vr)) AS BIGINT) AS process_code,
  CAST(coalesce(vs.c, (SELECT count(*) FROM vs)) AS BIGINT) AS status_code,
  CAST(coalesce(vd.c, (SELECT count(*) FROM vd)) AS BIGINT) AS code_desc_code,
  (vp.c IS NULL OR vr.c IS NULL OR vs.c IS NULL OR vd.c IS NULL) AS unseen
FROM ev LEFT JOIN vp ON ev.payer = vp.v LEFT JOIN vr ON ev.process = vr.v
LEFT JOIN vs ON ev.retrieval_status = vs.v LEFT JOIN vd ON ev.code_desc = vd.v
