p AS (SELECT * FROM (VALUES ('2022-10'), ('2022-11'), ('2022-12')) v(period)),
m AS (SELECT s.process, p.period, s.artifact_folder || substr(p.period, 1, 4) || '/' || substr(p.period, 6, 2) || ' ' || substr(p.period, 1, 4) || '/' AS prefix
      FROM sources s CROSS JOIN p),
f AS (
  SELECT af.*, m.process, m.period FROM af JOIN m ON regexp_extract(af.np, '^(.*/)[^/]+/[^/]+/[^/]+$', 1) = m.prefix
  WHERE NOT starts_with(regexp_extract(af.np, '([^/]*)$', 1), '.')
)
SELECT process, period, count(*) AS files, count(*) FILTER (WHERE file_type = 'ACK') AS ack,
  count(*) FILTER (WHERE file_type = 'Form Letter') AS form_letter, count(*) FILTER (WHERE file_type = 'Proof') AS proof,
  count(*) FILTER (WHERE size_bytes = 0) AS zero_byte, count(*) FILTER (WHERE inv IS NULL) AS no_invoice,
  count(*) FILTER (WHERE file_date IS NULL) AS no_date
FROM f GROUP BY process, period
