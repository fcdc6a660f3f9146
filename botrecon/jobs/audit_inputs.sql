-- Typed and keyed input tables shared by the audit's reference queries (DuckDB).
-- inv: invoice key (white space stripped, one trailing '.0' removed, digits only, leading zeros dropped).
wl AS (
  SELECT w.*,
    CASE WHEN regexp_matches(w._k, '^[0-9]+$') THEN coalesce(nullif(ltrim(w._k, '0'), ''), '0') END AS inv,
    CAST(try_strptime(nullif(regexp_extract(w.source_file, '([0-9]{8})[^0-9]', 1), ''), '%m%d%Y') AS DATE) AS file_date
  FROM (SELECT *, regexp_replace(regexp_replace(invoice, '^\s+|\s+$', '', 'g'), '\.0$', '') AS _k FROM work_lines) w
),
br AS (
  SELECT
    CASE WHEN regexp_matches(b._k, '^[0-9]+$') THEN coalesce(nullif(ltrim(b._k, '0'), ''), '0') END AS inv,
    b.invoice AS raw_invoice, b.reason, b.bot_name, b.retrieval_status, b.retrieval_description,
    b.request_time AS request_text, b.modified_time AS modified_text,
    coalesce(try_strptime(b.request_time, '%m/%d/%Y %I:%M:%S %p'), try_strptime(b.request_time, '%Y-%m-%d %H:%M:%S')) AS rt,
    coalesce(try_strptime(b.modified_time, '%m/%d/%Y %I:%M:%S %p'), try_strptime(b.modified_time, '%Y-%m-%d %H:%M:%S')) AS mt
  FROM (SELECT *, regexp_replace(regexp_replace(invoice, '^\s+|\s+$', '', 'g'), '\.0$', '') AS _k FROM bot_runs) b
),
po AS (
  SELECT p.line_id, p.invoice AS raw_invoice, p.post_date AS post_text, p.code,
    CASE WHEN regexp_matches(p._k, '^[0-9]+$') THEN coalesce(nullif(ltrim(p._k, '0'), ''), '0') END AS inv,
    CASE
      WHEN regexp_matches(p.post_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(p.post_date, '%Y-%m-%d') AS DATE)
      WHEN regexp_matches(p.post_date, '^[0-9]{2}/[0-9]{2}/[0-9]{4}$') THEN CAST(try_strptime(p.post_date, '%m/%d/%Y') AS DATE)
      WHEN regexp_matches(p.post_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?$')
        THEN CAST(try_strptime(substr(p.post_date, 1, 19), '%Y-%m-%d %H:%M:%S') AS DATE)
    END AS post_date
  FROM (SELECT *, regexp_replace(regexp_replace(invoice, '^\s+|\s+$', '', 'g'), '\.0$', '') AS _k FROM postings) p
),
af AS (
  SELECT a.path, a.size_bytes, a.modified_time, replace(a.path, '\', '/') AS np,
    regexp_extract(a.path, '([^/\\]*)$', 1) AS file_name,
    CASE WHEN regexp_extract(a.path, '(?:^|[^0-9])([4-9][0-9]{7}|[01][0-9]{8})(?:[^0-9]|$)', 1) <> ''
      THEN coalesce(nullif(ltrim(regexp_extract(a.path, '(?:^|[^0-9])([4-9][0-9]{7}|[01][0-9]{8})(?:[^0-9]|$)', 1), '0'), ''), '0') END AS inv,
    CAST(try_strptime(nullif(regexp_extract(replace(a.path, '\', '/'), '/([0-9]{2}_[0-9]{2}_[0-9]{2})/', 1), ''), '%m_%d_%y') AS DATE) AS file_date,
    CASE WHEN upper(a.path) LIKE '%FORMLETTER%' THEN 'Form Letter' WHEN upper(a.path) LIKE '%ACK%' THEN 'ACK' ELSE 'Proof' END AS file_type
  FROM artifacts a
)
