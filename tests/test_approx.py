"""Approximate monitors against brute-force exact answers computed on DuckDB."""

from botrecon.jobs import approx
from tests.helpers import data_dir, duckdb_rows

RUN_HOURS = """
WITH d AS (SELECT DISTINCT * FROM bot_runs),
t AS (SELECT bot_name,
  coalesce(try_strptime(request_time, '%m/%d/%Y %I:%M:%S %p'), try_strptime(request_time, '%Y-%m-%d %H:%M:%S')) AS rt,
  coalesce(try_strptime(modified_time, '%m/%d/%Y %I:%M:%S %p'), try_strptime(modified_time, '%Y-%m-%d %H:%M:%S')) AS mt FROM d)
SELECT bot_name, list(date_diff('second', rt, mt) / 3600.0 ORDER BY date_diff('second', rt, mt))
FROM t WHERE rt IS NOT NULL AND mt IS NOT NULL GROUP BY bot_name
"""

EXACT_INVOICES = """
WITH w AS (
  SELECT s.process,
    CAST(try_strptime(nullif(regexp_extract(w.source_file, '([0-9]{8})[^0-9]', 1), ''), '%m%d%Y') AS DATE) AS file_date,
    regexp_replace(regexp_replace(w.invoice, '^\\s+|\\s+$', '', 'g'), '\\.0$', '') AS k
  FROM work_lines w JOIN sources s ON w.work_folder = s.work_folder AND s.profile = 'Medical Records'
)
SELECT process, file_date,
  count(DISTINCT CASE WHEN regexp_matches(k, '^[0-9]+$') THEN coalesce(nullif(ltrim(k, '0'), ''), '0') END)
FROM w WHERE file_date >= DATE '2022-10-01' AND file_date < DATE '2023-01-01' GROUP BY ALL
"""


def test_turnaround_quantiles_within_rank_tolerance(spark):
    root = data_dir("sf0.01")
    est = {r["bot_name"]: r for r in approx.approx_turnaround_quantiles(spark, root).collect()}
    _, rows = duckdb_rows(RUN_HOURS, root)
    assert set(est) == {r[0] for r in rows}
    for bot, hours in rows:
        e, n = est[bot], len(hours)
        assert e["runs"] == n
        for q, v in ((0.5, e["p50_hours"]), (0.9, e["p90_hours"])):
            ranks = [i + 1 for i, h in enumerate(hours) if abs(h - v) < 1e-9]
            assert ranks and min(abs(r - q * n) for r in ranks) <= max(0.01 * n, 1)


def test_distinct_invoice_estimates(spark):
    root = data_dir("sf0.01")
    est = {(r[0], r[1]): r[2] for r in approx.approx_invoices_by_process_day(spark, root).collect()}
    _, rows = duckdb_rows(EXACT_INVOICES, root)
    exact = {(r[0], r[1]): r[2] for r in rows}
    assert set(est) == set(exact)
    errors = [abs(est[k] - v) / max(v, 1) for k, v in exact.items()]
    assert max(errors) <= 0.2
    assert sum(e <= 0.05 for e in errors) >= 0.9 * len(errors)
