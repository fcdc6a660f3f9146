"""Test helpers: DuckDB reference evaluation and multiset comparison of results."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = [
    "work_lines", "bot_runs", "postings", "artifacts", "training", "payer_tools", "codes", "sources", "profile_codes",
    "history_lines", "history_runs", "history_postings", "history_artifacts",
]


def data_dir(sf: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duckdb_rows(sql: str, root: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, bool):
        return bool(v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def same_multiset(left: list[tuple], right: list[tuple]) -> tuple[bool, str]:
    a = Counter(tuple(_norm(v) for v in r) for r in left)
    b = Counter(tuple(_norm(v) for v in r) for r in right)
    if a == b:
        return True, ""
    only_a = list((a - b).items())[:5]
    only_b = list((b - a).items())[:5]
    return False, f"rows {sum(a.values())} vs {sum(b.values())}; only left {only_a}; only right {only_b}"


def assert_matches_reference(df, sql: str, root: str) -> None:
    scols, srows = spark_rows(df)
    dcols, drows = duckdb_rows(sql, root)
    assert scols == dcols, f"columns {scols} != {dcols}"
    ok, msg = same_multiset(srows, drows)
    assert ok, msg
