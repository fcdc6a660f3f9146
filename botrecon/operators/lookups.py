"""Lookup joins against small dimension tables, broadcast only behind a size check."""

from __future__ import annotations

import weakref

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup shipped to every executor; above this the planner decides.
MAX_BROADCAST_ROWS = 200_000


_CHECKED: "weakref.WeakKeyDictionary[DataFrame, dict[int, bool]]" = weakref.WeakKeyDictionary()


def is_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> bool:
    """Whether a table has at most ``max_rows`` rows (checked once per DataFrame object and limit)."""
    known = _CHECKED.setdefault(df, {})
    if max_rows not in known:
        known[max_rows] = df.limit(max_rows + 1).count() <= max_rows
    return known[max_rows]


def checked_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS, rows_of: DataFrame | None = None) -> DataFrame:
    """Mark a lookup for broadcast only if it provably has at most ``max_rows`` rows.

    The count stops at ``max_rows + 1``, so the check stays cheap even when the
    table turns out to be large; then no hint is given and the planner (with
    AQE's runtime statistics) chooses the join.
    """
    return F.broadcast(df) if is_small(rows_of if rows_of is not None else df, max_rows) else df


def join_payer_tools(items: DataFrame, payer_tools: DataFrame) -> DataFrame:
    """Add the coding tool (as ``process``) and bot by exact payer text; unknown payers keep NULLs."""
    lookup = payer_tools.select(
        F.col("payer").alias("_pt_payer"), F.col("coding_tool").alias("process"), F.col("bot_name")
    )
    joined = items.join(checked_broadcast(lookup, rows_of=payer_tools), items["payer"] == F.col("_pt_payer"), "left")
    return joined.drop("_pt_payer")


def join_code_dictionary(postings: DataFrame, codes: DataFrame) -> DataFrame:
    """Add description and bot fields of each posted code; unknown codes keep NULLs."""
    lookup = codes.select(F.col("code").alias("_c_code"), "code_desc", "code_bot_type", "code_bot_name")
    joined = postings.join(checked_broadcast(lookup, rows_of=codes), postings["code"] == F.col("_c_code"), "left")
    return joined.drop("_c_code")
