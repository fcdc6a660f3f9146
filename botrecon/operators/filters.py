"""Row filters.  NULL never satisfies a filter."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNBUNDLED = "UNBUNDLED"


def filter_denied(lines: DataFrame, pattern: str = UNBUNDLED) -> DataFrame:
    """Lines whose rejection list contains the pattern (case-sensitive substring)."""
    return lines.where(F.coalesce(F.col("reject_list").contains(pattern), F.lit(False)))


def filter_bots(runs: DataFrame, names: Iterable[str]) -> DataFrame:
    """Runs of the given bots, exact names."""
    return runs.where(F.col("bot_name").isin(list(names)))


def filter_codes(postings: DataFrame, codes: Iterable[str]) -> DataFrame:
    """Postings of the allowed codes, exact case."""
    return postings.where(F.col("code").isin(list(codes)))


def filter_code_family(postings: DataFrame, family: str = "Bundling") -> DataFrame:
    """Postings whose dictionary bot name contains ``family`` (after the dictionary join)."""
    return postings.where(F.coalesce(F.col("code_bot_name").contains(family), F.lit(False)))
