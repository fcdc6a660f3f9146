"""Restricting rows to one or several audit periods."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from botrecon.functions.dates import in_period_or_null, period_bounds


def restrict_periods(df: DataFrame, date_col: str, period: str | list[str]) -> DataFrame:
    """Rows dated in the period, or in any of several, and undated rows."""
    if isinstance(period, str):
        return df.where(in_period_or_null(date_col, period))
    months = [period_bounds(p)[0] for p in period]
    return df.where(F.col(date_col).isNull() | F.trunc(date_col, "month").isin(months))


def scope_of(period: str | list[str]) -> list[str]:
    """Extra key columns of file counts: ``['period']`` when built for several periods."""
    return [] if isinstance(period, str) else ["period"]
