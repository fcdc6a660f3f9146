"""Bot runs: the operator's run report with typed times, for one profile and period."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from botrecon.functions.dates import parse_run_time
from botrecon.functions.keys import invoice_key
from botrecon.operators.filters import filter_bots
from botrecon.operators.periods import restrict_periods
from botrecon.plans.profiles import Profile


def run_times(runs: DataFrame) -> DataFrame:
    """Every report row with parsed request and modified times and their dates (raw text kept)."""
    return runs.select(
        "invoice", "bot_name",
        F.col("request_time").alias("request_text"), F.col("modified_time").alias("modified_text"),
        parse_run_time("request_time").alias("request_time"),
        parse_run_time("modified_time").alias("modified_time"),
    ).withColumns({"request_date": F.to_date("request_time"), "modified_date": F.to_date("modified_time")})


def typed_runs(runs: DataFrame) -> DataFrame:
    """Report rows with the invoice key and typed times (all report columns)."""
    t = runs.select(
        invoice_key("invoice").alias("invoice"), "reason", "bot_name", "retrieval_status", "retrieval_description",
        parse_run_time("request_time").alias("request_time"), parse_run_time("modified_time").alias("modified_time"),
    )
    return t.withColumns({"request_date": F.to_date("request_time"), "modified_date": F.to_date("modified_time")})


def prepare_bot_runs(runs: DataFrame, profile: Profile, period: str | list[str]) -> DataFrame:
    """The profile's runs (exact bot names) requested in the period or undated; repeats stay."""
    return restrict_periods(typed_runs(filter_bots(runs, profile.bot_names)), "request_date", period)
