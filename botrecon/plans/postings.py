"""Postings: codes posted to invoices, typed and described, for one profile and period."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from botrecon.functions.dates import in_period_or_null, parse_post_date
from botrecon.functions.keys import invoice_key
from botrecon.operators.filters import filter_code_family, filter_codes
from botrecon.operators.lookups import join_code_dictionary
from botrecon.operators.periods import restrict_periods

PREPARED_COLUMNS = ["invoice", "post_date", "code", "code_desc", "code_bot_type", "code_bot_name"]


def allowed_codes(profile_codes: DataFrame, profile: str) -> list[str]:
    """The profile's allowed posting codes (a small configuration list)."""
    rows = profile_codes.where(F.col("profile") == profile).select("code").distinct().collect()
    return sorted(r["code"] for r in rows)


def typed_postings(postings: DataFrame) -> DataFrame:
    return postings.select(
        "line_id", invoice_key("invoice").alias("invoice"), parse_post_date("post_date").alias("post_date"), "code"
    )


def prepare_postings(postings: DataFrame, codes: DataFrame, allowed: Iterable[str], period: str | list[str]) -> DataFrame:
    """Postings of the allowed codes dated in the period (or undated), with dictionary fields."""
    p = restrict_periods(typed_postings(filter_codes(postings, allowed)), "post_date", period)
    return join_code_dictionary(p, codes)


def prepare_family_postings(postings: DataFrame, codes: DataFrame, period: str, family: str = "Bundling") -> DataFrame:
    """Postings whose dictionary bot name contains the family, dated in the period or undated.

    Codes missing from the dictionary are excluded, since they have no family.
    """
    p = typed_postings(postings.where(F.col("code").isNotNull())).where(in_period_or_null("post_date", period))
    return filter_code_family(join_code_dictionary(p, codes), family)
