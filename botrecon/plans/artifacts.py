"""Artifact counts: documents the bots left per invoice, work date and process."""

from __future__ import annotations

from pyspark.sql import DataFrame

from botrecon.operators.artifacts import artifact_fields, count_artifacts, select_listed_files
from botrecon.operators.periods import scope_of
from botrecon.plans.profiles import Profile


def counted_files(listing: DataFrame, profile: Profile, period: str | list[str]) -> DataFrame:
    """The listed files that count for the profile and period, with their path fields."""
    return artifact_fields(select_listed_files(listing, list(profile.sources), period))


def artifact_counts(listing: DataFrame, profile: Profile, period: str | list[str]) -> DataFrame:
    """ACK, form-letter and proof counts per (invoice, file_date, process); NULL keys are groups too."""
    return count_artifacts(counted_files(listing, profile, period), scope_of(period))
