"""The audit's evidence stages: work items, runs, postings, file counts and the joined table.

Each stage is stored per profile and period, and the joined table is built
from the stored stages, so a rerun can reuse finished stages and a lost
executor never recomputes more than one stage.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from botrecon.jobs.common import AUTO_BUNDLING, DEFAULT_PERIOD, RECORDS_PROFILE, Audit
from botrecon.plans.artifacts import artifact_counts as count_plan
from botrecon.plans.items import bundling_items_from_denied, denied_profile_lines, records_items
from botrecon.plans.postings import PREPARED_COLUMNS, allowed_codes, prepare_family_postings, prepare_postings
from botrecon.plans.reconcile import reconcile, reconcile_periods
from botrecon.plans.runs import prepare_bot_runs
from botrecon.schemas import RECORDS_EVIDENCE
from botrecon.sources.store import read_periods, write_periods


def items_stage(a: Audit, profile: str, period: str, reuse: bool = False, refresh: bool = False) -> DataFrame:
    """Stored work items of a profile and period (records or bundling layout by the profile's variant)."""
    p = a.profile(profile)
    if p.variant != "bundling":
        def build_records() -> DataFrame:
            return records_items(a.table("work_lines"), p, period)

        return a.stage("work_items", profile, period, build_records, reuse, refresh)
    # The denied lines feed both the code lists and the distinct items: read them once, keep them for both.
    denied = denied_profile_lines(a.table("work_lines"), p, period).persist(StorageLevel.MEMORY_AND_DISK)

    def build_bundling() -> DataFrame:
        return bundling_items_from_denied(denied, a.table("payer_tools"))

    try:
        return a.stage("work_items", profile, period, build_bundling, reuse, refresh)
    finally:
        denied.unpersist()


def runs_stage(a: Audit, profile: str, period: str, reuse: bool = False, refresh: bool = False) -> DataFrame:
    """Stored runs of the profile's bots for the period, with typed times."""
    p = a.profile(profile)

    def build() -> DataFrame:
        return prepare_bot_runs(a.table("bot_runs"), p, period)

    return a.stage("bot_runs", profile, period, build, reuse, refresh)


def counts_stage(a: Audit, profile: str, period: str, reuse: bool = False, refresh: bool = False) -> DataFrame:
    """Stored file counts of the profile's output folders for the period."""
    p = a.profile(profile)

    def build() -> DataFrame:
        return count_plan(a.table("artifacts"), p, period)

    return a.stage("artifact_counts", profile, period, build, reuse, refresh)


def postings_for(a: Audit, profile: str, period: str, code_filter: str = "allow_list") -> DataFrame:
    """The profile's postings: by the allow-list, or by the dictionary's bundling family."""
    if code_filter == "family":
        df = prepare_family_postings(a.table("postings"), a.table("codes"), period)
    else:
        allowed = allowed_codes(a.table("profile_codes"), profile)
        df = prepare_postings(a.table("postings"), a.table("codes"), allowed, period)
    return df.select(*PREPARED_COLUMNS)


def build_evidence(
    a: Audit,
    profile: str,
    period: str,
    mode: str | None = None,
    code_filter: str = "allow_list",
    table: str = "evidence",
    reuse: bool = False,
    refresh: bool = False,
) -> DataFrame:
    """Build (or reuse) the stages and store the joined evidence table of a profile and period."""
    mode = mode or a.profile(profile).match_mode

    def build() -> DataFrame:
        # The three input stages are independent: write them as concurrent Spark jobs.
        for name in ("work_lines", "bot_runs", "artifacts", "payer_tools"):
            a.table(name)
        with ThreadPoolExecutor(max_workers=3) as pool:
            jobs = [pool.submit(stage, a, profile, period, reuse, refresh) for stage in (items_stage, runs_stage, counts_stage)]
            items, runs, counts = (j.result() for j in jobs)
        return reconcile(items, runs, postings_for(a, profile, period, code_filter), counts, mode)

    return a.stage(table, profile, period, build, reuse, refresh)


# Registered jobs ------------------------------------------------------------


def records_work_items(spark: SparkSession, root: str, profile: str = RECORDS_PROFILE, period: str = DEFAULT_PERIOD) -> DataFrame:
    """Distinct record requests of a profile's work files, labelled with queue and bot; stored as a stage."""
    a = Audit(spark, root)
    return a.write(records_items(a.table("work_lines"), a.profile(profile), period), "record_requests", profile, period)


def bundling_work_items(spark: SparkSession, root: str, profile: str = AUTO_BUNDLING, period: str = DEFAULT_PERIOD) -> DataFrame:
    """Invoices with unbundling denials, their denied codes and assigned tool and bot; stored as a stage."""
    return items_stage(Audit(spark, root), profile, period)


def artifact_counts(spark: SparkSession, root: str, profile: str = RECORDS_PROFILE, period: str = DEFAULT_PERIOD) -> DataFrame:
    """ACK, form-letter and proof files per invoice, folder date and process; stored as a stage."""
    return counts_stage(Audit(spark, root), profile, period)


def prepared_bot_runs(spark: SparkSession, root: str, profile: str = RECORDS_PROFILE, period: str = DEFAULT_PERIOD) -> DataFrame:
    """The profile's runs of the period with typed times; stored as a stage."""
    return runs_stage(Audit(spark, root), profile, period)


def prepared_postings(spark: SparkSession, root: str, profile: str = RECORDS_PROFILE, period: str = DEFAULT_PERIOD) -> DataFrame:
    """Postings of the profile's allowed codes in the period, with dictionary fields."""
    return postings_for(Audit(spark, root), profile, period)


def reconcile_window(spark: SparkSession, root: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    """Records evidence: items, matching runs, postings made during each run, and file counts."""
    return build_evidence(Audit(spark, root), RECORDS_PROFILE, period, mode="window")


def reconcile_same_day(spark: SparkSession, root: str, profile: str = AUTO_BUNDLING, period: str = DEFAULT_PERIOD) -> DataFrame:
    """Bundling evidence: items, runs, postings dated on the run's modified day, and file counts."""
    return build_evidence(Audit(spark, root), profile, period, mode="same_day")


def reconcile_invoice(spark: SparkSession, root: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    """Records evidence with every posting of the invoice and an ``in_window`` flag."""
    return build_evidence(Audit(spark, root), RECORDS_PROFILE, period, mode="invoice", table="evidence_invoice")


def reconcile_code_family(spark: SparkSession, root: str, profile: str = AUTO_BUNDLING, period: str = DEFAULT_PERIOD) -> DataFrame:
    """Same-day bundling evidence with postings limited by the dictionary's bundling family."""
    return build_evidence(
        Audit(spark, root), profile, period, mode="same_day", code_filter="family", table="evidence_family"
    )


EMPTY_PERIOD = "2023-02"
BACKFILL_PERIODS = ["2022-10", "2022-11", "2022-12"]

# The archive keeps the same kinds of rows as the monthly inputs, over four years.
ARCHIVE = {"work_lines": "history_lines", "bot_runs": "history_runs", "postings": "history_postings", "artifacts": "history_artifacts"}
ARCHIVE_PERIODS = [f"{year}-{month:02d}" for year in range(2019, 2023) for month in range(1, 13)]


def empty_period_audit(spark: SparkSession, root: str, period: str = EMPTY_PERIOD) -> DataFrame:
    """Records evidence of a month with no work files: only undated lines, fully typed, stages written."""
    return build_evidence(Audit(spark, root), RECORDS_PROFILE, period, mode="window")


def stored_evidence(a: Audit, profile: str = RECORDS_PROFILE, table: str = "evidence", periods: list[str] | None = None) -> DataFrame:
    """The finished periods of a stored evidence table, with a ``period`` column."""
    return read_periods(a.spark, f"{a.store_dir}/{table}/profile={profile}", RECORDS_EVIDENCE, periods)


def evidence_backfill(spark: SparkSession, root: str, periods: list[str] | None = None) -> DataFrame:
    """Build the records evidence of several periods in one pass and store one partition per period."""
    return backfill(Audit(spark, root), sorted(periods or BACKFILL_PERIODS), "evidence")


def evidence_backfill_long(spark: SparkSession, root: str, periods: list[str] | None = None) -> DataFrame:
    """The records evidence of four years, from the archived inputs, with one stored partition per period."""
    return backfill(Audit(spark, root, inputs=ARCHIVE), sorted(periods or ARCHIVE_PERIODS), "evidence_archive")


def backfill(a: Audit, periods: list[str], table: str) -> DataFrame:
    """Build and store a period's evidence for all periods at once.

    Each input is scanned once and each result row written once, however many
    periods are built; every period gets the rows of its own monthly build.
    """
    profile = a.profile(RECORDS_PROFILE)
    allowed = allowed_codes(a.table("profile_codes"), RECORDS_PROFILE)
    rows = reconcile_periods(
        records_items(a.table("work_lines"), profile, periods),
        prepare_bot_runs(a.table("bot_runs"), profile, periods),
        prepare_postings(a.table("postings"), a.table("codes"), allowed, periods),
        count_plan(a.table("artifacts"), profile, periods),
        periods,
    )
    write_periods(rows, f"{a.store_dir}/{table}/profile={RECORDS_PROFILE}", periods)
    return stored_evidence(a, table=table, periods=periods)
