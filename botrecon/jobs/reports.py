"""Audit reports built on the evidence stages and the raw inputs.

Reports group first and join small results afterwards, so fan-out from
repeated runs or postings never double-counts an item, and hot keys are
combined map-side before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from botrecon.functions.dates import period_bounds, period_of
from botrecon.jobs.checks import RUN_REPORT_COLUMNS
from botrecon.jobs.common import AUTO_BUNDLING, DEFAULT_PERIOD, MANUAL_BUNDLING, RECORDS_PROFILE, Audit
from botrecon.jobs.evidence import build_evidence, counts_stage, items_stage, runs_stage
from botrecon.operators.artifacts import artifact_fields, select_listed_files
from botrecon.operators.filters import filter_denied
from botrecon.operators.lookups import checked_broadcast
from botrecon.plans.items import keyed_lines, records_items
from botrecon.plans.profiles import literal_table, load_sources
from botrecon.plans.runs import typed_runs

AUDIT_PERIODS = ["2022-10", "2022-11", "2022-12"]
ITEM_KEY = ["invoice", "file_date", "payer", "process"]
LATE_HOURS = 168


def _item_run_match(items: DataFrame, runs: DataFrame, how: str) -> DataFrame:
    r = runs.select(
        F.col("invoice").alias("_ri"), F.col("request_date").alias("_rd"), F.col("bot_name").alias("_rb")
    )
    cond = (items["invoice"] == r["_ri"]) & (items["file_date"] == r["_rd"]) & (items["bot_name"] == r["_rb"])
    return items.join(r, cond, how)


def evidence_coverage(spark: SparkSession, root: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    """Per process and work date: items, and how many had a run, a posting during it, and files."""
    ev = build_evidence(Audit(spark, root), RECORDS_PROFILE, period, mode="window")
    per_item = ev.groupBy(*ITEM_KEY).agg(
        F.max(F.col("request_time").isNotNull().cast("int")).alias("_run"),
        F.max(F.col("code").isNotNull().cast("int")).alias("_post"),
        F.max(((F.col("ack") + F.col("form_letter") + F.col("records")) > 0).cast("int")).alias("_files"),
    )
    return per_item.groupBy("process", "file_date").agg(
        F.count(F.lit(1)).alias("items"),
        F.sum("_run").cast("bigint").alias("with_run"),
        F.sum("_post").cast("bigint").alias("with_posting"),
        F.sum("_files").cast("bigint").alias("with_files"),
    )


def items_missing_run(spark: SparkSession, root: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    """Records items that no run of their bot covered on their work date."""
    a = Audit(spark, root)
    items = items_stage(a, RECORDS_PROFILE, period)
    return _item_run_match(items, runs_stage(a, RECORDS_PROFILE, period), "left_anti")


def items_missing_artifacts(spark: SparkSession, root: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    """Records items with no counted file in the matching date folder, and whether a run covered them."""
    a = Audit(spark, root)
    items = items_stage(a, RECORDS_PROFILE, period)
    counts = counts_stage(a, RECORDS_PROFILE, period).select(
        F.col("invoice").alias("_ci"), F.col("file_date").alias("_cd"), F.col("process").alias("_cp")
    )
    cond = (items["invoice"] == counts["_ci"]) & (items["file_date"] == counts["_cd"]) & (items["process"] == counts["_cp"])
    missing = items.join(counts, cond, "left_anti")
    runs = runs_stage(a, RECORDS_PROFILE, period).select("invoice", "request_date", "bot_name").distinct()
    r = runs.select(F.col("invoice").alias("_ri"), F.col("request_date").alias("_rd"), F.col("bot_name").alias("_rb"))
    r = r.withColumn("_hit", F.lit(True))
    cond = (missing["invoice"] == r["_ri"]) & (missing["file_date"] == r["_rd"]) & (missing["bot_name"] == r["_rb"])
    flagged = missing.join(r, cond, "left")
    return flagged.select(
        "invoice", "file_date", "payer", "process", "bot_name", F.coalesce("_hit", F.lit(False)).alias("has_run")
    )


def orphan_artifacts(spark: SparkSession, root: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    """Counted file groups that belong to no records work item."""
    a = Audit(spark, root)
    counts = counts_stage(a, RECORDS_PROFILE, period)
    items = items_stage(a, RECORDS_PROFILE, period).select(
        F.col("invoice").alias("_ii"), F.col("file_date").alias("_id"), F.col("process").alias("_ip")
    )
    cond = (counts["invoice"] == items["_ii"]) & (counts["file_date"] == items["_id"]) & (counts["process"] == items["_ip"])
    orphans = counts.join(items, cond, "left_anti")
    return orphans.withColumn("files", F.col("ack") + F.col("form_letter") + F.col("records"))


def orphan_bot_runs(spark: SparkSession, root: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    """Runs of the profile's bots that match no work item (repeats kept)."""
    a = Audit(spark, root)
    runs = runs_stage(a, RECORDS_PROFILE, period)
    items = items_stage(a, RECORDS_PROFILE, period).select(
        F.col("invoice").alias("_ii"), F.col("file_date").alias("_id"), F.col("bot_name").alias("_ib")
    )
    cond = (runs["invoice"] == items["_ii"]) & (runs["request_date"] == items["_id"]) & (runs["bot_name"] == items["_ib"])
    return runs.join(items, cond, "left_anti")


def postings_outside_runs(spark: SparkSession, root: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    """Per process, postings of the invoice inside versus outside the matching run."""
    ev = build_evidence(Audit(spark, root), RECORDS_PROFILE, period, mode="invoice", table="evidence_invoice")
    rows = ev.where(F.col("code").isNotNull())
    has_run = F.col("request_time").isNotNull()
    g = rows.groupBy("process").agg(
        F.count_if(F.col("in_window")).cast("bigint").alias("inside"),
        F.count_if(~F.col("in_window") & has_run).cast("bigint").alias("outside_with_run"),
        F.count_if(~has_run).cast("bigint").alias("without_run"),
    )
    total = F.col("inside") + F.col("outside_with_run") + F.col("without_run")
    return g.withColumn("share_inside", F.col("inside") / total)


def distinct_typed_runs(runs: DataFrame) -> DataFrame:
    """Run-report rows with exact repeats counted once, then typed."""
    return typed_runs(runs.select(*RUN_REPORT_COLUMNS).distinct())


def turnaround_hours() -> F.Column:
    return F.timestamp_diff("SECOND", F.col("request_time"), F.col("modified_time")) / F.lit(3600.0)


def run_turnaround_stats(spark: SparkSession, root: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    """Per bot, min, average and max hours from request to last modification, and late runs."""
    start, end = period_bounds(period)
    runs = distinct_typed_runs(Audit(spark, root).table("bot_runs"))
    runs = runs.where(
        (F.col("request_date") >= F.lit(start)) & (F.col("request_date") < F.lit(end)) & F.col("modified_time").isNotNull()
    ).withColumn("hours", turnaround_hours())
    return runs.groupBy("bot_name").agg(
        F.count(F.lit(1)).alias("runs"),
        F.min("hours").alias("min_hours"),
        F.avg("hours").alias("avg_hours"),
        F.max("hours").alias("max_hours"),
        F.count_if(F.col("hours") > LATE_HOURS).cast("bigint").alias("late"),
    )


def denied_cpt_frequency(spark: SparkSession, root: str) -> DataFrame:
    """How often each procedure code is denied as unbundled, per coding tool, across all periods."""
    a = Audit(spark, root)
    lines = keyed_lines(filter_denied(a.table("work_lines")).where(F.col("cpt").isNotNull()))
    pt = checked_broadcast(a.table("payer_tools").select(F.col("payer").alias("_p"), F.col("coding_tool").alias("process")))
    j = lines.join(pt, lines["payer"] == pt["_p"], "left")
    return j.groupBy("process", "cpt").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("invoice").alias("invoices"),
        F.count_distinct(period_of("file_date")).alias("periods"),
    )


def artifact_type_mix(spark: SparkSession, root: str, periods: list[str] | None = None) -> DataFrame:
    """Per process and period: counted files by type, zero-byte files, and files without invoice or date."""
    a = Audit(spark, root)
    periods = periods or AUDIT_PERIODS
    sources = load_sources(a.table("sources"))
    files = select_listed_files(a.table("artifacts"), sources, periods)
    files = artifact_fields(files)
    t = F.col("file_type")
    return files.groupBy("process", "period").agg(
        F.count(F.lit(1)).alias("files"),
        F.count_if(t == "ACK").cast("bigint").alias("ack"),
        F.count_if(t == "Form Letter").cast("bigint").alias("form_letter"),
        F.count_if(t == "Proof").cast("bigint").alias("proof"),
        F.count_if(F.col("size_bytes") == 0).cast("bigint").alias("zero_byte"),
        F.count_if(F.col("invoice").isNull()).cast("bigint").alias("no_invoice"),
        F.count_if(F.col("file_date").isNull()).cast("bigint").alias("no_date"),
    )


def bot_daily_workload(spark: SparkSession, root: str) -> DataFrame:
    """Daily run volume and outcomes per bot over the whole report (exact repeats once)."""
    runs = distinct_typed_runs(Audit(spark, root).table("bot_runs"))
    s = F.col("retrieval_status")
    return runs.groupBy("bot_name", "request_date").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_distinct("invoice").alias("invoices"),
        F.count_if(s == "Completed").cast("bigint").alias("completed"),
        F.count_if(s == "Failed").cast("bigint").alias("failed"),
        F.count_if(s.isNull()).cast("bigint").alias("no_status"),
    )


def multi_payer_invoices(spark: SparkSession, root: str) -> DataFrame:
    """Invoices under more than one payer text on the same work date."""
    lines = keyed_lines(Audit(spark, root).table("work_lines")).where(
        F.col("invoice").isNotNull() & F.col("file_date").isNotNull()
    )
    per_payer = lines.groupBy("invoice", "file_date", "payer").agg(F.count(F.lit(1)).alias("_n"))
    g = per_payer.groupBy("invoice", "file_date").agg(
        F.count("payer").alias("payers"),
        F.array_join(F.array_sort(F.collect_list("payer")), " | ").alias("payer_list"),
        F.sum("_n").cast("bigint").alias("lines"),
    )
    return g.where(F.col("payers") >= 2)


def run_fanout_items(spark: SparkSession, root: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    """Records items that expand into several evidence rows, with their run and posting counts."""
    a = Audit(spark, root)
    ev = build_evidence(a, RECORDS_PROFILE, period, mode="window")
    per_item = ev.groupBy(*ITEM_KEY).agg(
        F.count(F.lit(1)).alias("evidence_rows"), F.count("code").alias("postings")
    ).where(F.col("evidence_rows") > 1)
    items = items_stage(a, RECORDS_PROFILE, period)
    runs = _item_run_match(items, runs_stage(a, RECORDS_PROFILE, period), "inner").groupBy(*ITEM_KEY).agg(
        F.count(F.lit(1)).alias("runs")
    )
    r = runs.select(*[F.col(c).alias(f"_{c}") for c in ITEM_KEY], "runs")
    cond = None
    for c in ITEM_KEY:
        e = per_item[c].eqNullSafe(r[f"_{c}"])
        cond = e if cond is None else cond & e
    j = per_item.join(r, cond, "left")
    return j.select(*ITEM_KEY, "evidence_rows", F.coalesce("runs", F.lit(0)).cast("bigint").alias("runs"), "postings")


def cross_profile_invoices(spark: SparkSession, root: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    """Invoices worked in the period by a bundling profile and by the records profile."""
    a = Audit(spark, root)
    bundling = items_stage(a, AUTO_BUNDLING, period).select("invoice", "file_date").unionByName(
        items_stage(a, MANUAL_BUNDLING, period).select("invoice", "file_date")
    )
    records = items_stage(a, RECORDS_PROFILE, period).select("invoice", "file_date")
    b = bundling.where(F.col("invoice").isNotNull()).groupBy("invoice").agg(
        F.count(F.lit(1)).alias("bundling_items"), F.min("file_date").alias("_bd")
    )
    r = records.where(F.col("invoice").isNotNull()).groupBy("invoice").agg(
        F.count(F.lit(1)).alias("records_items"), F.min("file_date").alias("_rd")
    )
    return b.join(r, "invoice", "inner").select(
        "invoice", "bundling_items", "records_items", F.least("_bd", "_rd").alias("first_date")
    )


def items_by_period(spark: SparkSession, root: str, periods: list[str] | None = None) -> DataFrame:
    """Dated record items per process and period, with the change from the previous period."""
    a = Audit(spark, root)
    periods = sorted(periods or AUDIT_PERIODS)
    profile = a.profile(RECORDS_PROFILE)
    items = records_items(a.table("work_lines"), profile, periods).where("file_date IS NOT NULL")
    counts = items.groupBy("process", period_of("file_date").alias("period")).agg(F.count(F.lit(1)).alias("_n"))
    grid = literal_table(spark, [(p, q) for p in profile.processes for q in periods], ["process", "period"])
    j = grid.join(counts, ["process", "period"], "left").withColumn("items", F.coalesce("_n", F.lit(0)).cast("bigint"))
    w = Window.partitionBy("process").orderBy("period")
    return j.select("process", "period", "items", (F.col("items") - F.lag("items").over(w)).alias("change"))
