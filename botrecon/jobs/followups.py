"""Follow-ups on record requests: how each ended, what was posted too late, and what was queued again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from botrecon.functions.dates import period_of
from botrecon.functions.keys import invoice_key
from botrecon.jobs.checks import RUN_REPORT_COLUMNS
from botrecon.jobs.common import DEFAULT_PERIOD, RECORDS_PROFILE, Audit
from botrecon.jobs.evidence import counts_stage, items_stage, postings_for
from botrecon.jobs.reports import AUDIT_PERIODS
from botrecon.operators.filters import filter_codes
from botrecon.operators.matching import join_counts
from botrecon.plans.items import profile_lines, records_items
from botrecon.plans.postings import allowed_codes, typed_postings
from botrecon.plans.profiles import literal_lookup
from botrecon.plans.runs import prepare_bot_runs, typed_runs

RUN_KEY = ["invoice", "file_date", "bot_name"]


def item_outcomes(spark: SparkSession, root: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    """Per record request: its bot runs and how the last one ended, the postings made during them, and its files.

    The runs of a request all start on its work date, so together they cover
    the days up to the latest end.  Postings are therefore counted per invoice
    and day first, and no request is joined to single postings.
    """
    a = Audit(spark, root)
    reported = a.table("bot_runs").select(*RUN_REPORT_COLUMNS).distinct()
    runs = prepare_bot_runs(reported, a.profile(RECORDS_PROFILE), period).withColumnRenamed("request_date", "file_date")
    latest = F.max(F.struct("modified_time", "request_time", "retrieval_status"))["retrieval_status"]
    runs = runs.where("invoice IS NOT NULL AND file_date IS NOT NULL").groupBy(*RUN_KEY).agg(
        F.count(F.lit(1)).alias("runs"), latest.alias("last_status"), F.max("modified_date").alias("last_day")
    )
    days = postings_for(a, RECORDS_PROFILE, period).groupBy(F.col("invoice").alias("_inv"), "post_date").agg(F.count(F.lit(1)).alias("n"))
    during = (F.col("invoice") == F.col("_inv")) & F.col("post_date").between(F.col("file_date"), F.col("last_day"))
    posted = runs.join(days, during).groupBy(*RUN_KEY).agg(F.sum("n").alias("postings"), F.min("post_date").alias("first_post_date"))
    items = items_stage(a, RECORDS_PROFILE, period).join(runs.join(posted, RUN_KEY, "left"), RUN_KEY, "left")
    return join_counts(items, counts_stage(a, RECORDS_PROFILE, period)).select(
        "invoice", "file_date", "payer", "process", F.coalesce("runs", F.lit(0)).cast("bigint").alias("runs"), "last_status",
        F.coalesce("postings", F.lit(0)).cast("bigint").alias("postings"), "first_post_date", "ack", "form_letter", "records",
    )


def month_end_postings(spark: SparkSession, root: str, periods: list[str] | None = None) -> DataFrame:
    """Postings made during a bot run but after its month ended, which the monthly evidence misses.

    Open items are counted per invoice and day first, so single postings of a
    common invoice are not joined to all of its runs.
    """
    a = Audit(spark, root)
    periods = sorted(periods or AUDIT_PERIODS)
    profile = a.profile(RECORDS_PROFILE)
    runs = prepare_bot_runs(a.table("bot_runs"), profile, periods).withColumnRenamed("request_date", "file_date")
    runs = runs.groupBy(*RUN_KEY).agg(F.max("modified_date").alias("last_day"))
    month_end = F.last_day("file_date")
    open_items = records_items(a.table("work_lines"), profile, periods).join(runs, RUN_KEY).where(F.col("last_day") > month_end)
    open_items = open_items.groupBy(period_of("file_date").alias("period"), month_end.alias("month_end"), "invoice", "last_day").agg(F.count(F.lit(1)).alias("n"))
    lines = typed_postings(filter_codes(a.table("postings"), allowed_codes(a.table("profile_codes"), RECORDS_PROFILE)))
    days = lines.select("invoice", "post_date").distinct().join(open_items, "invoice")
    days = days.where((F.col("post_date") > F.col("month_end")) & (F.col("post_date") <= F.col("last_day")))
    late = days.groupBy("period", "invoice", "post_date").agg(F.sum("n").alias("items"))
    return lines.join(late, ["invoice", "post_date"]).select("period", "line_id", "invoice", "post_date", "code", "items").distinct()


def requeued_invoices(spark: SparkSession, root: str) -> DataFrame:
    """Invoices handed to the same records queue again on a later day, and whether the bot had completed them before."""
    a = Audit(spark, root)
    profile = a.profile(RECORDS_PROFILE)
    lines = profile_lines(a.table("work_lines"), profile)
    requests = lines.select(invoice_key("invoice").alias("invoice"), "process", "file_date").dropna().distinct()
    before = Window.partitionBy("invoice", "process").orderBy("file_date")
    again = requests.withColumns(
        {
            "previous_date": F.lag("file_date").over(before),
            "earlier": (F.row_number().over(before) - 1).cast("bigint"),
            "bot_name": literal_lookup(profile.process_bot(), F.col("process")),
        }
    ).where("earlier > 0")
    completed = typed_runs(a.table("bot_runs").where("retrieval_status = 'Completed'"))
    completed = completed.select("invoice", "bot_name", F.col("request_date").alias("previous_date"), F.lit(True).alias("done")).distinct()
    return again.join(completed, ["invoice", "bot_name", "previous_date"], "left").select(
        "invoice", "process", "file_date", "previous_date", F.datediff("file_date", "previous_date").cast("bigint").alias("days"),
        "earlier", F.coalesce("done", F.lit(False)).alias("completed_before"),
    )
