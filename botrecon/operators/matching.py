"""Matching work items to bot runs, runs to postings, and items to file counts.

All joins are left outer equi-joins, so every item survives and duplicate
right-hand keys multiply rows (one row per item x matching run x matching
posting).  NULL keys never match.

Postings "during a run" are an interval condition
(``request_date <= post_date <= modified_date``).  Instead of joining on the
invoice alone and filtering every pair, each run is expanded into the days it
covers and joined on ``(invoice, day)``: the work is proportional to the
matches, even for an invoice that appears on a large share of all rows.  An audit
period sees only its own postings, so a run's days end with the month of its
request: a run with a mistyped year costs no more than a month of days, and runs
and postings of many periods can be matched at once.
Exact repeats of a run row are matched once and re-expanded afterwards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = "window"
SAME_DAY = "same_day"
INVOICE = "invoice"
MATCH_MODES = (WINDOW, SAME_DAY, INVOICE)

RUN_COLUMNS = [
    "invoice", "reason", "bot_name", "retrieval_status", "retrieval_description",
    "request_time", "modified_time", "request_date", "modified_date",
]
POSTING_COLUMNS = ["post_date", "code", "code_desc"]


def distinct_runs(runs: DataFrame) -> DataFrame:
    """One row per distinct run row with its number of copies and a content id."""
    rd = runs.groupBy(*RUN_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    return rd.withColumn("_rid", F.md5(F.to_json(F.struct(*RUN_COLUMNS))))


def _postings(postings: DataFrame) -> DataFrame:
    return postings.where(F.col("invoice").isNotNull()).select(F.col("invoice").alias("_p_inv"), *POSTING_COLUMNS)


def run_posting_pairs(rd: DataFrame, postings: DataFrame, mode: str) -> DataFrame:
    """``(_rid, posting columns)`` for every (distinct run, posting) that match."""
    p = _postings(postings)
    if mode == WINDOW:
        last_day = F.least("modified_date", F.last_day("request_date"))
        r = rd.where(
            F.col("invoice").isNotNull() & (F.col("request_date") <= F.col("modified_date"))
        ).select("_rid", "invoice", F.explode(F.sequence("request_date", last_day)).alias("_day"))
        cond = (r["invoice"] == p["_p_inv"]) & (r["_day"] == p["post_date"])
    elif mode == SAME_DAY:
        r = rd.select("_rid", "invoice", F.col("modified_date").alias("_day"))
        cond = (r["invoice"] == p["_p_inv"]) & (r["_day"] == p["post_date"])
    else:
        raise ValueError(f"unknown run-posting match mode {mode!r}")
    return r.join(p, cond, "inner").select("_rid", *POSTING_COLUMNS)


def runs_with_postings(runs: DataFrame, postings: DataFrame, mode: str) -> DataFrame:
    """Distinct runs (with ``_copies``) left-joined to the postings they match."""
    rd = distinct_runs(runs)
    pairs = run_posting_pairs(rd, postings, mode)
    return rd.join(pairs, "_rid", "left")


def expand_copies(df: DataFrame, copies: str = "_copies") -> DataFrame:
    """Repeat each row ``copies`` times (NULL counts as one) and drop the column."""
    n = F.coalesce(F.col(copies), F.lit(1))
    return df.withColumn("_rep", F.explode(F.array_repeat(F.lit(True), n.cast("int")))).drop("_rep", copies)


def _item_run_condition(items: DataFrame, r: DataFrame) -> Column:
    return (
        (items["invoice"] == r["_r_inv"])
        & (items["file_date"] == r["_r_date"])
        & (items["bot_name"] == r["_r_bot"])
    )


def _renamed_runs(df: DataFrame) -> DataFrame:
    keep = [c for c in df.columns if c not in ("invoice", "bot_name", "request_date")]
    return df.select(
        F.col("invoice").alias("_r_inv"), F.col("request_date").alias("_r_date"),
        F.col("bot_name").alias("_r_bot"), F.col("request_date"), *keep,
    )


def join_counts(df: DataFrame, counts: DataFrame) -> DataFrame:
    """Add ``ack``, ``form_letter``, ``records`` by invoice, file date and process; 0 when none match."""
    c = counts.select(
        F.col("invoice").alias("_c_inv"), F.col("file_date").alias("_c_date"), F.col("process").alias("_c_proc"),
        F.col("ack").alias("_ack"), F.col("form_letter").alias("_fl"), F.col("records").alias("_rec"),
    )
    cond = (df["invoice"] == c["_c_inv"]) & (df["file_date"] == c["_c_date"]) & (df["process"] == c["_c_proc"])
    j = df.join(c, cond, "left")
    return j.withColumns(
        {
            "ack": F.coalesce("_ack", F.lit(0).cast("bigint")),
            "form_letter": F.coalesce("_fl", F.lit(0).cast("bigint")),
            "records": F.coalesce("_rec", F.lit(0).cast("bigint")),
        }
    ).drop("_c_inv", "_c_date", "_c_proc", "_ack", "_fl", "_rec")


def in_window_flag() -> Column:
    """True when the row has no posting, or the posting lies inside its run's dates."""
    inside = (F.col("request_date") <= F.col("post_date")) & (F.col("post_date") <= F.col("modified_date"))
    return F.col("code").isNull() | F.coalesce(inside, F.lit(False))


def match_evidence(
    items: DataFrame, runs: DataFrame, postings: DataFrame, mode: str
) -> DataFrame:
    """Items with their matching runs and postings (before file counts).

    ``window``: postings inside the run's dates; ``same_day``: postings dated
    on the run's modified day; ``invoice``: every posting of the invoice, with
    an ``in_window`` flag and no row removed.
    """
    drop_r = ["_r_inv", "_r_date", "_r_bot"]
    if mode == INVOICE:
        r = _renamed_runs(runs)
        j = items.join(r, _item_run_condition(items, r), "left").drop(*drop_r)
        p = _postings(postings)
        j = j.join(p, j["invoice"] == p["_p_inv"], "left").drop("_p_inv")
        return j.withColumn("in_window", in_window_flag())
    rp = _renamed_runs(runs_with_postings(runs, postings, mode))
    j = items.join(rp, _item_run_condition(items, rp), "left").drop(*drop_r, "_rid")
    return expand_copies(j)
