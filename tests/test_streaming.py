"""Streaming jobs on landing folders the tests fill in two waves."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from botrecon.sources.tables import read_table
from botrecon.streaming.runs import RAW_COLUMNS, start_bot_runs_dedup
from botrecon.streaming.sources import run_available, stream_table
from tests.helpers import data_dir, same_multiset


def test_run_report_dedup_survives_restart(spark):
    root = data_dir("odd")
    runs = read_table(spark, root, "bot_runs")
    base = tempfile.mkdtemp(prefix="botrecon-stream-")
    waves = runs.withColumn("_w", F.rand(3) < 0.5)
    for flag in (True, False):
        waves.where(F.col("_w") == flag).drop("_w").write.mode("append").parquet(f"{base}/landing")
        # a repeated copy of the same rows arrives as well
        waves.where(F.col("_w") == flag).drop("_w").write.mode("append").parquet(f"{base}/landing")
        run_available(start_bot_runs_dedup(stream_table(spark, f"{base}/landing", "bot_runs"), f"{base}/sink", f"{base}/ckpt"))
    got = [tuple(r) for r in spark.read.parquet(f"{base}/sink").select(*[c if c not in ("request_time", "modified_time") else {"request_time": "request_text", "modified_time": "modified_text"}[c] for c in RAW_COLUMNS]).collect()]
    want = [tuple(r) for r in runs.distinct().collect()]
    ok, msg = same_multiset(got, want)
    assert ok, msg


def test_evidence_stream_equals_batch_after_restart(spark):
    from botrecon.jobs import evidence
    from botrecon.jobs.common import RECORDS_PROFILE, Audit
    from botrecon.plans.postings import allowed_codes
    from botrecon.streaming.evidence import RAW_TABLES, current_evidence, start_evidence

    root = data_dir("odd")
    a = Audit(spark, root)
    profile = a.profile(RECORDS_PROFILE)
    allowed = allowed_codes(a.table("profile_codes"), RECORDS_PROFILE)
    base = tempfile.mkdtemp(prefix="botrecon-evidence-stream-")
    tables = {t: read_table(spark, root, t).withColumn("_w", F.rand(11) < 0.5) for t in RAW_TABLES}
    for flag in (True, False):
        for t, df in tables.items():
            df.where(F.col("_w") == flag).drop("_w").write.mode("append").parquet(f"{base}/landing/{t}")
        streams = {t: stream_table(spark, f"{base}/landing/{t}", t, max_files_per_trigger=4) for t in RAW_TABLES}
        run_available(start_evidence(streams, {"codes": a.table("codes")}, profile, allowed, "2022-12", base, f"{base}/ckpt"))
    got = [tuple(r) for r in current_evidence(spark, base).collect()]
    want = [tuple(r) for r in evidence.reconcile_window(spark, root).collect()]
    ok, msg = same_multiset(got, want)
    assert ok, msg


def test_evidence_stream_keeps_only_rows_that_count(spark):
    """Made-up rows: of each table one counts, the others belong to another queue, month, bot or code."""
    from botrecon.plans.profiles import Profile, Source
    from botrecon.schemas import INPUTS
    from botrecon.streaming.evidence import current_evidence, start_evidence

    def row(table, **values):
        return tuple(values.get(c) for c in INPUTS[table].fieldNames())

    day = dt.datetime(2022, 12, 5)
    rows = {
        "work_lines": [
            row("work_lines", work_folder=folder, source_file=f"Q_Inbound_{date}_1.xls", row_no=2, invoice="41000001", payer="P")
            for folder, date in [("in/", "12052022"), ("in/", "11052022"), ("other/", "12052022")]
        ],
        "bot_runs": [
            row("bot_runs", invoice="41000001", bot_name=bot, request_time=f"{date} 08:00:00", modified_time=f"{date} 09:00:00")
            for bot, date in [("B", "2022-12-05"), ("B", "2022-11-05"), ("C", "2022-12-05")]
        ],
        "postings": [
            row("postings", line_id=n, invoice="41000001", post_date=date, code=code)
            for n, (date, code) in enumerate([("2022-12-05", "X1"), ("2022-11-05", "X1"), ("2022-12-05", "X2")])
        ],
        "artifacts": [
            row("artifacts", path=f"{folder}12_05_22/run/41000001_Proof.pdf", size_bytes=1, modified_time=day)
            for folder in ("out/2022/12 2022/", "out/2022/11 2022/", "else/2022/12 2022/")
        ],
    }
    base = tempfile.mkdtemp(prefix="botrecon-evidence-rows-")
    for t, r in rows.items():
        spark.createDataFrame(r, INPUTS[t]).coalesce(1).write.parquet(f"{base}/landing/{t}")
    streams = {t: stream_table(spark, f"{base}/landing/{t}", t) for t in rows}
    codes = spark.createDataFrame([("X1", "posted", "R", None)], "code string, code_desc string, code_bot_type string, code_bot_name string")
    profile = Profile("Records", (Source("Queue", "Records", "records", "B", "in/", "out/", "window"),))
    run_available(start_evidence(streams, {"codes": codes}, profile, ["X1"], "2022-12", base, f"{base}/ckpt"))
    assert sorted(r["table"] for r in spark.read.parquet(f"{base}/prepared").collect()) == sorted(rows)
    (found,) = current_evidence(spark, base).collect()
    assert (found.invoice, found.process, found.code_desc, found.ack, found.records) == ("41000001", "Queue", "posted", 0, 1)
