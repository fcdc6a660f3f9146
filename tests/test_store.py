"""Stage tables: reuse only finished writes, replace only the rerun period."""

import tempfile

import pytest
from pyspark.sql import functions as F

from botrecon.jobs.common import RECORDS_PROFILE, Audit
from botrecon.jobs.evidence import ARCHIVE, backfill, build_evidence, stored_evidence
from botrecon.sources.store import finished_run, read_periods, reuse_or_build, write_periods, write_stage
from tests.helpers import data_dir


def test_reuse_requires_finished_write(spark):
    path = tempfile.mkdtemp(prefix="botrecon-stage-") + "/t/profile=P/period=2022-12"
    df = spark.createDataFrame([(1,)], "x int")
    failing = df.withColumn("y", F.raise_error(F.lit("stop")))
    with pytest.raises(Exception):
        failing.write.mode("overwrite").parquet(path)
    assert finished_run(spark, path) is None
    built = reuse_or_build(spark, path, df.schema, lambda: df, reuse=True)
    assert built.count() == 1 and finished_run(spark, path)
    other = spark.createDataFrame([(2,), (3,)], "x int")
    assert reuse_or_build(spark, path, df.schema, lambda: other, reuse=True).count() == 1
    assert reuse_or_build(spark, path, df.schema, lambda: other, reuse=True, refresh=True).count() == 2


def test_rerun_keeps_earlier_results(spark):
    path = tempfile.mkdtemp(prefix="botrecon-runs-") + "/t/profile=P/period=2022-12"
    first = write_stage(spark.createDataFrame([(1,)], "x int"), path)
    second = write_stage(spark.createDataFrame([(2,), (3,)], "x int"), path)
    assert first.count() == 1 and second.count() == 2
    with pytest.raises(Exception):
        write_stage(second.select(F.raise_error(F.lit("stop")).cast("int").alias("x")), path)
    kept = reuse_or_build(spark, path, second.schema, lambda: first, reuse=True)
    assert sorted(r["x"] for r in kept.collect()) == [2, 3]


def test_empty_rerun_clears_only_its_period(spark):
    base = tempfile.mkdtemp(prefix="botrecon-periods-") + "/t/profile=P"
    schema = "x int"
    write_stage(spark.createDataFrame([(1,), (2,)], schema), f"{base}/period=2022-11")
    write_stage(spark.createDataFrame([(3,)], schema), f"{base}/period=2022-12")
    write_stage(spark.createDataFrame([], schema), f"{base}/period=2022-12")
    got = sorted(tuple(r) for r in read_periods(spark, base, spark.createDataFrame([], schema).schema).collect())
    assert got == [("2022-11", 1), ("2022-11", 2)]


def test_rerun_sequence_equals_clean_runs(spark):
    root = data_dir("sf0.001")
    a = Audit(spark, root, store=tempfile.mkdtemp(prefix="botrecon-rerun-"))
    clean = {p: build_evidence(Audit(spark, root, store=tempfile.mkdtemp()), RECORDS_PROFILE, p).count() for p in ("2022-11", "2022-12")}
    build_evidence(a, RECORDS_PROFILE, "2022-11")
    rows = build_evidence(a, RECORDS_PROFILE, "2022-12", table="attempt")
    with pytest.raises(Exception):
        rows.withColumn("_x", F.raise_error(F.lit("stop"))).write.mode("overwrite").parquet(a.stage_dir("evidence", RECORDS_PROFILE, "2022-12"))
    assert stored_evidence(a).groupBy("period").count().count() == 1
    build_evidence(a, RECORDS_PROFILE, "2022-12", reuse=True)
    build_evidence(a, RECORDS_PROFILE, "2022-11", reuse=True)
    build_evidence(a, RECORDS_PROFILE, "2022-12", refresh=True)
    got = {r["period"]: r["count"] for r in stored_evidence(a).groupBy("period").count().collect()}
    assert got == clean


def test_empty_period_is_typed(spark):
    root = data_dir("sf0.001")
    a = Audit(spark, root, store=tempfile.mkdtemp(prefix="botrecon-empty-"))
    df = build_evidence(a, RECORDS_PROFILE, "2023-02")
    assert df.where(F.col("file_date").isNotNull()).count() == 0
    assert dict(df.dtypes)["request_time"] == "timestamp_ntz" and dict(df.dtypes)["ack"] == "bigint"


def test_many_periods_are_replaced_by_one_write(spark):
    base = tempfile.mkdtemp(prefix="botrecon-periods-") + "/t/profile=P"
    schema = spark.createDataFrame([], "x int").schema
    for p in ("2022-09", "2022-10", "2022-12"):
        write_stage(spark.createDataFrame([(1,)], schema), f"{base}/period={p}")
    rows = spark.createDataFrame([("2022-10", 2), ("2022-10", 3), ("2022-11", 4)], "period string, x int")
    with pytest.raises(Exception):
        write_periods(rows.withColumn("x", F.when(F.col("x") == 4, F.raise_error(F.lit("stop")).cast("int")).otherwise(F.col("x"))), base, ["2022-10"])
    assert read_periods(spark, base, schema).count() == 3
    write_periods(rows, base, ["2022-10", "2022-11", "2022-12"])
    got = sorted(tuple(r) for r in read_periods(spark, base, schema).collect())
    assert got == [("2022-09", 1), ("2022-10", 2), ("2022-10", 3), ("2022-11", 4)]


def test_a_period_is_the_same_built_alone_or_with_others(spark):
    def audit():
        return Audit(spark, data_dir("sf0.001"), store=tempfile.mkdtemp(prefix="botrecon-archive-"), inputs=ARCHIVE)

    together = backfill(audit(), ["2020-03", "2020-07", "2022-12"], "evidence")
    for period in ("2020-07", "2022-12"):
        alone = build_evidence(audit(), RECORDS_PROFILE, period)
        own = together.where(F.col("period") == period).drop("period")
        assert alone.count() == own.count() > 0 and alone.exceptAll(own).count() == 0
