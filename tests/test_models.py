"""The label cascade: vocabularies, the split, accuracy, and a saved model that scores identically."""

import tempfile

from pyspark.sql import functions as F

from botrecon.jobs import modeling
from botrecon.jobs.common import Audit
from botrecon.models.cascade import holdout_split, vocabularies, vocabulary_arrays
from tests.helpers import data_dir


def test_vocabulary_byte_order(spark):
    rows = spark.createDataFrame(
        [(p, "x", "y", "z", "S", "C", "M") for p in ["b", "B", "0", "a", "b"]],
        "payer string, process string, retrieval_status string, code_desc string, status string, category string, comment string",
    )
    arrays = vocabulary_arrays(vocabularies(rows))
    assert arrays["payer"] == ["0", "B", "a", "b"]


def test_split_is_layout_independent(spark):
    rows = spark.range(20000).select(F.col("id").cast("string").alias("_row_key"))
    a = {r["_row_key"] for r in holdout_split(rows.repartition(3)).where("held_out").collect()}
    b = {r["_row_key"] for r in holdout_split(rows.repartition(11)).where("held_out").collect()}
    assert a == b
    assert abs(len(a) / 20000 - 0.2) < 0.01


def test_cascade_accuracy_and_roundtrip(spark):
    root = data_dir("sf0.1")
    acc = {r["stage"]: r for r in modeling.train_cascade(spark, root).collect()}
    assert {r["holdout_rows"] for r in acc.values()} == {acc["status"]["holdout_rows"]}
    assert acc["status"]["accuracy"] >= 93 and acc["category"]["accuracy"] >= 93 and acc["comment"]["accuracy"] >= 92
    assert acc["chained"]["accuracy"] >= 90
    rt = modeling.model_roundtrip(spark, data_dir("sf0.01")).collect()[0]
    assert rt["rows_scored"] > 0 and rt["mismatches"] == 0


def test_unseen_values_score_as_extra_code(spark):
    root = data_dir("sf0.001")
    a = Audit(spark, root, store=tempfile.mkdtemp(prefix="botrecon-model-"))
    model = modeling.ensure_model(a)
    rows = spark.createDataFrame(
        [("made-up payer", "made-up process", None, None, 1, 0, 2)],
        "payer string, process string, retrieval_status string, code_desc string, ack long, form_letter long, records long",
    )
    out = model.transform(rows).select("status", "category", "comment").collect()[0]
    labels = {r["status"] for r in a.table("training").select("status").distinct().collect()}
    assert out["status"] in labels
