"""Labelled summaries and model jobs: their rows against the evidence, their labels against the training rows."""

import pytest
from pyspark.sql import functions as F

from botrecon.jobs import modeling
from botrecon.jobs.common import Audit
from botrecon.plans.training import COUNT_INPUTS, LABELS, TEXT_INPUTS, fill_model_gaps
from tests.helpers import data_dir

INPUTS = [*TEXT_INPUTS, *COUNT_INPUTS]


def agreement(spark, root, summary):
    """Share of rows with known inputs whose labels are each the most frequent one of those inputs in training."""
    known = fill_model_gaps(Audit(spark, root).table("training")).groupBy(*INPUTS).agg(*[F.mode(c).alias(f"usual_{c}") for c in LABELS])
    rows = fill_model_gaps(summary.select(*INPUTS, *LABELS)).join(known, INPUTS)
    return rows.agg(*[F.avg((F.col(c) == F.col(f"usual_{c}")).cast("double")) for c in LABELS]).first()


@pytest.mark.parametrize("job, label, least", [(modeling.status_model, "status", 0.93), (modeling.category_model, "category", 0.93), (modeling.comment_model, "comment", 0.92)])
def test_stage_model_accuracy(spark, job, label, least):
    assert job(spark, data_dir("sf0.1")).agg(F.avg((F.col(label) == F.col("predicted")).cast("double"))).first()[0] >= least


def test_split_and_accuracy_by_process(spark):
    root = data_dir("sf0.01")
    split = modeling.holdout_split(spark, root)
    held = split.where("held_out").count()
    assert split.count() == Audit(spark, root).table("training").count()
    assert 0.1 < held / split.count() < 0.3
    by_process = modeling.holdout_accuracy_by_process(spark, root).collect()
    for stage in (*LABELS, "chained"):
        assert sum(r["rows"] for r in by_process if r["stage"] == stage) == held
