"""Fitting, evaluating, saving and loading the label cascade.

The model is fitted on the training part of one seeded 80/20 split of the
labelled rows and saved under the data root's stage store as one
``PipelineModel``; audits load it from there.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.feature import StringIndexerModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from botrecon.jobs.common import Audit
from botrecon.models.cascade import (
    SEED,
    STAGES,
    Cascade,
    fit_cascade,
    holdout_split as split_rows,
    score,
    stage_predictions,
    vocabularies,
    vocabulary_arrays,
)
from botrecon.plans.training import COUNT_INPUTS, LABELS, TEXT_INPUTS, fill_model_gaps
from botrecon.sources.store import is_complete
from botrecon.sources.tables import read_table_with_row_key

TRAINING_COLUMNS = [*TEXT_INPUTS, *COUNT_INPUTS, *LABELS]


def keyed_training(a: Audit) -> DataFrame:
    """Training rows with gaps filled and a stable ``_row_key``."""
    t = read_table_with_row_key(a.spark, a.root, "training")
    return fill_model_gaps(t).select(*TRAINING_COLUMNS, "_row_key")


def split_training(a: Audit, seed: int = SEED) -> DataFrame:
    return split_rows(keyed_training(a), seed=seed)


def fit_on_split(a: Audit, seed: int = SEED, stages: list[str] | None = None) -> tuple[Cascade, DataFrame]:
    """Vocabularies from all labelled rows; trees from the training part of the split."""
    split = split_training(a, seed)
    arrays = vocabulary_arrays(vocabularies(split))
    cascade = fit_cascade(split.where(~F.col("held_out")), arrays, seed=seed, stages=stages)
    return cascade, split


def model_dir(a: Audit) -> str:
    return f"{a.store_dir}/model/cascade"


def save_model(model: PipelineModel, path: str) -> None:
    model.write().overwrite().save(path)


def load_model(path: str, handle_invalid: str = "keep", session: SparkSession | None = None) -> PipelineModel:
    """Load a saved cascade; ``handle_invalid='error'`` makes unseen input values fail the scoring."""
    reader = PipelineModel.read()
    model = (reader.session(session) if session is not None else reader).load(path)
    for stage in model.stages:
        if isinstance(stage, StringIndexerModel):
            stage.setHandleInvalid(handle_invalid)
    return model


def ensure_model(a: Audit, refresh: bool = False) -> PipelineModel:
    """The saved model of this data root, training and saving it first when none is saved."""
    path = model_dir(a)
    if refresh or not is_complete(a.spark, f"{path}/metadata"):
        cascade, _ = fit_on_split(a)
        save_model(cascade.scoring_model(), path)
    return load_model(path)


def _true_labels(df: DataFrame) -> DataFrame:
    return df.select(*[c for c in df.columns if c not in LABELS], *[F.col(c).alias(f"true_{c}") for c in LABELS])


def chained_correct(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Held-out rows scored with predictions fed forward; ``correct`` when all three labels match."""
    scored = score(model, _true_labels(rows))
    ok = F.lit(True)
    for c in LABELS:
        ok = ok & (F.col(c) == F.col(f"true_{c}"))
    return scored.withColumn("correct", ok)


def accuracy_rows(cascade: Cascade, model: PipelineModel, held: DataFrame, by: list[str]) -> DataFrame:
    """Per-stage (true upstream labels) and chained accuracy on held-out rows, grouped by ``by``."""
    parts = []
    for stage in STAGES:
        p = stage_predictions(cascade, held, stage).select(*by, (F.col("predicted") == F.col(stage)).alias("correct"))
        parts.append(p.withColumn("stage", F.lit(stage)))
    parts.append(chained_correct(model, held).select(*by, "correct").withColumn("stage", F.lit("chained")))
    allp = parts[0]
    for p in parts[1:]:
        allp = allp.unionByName(p)
    return allp.groupBy(*by, "stage").agg(
        F.count(F.lit(1)).alias("rows"),
        (F.lit(100.0) * F.avg(F.col("correct").cast("double"))).alias("accuracy"),
    )


# Registered jobs ------------------------------------------------------------


def fit_vocabularies(spark: SparkSession, root: str) -> DataFrame:
    """Codes of the four text inputs and three labels, shared by every model stage."""
    return vocabularies(keyed_training(Audit(spark, root)))


def holdout_split(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    """Every labelled row (gaps filled) with its seeded ``held_out`` flag."""
    return split_training(Audit(spark, root), seed).drop("_row_key")


def _stage_model(spark: SparkSession, root: str, stage: str) -> DataFrame:
    a = Audit(spark, root)
    cascade, split = fit_on_split(a, stages=STAGES[: STAGES.index(stage) + 1])
    held = split.where(F.col("held_out")).drop("held_out", "_row_key")
    cols = [*TEXT_INPUTS, *COUNT_INPUTS, *LABELS[: STAGES.index(stage) + 1], "predicted"]
    return stage_predictions(cascade, held, stage).select(*cols)


def status_model(spark: SparkSession, root: str) -> DataFrame:
    """Held-out rows with the status tree's prediction."""
    return _stage_model(spark, root, "status")


def category_model(spark: SparkSession, root: str) -> DataFrame:
    """Held-out rows with the category tree's prediction (true status as input)."""
    return _stage_model(spark, root, "category")


def comment_model(spark: SparkSession, root: str) -> DataFrame:
    """Held-out rows with the comment tree's prediction (true status and category as inputs)."""
    return _stage_model(spark, root, "comment")


def _small_result(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Compute a result of a few rows now, so cached inputs can be released before returning."""
    return spark.createDataFrame(df.collect(), df.schema)


def train_cascade(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    """Fit, save and reload the cascade; held-out accuracy per stage and chained."""
    a = Audit(spark, root)
    cascade, split = fit_on_split(a, seed)
    save_model(cascade.scoring_model(), model_dir(a))
    model = load_model(model_dir(a))
    held = split.where(F.col("held_out")).drop("held_out", "_row_key").persist()
    try:
        acc = accuracy_rows(cascade, model, held, [])
        return _small_result(spark, acc.select("stage", F.col("rows").alias("holdout_rows"), "accuracy"))
    finally:
        held.unpersist()


def holdout_accuracy_by_process(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    """Per-stage and chained held-out accuracy per process."""
    a = Audit(spark, root)
    cascade, split = fit_on_split(a, seed)
    held = split.where(F.col("held_out")).drop("held_out", "_row_key").persist()
    try:
        acc = accuracy_rows(cascade, cascade.scoring_model(), held, ["process"])
        return _small_result(spark, acc.select("process", "stage", "rows", "accuracy"))
    finally:
        held.unpersist()


def model_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Score all labelled rows, save the model, load it in a new session, score again and count differences."""
    a = Audit(spark, root)
    cascade, _ = fit_on_split(a)
    rows = keyed_training(a)
    before = score(cascade.scoring_model(), rows)
    path = model_dir(a)
    save_model(cascade.scoring_model(), path)
    loaded = load_model(path, session=spark.newSession())
    after = score(loaded, keyed_training(Audit(spark, root)))
    b = before.select("_row_key", *[F.col(c).alias(f"b_{c}") for c in LABELS])
    c = after.select(F.col("_row_key").alias("_k2"), *[F.col(x).alias(f"a_{x}") for x in LABELS])
    j = b.join(c, b["_row_key"] == c["_k2"], "full_outer")
    differs = F.lit(False)
    for x in LABELS:
        differs = differs | ~F.col(f"b_{x}").eqNullSafe(F.col(f"a_{x}"))
    return j.agg(
        F.count(F.col("_row_key")).alias("rows_scored"), F.count_if(differs).cast("bigint").alias("mismatches")
    )


CODE_COLUMN_NAMES = {"payer": "payer_code", "process": "process_code", "retrieval_status": "status_code", "code_desc": "code_desc_code"}


def encode_inputs(rows: DataFrame, vocab: DataFrame) -> DataFrame:
    """Distinct model-input tuples of ``rows`` (gaps as ``'0'``) with their codes and an ``unseen`` flag.

    A value missing from its vocabulary gets the vocabulary's size as code,
    the one extra code the models reserve for unseen values.
    """
    filled = fill_model_gaps(rows.select(*TEXT_INPUTS)).distinct()
    sizes = {r["column"]: r["_size"] for r in vocab.groupBy("column").agg(F.count(F.lit(1)).alias("_size")).collect()}
    out = filled
    unseen = F.lit(False)
    for c in TEXT_INPUTS:
        v = vocab.where(F.col("column") == c).select(F.col("value").alias(f"_v_{c}"), F.col("code").alias(f"_code_{c}"))
        out = out.join(v, out[c] == v[f"_v_{c}"], "left")
    cols = []
    for c in TEXT_INPUTS:
        cols.append(F.coalesce(F.col(f"_code_{c}"), F.lit(sizes.get(c, 0))).cast("bigint").alias(CODE_COLUMN_NAMES[c]))
        unseen = unseen | F.col(f"_code_{c}").isNull()
    return out.select(*TEXT_INPUTS, *cols, unseen.alias("unseen"))
