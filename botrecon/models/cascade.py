"""Three chained decision trees that label audit rows.

Text inputs (payer, process, retrieval status, code description) and the
three labels are numbered by vocabularies: the distinct values of each
column in byte order, from 0.  The trees see those codes as ordinary numbers,
so they split on thresholds, exactly like a tree grown on integer-coded
features.  Status is predicted first; category uses the status as an extra
feature, and comment uses both.  Trees are fitted on the true upstream labels
and scored with the predicted ones.

The vocabularies and the three trees are saved together as one Spark ML
``PipelineModel``, which also fills input gaps and decodes the predictions,
so a loaded model scores evidence rows without any other state.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import DecisionTreeClassificationModel, DecisionTreeClassifier
from pyspark.ml.feature import IndexToString, SQLTransformer, StringIndexerModel, VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from botrecon.plans.training import COUNT_INPUTS, LABELS, MISSING_TEXT, TEXT_INPUTS

VOCAB_COLUMNS = TEXT_INPUTS + LABELS
MAX_DEPTH = 30
SEED = 42
HOLDOUT_FRACTION = 0.2
STAGES = ["status", "category", "comment"]

BASE_FEATURES = [*(f"{c}_f" for c in COUNT_INPUTS), *(f"{c}_code" for c in TEXT_INPUTS)]
STAGE_FEATURES = {
    "status": BASE_FEATURES,
    "category": [*BASE_FEATURES, "status_code"],
    "comment": [*BASE_FEATURES, "status_code", "category_code"],
}

# Fill model-input gaps on copies, so evidence columns keep their NULLs.
INPUT_SQL = (
    "SELECT *, "
    + ", ".join(f"coalesce({c}, '{MISSING_TEXT}') AS {c}_in" for c in TEXT_INPUTS)
    + ", "
    + ", ".join(f"CAST(coalesce({c}, 0) AS DOUBLE) AS {c}_f" for c in COUNT_INPUTS)
    + " FROM __THIS__"
)
# Plain numeric copies of the codes: no categorical metadata, so the trees split on thresholds.
CODE_SQL = "SELECT *, " + ", ".join(f"{c}_idx + 0.0 AS {c}_code" for c in TEXT_INPUTS) + " FROM __THIS__"
LABEL_SQL = "SELECT *, " + ", ".join(f"{c}_idx + 0.0 AS {c}_code" for c in LABELS[:2]) + " FROM __THIS__"


def vocabularies(rows: DataFrame) -> DataFrame:
    """``(column, value, code)``: each column's distinct values numbered from 0 in byte order.

    ``rows`` must already have gaps filled.  Distinct values are combined
    map-side, so the window only ranks one row per distinct value.
    """
    values = None
    for c in VOCAB_COLUMNS:
        v = rows.select(F.lit(c).alias("column"), F.col(c).alias("value"))
        values = v if values is None else values.unionByName(v)
    values = values.distinct()
    w = Window.partitionBy("column").orderBy("value")
    return values.select("column", "value", (F.row_number().over(w) - 1).cast("bigint").alias("code"))


def vocabulary_arrays(vocab: DataFrame) -> dict[str, list[str]]:
    """Vocabularies as ordered label lists, brought to the driver, as the saved model holds them."""
    out: dict[str, list[tuple[int, str]]] = {c: [] for c in VOCAB_COLUMNS}
    for r in vocab.toLocalIterator():
        out[r["column"]].append((r["code"], r["value"]))
    return {c: [v for _, v in sorted(vals)] for c, vals in out.items()}


def row_fraction(key: Column, seed: int) -> Column:
    """A uniform number in [0, 1) from a seeded hash of a stable row key."""
    return F.pmod(F.xxhash64(F.lit(seed), key), F.lit(1_000_000_007)) / F.lit(1_000_000_007.0)


def holdout_split(rows: DataFrame, key: str = "_row_key", fraction: float = HOLDOUT_FRACTION, seed: int = SEED) -> DataFrame:
    """Add ``held_out``: each row independently with probability ``fraction``.

    The draw hashes the seed with the row's stable key (file and row index), so
    the split does not depend on partitioning or on the cluster layout.
    """
    return rows.withColumn("held_out", row_fraction(F.col(key), seed) < F.lit(fraction))


def _feature_indexer(arrays: dict[str, list[str]], handle_invalid: str) -> StringIndexerModel:
    return StringIndexerModel.from_arrays_of_labels(
        [arrays[c] for c in TEXT_INPUTS],
        inputCols=[f"{c}_in" for c in TEXT_INPUTS],
        outputCols=[f"{c}_idx" for c in TEXT_INPUTS],
        handleInvalid=handle_invalid,
    )


def _label_indexer(arrays: dict[str, list[str]]) -> StringIndexerModel:
    return StringIndexerModel.from_arrays_of_labels(
        [arrays[c] for c in LABELS], inputCols=LABELS, outputCols=[f"{c}_idx" for c in LABELS], handleInvalid="error"
    )


def prepare_features(rows: DataFrame, arrays: dict[str, list[str]], with_labels: bool) -> DataFrame:
    """Rows with numeric features (and label codes when fitting or evaluating)."""
    df = SQLTransformer(statement=INPUT_SQL).transform(rows)
    df = SQLTransformer(statement=CODE_SQL).transform(_feature_indexer(arrays, "keep").transform(df))
    if with_labels:
        df = SQLTransformer(statement=LABEL_SQL).transform(_label_indexer(arrays).transform(df))
    for stage, cols in STAGE_FEATURES.items():
        if with_labels or stage == "status":
            df = VectorAssembler(inputCols=cols, outputCol=f"{stage}_features").transform(df)
    return df


def max_bins(arrays: dict[str, list[str]]) -> int:
    """Enough bins for a threshold between every pair of neighbouring codes (plus the unseen code)."""
    return max(32, max(len(v) for v in arrays.values()) + 2)


@dataclass
class Cascade:
    arrays: dict[str, list[str]]
    trees: dict[str, DecisionTreeClassificationModel]

    def scoring_model(self, handle_invalid: str = "keep") -> PipelineModel:
        """One pipeline: fill gaps, encode, three trees fed forward, decode the labels."""
        stages = [
            SQLTransformer(statement=INPUT_SQL),
            _feature_indexer(self.arrays, handle_invalid),
            SQLTransformer(statement=CODE_SQL),
        ]
        for stage in STAGES:
            tree = self.trees[stage].copy()
            tree.setFeaturesCol(f"{stage}_features").setPredictionCol(f"{stage}_code")
            stages += [VectorAssembler(inputCols=STAGE_FEATURES[stage], outputCol=f"{stage}_features"), tree]
        for stage in STAGES:
            stages.append(IndexToString(inputCol=f"{stage}_code", outputCol=f"{stage}", labels=self.arrays[stage]))
        return PipelineModel(stages)


def fit_cascade(
    training: DataFrame,
    arrays: dict[str, list[str]],
    seed: int = SEED,
    max_depth: int = MAX_DEPTH,
    stages: list[str] | None = None,
) -> Cascade:
    """Fit the trees on labelled rows (gaps filled), each on the true upstream labels."""
    prepared = prepare_features(training, arrays, with_labels=True).persist()
    trees = {}
    try:
        for stage in stages or STAGES:
            dt = DecisionTreeClassifier(
                featuresCol=f"{stage}_features",
                labelCol=f"{stage}_idx",
                predictionCol="_pred",
                rawPredictionCol="",
                probabilityCol="",
                maxDepth=max_depth,
                maxBins=max_bins(arrays),
                impurity="gini",
                minInstancesPerNode=1,
                minInfoGain=0.0,
                seed=seed,
                # More node statistics per pass means fewer passes over the data; the tree is unchanged.
                maxMemoryInMB=512,
            )
            trees[stage] = dt.fit(prepared)
    finally:
        prepared.unpersist()
    return Cascade(arrays, trees)


def decode(code: Column, labels: list[str]) -> Column:
    """Label text of a predicted code."""
    return F.element_at(F.array(*[F.lit(v) for v in labels]), (code + F.lit(1)).cast("int"))


def stage_predictions(cascade: Cascade, rows: DataFrame, stage: str) -> DataFrame:
    """One stage scored on labelled rows with the true upstream labels as inputs; adds ``predicted``."""
    prepared = prepare_features(rows, cascade.arrays, with_labels=True)
    tree = cascade.trees[stage].copy()
    tree.setFeaturesCol(f"{stage}_features").setPredictionCol("_pred")
    scored = tree.transform(prepared)
    return scored.select(*rows.columns, decode(F.col("_pred"), cascade.arrays[stage]).alias("predicted"))


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Evidence rows with predicted ``status``, ``category`` and ``comment`` (other columns unchanged)."""
    base = [c for c in rows.columns if c not in LABELS]
    return model.transform(rows.select(*base)).select(*base, *LABELS)
