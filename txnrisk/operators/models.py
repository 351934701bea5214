"""Class-weighted MLlib classifiers on the transaction features.

Each model is a pipeline of the feature stage (fitted group means), a
``VectorAssembler`` and a classifier, trained on the hash-split training
part with class weights N / (2·n_c). Fitted pipelines are saved under their
short names (``GBT``, ``RF``, ``LR``) in one model folder shared by training
and scoring, and loaded once per run. Every save is a new version; a small pointer
file names the current one and is replaced in one step, so a reader never meets half
a model.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark import StorageLevel
from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import GBTClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.operators.features import (
    LABEL,
    MODEL_INPUTS,
    WEIGHT,
    TransactionFeatures,
    class_counts,
    class_weights,
    with_class_weight,
    with_split,
)
from txnrisk.sources.workspace import read_text, replace_text, run_stamp

# Short model names, their display names in metrics, and their settings.
MODEL_NAMES = {"RF": "RandomForest", "LR": "LogisticRegression", "GBT": "GBTClassifier"}

#: Rows that one task reads at once while a model is fitted.
ROWS_PER_TASK = 250_000


def classifier(name: str):
    if name == "RF":
        return RandomForestClassifier(
            featuresCol="features", labelCol=LABEL, weightCol=WEIGHT,
            numTrees=20, maxDepth=5, impurity="gini", maxBins=64, seed=42,
        )
    if name == "LR":
        return LogisticRegression(
            featuresCol="features", labelCol=LABEL, weightCol=WEIGHT,
            maxIter=100, regParam=0.0, standardization=True, threshold=0.5,
        )
    if name == "GBT":
        return GBTClassifier(
            featuresCol="features", labelCol=LABEL, weightCol=WEIGHT,
            maxIter=20, maxDepth=5, stepSize=0.1, maxBins=64, seed=42,
        )
    raise ValueError(f"unknown model {name!r}; known: {sorted(MODEL_NAMES)}")


def check_model_names(names: Iterable[str]) -> list[str]:
    names = list(names)
    unknown = [n for n in names if n not in MODEL_NAMES]
    if unknown:
        raise ValueError(f"unknown model name(s) {unknown}; known: {sorted(MODEL_NAMES)}")
    return names


def split_history(history: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Labelled rows split 80/20 by the hash of ``trans_num``."""
    labelled = with_split(history.where(F.col(LABEL).isNotNull()))
    return labelled.where(F.col("split") == "train"), labelled.where(F.col("split") == "test")


class Prepared(NamedTuple):
    """Training rows as vectors with label and weight, and the fitted stages that made the vectors."""

    stages: list[Transformer]
    rows: DataFrame
    n_rows: int


def spread(rows: DataFrame, n_rows: int) -> DataFrame:
    """Deal rows out so that no partition holds many more than ``ROWS_PER_TASK``; smaller ones stay as they are."""
    needed = -(-n_rows // ROWS_PER_TASK)
    if needed <= rows.rdd.getNumPartitions():
        return rows
    return rows.withColumn("_at", F.monotonically_increasing_id()).repartition(needed, "_at").drop("_at")


@contextmanager
def prepared(train: DataFrame) -> Iterator[Prepared]:
    """Class-weighted training rows, held while models are fitted; fails clearly if a class is absent.

    Learners read their input several times, so features are derived once for all of them.
    """
    counts = class_counts(train)
    weighted = with_class_weight(train, class_weights(counts))
    features = TransactionFeatures(groupCol="category", impute=True).fit(weighted)
    vectors = VectorAssembler(inputCols=MODEL_INPUTS, outputCol="features", handleInvalid="keep")
    rows = vectors.transform(features.transform(weighted)).select("features", LABEL, WEIGHT)
    n_rows = sum(counts.values())
    rows = spread(rows, n_rows).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield Prepared([features, vectors], rows, n_rows)
    finally:
        rows.unpersist()


def fit(name: str, train: Prepared, **settings) -> PipelineModel:
    """Fit the named model; ``settings`` replace those of its classifier, such as ``maxDepth``."""
    learner = classifier(name)
    model = learner.fit(train.rows, {learner.getParam(key): value for key, value in settings.items()})
    return PipelineModel([*train.stages, model])


def model_path(model_dir: str, name: str) -> str:
    return f"{model_dir.rstrip('/')}/{name}"


def save(model: PipelineModel, model_dir: str, name: str) -> str:
    """Save a new version of the model and make it the current one."""
    path, version = model_path(model_dir, name), run_stamp()
    model.write().save(f"{path}/{version}")
    replace_text(SparkSession.active(), f"{path}/current", version)
    return f"{path}/{version}"


def current_version(model_dir: str, name: str) -> str | None:
    """The folder of the model's current version, if it was ever saved."""
    path = model_path(model_dir, name)
    version = read_text(SparkSession.active(), f"{path}/current")
    return version and f"{path}/{version}"


def load(model_dir: str, name: str) -> PipelineModel:
    check_model_names([name])
    version = current_version(model_dir, name)
    if version is None:
        raise FileNotFoundError(f"no model {name} in {model_dir}")
    return PipelineModel.load(version)


def load_models(model_dir: str, names: Iterable[str]) -> dict[str, PipelineModel]:
    """Load each named model once; unknown names are rejected before any load."""
    return {n: load(model_dir, n) for n in check_model_names(names)}


def scored_columns(scored: DataFrame, keep: Iterable[str] = ("row_index", LABEL)) -> DataFrame:
    """Keys, label, prediction and the probability vector as ``[P(0), P(1)]``."""
    return scored.select(
        *keep, "prediction", vector_to_array("probability").alias("probability")
    )


def p1(scored: DataFrame) -> DataFrame:
    return scored.withColumn("p1", vector_to_array("probability")[1])
