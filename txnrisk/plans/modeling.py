"""Training, evaluation and batch-scoring jobs.

Models are fitted on the hash-split training part of ``txn_train``, saved
with their feature stage in a model folder (by default under the shared
folder, one per source table folder), and reused by later jobs in the same
deployment instead of being refitted.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from functools import reduce
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.operators import evaluate as EV
from txnrisk.operators import features as FE
from txnrisk.operators import models as M
from txnrisk.operators.reasons import fraud_reasons as explain_fraud
from txnrisk.operators.scoring import rule_scores
from txnrisk.sources.export import write_holdout
from txnrisk.sources.tables import TEST_TABLE, TRAIN_TABLE, read_table, table_path
from txnrisk.sources.workspace import file_state, fingerprint, run_stamp, shared_path


def model_dir(spark: SparkSession, root: str) -> str:
    """The folder of the models trained on the present training table; a changed table gets a new one."""
    return shared_path(spark, "models", fingerprint(root, TRAIN_TABLE, *file_state(spark, table_path(root, TRAIN_TABLE))))


def feature_table(spark: SparkSession, root: str) -> DataFrame:
    """The fourteen features and the label per training-history row (nulls kept).

    Category means are fitted on all of ``txn_train`` (null and NaN amounts
    skipped) and applied through the same code the model pipeline uses.
    """
    train = read_table(spark, root, TRAIN_TABLE)
    feats = FE.derive_features(train, FE.group_means(train, "category"), "category", impute=False)
    return feats.select(
        "row_index", "trans_num", *FE.RAW_FEATURES,
        F.col("trans_date").cast("bigint"), F.col("hour").cast("int"), F.col("day_of_week").cast("int"),
        F.col("month").cast("int"), F.col("age").cast("int"), "distance", "amt_vs_category_avg", "is_fraud",
    )


def amount_vs_category_avg(spark: SparkSession, root: str, group_col: str = "category") -> DataFrame:
    return FE.amount_vs_group_avg(read_table(spark, root, TRAIN_TABLE), group_col)


def train_test_split(spark: SparkSession, root: str) -> DataFrame:
    return FE.with_split(read_table(spark, root, TRAIN_TABLE)).select("row_index", "trans_num", "split")


def class_weights(spark: SparkSession, root: str) -> DataFrame:
    """Rows and weight per class in the training part; fails if a class is missing."""
    train, _ = M.split_history(read_table(spark, root, TRAIN_TABLE))
    counts = FE.class_counts(train)
    weights = FE.class_weights(counts)
    rows = [(c, counts[c], weights[c]) for c in sorted(weights)]
    return spark.createDataFrame(rows, "is_fraud int, n bigint, class_weight double")


class Trained(NamedTuple):
    """A fitted model and its stored held-out predictions."""

    model: PipelineModel
    held_out: DataFrame


def _fit(names: Iterable[str], train: DataFrame) -> Iterator[tuple[str, PipelineModel]]:
    """Fit each model on the same class-weighted rows."""
    with M.prepared(train) as rows:
        for name in names:
            yield name, M.fit(name, rows)


def _train(spark: SparkSession, root: str, names: Iterable[str]) -> dict[str, Trained]:
    """Fit and save each model and its held-out predictions, all on one split.

    Held-out rows are scored once; metrics and results read what was written.
    """
    names = M.check_model_names(names)
    train, test = M.split_history(read_table(spark, root, TRAIN_TABLE))
    folder, run = model_dir(spark, root), run_stamp()
    done = {}
    for name, model in _fit(names, train):
        M.save(model, folder, name)
        path = f"{folder}/holdout/{run}/{name}"
        write_holdout(model.transform(test), path)
        done[name] = Trained(model, spark.read.parquet(path))
    return done


def _held_out(spark: SparkSession, root: str, name: str) -> DataFrame:
    return _train(spark, root, [name])[name].held_out.select("row_index", "is_fraud", "prediction", "probability")


def train_random_forest(spark: SparkSession, root: str) -> DataFrame:
    """Fit and save the weighted random forest; held-out rows with prediction and probability."""
    return _held_out(spark, root, "RF")


def train_logistic_regression(spark: SparkSession, root: str) -> DataFrame:
    return _held_out(spark, root, "LR")


def train_gbt(spark: SparkSession, root: str) -> DataFrame:
    return _held_out(spark, root, "GBT")


def _metrics(held_out: DataFrame, display: str) -> DataFrame:
    """One metrics row: exact AUC of P(1) (a scalar subquery) beside the
    threshold metrics from the confusion counts."""
    auc = EV.exact_auc(held_out.withColumn("p1", F.col("probability")[1]), "p1").select("auc").scalar()
    counts = EV.confusion_counts(held_out, by=None)
    return EV.with_metrics(counts).select(
        F.lit(display).alias("Model"),
        auc.alias("AUC"),
        F.col("accuracy").alias("Accuracy"),
        F.col("weighted_f1").alias("F1"),
        F.col("precision").alias("fraud_precision"),
        F.col("recall").alias("fraud_recall"),
        F.col("f1").alias("fraud_f1"),
    )


def train_all(spark: SparkSession, root: str, names=("RF", "LR", "GBT")) -> DataFrame:
    """Fit every model on one split, save them and their held-out predictions,
    and return one metrics row per model."""
    trained = _train(spark, root, names)
    return reduce(DataFrame.unionByName, [_metrics(t.held_out, M.MODEL_NAMES[n]) for n, t in trained.items()])


def train_fraud_models(spark: SparkSession, root: str) -> DataFrame:
    """The whole training job: features, split, weights, three fits, saved models,
    held-out predictions, and a metrics table (``Model, AUC, Accuracy, F1``)."""
    return train_all(spark, root).select("Model", "AUC", "Accuracy", "F1")


def model_comparison(spark: SparkSession, root: str) -> DataFrame:
    """All three models on one split, with fraud-class precision, recall and F1."""
    return train_all(spark, root)


def ensure_models(spark: SparkSession, root: str, names=("GBT",)) -> dict:
    """Load saved models, training (and saving) any that are missing."""
    folder = model_dir(spark, root)
    names = M.check_model_names(names)
    missing = [n for n in names if not M.current_version(folder, n)]
    if missing:
        _train(spark, root, missing)
    return M.load_models(folder, names)


def live_models(spark: SparkSession, root: str, names=("GBT",)) -> dict:
    """The models that live scoring uses: promoted ones, else those of the training job."""
    promoted = model_dir(spark, root) + "/live"
    chosen = [n for n in M.check_model_names(names) if M.current_version(promoted, n)]
    return M.load_models(promoted, chosen) | ensure_models(spark, root, [n for n in names if n not in chosen])


def retrain_and_promote(spark: SparkSession, root: str, cutoff: str = "2026-11-01 00:00:00") -> DataFrame:
    """Refit the boosted trees with all history before ``cutoff`` (UTC) and compare them with the trained ones.

    Both score the labelled ``txn_test`` rows from ``cutoff`` on, which neither was
    fitted on. Live scoring switches to the new model only if its exact AUC is higher.
    """
    name = "GBT"
    start = int(datetime.fromisoformat(cutoff).replace(tzinfo=timezone.utc).timestamp())
    later = read_table(spark, root, TEST_TABLE).where("is_fraud is not null")
    latest = later.where(F.col("unix_time") >= start)
    history = read_table(spark, root, TRAIN_TABLE).where("is_fraud is not null")
    candidates = {"current": ensure_models(spark, root, [name])[name]}
    for _, model in _fit([name], history.unionByName(later.where(F.col("unix_time") < start))):
        candidates["challenger"] = model
    found = {c: EV.exact_auc(M.p1(model.transform(latest)), "p1").first() for c, model in candidates.items()}
    aucs = {c: row.auc for c, row in found.items()}
    better = aucs["challenger"] is not None and aucs["challenger"] > aucs["current"]
    winner = "challenger" if better else "current"
    # The trained model, or one promoted earlier, stays as it is unless it is beaten.
    if better:
        M.save(candidates[winner], model_dir(spark, root) + "/live", name)
    return spark.createDataFrame(
        [(c, row.n_pos + row.n_neg, row.n_pos, row.auc, c == winner) for c, row in found.items()],
        "candidate string, n_rows bigint, n_fraud bigint, auc double, live boolean")


def batch_score_history(spark: SparkSession, root: str, model: str = "GBT") -> DataFrame:
    """Score every ``txn_test`` row with a saved model (features from its own stage)."""
    fitted = ensure_models(spark, root, (model,))[model]
    scored = fitted.transform(read_table(spark, root, TEST_TABLE))
    return M.scored_columns(scored, keep=("row_index", "trans_num"))


def fraud_reasons(spark: SparkSession, root: str) -> DataFrame:
    """For each flagged ``txn_test`` row, what every model input adds to the boosted trees' fraud score."""
    return explain_fraud(ensure_models(spark, root, ("GBT",))["GBT"], read_table(spark, root, TEST_TABLE))


def model_save_reload(spark: SparkSession, root: str, names=("GBT",)) -> DataFrame:
    """Fit and save each model (replacing an earlier copy), load it by name and score
    ``txn_test`` with the fitted and the loaded copy, side by side."""
    trained = _train(spark, root, names)
    folder = model_dir(spark, root)
    test = read_table(spark, root, TEST_TABLE)
    parts = []
    for name, (before, _) in trained.items():
        after = M.load(folder, name)
        a = M.p1(before.transform(test)).select("row_index", F.col("prediction").alias("prediction_before"),
                                                F.col("p1").alias("p1_before"))
        b = M.p1(after.transform(test)).select("row_index", F.col("prediction").alias("prediction_after"),
                                               F.col("p1").alias("p1_after"))
        parts.append(
            a.join(b, "row_index").select(
                "row_index", F.lit(name).alias("model"), "prediction_before", "prediction_after",
                "p1_before", "p1_after",
            )
        )
    return reduce(lambda x, y: x.unionByName(y), parts)


def _scored_test(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, TEST_TABLE).where(F.col("is_fraud").isNotNull())


def eval_auc(spark: SparkSession, root: str, score: str = "amt") -> DataFrame:
    """Exact ROC area of a score column over labelled ``txn_test`` rows."""
    rows = _scored_test(spark, root).where(F.col(score).isNotNull() & ~F.isnan(score))
    return EV.exact_auc(rows, score)


def eval_auc_approx(spark: SparkSession, root: str, score: str = "amt", num_bins: int = 1000) -> DataFrame:
    rows = _scored_test(spark, root).where(F.col(score).isNotNull() & ~F.isnan(score))
    return EV.binned_auc(rows, score, num_bins=num_bins)


def _rule_counts(spark: SparkSession, root: str, models=("RULE_A", "RULE_B")) -> DataFrame:
    return EV.with_metrics(EV.confusion_counts(rule_scores(_scored_test(spark, root), tuple(models))))


def eval_accuracy(spark: SparkSession, root: str, model: str = "RULE_A") -> DataFrame:
    return _rule_counts(spark, root, (model,)).select("model", "n", "n_correct", "accuracy")


def eval_weighted_f1(spark: SparkSession, root: str, model: str = "RULE_A") -> DataFrame:
    return _rule_counts(spark, root, (model,)).select("model", "weighted_f1")


def fraud_class_metrics(spark: SparkSession, root: str) -> DataFrame:
    return _rule_counts(spark, root).select("model", "precision", "recall", "f1")


def confusion_counts(spark: SparkSession, root: str) -> DataFrame:
    return EV.confusion_counts(rule_scores(_scored_test(spark, root))).select("model", "tp", "fp", "tn", "fn")
