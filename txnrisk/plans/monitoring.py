"""Monitoring jobs: card velocity, drift of models and inputs, and alert thresholds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.functions.columns import utc_date
from txnrisk.operators import cards as C
from txnrisk.operators import monitoring as O
from txnrisk.operators.evaluate import auc_gaps
from txnrisk.plans.reporting import current_store, prediction_log
from txnrisk.sources.messages import decode_valid
from txnrisk.sources.store import latest_by_key
from txnrisk.sources.tables import ALERT_LOG_TABLE, HOLDOUT_TABLE, MESSAGES_TABLE, TRAIN_TABLE, history_with_order, \
    read_table


def _transactions(spark: SparkSession, root: str) -> DataFrame:
    """Each stored transaction once, from its last write by any model."""
    return latest_by_key(prediction_log(spark, root), ("transaction_id",), [F.desc("write_id")])


def card_velocity(spark: SparkSession, root: str) -> DataFrame:
    """Per transaction, its card's count and amount in the last 1 and 24 hours: a sudden burst suggests fraud."""
    return O.card_velocity(_transactions(spark, root))


def model_drift(spark: SparkSession, root: str) -> DataFrame:
    """Per day and model, how far the flagged share lies from that on held-out rows."""
    return O.model_drift(current_store(spark, root), read_table(spark, root, HOLDOUT_TABLE))


def input_drift(spark: SparkSession, root: str) -> DataFrame:
    """How far live transactions differ from the training history in each model input."""
    return O.input_drift(read_table(spark, root, TRAIN_TABLE), _transactions(spark, root))


def alert_threshold_tuning(spark: SparkSession, root: str) -> DataFrame:
    """Per model, the fraud probability above which alerts give the best F1 on held-out rows."""
    return O.best_thresholds(read_table(spark, root, HOLDOUT_TABLE))


def model_auc_gap(spark: SparkSession, root: str) -> DataFrame:
    """Per pair of models, whether one really ranks fraud better on held-out rows."""
    holdout = read_table(spark, root, HOLDOUT_TABLE)
    return auc_gaps(holdout.withColumn("score", F.get("probability", F.lit(1))), "score")


def live_alert_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Per day and model, how many live alerts were right and how much fraud they missed, by the topic's labels."""
    messages = decode_valid(read_table(spark, root, MESSAGES_TABLE), keep=("timestamp",))
    position = F.struct("timestamp", "partition", "offset")
    latest = messages.groupBy(F.col("trans_num").alias("transaction_id")).agg(
        F.max_by(F.struct(utc_date("timestamp").alias("day"), "is_fraud"), position).alias("last"))
    labelled = latest.select("transaction_id", "last.*").where("is_fraud in (0, 1)")
    return O.alert_accuracy(labelled, read_table(spark, root, ALERT_LOG_TABLE))


def card_history_features(spark: SparkSession, root: str) -> DataFrame:
    """Per training purchase, how it differs from the card's earlier ones: pause, amount and distance."""
    return C.card_history_features(read_table(spark, root, TRAIN_TABLE))


def compromised_merchants(spark: SparkSession, root: str, days: int = 30) -> DataFrame:
    """Merchants whose customers unusually often saw their card's first fraud within ``days``."""
    return C.compromised_merchants(history_with_order(spark, root), days)
