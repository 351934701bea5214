"""Batch jobs over the raw transaction topic: decode, quarantine, clean, score."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.operators.scoring import rule_model, score_with_models
from txnrisk.sources.messages import decode_valid, fill_numeric, rejects
from txnrisk.sources.tables import MESSAGES_TABLE, read_table
from txnrisk.streaming.jobs import latest_message_per_id


def messages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, MESSAGES_TABLE)


def message_decode(spark: SparkSession, root: str) -> DataFrame:
    """Valid messages as 22 typed fields with their topic position; nothing filled."""
    return decode_valid(messages(spark, root))


def message_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Messages that are not a keyed JSON object, with their raw text and reason."""
    return rejects(messages(spark, root))


def stream_clean_fill(spark: SparkSession, root: str) -> DataFrame:
    """Decoded messages with null or NaN numbers set to zero; text untouched."""
    return fill_numeric(message_decode(spark, root))


def multi_model_scoring(spark: SparkSession, root: str, models: tuple[str, ...] = ("RULE_A", "RULE_B")) -> DataFrame:
    """Each transaction's latest message scored by every model, one row per model."""
    valid = fill_numeric(decode_valid(messages(spark, root), keep=("timestamp",)))
    latest = latest_message_per_id(valid)
    return score_with_models(latest, {m: rule_model(m) for m in models})


def rejected_share(spark: SparkSession, root: str) -> DataFrame:
    """Rejected messages per reason, for monitoring the topic's health."""
    return rejects(messages(spark, root)).groupBy("reason").agg(F.count(F.lit(1)).alias("n"))
