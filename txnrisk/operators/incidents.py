"""Alerts of a card grouped into incidents: bursts without a long pause."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

INCIDENT_COLUMNS = ["cc_num", "started_at", "ended_at", "n_transactions", "n_alerts", "total_amount"]


def _joined(incidents: DataFrame, gap_hours: float, *keys: str) -> DataFrame:
    """Join incidents of the same keys while each starts at most ``gap_hours`` after the one before it."""
    in_order = Window.partitionBy(*keys).orderBy("started_at", "ended_at")
    pause = F.unix_micros("started_at") - F.unix_micros(F.lag("ended_at").over(in_order))
    starts = F.coalesce((pause > int(gap_hours * 3_600_000_000)).cast("int"), F.lit(0))
    return (
        incidents.withColumn("_starts", starts).withColumn("_incident", F.sum("_starts").over(in_order.rowsBetween(
            Window.unboundedPreceding, Window.currentRow)))
        .groupBy(*keys, "_incident").agg(
            F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"),
            F.sum("n_transactions").alias("n_transactions"), F.sum("n_alerts").alias("n_alerts"),
            F.sum("total_amount").alias("total_amount"))
    )


def alert_incidents(alerted: DataFrame, gap_hours: float = 24, block_hours: float = 24 * 7) -> DataFrame:
    """One row per incident of the alerted transactions (``cc_num``, ``time``, ``amt``, ``n_alerts``).

    Transactions are joined within blocks of time first. What is left of a block is at most
    one incident per pause, so the busiest card is never sorted whole in one task.
    """
    amount = F.coalesce(F.nanvl("amt", F.lit(0.0)), F.lit(0.0))
    single = alerted.where("cc_num is not null").select(
        "cc_num", F.floor(F.unix_seconds("time") / int(block_hours * 3600)).alias("_block"),
        F.col("time").alias("started_at"), F.col("time").alias("ended_at"),
        F.lit(1).cast("bigint").alias("n_transactions"), F.col("n_alerts").cast("bigint").alias("n_alerts"),
        amount.alias("total_amount"))
    return _joined(_joined(single, gap_hours, "cc_num", "_block"), gap_hours, "cc_num").select(*INCIDENT_COLUMNS)
