"""How complete a topic was read: offsets without a message, and silences."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: A stretch is a run of a partition's offsets with what was found in it. Neighbours can be joined.
STRETCH_SCHEMA = (
    "topic string, partition int, n_messages bigint, first_offset bigint, last_offset bigint, n_missing bigint, "
    "n_gaps bigint, longest_silence_s double, first_time timestamp, last_time timestamp"
)


def joined_stretches(stretches: DataFrame, *keys: str) -> DataFrame:
    """Join all stretches of the same keys, counting what lies between them."""
    in_order = Window.partitionBy(*keys).orderBy("first_offset")
    between = F.col("first_offset") - F.lag("last_offset").over(in_order) - 1
    silence = (F.unix_micros("first_time") - F.unix_micros(F.lag("last_time").over(in_order))) / 1e6
    return stretches.withColumns({"_between": between, "_silence": silence}).groupBy(*keys).agg(
        F.sum("n_messages").alias("n_messages"), F.min("first_offset").alias("first_offset"),
        F.max("last_offset").alias("last_offset"),
        F.sum(F.col("n_missing") + F.coalesce("_between", F.lit(0))).alias("n_missing"),
        (F.sum("n_gaps") + F.count_if(F.col("_between") > 0)).alias("n_gaps"),
        F.max(F.greatest("longest_silence_s", "_silence")).alias("longest_silence_s"),
        F.min_by("first_time", "first_offset").alias("first_time"), F.max_by("last_time", "last_offset").alias("last_time"))


def message_stretches(messages: DataFrame, offsets: int = 100_000) -> DataFrame:
    """The messages as stretches of up to ``offsets`` offsets, so that a busy partition is spread over tasks."""
    none = F.lit(0).cast("bigint")
    single = messages.select(
        "topic", "partition", F.floor(F.col("offset") / offsets).alias("_part"), F.lit(1).cast("bigint").alias("n_messages"),
        F.col("offset").alias("first_offset"), F.col("offset").alias("last_offset"), none.alias("n_missing"),
        none.alias("n_gaps"), F.lit(None).cast("double").alias("longest_silence_s"), F.col("timestamp").alias("first_time"),
        F.col("timestamp").alias("last_time"))
    return joined_stretches(single, "topic", "partition", "_part").drop("_part")
