"""A data profile that grows with the data: small summaries per day that can be merged."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.functions.schema import HISTORY_COLUMNS

#: A sketch of 2**14 registers counts different values with a standard error of 0.8%.
SKETCH_BITS = 14
SUMMARY_SCHEMA = ("source string, day date, last_row bigint, column string, n_rows bigint, n_missing bigint, "
                  "different binary, batch_id bigint")


def daily_summaries(rows: DataFrame) -> DataFrame:
    """Per source, day and history column: rows, missing values and a sketch of the different values.

    One pass over the rows; each task sends on one summary per day.
    """
    types = dict(rows.dtypes)
    columns = []
    for name in HISTORY_COLUMNS:
        value = F.col(name)
        present = value.isNotNull() & ~F.isnan(value) if types[name] == "double" else value.isNotNull()
        columns.append(F.struct(
            F.lit(name).alias("column"), F.count_if(~present).alias("n_missing"),
            # Hashes, as a sketch skips empty text.
            F.hll_sketch_agg(F.when(present, F.xxhash64(value)), F.lit(SKETCH_BITS)).alias("different")))
    day = F.date_from_unix_date(F.floor(F.col("unix_time") / 86_400).cast("int"))
    return rows.groupBy("source", day.alias("day")).agg(
        F.max("row_index").alias("last_row"), F.count(F.lit(1)).alias("n_rows"), F.array(*columns).alias("columns"),
    ).select("source", "day", "last_row", "n_rows", F.inline("columns"))


def profile_to_date(summaries: DataFrame) -> DataFrame:
    """Per day and column: the day's rows and missing values, and the different values up to that day."""
    days = summaries.groupBy("day", "column").agg(
        F.sum("n_rows").alias("n_rows"), F.sum("n_missing").alias("n_missing"),
        F.hll_union_agg("different").alias("different"))
    to_date = Window.partitionBy("column").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    so_far = days.withColumn("different", F.hll_union_agg("different").over(to_date))
    # The estimate of a merged sketch doesn't depend on the order in which values came.
    merged = F.hll_union("different", "different")
    return so_far.select("day", "column", "n_rows", "n_missing",
                         F.hll_sketch_estimate(merged).cast("double").alias("n_distinct_to_date"))
