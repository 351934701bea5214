"""Running totals over tables of any size.

A window over a whole source or over the whole table would put it in one task.
Here rows are first cut into slices of the order that they are summed in, each
slice is summed in its own task, and the totals of all earlier slices are added
from a small table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.llm.text import sized_for_join

ROWS_PER_SLICE = 100_000


def slices_for(rows: int) -> int:
    """Slices that hold about ``ROWS_PER_SLICE`` rows each when rows spread evenly."""
    return max(1, -(-rows // ROWS_PER_SLICE))


def hash_position(*columns: Column | str) -> Column:
    """A repeatable shuffled position from 0 up to, but not including, 1."""
    return F.pmod(F.xxhash64(*columns), F.lit(1 << 52)) / float(1 << 52)


def running_total(df: DataFrame, groups: Sequence[str], slice_of: Column, order: Sequence[str],
                  value: str, name: str) -> DataFrame:
    """``df`` with ``name``: the sum of ``value`` per group up to and including the row.

    ``slice_of`` is a whole number that never falls along ``order``; rows are
    summed by slice, then by ``order``. Groups may be null. Rows that tie in
    every column of ``order`` are summed one after the other, in any order.
    """
    sliced = df.withColumn("_slice", slice_of.cast("bigint"))
    keys = [*groups, "_slice"]
    totals = sliced.groupBy(*keys).agg(F.sum(value).alias("_total"))
    totals = sized_for_join(totals)
    before = Window.partitionBy(*groups).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*[F.col(k).alias(f"_of_{k}") for k in keys],
                            F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_before"))
    within = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    summed = sliced.withColumn("_within", F.sum(value).over(within))
    same = [F.col(k).eqNullSafe(F.col(f"_of_{k}")) for k in keys]
    return summed.join(offsets, same).select(*df.columns, (F.col("_within") + F.col("_before")).alias(name))
