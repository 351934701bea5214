"""Distributed running counts, exact quantiles and rank-based AUC.

Exact order statistics need each value's rank. A global ``Window.orderBy``
would pull every row into one task, so ranks are computed in three steps:

1. collapse the input to one row per distinct value with its counts (a hash
   aggregate with a map-side partial step, so repeated values and hot keys
   are combined before the shuffle);
2. range-partition those rows into buckets and take running sums inside each
   bucket (every bucket is one task, sized by the partitioner);
3. add to each bucket the totals of the buckets before it, from a table with
   one row per (group, bucket), whose size is bounded by the bucket count
   times the number of groups, so it is broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.sources.workspace import ensure_checkpoint_dir


def default_buckets(df: DataFrame) -> int:
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(1, n)


def running_counts(
    counts: DataFrame,
    groups: Sequence[str],
    order_col: str,
    count_cols: Sequence[str],
    buckets: int | None = None,
) -> DataFrame:
    """Add ``cum_<c>`` for each count column: its running total up to and including
    the row, per group, in ascending ``order_col`` (one row per distinct value)."""
    buckets = buckets or default_buckets(counts)
    ranged = counts.repartitionByRange(buckets, *groups, order_col).withColumn(
        "_bucket", F.spark_partition_id()
    )
    # Range limits are sampled anew by each plan that repartitions, so both uses read one stored copy.
    ensure_checkpoint_dir(counts.sparkSession)
    ranged = ranged.checkpoint()
    local_w = (
        Window.partitionBy("_bucket", *groups)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local = ranged.withColumns({f"_loc_{c}": F.sum(c).over(local_w) for c in count_cols})
    totals = ranged.groupBy(*groups, "_bucket").agg(*[F.sum(c).alias(f"_tot_{c}") for c in count_cols])
    before_w = Window.partitionBy(*groups).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *groups,
        "_bucket",
        *[F.coalesce(F.sum(f"_tot_{c}").over(before_w), F.lit(0)).alias(f"_off_{c}") for c in count_cols],
    )
    joined = local.join(F.broadcast(offsets), [*groups, "_bucket"], "inner")
    return joined.select(
        *counts.columns,
        *[(F.col(f"_loc_{c}") + F.col(f"_off_{c}")).alias(f"cum_{c}") for c in count_cols],
    )


def value_counts(long: DataFrame, group: str, value: str) -> DataFrame:
    """One row per (group, distinct value) with its multiplicity ``n``."""
    return long.groupBy(group, value).agg(F.count(F.lit(1)).alias("n"))


def exact_quantiles(
    long: DataFrame, group: str, value: str, probs: Sequence[float], buckets: int | None = None
) -> DataFrame:
    """Exact quantiles per group, interpolated linearly between closest ranks.

    ``long`` holds ``(group, value)`` rows with no nulls or NaN. The quantile
    at p sits at 0-based position p·(n−1) of the sorted values; the result
    has one row per group with columns ``q0, q1, ...`` in the order of
    ``probs``. Never holds a group's values in one task.
    """
    counts = value_counts(long, group, value)
    cum = running_counts(counts, [group], value, ["n"], buckets)
    sizes = cum.groupBy(F.col(group).alias("_group")).agg(F.sum("n").alias("_size"))
    targets = sizes.select(
        "_group",
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(i).alias("qi"),
                        (F.lit(float(p)) * (F.col("_size") - 1)).alias("pos"),
                    )
                    for i, p in enumerate(probs)
                ]
            )
        ).alias("_t"),
    ).select("_group", "_t.qi", "_t.pos")
    targets = targets.select(
        "_group",
        "qi",
        (F.col("pos") - F.floor("pos")).alias("frac"),
        F.explode(
            F.array(
                F.struct(F.lit(0).alias("side"), F.floor("pos").cast("bigint").alias("idx")),
                F.struct(F.lit(1).alias("side"), F.ceil("pos").cast("bigint").alias("idx")),
            )
        ).alias("_s"),
    ).select("_group", "qi", "frac", "_s.side", "_s.idx")
    # A value covers 0-based ranks [cum_n - n, cum_n); the target table has
    # 2·len(probs) rows per group, so it is broadcast.
    hit = cum.join(
        F.broadcast(targets),
        (F.col(group) == F.col("_group"))
        & (F.col("idx") >= F.col("cum_n") - F.col("n"))
        & (F.col("idx") < F.col("cum_n")),
        "inner",
    ).select(group, "qi", "frac", "side", F.col(value).alias("_v"))
    pair = hit.groupBy(group, "qi").agg(
        F.max(F.when(F.col("side") == 0, F.col("_v"))).alias("_lo"),
        F.max(F.when(F.col("side") == 1, F.col("_v"))).alias("_hi"),
        F.first("frac").alias("frac"),
    )
    interp = pair.select(
        group, "qi", (F.col("_lo") + (F.col("_hi") - F.col("_lo")) * F.col("frac")).alias("q")
    )
    wide = interp.groupBy(group).agg(
        *[F.max(F.when(F.col("qi") == i, F.col("q"))).alias(f"q{i}") for i in range(len(probs))]
    )
    return wide


def rank_auc(scored: DataFrame, score: str, label: str, buckets: int | None = None) -> DataFrame:
    """Exact ROC area as the Mann-Whitney statistic, ties counting one half.

    One row: ``auc``, ``n_pos``, ``n_neg``; ``auc`` is null when a class is
    empty. Scores are first reduced to one row per distinct score.
    """
    counts = scored.groupBy(F.col(score).alias("_s")).agg(
        F.count_if(F.col(label) == 1).alias("pos"),
        F.count_if(F.col(label) == 0).alias("neg"),
    ).withColumn("_g", F.lit(0))
    cum = running_counts(counts, ["_g"], "_s", ["neg"], buckets)
    agg = cum.agg(
        F.sum(F.col("pos") * (F.col("cum_neg") - F.col("neg") + F.col("neg") * F.lit(0.5))).alias("_u"),
        F.sum("pos").alias("n_pos"),
        F.sum("neg").alias("n_neg"),
    )
    return agg.select(
        F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0),
               F.col("_u") / (F.col("n_pos") * F.col("n_neg"))).alias("auc"),
        F.coalesce(F.col("n_pos"), F.lit(0)).cast("bigint").alias("n_pos"),
        F.coalesce(F.col("n_neg"), F.lit(0)).cast("bigint").alias("n_neg"),
    )
