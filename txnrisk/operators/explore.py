"""Comparing fraudulent with legitimate history.

Shares are normalised within each class. Every comparison first aggregates
to one row per (class, value), with a map-side partial step, and only then
computes class totals over that small table.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.functions.columns import age_as_of, parse_dob, utc_hour, utc_date

LABEL = "is_fraud"


def class_balance(labelled: DataFrame) -> DataFrame:
    """Count and percentage per label value."""
    counts = labelled.groupBy(LABEL).agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy(F.lit(0)))
    return counts.select(LABEL, "n", (F.lit(100.0) * F.col("n") / total).alias("pct"))


def share_by_class(labelled: DataFrame, dim: Column, name: str, scale: float = 100.0,
                   share_name: str = "pct") -> DataFrame:
    """Rows per (class, value) and their share of the class (× ``scale``).

    Rows whose value is null are left out before the shares are taken.
    """
    counts = (
        labelled.select(LABEL, dim.alias(name))
        .where(F.col(name).isNotNull())
        .groupBy(LABEL, name)
        .agg(F.count(F.lit(1)).alias("n"))
    )
    class_total = F.sum("n").over(Window.partitionBy(LABEL))
    return counts.select(LABEL, name, "n", (F.lit(float(scale)) * F.col("n") / class_total).alias(share_name))


def gender_share_by_class(labelled: DataFrame) -> DataFrame:
    return share_by_class(labelled, F.col("gender"), "gender")


def category_share_by_class(labelled: DataFrame) -> DataFrame:
    return share_by_class(labelled, F.col("category"), "category", scale=1.0, share_name="share")


def hour_share_by_class(labelled: DataFrame) -> DataFrame:
    return share_by_class(labelled, utc_hour("event_time"), "hour")


def weekday_share_by_class(labelled: DataFrame) -> DataFrame:
    """Monday = 0 ... Sunday = 6."""
    return share_by_class(labelled, F.weekday(utc_date("event_time")), "day")


def month_share_by_class(labelled: DataFrame) -> DataFrame:
    return share_by_class(labelled, F.month(utc_date("event_time")), "month")


def category_share_diff(labelled: DataFrame) -> DataFrame:
    """Fraud share minus legitimate share per category seen in both classes.

    The history is read once: the class totals are sums of the category counts.
    """
    counts = labelled.where(F.col("category").isNotNull()).groupBy("category").agg(
        F.count_if(F.col(LABEL) == 0).alias("c0"), F.count_if(F.col(LABEL) == 1).alias("c1")
    )
    everything = Window.partitionBy(F.lit(0))
    per = counts.withColumns({"n0": F.sum("c0").over(everything), "n1": F.sum("c1").over(everything)})
    both = per.where((F.col("c0") > 0) & (F.col("c1") > 0))
    return both.select(
        "category",
        (F.col("c0") / F.col("n0")).alias("not_fraud_share"),
        (F.col("c1") / F.col("n1")).alias("fraud_share"),
    ).withColumn("diff", F.col("fraud_share") - F.col("not_fraud_share"))


def category_risk_ranking(diff: DataFrame) -> DataFrame:
    """Categories by ``diff`` descending (ties by name), with a 1-based rank.

    The input has one row per category, a small table.
    """
    w = Window.orderBy(F.col("diff").desc(), F.col("category").asc())
    return diff.select(F.row_number().over(w).alias("rank"), "category", "not_fraud_share", "fraud_share", "diff")


def amount_histogram_by_class(labelled: DataFrame, cap: float = 1000.0, bins: int = 25) -> DataFrame:
    """Percent of each class per amount bin over the kept range, empty bins included.

    Amounts up to ``cap`` are kept; the range from the least to the greatest
    kept amount (over both classes) is cut into ``bins`` equal intervals,
    closed on the left, the last one closed on both ends. The bounds are one
    scalar aggregate; a row's bin is found by comparing it with the edges.
    """
    if bins < 1:
        raise ValueError("bins must be positive")
    kept = labelled.where(F.col("amt").isNotNull() & ~F.isnan("amt") & (F.col("amt") <= F.lit(float(cap))))
    lo0, hi0 = F.min("amt"), F.max("amt")
    bounds = kept.select(
        F.struct(
            F.when(lo0 == hi0, lo0 - F.lit(0.5)).otherwise(lo0).alias("lo"),
            F.when(lo0 == hi0, hi0 + F.lit(0.5)).otherwise(hi0).alias("hi"),
        )
    ).scalar()
    ranged = kept.withColumns({"_lo": bounds["lo"], "_hi": bounds["hi"]})
    lo, hi = F.col("_lo"), F.col("_hi")

    def edge(i: Column) -> Column:
        return lo + (hi - lo) * i.cast("double") / F.lit(float(bins))

    # Estimate the bin arithmetically, then correct it by one step so that it
    # agrees exactly with the reported edges (closed left, last bin closed).
    amt = F.col("amt")
    guess = F.least(
        F.lit(bins), F.greatest(F.lit(1), (F.floor((amt - lo) / (hi - lo) * F.lit(float(bins))) + 1).cast("int"))
    )
    bin_expr = (
        F.when((guess > 1) & (amt < edge(guess - 1)), guess - 1)
        .when((guess < bins) & (amt >= edge(guess)), guess + 1)
        .otherwise(guess)
    )
    counts = ranged.groupBy(LABEL, bin_expr.alias("bin")).agg(
        F.count(F.lit(1)).alias("n"), F.first("_lo").alias("_lo"), F.first("_hi").alias("_hi")
    )
    # Classes present, each with the shared bounds, expanded to every bin.
    classes = counts.groupBy(LABEL).agg(F.first("_lo").alias("_lo"), F.first("_hi").alias("_hi"))
    grid = classes.select(LABEL, "_lo", "_hi", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    full = grid.join(counts.select(LABEL, "bin", "n"), [LABEL, "bin"], "left").withColumn(
        "n", F.coalesce("n", F.lit(0)).cast("bigint")
    )
    class_total = F.sum("n").over(Window.partitionBy(LABEL))
    return full.select(
        LABEL,
        "bin",
        edge_col(lo, hi, bins, F.col("bin") - 1).alias("lo"),
        edge_col(lo, hi, bins, F.col("bin")).alias("hi"),
        "n",
        (F.lit(100.0) * F.col("n") / class_total).alias("pct"),
    )


def edge_col(lo: Column, hi: Column, bins: int, i: Column) -> Column:
    return lo + (hi - lo) * i.cast("double") / F.lit(float(bins))


DENSITY_POINTS = 200


def age_density_by_class(labelled: DataFrame, as_of_year: int, points: int = DENSITY_POINTS) -> DataFrame:
    """Gaussian kernel density of age per class on an evenly spaced grid.

    Bandwidth h = s·n^(-1/5) (Scott's rule, s the sample deviation). Ages are
    integers, so rows are first reduced to (class, age, count); the density
    is then a sum over distinct ages for each grid point. The grid has
    ``points`` rows per class and distinct ages are bounded by the span of
    birth years, so the (grid point, age) pairs per class stay small.
    """
    ages = labelled.select(LABEL, age_as_of(parse_dob("dob"), as_of_year).alias("age")).where(
        F.col("age").isNotNull()
    )
    stats = ages.groupBy(LABEL).agg(
        F.count(F.lit(1)).alias("_n"),
        F.stddev_samp("age").alias("_s"),
        F.min("age").alias("_min"),
        F.max("age").alias("_max"),
    ).where((F.col("_n") >= 2) & (F.col("_s") > 0))
    stats = stats.withColumn("_h", F.col("_s") * F.pow(F.col("_n").cast("double"), F.lit(-0.2)))
    lo = F.col("_min") - F.lit(3.0) * F.col("_h")
    hi = F.col("_max") + F.lit(3.0) * F.col("_h")
    grid = stats.select(
        LABEL, "_n", "_h",
        F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"),
        lo.alias("_lo"), hi.alias("_hi"),
    ).withColumn("x", F.col("_lo") + (F.col("_hi") - F.col("_lo")) * F.col("point") / F.lit(float(points - 1)))
    counts = ages.groupBy(LABEL, "age").agg(F.count(F.lit(1)).alias("c"))
    pairs = F.broadcast(grid).join(counts, LABEL, "inner")
    kernel = F.col("c") * F.exp(-F.pow(F.col("x") - F.col("age"), 2) / (F.lit(2.0) * F.pow(F.col("_h"), 2)))
    dens = pairs.groupBy(LABEL, "point", "x", "_n", "_h").agg(F.sum(kernel).alias("_k"))
    return dens.select(
        LABEL,
        F.col("point").cast("int"),
        "x",
        (F.col("_k") / (F.col("_n") * F.col("_h") * F.lit(math.sqrt(2.0 * math.pi)))).alias("density"),
    )
