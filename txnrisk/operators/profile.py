"""Profiling of the transaction history: shape, missing values, repeats,
summary statistics, distinct counts, percentiles and row-level checks.

Each profile is one or two aggregations over the whole table. Wide profiles
(one figure per column) are computed in a single pass and unpivoted, instead
of one job per column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.functions.columns import date_epoch_seconds, epoch_seconds, parse_dob, parse_txn_time
from txnrisk.functions.schema import HISTORY_COLUMNS
from txnrisk.operators.joins import salted_join
from txnrisk.operators.ranks import exact_quantiles
from txnrisk.sources.workspace import ensure_checkpoint_dir


def _is_double(df: DataFrame, c: str) -> bool:
    return dict(df.dtypes)[c] in ("double", "float")


def _missing(df: DataFrame, c: str):
    col = F.col(c)
    return (col.isNull() | F.isnan(col)) if _is_double(df, c) else col.isNull()


def profile_shape(hist: DataFrame) -> DataFrame:
    """One row per column: position, name, Spark type, table row count, column count."""
    spark = hist.sparkSession
    meta = [(i + 1, name, dtype) for i, (name, dtype) in enumerate(hist.dtypes)]
    n_rows = hist.select(F.count(F.lit(1))).scalar()
    cols = spark.createDataFrame(meta, "position int, column string, type string")
    return cols.select(
        "position", "column", "type", n_rows.alias("n_rows"), F.lit(len(meta)).alias("n_cols")
    )


def profile_missing(hist: DataFrame) -> DataFrame:
    """Missing values (null, or NaN in a double column) per column, only where some are."""
    counts = hist.agg(*[F.count_if(_missing(hist, c)).alias(c) for c in hist.columns])
    long = counts.unpivot([], hist.columns, "column", "n_missing")
    return long.where(F.col("n_missing") > 0)


def profile_duplicates(hist: DataFrame) -> DataFrame:
    """Rows, distinct rows, and rows that repeat an earlier one (all columns equal).

    Grouping treats null as equal to null and NaN as equal to NaN. Copies are
    combined map-side before the shuffle, so a heavily repeated row costs one
    partial-aggregate entry per task.
    """
    groups = hist.groupBy(*hist.columns).agg(F.count(F.lit(1)).alias("_n"))
    agg = groups.agg(F.sum("_n").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct"))
    return agg.select(
        F.coalesce(F.col("n_rows"), F.lit(0)).cast("bigint").alias("n_rows"),
        F.col("n_distinct").cast("bigint"),
        (F.coalesce(F.col("n_rows"), F.lit(0)) - F.col("n_distinct")).cast("bigint").alias("n_duplicates"),
    )


DESCRIBE_COLUMNS = (
    "cc_num", "amt", "zip", "lat", "long", "city_pop", "unix_time", "merch_lat", "merch_long", "is_fraud",
    "trans_date_trans_time", "dob",
)
DATETIME_COLUMNS = ("trans_date_trans_time", "dob")
QUARTILES = (0.25, 0.5, 0.75)


def describe_values(hist: DataFrame, columns: Sequence[str] = DESCRIBE_COLUMNS) -> DataFrame:
    """``(column, value)`` with every numeric or datetime value as a double.

    Timestamps become epoch seconds and dates the epoch seconds of their
    midnight; null and NaN are dropped.
    """
    types = dict(hist.dtypes)

    def as_double(c: str):
        if types[c] == "timestamp":
            return epoch_seconds(F.col(c)).cast("double")
        if types[c] == "date":
            return date_epoch_seconds(F.col(c)).cast("double")
        return F.col(c).cast("double")

    long = hist.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column"), as_double(c).alias("value")) for c in columns]))
        .alias("_e")
    ).select("_e.column", "_e.value")
    return long.where(F.col("value").isNotNull() & ~F.isnan("value"))


def _describe(hist: DataFrame, columns: Sequence[str], quantiles: DataFrame) -> DataFrame:
    long = describe_values(hist, columns)
    stats = long.groupBy("column").agg(
        F.count(F.lit(1)).alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    spark = hist.sparkSession
    names = spark.createDataFrame([(c, i) for i, c in enumerate(columns)], "column string, _pos int")
    out = names.join(stats, "column", "left").join(quantiles, "column", "left")
    return out.orderBy("_pos").select(
        "column",
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
        "mean",
        F.when(~F.col("column").isin(*DATETIME_COLUMNS), F.col("std")).alias("std"),
        "min",
        F.col("q0").alias("q25"),
        F.col("q1").alias("q50"),
        F.col("q2").alias("q75"),
        "max",
    )


def profile_describe(hist: DataFrame, columns: Sequence[str] = DESCRIBE_COLUMNS) -> DataFrame:
    """Count, mean, sample deviation, min, exact quartiles and max per column."""
    q = exact_quantiles(describe_values(hist, columns), "column", "value", QUARTILES)
    return _describe(hist, columns, q)


def profile_describe_approx(
    hist: DataFrame, columns: Sequence[str] = DESCRIBE_COLUMNS, accuracy: int = 10000
) -> DataFrame:
    """As ``profile_describe`` but with approximate quartiles (Greenwald-Khanna sketches).

    Rank error is at most n/accuracy; each task keeps a bounded sketch.
    """
    long = describe_values(hist, columns)
    q = long.groupBy("column").agg(
        F.percentile_approx("value", list(QUARTILES), accuracy).alias("_q")
    ).select("column", *[F.col("_q")[i].alias(f"q{i}") for i in range(len(QUARTILES))])
    return _describe(hist, columns, q)


def _distinct_value(hist: DataFrame, c: str):
    col = F.col(c)
    if _is_double(hist, c):
        return F.when(~F.isnan(col), col)
    return col


def profile_distinct(hist: DataFrame) -> DataFrame:
    """Exact distinct non-null, non-NaN values per column (text compared exactly)."""
    agg = hist.agg(*[F.count_distinct(_distinct_value(hist, c)).alias(c) for c in hist.columns])
    return agg.unpivot([], hist.columns, "column", "n_distinct").select(
        "column", F.col("n_distinct").cast("bigint")
    )


def profile_distinct_approx(hist: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimates per column.

    Values are unpivoted to ``(column, text)`` (doubles normalised so that
    -0.0 equals 0.0, NaN dropped) and sketched per column: one fixed-size
    sketch per column and task, whatever the row count.
    """
    def text(c: str):
        if _is_double(hist, c):
            v = F.col(c) + F.lit(0.0)
            return F.when(~F.isnan(v), v.cast("string"))
        return F.col(c).cast("string")

    long = hist.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column"), text(c).alias("v")) for c in hist.columns]))
        .alias("_e")
    ).select("_e.column", "_e.v")
    est = long.groupBy("column").agg(F.approx_count_distinct("v", rsd).alias("n_distinct_est"))
    names = hist.sparkSession.createDataFrame(
        [(c, i) for i, c in enumerate(hist.columns)], "column string, _pos int"
    )
    return names.join(est, "column", "left").orderBy("_pos").select(
        "column", F.coalesce(F.col("n_distinct_est"), F.lit(0)).cast("double").alias("n_distinct_est")
    )


def amount_percentile(df: DataFrame, p: float = 0.99, col: str = "amt") -> DataFrame:
    """Exact percentile of ``col`` with linear interpolation; null when there are no values."""
    if not 0.0 <= p <= 1.0:
        raise ValueError("p must be within [0, 1]")
    long = df.select(F.lit("v").alias("g"), F.col(col).cast("double").alias("value")).where(
        F.col("value").isNotNull() & ~F.isnan("value")
    )
    q = exact_quantiles(long, "g", "value", [p])
    spark = df.sparkSession
    one = spark.createDataFrame([("v",)], "g string")
    return one.join(q, "g", "left").select(F.lit(float(p)).alias("p"), F.col("q0").alias("value"))


def amount_percentile_approx(df: DataFrame, p: float = 0.99, col: str = "amt", accuracy: int = 10000) -> DataFrame:
    """Approximate percentile (a value of the column, rank error at most n/accuracy)."""
    if not 0.0 <= p <= 1.0:
        raise ValueError("p must be within [0, 1]")
    v = F.col(col).cast("double")
    kept = F.when(~F.isnan(v), v)
    return df.agg(F.percentile_approx(kept, float(p), accuracy).alias("value")).select(
        F.lit(float(p)).alias("p"), "value"
    )


def sample_rows(ordered: DataFrame, n: int = 5, order: Sequence[str] = ("source", "row_index")) -> DataFrame:
    """The first ``n`` rows in file order, ranked; a distributed top-k."""
    w = Window.orderBy(*order)
    top = ordered.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(w))


ISSUE_BAD_TIME = "bad_time"
ISSUE_BAD_DOB = "bad_dob"
ISSUE_MISSING_AMOUNT = "missing_amount"
ISSUE_MISSING_LABEL = "missing_label"
ISSUE_REPEATED_ROW = "repeated_row"
ISSUE_CONFLICTING_ID = "conflicting_id"


def row_digest(table: DataFrame, columns: Sequence[str]) -> Column:
    """SHA-256 of all columns; rows share it if they are equal as groups are: null, NaN and both zeros equal themselves."""
    values = [(F.col(c) + F.lit(0.0)).alias(c) if _is_double(table, c) else F.col(c) for c in columns]
    return F.unhex(F.sha2(F.to_json(F.struct(*values), {"ignoreNullFields": "false"}), 256))


def quality_issues(table: DataFrame, table_name: str, salt_buckets: int = 16) -> DataFrame:
    """Rule violations of one history table: ``(table, row_index, issue)``.

    Row-local rules are plain filters. Repeats and conflicts need an id that
    occurs more than once, so ids are counted first and only the rows of repeated
    ids are compared. A digest stands for their 22 columns, so whole rows are never
    shuffled. Joins back to the rows are salted: a row copied many times is spread
    over ``salt_buckets`` tasks.
    """
    version = ["trans_num", "_row"]
    local = table.select(
        "row_index",
        F.array(
            F.when(parse_txn_time("trans_date_trans_time").isNull(), F.lit(ISSUE_BAD_TIME)),
            F.when(parse_dob("dob").isNull(), F.lit(ISSUE_BAD_DOB)),
            F.when(F.col("amt").isNull() | F.isnan("amt"), F.lit(ISSUE_MISSING_AMOUNT)),
            F.when(F.col("is_fraud").isNull(), F.lit(ISSUE_MISSING_LABEL)),
        ).alias("_issues"),
    ).select("row_index", F.explode("_issues").alias("issue")).where(F.col("issue").isNotNull())

    repeated_ids = table.groupBy("trans_num").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("trans_num")
    ensure_checkpoint_dir(table.sparkSession)
    rows = table.select("row_index", "trans_num", row_digest(table, HISTORY_COLUMNS).alias("_row"))
    suspects = salted_join(
        rows, repeated_ids, ["trans_num"], "left_semi", salt_buckets, ["row_index"], null_safe=True).checkpoint()
    versions = suspects.groupBy(*version).agg(F.min("row_index").alias("_first"), F.count(F.lit(1)).alias("_n"))
    repeated_versions = versions.where(F.col("_n") > 1)
    # Copies of one row share every column, trans_num included, so a heavily
    # copied row is one hot key in both joins below; both are salted.
    repeated = (
        salted_join(suspects, repeated_versions, version, "inner", salt_buckets, ["row_index"], null_safe=True)
        .where(F.col("row_index") > F.col("_first"))
        .select("row_index", F.lit(ISSUE_REPEATED_ROW).alias("issue"))
    )
    conflicted_ids = versions.groupBy("trans_num").agg(F.count(F.lit(1)).alias("_v")).where(F.col("_v") > 1)
    conflicting = salted_join(
        suspects, conflicted_ids.select("trans_num"), ["trans_num"], "left_semi", salt_buckets, ["row_index"]
    ).select("row_index", F.lit(ISSUE_CONFLICTING_ID).alias("issue"))
    return local.unionByName(repeated).unionByName(conflicting).select(
        F.lit(table_name).alias("table"), "row_index", "issue"
    )
