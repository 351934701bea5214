"""Dashboard and BI views over the prediction store.

Every function takes the *current* store (one row per transaction and model,
see ``txnrisk.sources.store.current_predictions``) and returns a small
DataFrame. Aggregations are hash aggregates with a map-side partial step, so a
hot card, city or category is combined before the shuffle. Top-k lists are
planned as ``TakeOrderedAndProject`` (a per-partition top-k, then a merge of k
rows), never as a global sort.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.functions.columns import (
    AMOUNT_BANDS,
    TIME_OF_DAY_SLOTS,
    age_at,
    amount_band_order,
    double_text,
    merchant_match,
    parse_dob,
    parse_txn_time,
    status_label,
    time_of_day,
    time_of_day_order,
    utc_date,
    utc_hour,
    utc_trunc,
)
from txnrisk.functions.schema import STORE_COLUMNS

MAX_WINDOW_HOURS = 72


def fraud_rate(fraud: Column, total: Column) -> Column:
    """100 × fraud / total, and 0.0 when the total is 0."""
    return F.coalesce(F.try_divide(F.lit(100.0) * fraud, total), F.lit(0.0))


def _flagged() -> Column:
    return F.col("prediction") == 1


def rate_aggs() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("total_count"),
        F.count_if(_flagged()).alias("fraud_count"),
    ]


def with_rate(df: DataFrame) -> DataFrame:
    return df.withColumn("fraud_rate", fraud_rate(F.col("fraud_count"), F.col("total_count")))


def with_event_time(df: DataFrame) -> DataFrame:
    return df.withColumn("event_time", parse_txn_time("trans_date_trans_time"))


def check_hours(hours: int) -> int:
    if not isinstance(hours, int) or not 1 <= hours <= MAX_WINDOW_HOURS:
        raise ValueError(f"hours must be an integer from 1 to {MAX_WINDOW_HOURS}, not {hours!r}")
    return hours


def anchored_window(df: DataFrame, hours: int = 24, anchor: str = "earliest") -> DataFrame:
    """Rows whose ``event_time`` lies in the first (or last) ``hours`` hours of the data.

    ``earliest`` keeps ``min ≤ t ≤ min + hours``, both ends closed; ``latest``
    keeps ``max − hours ≤ t ≤ max``. The anchor is one scalar subquery, so no
    join is needed. Rows without a time are dropped.
    """
    check_hours(hours)
    timed = df.where(F.col("event_time").isNotNull())
    span = F.expr(f"INTERVAL '{hours}' HOUR")
    if anchor == "earliest":
        lo = timed.select(F.min("event_time")).scalar()
        return timed.where((F.col("event_time") >= lo) & (F.col("event_time") <= lo + span))
    if anchor == "latest":
        hi = timed.select(F.max("event_time")).scalar()
        return timed.where((F.col("event_time") <= hi) & (F.col("event_time") >= hi - span))
    raise ValueError("anchor must be 'earliest' or 'latest'")


def kpi_summary(current: DataFrame) -> DataFrame:
    """Row count, fraud count, fraud rate and mean amount in one pass; zeros when empty."""
    agg = current.agg(
        F.count(F.lit(1)).alias("total_count"),
        F.count_if(_flagged()).alias("fraud_count"),
        F.avg("amt").alias("avg_amount"),
    )
    return agg.select(
        "total_count",
        "fraud_count",
        fraud_rate(F.col("fraud_count"), F.col("total_count")).alias("fraud_rate"),
        F.coalesce(F.col("avg_amount"), F.lit(0.0)).alias("avg_amount"),
    )


def hourly_series(current: DataFrame, hours: int = 24) -> DataFrame:
    """Total and flagged rows per clock hour inside the anchored window."""
    kept = anchored_window(with_event_time(current), hours)
    return kept.groupBy(utc_trunc("event_time", "hour").alias("hour")).agg(*rate_aggs())


def hourly_fraud_rate(current: DataFrame, hours: int = 24) -> DataFrame:
    return with_rate(hourly_series(current, hours))


def hourly_counts_all(current: DataFrame) -> DataFrame:
    """Total and flagged rows per clock hour over the whole store."""
    timed = with_event_time(current).where(F.col("event_time").isNotNull())
    return timed.groupBy(utc_trunc("event_time", "hour").alias("hour")).agg(*rate_aggs())


def fraud_rate_by_attribute(current: DataFrame, attribute: str = "category") -> DataFrame:
    """Counts and rate per value of any store column; null values drop out."""
    if attribute not in current.columns:
        raise ValueError(f"unknown store column {attribute!r}")
    return with_rate(
        current.where(F.col(attribute).isNotNull())
        .groupBy(F.col(attribute).cast("string").alias("value"))
        .agg(*rate_aggs())
    )


def _ordered_groups(current: DataFrame, order: Column, labels: Sequence[tuple[int, str]],
                    order_name: str, label_name: str) -> DataFrame:
    """Counts per ordered group, every group present (empty ones with zeros).

    The group table is a literal of a handful of rows and the counts are
    aggregated before the join, so both sides are tiny.
    """
    spark = current.sparkSession
    counts = current.withColumn(order_name, order).where(F.col(order_name).isNotNull()) \
        .groupBy(order_name).agg(*rate_aggs())
    groups = spark.createDataFrame(list(labels), f"{order_name} int, {label_name} string")
    joined = groups.join(F.broadcast(counts), order_name, "left")
    return with_rate(
        joined.select(
            order_name,
            label_name,
            F.coalesce("total_count", F.lit(0)).cast("bigint").alias("total_count"),
            F.coalesce("fraud_count", F.lit(0)).cast("bigint").alias("fraud_count"),
        )
    )


def fraud_rate_by_amount_band(current: DataFrame) -> DataFrame:
    """Counts and rate by right-closed amount band; all four bands always present."""
    return _ordered_groups(
        current,
        amount_band_order("amt"),
        [(o, label) for o, label, _lo, _hi in AMOUNT_BANDS],
        "band_order",
        "amount_category",
    )


DEFAULT_AGE_EDGES: tuple[int, ...] = (25, 35, 45, 55, 65)


def age_group_labels(edges: Sequence[int]) -> list[tuple[int, str]]:
    """``under e0``, ``e0-(e1-1)``, ..., ``eN+`` for ascending integer edges."""
    labels = [(1, f"under {edges[0]}")]
    for i in range(1, len(edges)):
        labels.append((i + 1, f"{edges[i - 1]}-{edges[i] - 1}"))
    labels.append((len(edges) + 1, f"{edges[-1]}+"))
    return labels


def age_group_order(age: Column, edges: Sequence[int]) -> Column:
    expr = F.when(age < edges[0], F.lit(1))
    for i in range(1, len(edges)):
        expr = expr.when(age < edges[i], F.lit(i + 1))
    return expr.when(age.isNotNull(), F.lit(len(edges) + 1))


def fraud_by_age_group(current: DataFrame, edges: Sequence[int] = DEFAULT_AGE_EDGES) -> DataFrame:
    """Counts and rate by age at transaction time (year difference); every group present."""
    edges = list(edges)
    if edges != sorted(edges) or len(set(edges)) != len(edges):
        raise ValueError("age edges must be strictly ascending")
    age = age_at(parse_txn_time("trans_date_trans_time"), parse_dob("dob"))
    return _ordered_groups(current, age_group_order(age, edges), age_group_labels(edges),
                           "group_order", "age_group")


def fraud_by_time_of_day(current: DataFrame) -> DataFrame:
    """Counts and rate by night, morning, afternoon and evening; every slot present."""
    hour = utc_hour(parse_txn_time("trans_date_trans_time"))
    return _ordered_groups(
        current,
        time_of_day_order(hour),
        [(o, label) for o, label, _lo, _hi in TIME_OF_DAY_SLOTS],
        "slot_order",
        "time_of_day",
    )


def fraud_trend(current: DataFrame, unit: str = "day") -> DataFrame:
    """Counts and rate per UTC day or month over the whole store."""
    if unit not in ("day", "month"):
        raise ValueError("unit must be 'day' or 'month'")
    timed = with_event_time(current).where(F.col("event_time").isNotNull())
    return with_rate(timed.groupBy(utc_trunc("event_time", unit).alias("period")).agg(*rate_aggs()))


def amount_by_status(current: DataFrame) -> DataFrame:
    """Sum of amounts and row count per predicted status."""
    return current.groupBy(status_label("prediction").alias("status")).agg(
        F.sum("amt").alias("amount"), F.count(F.lit(1)).alias("n")
    )


DECOMPOSITION_DIMS = ("status", "city", "category", "day_of_week", "time_of_day")


def decomposition_tree(current: DataFrame) -> DataFrame:
    """Drill-down totals with a subtotal at every level (a ``ROLLUP``).

    ``level`` counts the leading dimensions that are grouped; a null value in
    the data is a group of its own, told apart from a rolled-up null by the
    grouping id.
    """
    t = parse_txn_time("trans_date_trans_time")
    dims = current.select(
        status_label("prediction").alias("status"),
        "city",
        "category",
        (F.weekday(utc_date(t)) + 1).alias("day_of_week"),
        time_of_day(utc_hour(t)).alias("time_of_day"),
        "amt",
        "prediction",
    )
    agg = dims.rollup(*DECOMPOSITION_DIMS).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("amt").alias("amount"),
        F.count_if(_flagged()).alias("fraud_count"),
        F.grouping_id().alias("_gid"),
    )
    return agg.select(
        (F.lit(len(DECOMPOSITION_DIMS)) - F.bit_count("_gid")).cast("int").alias("level"),
        *DECOMPOSITION_DIMS,
        "n",
        "amount",
        "fraud_count",
    )


def sliced_breakdown(
    current: DataFrame,
    months: Sequence[int] | None = None,
    filters: Mapping[str, Sequence[object]] | None = None,
    dims: Sequence[str] = ("category", "gender", "state"),
) -> DataFrame:
    """One slicer selection applied to several breakdowns at once.

    Each row is tagged once per dimension (an ``explode`` of a few structs),
    then one aggregation over ``(dim, value)`` computes every breakdown in a
    single shuffle.
    """
    df = current
    if months:
        month = F.month(utc_date(parse_txn_time("trans_date_trans_time")))
        df = df.where(month.isin([int(m) for m in months]))
    for col, allowed in (filters or {}).items():
        if col not in df.columns:
            raise ValueError(f"unknown store column {col!r}")
        df = df.where(F.col(col).isin(list(allowed)))
    for d in dims:
        if d not in df.columns:
            raise ValueError(f"unknown store column {d!r}")
    tagged = df.select(
        "prediction",
        F.explode(
            F.array(*[F.struct(F.lit(d).alias("dim"), F.col(d).cast("string").alias("value")) for d in dims])
        ).alias("_t"),
    ).select("_t.dim", "_t.value", "prediction")
    return with_rate(tagged.where(F.col("value").isNotNull()).groupBy("dim", "value").agg(*rate_aggs()))


def recent_order() -> list[Column]:
    """Newest first (null times last), then transaction id and model."""
    return [F.col("event_time").desc_nulls_last(), F.col("transaction_id").asc(), F.col("model").asc()]


def ranked_top(df: DataFrame, order: Sequence[Column], n: int) -> DataFrame:
    """The first ``n`` rows under a total order, with ``rank`` 1, 2, ...

    ``orderBy().limit()`` becomes a distributed top-k; the rank window then
    runs over at most ``n`` rows.
    """
    if n < 0:
        raise ValueError("n must be non-negative")
    top = df.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def recent_transactions(current: DataFrame, n: int = 100) -> DataFrame:
    """The newest ``n`` current predictions; the whole store is ordered before the cap."""
    ranked = ranked_top(with_event_time(current), recent_order(), n)
    return ranked.select("rank", *STORE_COLUMNS)


def transaction_search(
    current: DataFrame,
    cc_num: str | None = None,
    fraud_only: bool = False,
    merchant_pattern: str | None = None,
    min_amount: float | None = None,
    max_amount: float | None = None,
    limit: int = 100,
    literal: bool = False,
) -> DataFrame:
    """ANDed optional filters, newest first, the first ``limit`` matches ranked."""
    cond = F.lit(True)
    if cc_num is not None:
        cond = cond & (F.col("cc_num") == F.lit(str(cc_num)))
    if fraud_only:
        cond = cond & _flagged()
    if merchant_pattern:
        cond = cond & merchant_match("merchant", merchant_pattern, literal=literal)
    if min_amount is not None and min_amount > 0:
        cond = cond & (F.col("amt") >= F.lit(float(min_amount)))
    if max_amount is not None and max_amount < 1_000_000:
        cond = cond & (F.col("amt") <= F.lit(float(max_amount)))
    ranked = ranked_top(with_event_time(current.where(cond)), recent_order(), limit)
    return ranked.select("rank", *STORE_COLUMNS)


def transaction_feed(
    current: DataFrame, fraud_only: bool = False, hours: int | None = None, limit: int = 100
) -> DataFrame:
    """Newest transactions with a status label; fraud filter first, then the window."""
    df = with_event_time(current)
    if fraud_only:
        df = df.where(_flagged())
    if hours is not None:
        df = anchored_window(df, hours)
    ranked = ranked_top(df, recent_order(), limit)
    return ranked.select(
        "rank",
        "transaction_id",
        F.col("trans_date_trans_time").alias("time"),
        F.col("cc_num").alias("credit_card_number"),
        F.col("amt").alias("amount"),
        "merchant",
        "category",
        status_label("prediction").alias("status"),
    )


def transaction_detail(current: DataFrame, transaction_id: str | Column) -> DataFrame:
    """One transaction's fields as ``(position, field, value)`` rows.

    Of its current rows the one with the smallest model name is shown; when it
    is flagged a last row names the model that flagged it. Doubles are written
    in plain decimal form (``12.5``, ``3.0``), integers as digits.
    """
    tid = transaction_id if isinstance(transaction_id, Column) else F.lit(transaction_id)
    one = current.where(F.col("transaction_id") == tid)
    one = one.withColumn(
        "_rn", F.row_number().over(Window.partitionBy("transaction_id").orderBy("model"))
    ).where(F.col("_rn") == 1)
    types = dict(current.dtypes)
    pairs = [
        F.struct(
            F.lit(i + 1).alias("position"),
            F.lit(c).alias("field"),
            F.col(c).cast("string").alias("value"),
            F.lit(types[c] in ("double", "float")).alias("is_double"),
        )
        for i, c in enumerate(STORE_COLUMNS)
    ]
    reason = F.struct(
        F.lit(len(STORE_COLUMNS) + 1).alias("position"),
        F.lit("reason").alias("field"),
        F.concat(F.lit("Identified by model "), F.col("model")).alias("value"),
        F.lit(False).alias("is_double"),
    )
    items = F.when(_flagged(), F.array(*pairs, reason)).otherwise(F.array(*pairs))
    # The decimal rewrite runs once on the unpivoted value column, not per field.
    return one.select(F.inline(items)).select(
        F.col("position").cast("int"),
        "field",
        F.when(F.col("is_double"), double_text(F.col("value").cast("double")))
        .otherwise(F.col("value"))
        .alias("value"),
    )


def store_filtered_scan(
    current: DataFrame, columns: Sequence[str] | None = None, where: Mapping[str, object] | None = None
) -> DataFrame:
    """Current rows equal to every given value, with the chosen columns.

    Values travel as literals; a null never equals anything.
    """
    cols = list(columns or STORE_COLUMNS)
    for c in [*cols, *(where or {})]:
        if c not in STORE_COLUMNS:
            raise ValueError(f"unknown store column {c!r}")
    df = current
    for c, v in (where or {}).items():
        df = df.where(F.col(c) == F.lit(v))
    return df.select(*cols)


def fraud_report_rows(current: DataFrame, hours: int = 24) -> DataFrame:
    """Current rows inside the anchored window, the 23 store columns."""
    return anchored_window(with_event_time(current), hours).select(*STORE_COLUMNS)
