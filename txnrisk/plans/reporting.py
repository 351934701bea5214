"""Reporting jobs over the prediction store, one function per dashboard view.

Each job takes the Spark session and the folder holding the tables, reads the
``prediction_log`` write log, resolves it to the current store (last write per
transaction and model) and computes one view. ``dashboard_refresh`` computes
every view from one materialised copy of the current store.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.functions.schema import STORE_COLUMNS
from txnrisk.operators import alerts as A
from txnrisk.operators import reports as R
from txnrisk.sources.export import export_csv, read_csv_export
from txnrisk.sources.store import compacted, current_predictions
from txnrisk.sources.tables import PREDICTION_LOG_TABLE, read_table, table_path
from txnrisk.sources.workspace import fingerprint, run_stamp, shared_path


def prediction_log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, PREDICTION_LOG_TABLE)


def current_store(spark: SparkSession, root: str, model: str | None = None) -> DataFrame:
    return current_predictions(prediction_log(spark, root), model=model)


def predictions_current(spark: SparkSession, root: str) -> DataFrame:
    """The store as an upserted table: one row per key, its latest write.

    The log itself stays append-only; this view is computed on read.
    """
    return current_store(spark, root)


def kpi_summary(spark: SparkSession, root: str, model: str | None = None) -> DataFrame:
    return R.kpi_summary(current_store(spark, root, model))


def hourly_series(spark: SparkSession, root: str, hours: int = 24, model: str | None = None) -> DataFrame:
    return R.hourly_series(current_store(spark, root, model), hours)


def hourly_fraud_rate(spark: SparkSession, root: str, hours: int = 24, model: str | None = None) -> DataFrame:
    return R.hourly_fraud_rate(current_store(spark, root, model), hours)


def fraud_rate_by_category(
    spark: SparkSession, root: str, attribute: str = "category", model: str | None = None
) -> DataFrame:
    return R.fraud_rate_by_attribute(current_store(spark, root, model), attribute)


def fraud_rate_by_amount_band(spark: SparkSession, root: str, model: str | None = None) -> DataFrame:
    return R.fraud_rate_by_amount_band(current_store(spark, root, model))


def anchored_time_window(spark: SparkSession, root: str, hours: int = 24) -> DataFrame:
    """Current rows in the first ``hours`` hours after the earliest transaction time."""
    return R.anchored_window(R.with_event_time(current_store(spark, root)), hours).select(
        *STORE_COLUMNS, "event_time"
    )


def transaction_search(
    spark: SparkSession,
    root: str,
    cc_num: str | None = None,
    fraud_only: bool = False,
    merchant_pattern: str | None = None,
    min_amount: float | None = None,
    max_amount: float | None = None,
    limit: int = 100,
    literal: bool = False,
) -> DataFrame:
    return R.transaction_search(
        current_store(spark, root), cc_num, fraud_only, merchant_pattern, min_amount, max_amount, limit, literal
    )


def transaction_feed(
    spark: SparkSession, root: str, fraud_only: bool = False, hours: int | None = None, limit: int = 100
) -> DataFrame:
    return R.transaction_feed(current_store(spark, root), fraud_only, hours, limit)


def newest_flagged(current: DataFrame) -> Column:
    """The id of the newest flagged transaction, as a scalar subquery."""
    flagged = R.with_event_time(current.where(F.col("prediction") == 1))
    return flagged.orderBy(*R.recent_order()).limit(1).select("transaction_id").scalar()


def transaction_detail(spark: SparkSession, root: str, transaction_id: str | None = None) -> DataFrame:
    """Field/value pairs of one transaction.

    Without an id, the newest flagged transaction is shown (found by a scalar
    subquery, so nothing is collected to the driver).
    """
    current = current_store(spark, root)
    return R.transaction_detail(current, newest_flagged(current) if transaction_id is None else transaction_id)


def recent_transactions(spark: SparkSession, root: str, n: int = 100) -> DataFrame:
    return R.recent_transactions(current_store(spark, root), n)


def store_filtered_scan(
    spark: SparkSession,
    root: str,
    columns: Sequence[str] | None = None,
    where: Mapping[str, object] | None = None,
) -> DataFrame:
    return R.store_filtered_scan(current_store(spark, root), columns, where)


def amount_by_status(spark: SparkSession, root: str, model: str | None = None) -> DataFrame:
    return R.amount_by_status(current_store(spark, root, model))


def fraud_by_age_group(
    spark: SparkSession, root: str, edges: Sequence[int] = R.DEFAULT_AGE_EDGES, model: str | None = None
) -> DataFrame:
    return R.fraud_by_age_group(current_store(spark, root, model), edges)


def fraud_by_time_of_day(spark: SparkSession, root: str, model: str | None = None) -> DataFrame:
    return R.fraud_by_time_of_day(current_store(spark, root, model))


def fraud_trend(spark: SparkSession, root: str, unit: str = "day", model: str | None = None) -> DataFrame:
    return R.fraud_trend(current_store(spark, root, model), unit)


def decomposition_tree(spark: SparkSession, root: str, model: str | None = None) -> DataFrame:
    return R.decomposition_tree(current_store(spark, root, model))


def sliced_breakdown(
    spark: SparkSession,
    root: str,
    months: Sequence[int] | None = None,
    filters: Mapping[str, Sequence[object]] | None = None,
    dims: Sequence[str] = ("category", "gender", "state"),
) -> DataFrame:
    return R.sliced_breakdown(current_store(spark, root), months, filters, dims)


def alert_generation(spark: SparkSession, root: str) -> DataFrame:
    """Store an alert for every flagged current prediction and return the stored rows.

    Each run writes a folder of its own, so earlier results stay readable and
    never mix with later ones. Alert ids are the same in every run.
    """
    path = shared_path(spark, "alerts", run_stamp())
    A.alerts_from_predictions(current_store(spark, root)).write.parquet(path)
    return spark.read.parquet(path).select(*A.ALERT_COLUMNS)


def recent_alerts(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    return A.recent_alerts(A.alerts_from_predictions(current_store(spark, root)), n)


def notification_outbox(spark: SparkSession, root: str, enabled: bool = False) -> DataFrame:
    return A.notification_outbox(current_store(spark, root), enabled=enabled)


def batch_counts(spark: SparkSession, root: str) -> DataFrame:
    return A.batch_counts(prediction_log(spark, root))


def prediction_store_compaction(
    spark: SparkSession, root: str, folder: str | None = None, earlier: str | None = None
) -> DataFrame:
    """Write the store as one row per key, split by transaction date; return rows, flags and writes per date.

    ``folder`` becomes a tables folder whose ``prediction_log`` gives every view of
    the current store at less cost. ``earlier`` names the folder of the last
    run, to which only later writes are added. Each run writes a folder of its
    own, so reports on the last one go on undisturbed.
    """
    log = prediction_log(spark, root)
    before = None
    if earlier is not None:
        schema = compacted(log).schema
        before = spark.read.schema(schema).parquet(table_path(earlier, PREDICTION_LOG_TABLE))
    folder = folder or shared_path(spark, "compacted", run_stamp())
    path = table_path(folder, PREDICTION_LOG_TABLE)
    rows = compacted(log, before)
    # Gathers each date in few files; large dates are still written by several tasks.
    rows.hint("rebalance", "event_date").write.partitionBy("event_date").parquet(path)
    return spark.read.schema(rows.schema).parquet(path).groupBy("event_date").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col("prediction") == 1).alias("n_flagged"),
        F.sum("n_writes").alias("n_writes"))


def fraud_report_export(
    spark: SparkSession, root: str, hours: int = 24, folder: str | None = None
) -> DataFrame:
    """Write the anchored-window report as CSV with a header; return its rows.

    The file folder is named ``fraud_report_<yyyyMMdd_HHmmss>`` under
    ``folder`` (default: the shared ``reports`` folder).
    """
    rows = R.fraud_report_rows(current_store(spark, root), hours)
    target = folder or shared_path(spark, "reports")
    path = export_csv(rows, target)
    return read_csv_export(spark, path, rows.schema)


def dashboard_refresh(spark: SparkSession, root: str, hours: int = 24) -> DataFrame:
    """Refresh every dashboard view from one copy of the current store.

    The current store is computed once and checkpointed to the shared folder
    (reliable, lineage cut), then each view reads it. Each view is written
    as its own table under a new run folder; returns one row per view with
    its row count and location.
    """
    from txnrisk.sources.workspace import ensure_checkpoint_dir

    ensure_checkpoint_dir(spark)
    # A reliable checkpoint in the shared folder: every view below reads it,
    # and a lost executor recomputes nothing upstream of it.
    current = current_store(spark, root).checkpoint(eager=True)
    alerts = A.alerts_from_predictions(current)
    views: dict[str, DataFrame] = {
        "kpi_summary": R.kpi_summary(current),
        "hourly_fraud_rate": R.hourly_fraud_rate(current, hours),
        "fraud_rate_by_category": R.fraud_rate_by_attribute(current, "category"),
        "fraud_rate_by_amount_band": R.fraud_rate_by_amount_band(current),
        "transaction_feed": R.transaction_feed(current),
        "fraud_feed": R.transaction_feed(current, fraud_only=True, hours=hours, limit=50),
        "transaction_search": R.transaction_search(current, fraud_only=True),
        "transaction_detail": R.transaction_detail(current, newest_flagged(current)),
        "recent_alerts": A.recent_alerts(alerts),
    }

    base = f"{shared_path(spark, 'dashboard', fingerprint(root))}/{run_stamp()}"
    rows = []
    for name, df in views.items():
        path = f"{base}/{name}"
        df.write.parquet(path)
        rows.append((name, spark.read.parquet(path).count(), path))
    return spark.createDataFrame(rows, "view string, rows bigint, path string")
