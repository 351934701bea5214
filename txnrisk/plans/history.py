"""Jobs over the labelled transaction history: loading, profiling, quality
checks and the fraud-versus-legitimate comparisons of the exploration job.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.functions.columns import parse_txn_time
from txnrisk.functions.schema import HISTORY_COLUMNS
from txnrisk.operators import explore as E
from txnrisk.operators.daily_profile import SUMMARY_SCHEMA, daily_summaries, profile_to_date
from txnrisk.operators import profile as PR
from txnrisk.sources.store import read_log, write_batch
from txnrisk.sources.tables import (
    TEST_TABLE,
    TRAIN_TABLE,
    history_columns,
    history_with_order,
    labelled_history,
    parse_history_dates,
    parsed_history,
    read_table,
    trim_history_text,
    union_history,
)
from txnrisk.sources.workspace import fingerprint, run_stamp, shared_path


def history_csv_load(spark: SparkSession, root: str) -> DataFrame:
    """The training history as a CSV reader delivers it: index dropped, text trimmed.

    For CSV files use ``txnrisk.sources.tables.read_history_csv``; this job
    applies the same cleaning to the stored table.
    """
    return trim_history_text(history_columns(read_table(spark, root, TRAIN_TABLE)))


def history_union(spark: SparkSession, root: str) -> DataFrame:
    """Training then test history, every row kept, no index."""
    return union_history(read_table(spark, root, TRAIN_TABLE), read_table(spark, root, TEST_TABLE))


def profile_shape(spark: SparkSession, root: str) -> DataFrame:
    return PR.profile_shape(parsed_history(spark, root))


def profile_missing(spark: SparkSession, root: str) -> DataFrame:
    return PR.profile_missing(parsed_history(spark, root))


def profile_duplicates(spark: SparkSession, root: str) -> DataFrame:
    return PR.profile_duplicates(parsed_history(spark, root))


def profile_describe(spark: SparkSession, root: str) -> DataFrame:
    return PR.profile_describe(parsed_history(spark, root))


def profile_describe_approx(spark: SparkSession, root: str) -> DataFrame:
    return PR.profile_describe_approx(parsed_history(spark, root))


def profile_distinct(spark: SparkSession, root: str) -> DataFrame:
    return PR.profile_distinct(parsed_history(spark, root))


def profile_distinct_approx(spark: SparkSession, root: str) -> DataFrame:
    return PR.profile_distinct_approx(parsed_history(spark, root))


def daily_data_profile(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """Per day and column: rows, missing values and different values so far, to spot a broken feed.

    With ``base``, the folder of an earlier run, only rows behind the last ones read are
    read and summarised. They may belong to any day, as late rows do: summaries of a day add up.
    """
    base = base or shared_path(spark, "daily_profile", run_stamp())
    stored = read_log(spark, base, schema=SUMMARY_SCHEMA)
    progress = stored.groupBy("source").agg(F.max("last_row").alias("row"), F.max("batch_id").alias("batch")).collect()
    last = {r.source: r.row for r in progress}  # one row per table
    new = [read_table(spark, root, table).where(F.col("row_index") > last[table] if table in last else F.lit(True))
           .withColumn("source", F.lit(table)) for table in (TRAIN_TABLE, TEST_TABLE)]
    write_batch(daily_summaries(new[0].unionByName(new[1])), base, max((r.batch + 1 for r in progress), default=0))
    return profile_to_date(read_log(spark, base, schema=SUMMARY_SCHEMA))


def sample_rows(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """The first ``n`` history rows in file order (training file first)."""
    ordered = parse_history_dates(history_with_order(spark, root))
    return PR.sample_rows(ordered, n).select(F.col("rank").cast("int"), *HISTORY_COLUMNS)


def amount_percentile(spark: SparkSession, root: str, p: float = 0.99) -> DataFrame:
    return PR.amount_percentile(history_union(spark, root), p)


def amount_percentile_approx(spark: SparkSession, root: str, p: float = 0.99) -> DataFrame:
    return PR.amount_percentile_approx(history_union(spark, root), p)


def history_quality_check(spark: SparkSession, root: str, quarantine: str | None = None) -> DataFrame:
    """Rows breaking a basic rule, per table, written to a quarantine table.

    Each run writes a new quarantine table, partitioned by source table,
    under ``quarantine`` (default: the shared ``quarantine/history`` folder);
    the returned frame reads it back.
    """
    issues = PR.quality_issues(read_table(spark, root, TRAIN_TABLE), TRAIN_TABLE).unionByName(
        PR.quality_issues(read_table(spark, root, TEST_TABLE), TEST_TABLE)
    )
    parent = quarantine or shared_path(spark, "quarantine", "history", fingerprint(root))
    target = f"{parent.rstrip('/')}/{run_stamp()}"
    issues.write.partitionBy("table").parquet(target)
    return spark.read.parquet(target).select("table", "row_index", "issue")


def class_balance(spark: SparkSession, root: str) -> DataFrame:
    return E.class_balance(labelled_history(spark, root))


def amount_histogram_by_class(spark: SparkSession, root: str, cap: float = 1000.0, bins: int = 25) -> DataFrame:
    return E.amount_histogram_by_class(labelled_history(spark, root), cap, bins)


def gender_share_by_class(spark: SparkSession, root: str) -> DataFrame:
    return E.gender_share_by_class(labelled_history(spark, root))


def age_density_by_class(spark: SparkSession, root: str, as_of_year: int | None = None) -> DataFrame:
    """Kernel density of age per class; age is counted as of ``as_of_year``
    (default: the current UTC year, as the exploration job does)."""
    year = as_of_year if as_of_year is not None else datetime.now(timezone.utc).year
    return E.age_density_by_class(labelled_history(spark, root), year)


def category_share_by_class(spark: SparkSession, root: str) -> DataFrame:
    return E.category_share_by_class(labelled_history(spark, root))


def hour_share_by_class(spark: SparkSession, root: str) -> DataFrame:
    return E.hour_share_by_class(labelled_history(spark, root))


def weekday_share_by_class(spark: SparkSession, root: str) -> DataFrame:
    return E.weekday_share_by_class(labelled_history(spark, root))


def month_share_by_class(spark: SparkSession, root: str) -> DataFrame:
    return E.month_share_by_class(labelled_history(spark, root))


def category_share_diff(spark: SparkSession, root: str) -> DataFrame:
    return E.category_share_diff(labelled_history(spark, root))


def category_risk_ranking(spark: SparkSession, root: str) -> DataFrame:
    return E.category_risk_ranking(E.category_share_diff(labelled_history(spark, root)))


def exploration_report(spark: SparkSession, root: str, as_of_year: int | None = None,
                       output: str | None = None) -> DataFrame:
    """The whole exploration job: union, parse, profile, compare the classes.

    The labelled history is materialised once (a reliable checkpoint in the
    shared folder) and every section reads it. Each section's table is
    written under ``output`` (default: a shared ``exploration`` folder) and
    the job returns one row per section with its row count and location.
    """
    from txnrisk.sources.workspace import ensure_checkpoint_dir

    ensure_checkpoint_dir(spark)
    year = as_of_year if as_of_year is not None else datetime.now(timezone.utc).year
    ordered = parse_history_dates(history_with_order(spark, root)).checkpoint(eager=True)
    hist = ordered.select(*HISTORY_COLUMNS)
    labelled = hist.where(F.col("is_fraud").isNotNull()).withColumn("event_time", F.col("trans_date_trans_time"))
    sections: dict[str, DataFrame] = {
        "profile_shape": PR.profile_shape(hist),
        "profile_missing": PR.profile_missing(hist),
        "profile_duplicates": PR.profile_duplicates(hist),
        "profile_describe": PR.profile_describe(hist),
        "profile_distinct": PR.profile_distinct(hist),
        "sample_rows": PR.sample_rows(ordered, 5).select("rank", *HISTORY_COLUMNS),
        "class_balance": E.class_balance(labelled),
        "amount_p99": PR.amount_percentile(hist, 0.99),
        "amount_histogram_by_class": E.amount_histogram_by_class(labelled),
        "gender_share_by_class": E.gender_share_by_class(labelled),
        "age_density_by_class": E.age_density_by_class(labelled, year),
        "category_risk_ranking": E.category_risk_ranking(E.category_share_diff(labelled)),
        "hour_share_by_class": E.hour_share_by_class(labelled),
        "weekday_share_by_class": E.weekday_share_by_class(labelled),
        "month_share_by_class": E.month_share_by_class(labelled),
    }
    base = f"{(output or shared_path(spark, 'exploration', fingerprint(root))).rstrip('/')}/{run_stamp()}"
    rows = []
    for name, df in sections.items():
        path = f"{base}/{name}"
        df.write.parquet(path)
        rows.append((name, spark.read.parquet(path).count(), path))
    return spark.createDataFrame(rows, "section string, rows bigint, path string")


def labelled_with_time(spark: SparkSession, root: str) -> DataFrame:
    """Labelled history with the parsed transaction time in ``event_time``."""
    return labelled_history(spark, root).withColumn("event_time", parse_txn_time("trans_date_trans_time"))
