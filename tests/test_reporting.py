"""Reporting jobs against independent DuckDB statements over the same tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same, normalise, spark_rows
from txnrisk.plans import reporting as P
from txnrisk.plans import reporting_sql as S

CASES = [
    ("predictions_current", S.PREDICTIONS_CURRENT_SQL),
    ("kpi_summary", S.KPI_SUMMARY_SQL),
    ("hourly_series", S.HOURLY_SERIES_SQL),
    ("hourly_fraud_rate", S.HOURLY_FRAUD_RATE_SQL),
    ("fraud_rate_by_category", S.FRAUD_RATE_BY_CATEGORY_SQL),
    ("fraud_rate_by_amount_band", S.FRAUD_RATE_BY_AMOUNT_BAND_SQL),
    ("anchored_time_window", S.ANCHORED_TIME_WINDOW_SQL),
    ("recent_transactions", S.RECENT_TRANSACTIONS_SQL),
    ("transaction_search", S.TRANSACTION_SEARCH_SQL),
    ("transaction_feed", S.TRANSACTION_FEED_SQL),
    ("store_filtered_scan", S.STORE_FILTERED_SCAN_SQL),
    ("amount_by_status", S.AMOUNT_BY_STATUS_SQL),
    ("fraud_by_age_group", S.FRAUD_BY_AGE_GROUP_SQL),
    ("fraud_by_time_of_day", S.FRAUD_BY_TIME_OF_DAY_SQL),
    ("fraud_trend", S.FRAUD_TREND_SQL),
    ("decomposition_tree", S.DECOMPOSITION_TREE_SQL),
    ("sliced_breakdown", S.SLICED_BREAKDOWN_SQL),
    ("alert_generation", S.ALERT_GENERATION_SQL),
    ("recent_alerts", S.RECENT_ALERTS_SQL),
    ("batch_counts", S.BATCH_COUNTS_SQL),
    ("fraud_report_export", S.FRAUD_REPORT_EXPORT_SQL),
    ("prediction_store_compaction", S.PREDICTION_STORE_COMPACTION_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql(spark, sf001, name, sql):
    assert_same(getattr(P, name)(spark, sf001), sql, sf001)


@pytest.mark.parametrize("name,sql", CASES[:8], ids=[c[0] for c in CASES[:8]])
def test_report_matches_sql_on_odd_rows(spark, odd, name, sql):
    assert_same(getattr(P, name)(spark, odd), sql, odd)


def test_compaction_merges_later_writes(spark, sf0001, scratch_dir):
    log = P.prediction_log(spark, sf0001)
    half = log.selectExpr("percentile(write_id, 0.5)").first()[0]
    # One key of the first half is written again with another date and then without a readable one.
    moved = log.orderBy("write_id").limit(1).withColumn("write_id", F.lit(10**9)).withColumn(
        "trans_date_trans_time", F.lit("2030-01-01 00:00:00"))
    lost = moved.withColumn("write_id", F.lit(10**9 + 1)).withColumn("trans_date_trans_time", F.lit("soon"))
    parts = {"first": log.where(F.col("write_id") <= half), "moved": log.unionByName(moved),
             "lost": log.unionByName(moved).unionByName(lost)}
    earlier = None
    for name, part in parts.items():
        part.write.parquet(f"{scratch_dir}/{name}/prediction_log.parquet")
        target = f"{scratch_dir}/{name}-compacted"
        merged = P.prediction_store_compaction(spark, f"{scratch_dir}/{name}", target, earlier)
        whole = P.prediction_store_compaction(spark, f"{scratch_dir}/{name}")
        assert sorted(map(str, merged.collect())) == sorted(map(str, whole.collect()))
        assert merged.agg(F.sum("n_writes")).first()[0] == part.count()
        for report in (P.predictions_current, P.kpi_summary, P.hourly_series):
            assert normalise(spark_rows(report(spark, target))) == normalise(
                spark_rows(report(spark, f"{scratch_dir}/{name}")))
        earlier = target


def test_dashboard_has_every_view(spark, sf001):
    views = {r["view"]: r["rows"] for r in P.dashboard_refresh(spark, sf001).collect()}
    assert views["kpi_summary"] == 1
    assert views["transaction_detail"] in (23, 24)
    assert views["recent_alerts"] <= 10
