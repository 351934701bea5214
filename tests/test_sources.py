"""File round trips: history CSV, decoded topic, prediction-store export."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from txnrisk.functions.schema import HISTORY_COLUMNS
from txnrisk.operators.features import FEATURE_COLUMNS, align_features, timestamps_to_epoch
from txnrisk.sources.tables import read_history_csv, read_table, trim_history_text


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
        return True
    return a == b


def test_history_csv_round_trip(spark, sf0001, scratch_dir):
    train = read_table(spark, sf0001, "txn_train").orderBy("row_index")
    path = scratch_dir + "/history_csv"
    train.withColumnRenamed("row_index", "_c0").coalesce(1).write.option("header", True).csv(path)
    expected = trim_history_text(train.select(*HISTORY_COLUMNS)).collect()
    got_rows = read_history_csv(spark, path).collect()
    assert len(got_rows) == len(expected)
    assert read_history_csv(spark, path).columns == HISTORY_COLUMNS
    for g, e in zip(got_rows, expected):
        for c in HISTORY_COLUMNS:
            assert _same(g[c], e[c]), (c, g[c], e[c])


def test_align_features_adds_only_missing(spark):
    df = spark.createDataFrame([(5.0, 1.0)], "amt double, lat double")
    out = align_features(df)
    assert set(FEATURE_COLUMNS) <= set(out.columns)
    row = out.first()
    assert row["amt"] == 5.0 and row["lat"] == 1.0 and row["distance"] == 0.0


def test_timestamps_to_epoch(spark):
    df = spark.createDataFrame([("2024-01-01 00:00:00",)], "t string").select(
        F.to_timestamp("t").alias("a"), F.to_timestamp_ntz("t").alias("b"), F.lit(1).alias("c")
    )
    row = timestamps_to_epoch(df).first()
    assert row["a"] == 1704067200 and row["c"] == 1
    assert dict(timestamps_to_epoch(df).dtypes)["b"] == "bigint"
