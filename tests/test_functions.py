"""Boundary cases of the column functions and model helpers on small made-up rows."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from txnrisk.functions import columns as C
from txnrisk.operators.features import class_weights
from txnrisk.operators import profile as PR
from txnrisk.operators.reports import kpi_summary, fraud_rate_by_amount_band
from txnrisk.functions.schema import STORE_COLUMNS


def _one(spark, expr, schema="x double", rows=((1.0,),)):
    return [r[0] for r in spark.createDataFrame(list(rows), schema).select(expr.alias("v")).collect()]


def test_haversine_known_distances(spark):
    df = spark.createDataFrame([(0.0, 0.0, 0.0, 0.0), (0.0, 0.0, 1.0, 0.0), (0.0, 0.0, 0.0, 180.0)],
                               "a double, b double, c double, d double")
    got = [r[0] for r in df.select(C.haversine_km("a", "b", "c", "d")).collect()]
    assert got[0] == 0.0
    assert round(got[1], 4) == 111.1949
    assert round(got[2], 4) == 20015.0868


def test_amount_bands_are_right_closed(spark):
    rows = [(0.0,), (100.0,), (100.01,), (500.0,), (1000.0,), (1000.01,), (float("nan"),), (None,), (-5.0,)]
    got = _one(spark, C.amount_band_order("x"), rows=rows)
    assert got == [None, 1, 2, 2, 3, 4, None, None, None]


def test_time_parsing_is_strict(spark):
    rows = [("2019-01-01 00:00:00",), ("2025-02-31 10:00:00",), ("2025-09-05",), ("2025-12-19T15:35:29",),
            ("",), (None,), ("not a date",)]
    got = _one(spark, C.parse_txn_time("x"), "x string", rows)
    assert got[0] is not None and all(v is None for v in got[1:])


def test_calendar_and_age(spark):
    df = spark.createDataFrame([("2019-01-01 10:00:00", "2000-12-31")], "t string, d string")
    t = C.parse_txn_time("t")
    r = df.select(C.day_of_week_sunday1(t), C.weekday_monday0(t), C.age_at(t, C.parse_dob("d")),
                  C.utc_hour(t)).first()
    assert tuple(r) == (3, 1, 19, 10)


def test_merchant_match(spark):
    got = _one(spark, C.merchant_match("x", "a.c"), "x string", [("ABC",), (None,), ("xyz",)])
    assert got == [True, False, False]
    lit = _one(spark, C.merchant_match("x", "a.c", literal=True), "x string", [("A.C shop",), ("ABC",)])
    assert lit == [True, False]


def test_alert_type_and_risk_score(spark):
    rows = [(0.0,), (1000.0,), (1000.01,), (2000.0,), (5000.0,), (-100.0,)]
    types = _one(spark, C.alert_type("x"), rows=rows)
    scores = _one(spark, C.risk_score("x"), rows=rows)
    assert types == ["SUSPECTED_FRAUD", "SUSPECTED_FRAUD", "HIGH_VALUE_FRAUD", "HIGH_VALUE_FRAUD",
                     "HIGH_VALUE_FRAUD", "SUSPECTED_FRAUD"]
    assert [round(s, 6) for s in scores] == [0.8, 0.9, 0.900001, 1.0, 1.0, 0.79]


def test_alert_id_is_stable_and_per_model(spark):
    df = spark.createDataFrame([("t1", "GBT"), ("t1", "RF")], "transaction_id string, model string")
    ids = [r[0] for r in df.select(C.alert_id()).collect()]
    assert ids[0] != ids[1]
    assert all(len(i) == 36 and [len(p) for p in i.split("-")] == [8, 4, 4, 4, 12] for i in ids)


def test_double_text_plain_decimal(spark):
    rows = [(12.5,), (3.0,), (1.0e7,), (12345678.9,), (1.0e-4,), (-2.5e20,)]
    got = _one(spark, C.double_text("x"), rows=rows)
    assert got == ["12.5", "3.0", "10000000.0", "12345678.9", "0.0001", "-250000000000000000000.0"]


def test_class_weights_law_and_missing_class():
    w = class_weights({0: 8, 1: 2})
    assert w == {0: 0.625, 1: 2.5}
    assert 8 * w[0] == 2 * w[1] == 5.0
    with pytest.raises(ValueError, match="fraud"):
        class_weights({0: 10})


def test_empty_store_kpis_are_zero(spark):
    empty = spark.createDataFrame([], ", ".join(
        f"{c} {'double' if c in ('amt', 'lat', 'long', 'merch_lat', 'merch_long') else 'int' if c in ('zip', 'city_pop', 'prediction') else 'bigint' if c == 'unix_time' else 'string'}"
        for c in STORE_COLUMNS))
    assert tuple(kpi_summary(empty).first()) == (0, 0, 0.0, 0.0)
    bands = fraud_rate_by_amount_band(empty).collect()
    assert [r["band_order"] for r in bands] == [1, 2, 3, 4] and all(r["total_count"] == 0 for r in bands)


def test_exact_percentile_interpolates(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,), (float("nan"),)], "amt double")
    (p, v), = PR.amount_percentile(df, 0.99).collect()
    assert p == 0.99 and math.isclose(v, 9.79)


def test_quality_rules_on_made_up_rows(spark):
    # Made-up history rows: a repeat, a conflicting id and broken values.
    from txnrisk.functions.schema import HISTORY_FIELDS
    base = {n: None for n, _ in HISTORY_FIELDS}
    good = {**base, "trans_date_trans_time": "2025-01-01 00:00:00", "dob": "1990-01-01", "amt": 5.0,
            "is_fraud": 0, "trans_num": "a", "cc_num": 1, "unix_time": 1}
    rows = [
        {"row_index": 0, **good},
        {"row_index": 1, **good},
        {"row_index": 2, **good, "amt": 6.0},
        {"row_index": 3, **good, "trans_num": "b", "amt": float("nan"), "dob": "0000-00-00",
         "trans_date_trans_time": "2025-02-30 00:00:00", "is_fraud": None},
    ]
    schema = "row_index bigint, " + ", ".join(f"`{n}` {t.simpleString()}" for n, t in HISTORY_FIELDS)
    df = spark.createDataFrame([tuple(r[c] for c in ["row_index"] + [n for n, _ in HISTORY_FIELDS]) for r in rows],
                               schema)
    got = {(r["row_index"], r["issue"]) for r in PR.quality_issues(df, "t").collect()}
    assert got == {
        (1, "repeated_row"), (0, "conflicting_id"), (1, "conflicting_id"), (2, "conflicting_id"),
        (3, "bad_time"), (3, "bad_dob"), (3, "missing_amount"), (3, "missing_label"),
    }


def test_distance_is_null_without_a_coordinate(spark):
    rows = spark.createDataFrame([(0.0, 0.0, 0.0, 180.0), (None, 0.0, 1.0, 1.0), (0.0, 0.0, 1.0, None), (0.0, float("nan"), 1.0, 1.0)],
                                 "a double, b double, c double, d double")
    found = [r[0] for r in rows.select(C.haversine_km("a", "b", "c", "d")).collect()]
    assert abs(found[0] - math.pi * 6371) < 1e-6 and found[1:3] == [None, None] and math.isnan(found[3])
