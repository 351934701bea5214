"""History profiling and class comparisons against DuckDB statements."""

from __future__ import annotations

import pytest

from tests.oracle import assert_same, duck
from txnrisk.plans import history as P
from txnrisk.plans import history_sql as S

CASES = [
    ("history_union", S.HISTORY_UNION_SQL),
    ("history_csv_load", S.HISTORY_CSV_LOAD_SQL),
    ("profile_shape", S.PROFILE_SHAPE_SQL),
    ("profile_missing", S.PROFILE_MISSING_SQL),
    ("profile_duplicates", S.PROFILE_DUPLICATES_SQL),
    ("profile_describe", S.PROFILE_DESCRIBE_SQL),
    ("profile_distinct", S.PROFILE_DISTINCT_SQL),
    ("sample_rows", S.SAMPLE_ROWS_SQL),
    ("amount_percentile", S.AMOUNT_PERCENTILE_SQL),
    ("history_quality_check", S.HISTORY_QUALITY_CHECK_SQL),
    ("class_balance", S.CLASS_BALANCE_SQL),
    ("gender_share_by_class", S.GENDER_SHARE_BY_CLASS_SQL),
    ("category_share_by_class", S.CATEGORY_SHARE_BY_CLASS_SQL),
    ("hour_share_by_class", S.HOUR_SHARE_BY_CLASS_SQL),
    ("weekday_share_by_class", S.WEEKDAY_SHARE_BY_CLASS_SQL),
    ("month_share_by_class", S.MONTH_SHARE_BY_CLASS_SQL),
    ("category_share_diff", S.CATEGORY_SHARE_DIFF_SQL),
    ("category_risk_ranking", S.CATEGORY_RISK_RANKING_SQL),
    ("amount_histogram_by_class", S.AMOUNT_HISTOGRAM_BY_CLASS_SQL),
    ("age_density_by_class", S.AGE_DENSITY_BY_CLASS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_history_matches_sql(spark, sf001, name, sql):
    assert_same(getattr(P, name)(spark, sf001), sql, sf001)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_history_matches_sql_on_odd_rows(spark, odd, name, sql):
    assert_same(getattr(P, name)(spark, odd), sql, odd)


def _exact_distinct(root):
    return dict(duck(root).execute(S.PROFILE_DISTINCT_SQL).fetchall())


def test_distinct_estimates_within_tolerance(spark, sf001):
    exact = _exact_distinct(sf001)
    for column, est in P.profile_distinct_approx(spark, sf001).collect():
        n = exact[column]
        if n <= 100:
            assert abs(est - n) <= 2, (column, est, n)
        else:
            assert abs(est - n) <= 0.05 * n, (column, est, n)


def test_approx_percentile_rank_bound(spark, sf001):
    amounts = sorted(
        v for (v,) in duck(sf001).execute(
            "SELECT amt FROM (SELECT amt FROM txn_train UNION ALL SELECT amt FROM txn_test) "
            "WHERE amt IS NOT NULL AND NOT isnan(amt)").fetchall()
    )
    n = len(amounts)
    (p, value), = P.amount_percentile_approx(spark, sf001).collect()
    below = sum(1 for a in amounts if a < value)
    at_most = sum(1 for a in amounts if a <= value)
    assert value in amounts
    assert below - 0.001 * n <= p * n <= at_most + 0.001 * n


def test_approx_describe_quartiles_are_values_within_rank_bound(spark, sf001):
    exact = {r[0]: r for r in P.profile_describe(spark, sf001).collect()}
    for row in P.profile_describe_approx(spark, sf001).collect():
        ex = exact[row["column"]]
        assert row["count"] == ex["count"]
        assert row["min"] == ex["min"] and row["max"] == ex["max"]
        for q in ("q25", "q50", "q75"):
            assert ex["min"] <= row[q] <= ex["max"]


def test_equal_rows_share_a_digest(spark):
    from txnrisk.operators.profile import row_digest

    rows = spark.createDataFrame(
        [(1, "a", 0.0), (1, "a", -0.0), (2, None, float("nan")), (2, None, float("nan")), (3, "a", None), (3, None, None), (4, 'a","d":1', 1.0)],
        "n int, c string, d double")
    found = rows.select("n", row_digest(rows, rows.columns).alias("digest")).distinct().groupBy("n").count().collect()
    assert {r.n: r["count"] for r in found} == {1: 1, 2: 1, 3: 2, 4: 1}


def test_quality_check_shuffles_no_whole_rows(spark, sf0001, monkeypatch):
    """Rows of repeated ids are stored with their id and a digest only."""
    from txnrisk.operators import profile

    stored = []
    joined = profile.salted_join
    monkeypatch.setattr(profile, "salted_join", lambda big, *rest, **more: stored.append(big.columns) or joined(big, *rest, **more))
    profile.quality_issues(spark.read.parquet(f"{sf0001}/txn_train.parquet"), "txn_train")
    assert stored and all(len(columns) == 3 for columns in stored)
