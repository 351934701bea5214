"""Split, weights, features and rule-model metrics against DuckDB statements."""

from __future__ import annotations

import pytest

from tests.oracle import assert_same
from txnrisk.plans import modeling as P
from txnrisk.plans import modeling_sql as S

CASES = [
    ("train_test_split", S.TRAIN_TEST_SPLIT_SQL),
    ("class_weights", S.CLASS_WEIGHTS_SQL),
    ("amount_vs_category_avg", S.AMOUNT_VS_CATEGORY_AVG_SQL),
    ("feature_table", S.FEATURE_TABLE_SQL),
    ("confusion_counts", S.CONFUSION_COUNTS_SQL),
    ("eval_accuracy", S.EVAL_ACCURACY_SQL),
    ("eval_weighted_f1", S.EVAL_WEIGHTED_F1_SQL),
    ("fraud_class_metrics", S.FRAUD_CLASS_METRICS_SQL),
    ("eval_auc", S.EVAL_AUC_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_modeling_matches_sql(spark, sf001, name, sql):
    assert_same(getattr(P, name)(spark, sf001), sql, sf001)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_modeling_matches_sql_on_odd_rows(spark, odd, name, sql):
    assert_same(getattr(P, name)(spark, odd), sql, odd)


def test_binned_auc_close_to_exact(spark, sf001):
    exact = P.eval_auc(spark, sf001).first()
    approx = P.eval_auc_approx(spark, sf001).first()
    assert (approx["n_pos"], approx["n_neg"]) == (exact["n_pos"], exact["n_neg"])
    assert abs(approx["auc_est"] - exact["auc"]) <= 0.01
