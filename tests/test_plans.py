"""Physical plans: no Python row evaluation, pruning and pushdown reach the scan."""

from __future__ import annotations

import pytest

from txnrisk.plans import history, messages, modeling, reporting


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


QUERIES = [
    (reporting, "kpi_summary"), (reporting, "decomposition_tree"), (reporting, "transaction_search"),
    (reporting, "alert_generation"), (history, "profile_describe"), (history, "amount_histogram_by_class"),
    (history, "category_risk_ranking"), (modeling, "feature_table"), (modeling, "eval_auc"),
    (messages, "message_decode"), (messages, "multi_model_scoring"),
]


@pytest.mark.parametrize("mod,name", QUERIES, ids=[q[1] for q in QUERIES])
def test_no_python_evaluation(spark, sf0001, mod, name):
    plan = _plan(getattr(mod, name)(spark, sf0001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_store_view_limits_rank_before_shuffle(spark, sf0001):
    df = reporting.kpi_summary(spark, sf0001)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_history_filters_and_columns_reach_scan(spark, sf0001):
    text = history.amount_histogram_by_class(spark, sf0001)._jdf.queryExecution().toString()
    assert "PushedFilters: [IsNotNull(is_fraud), IsNotNull(amt), LessThanOrEqual(amt,1000.0)]" in text
    assert "ReadSchema: struct<amt:double,is_fraud:int>" in text
