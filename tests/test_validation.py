"""Replayed training months and the choice of a tree depth."""

from __future__ import annotations

import pytest

from txnrisk.operators import models as M
from txnrisk.plans import validation as V
from txnrisk.plans.modeling import model_dir


def _history(spark, root, folder, train, test):
    """A smaller history: the rows of both tables that meet the conditions."""
    for name, condition in (("txn_train", train), ("txn_test", test)):
        spark.read.parquet(f"{root}/{name}.parquet").where(condition).write.parquet(f"{folder}/{name}.parquet")
    return folder


OCTOBER, NOVEMBER, DECEMBER = 1_790_812_800, 1_793_491_200, 1_796_083_200


def test_backtest_knows_only_the_past(spark, sf001, scratch_dir):
    until_november = _history(spark, sf001, scratch_dir + "/a", "true", f"unix_time >= {OCTOBER} and unix_time < {DECEMBER}")
    october = _history(spark, sf001, scratch_dir + "/b", "true", f"unix_time >= {OCTOBER} and unix_time < {NOVEMBER}")
    both, first = V.monthly_backtest(spark, until_november).collect(), V.monthly_backtest(spark, october).collect()
    assert [r.month for r in both] == ["2026-10", "2026-11"] and both[:1] == first
    assert both[1].n_before == both[0].n_before + both[0].n_rows
    for r in both:
        assert r.n_caught <= min(r.n_flagged, r.n_fraud) and 0 <= r.auc <= 1


def test_backtest_needs_both_classes(spark, sf001, scratch_dir):
    calm = _history(spark, sf001, scratch_dir, "is_fraud = 0", f"unix_time >= {DECEMBER}")
    with pytest.raises(ValueError, match="no fraud"):
        V.monthly_backtest(spark, calm)


def test_deepest_useful_tree_is_chosen_and_saved(spark, sf001, scratch_dir):
    root = _history(spark, sf001, scratch_dir, "true", "false")
    rows = V.tune_random_forest(spark, root, depths=(1, 4), folds=2).collect()
    assert [r.max_depth for r in rows] == [1, 4]
    best = max(rows, key=lambda r: (r.cv_auc, -r.max_depth))
    assert [r.chosen for r in rows] == [r is best for r in rows]
    assert [r.test_auc is not None for r in rows] == [r is best for r in rows]
    saved = M.load(model_dir(spark, root) + "/tuned", "RF").stages[-1]
    assert saved.getMaxDepth() == best.max_depth
    assert max(tree.depth for tree in saved.trees) <= best.max_depth
