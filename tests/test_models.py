"""Model invariants: weights, save and reload, equal vectors, held-out quality."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from txnrisk.plans import modeling as P


def test_weights_balance_classes(spark, sf001):
    rows = P.class_weights(spark, sf001).collect()
    n = sum(r["n"] for r in rows)
    for r in rows:
        assert abs(r["n"] * r["class_weight"] - n / 2) < 1e-6


def test_reloaded_model_predicts_identically(spark, sf001):
    out = P.model_save_reload(spark, sf001, names=("RF",))
    diff = out.where((F.col("prediction_before") != F.col("prediction_after"))
                     | (F.col("p1_before") != F.col("p1_after")))
    assert out.count() == spark.read.parquet(f"{sf001}/txn_test.parquet").count()
    assert diff.count() == 0


def test_batch_scoring_probabilities_sum_to_one(spark, sf001):
    scored = P.batch_score_history(spark, sf001, model="RF")
    bad = scored.where(F.abs(F.col("probability")[0] + F.col("probability")[1] - 1.0) > 1e-9)
    assert bad.count() == 0
    assert scored.count() == spark.read.parquet(f"{sf001}/txn_test.parquet").count()


def test_held_out_auc_above_chance(spark):
    import os

    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    metrics = {r["Model"]: r for r in P.train_all(spark, root, names=("RF",)).collect()}
    assert metrics["RandomForest"]["AUC"] > 0.7


def test_only_a_better_model_is_promoted(spark, sf001):
    from txnrisk.operators import models as M

    found = {r.candidate: r for r in P.retrain_and_promote(spark, sf001).collect()}
    latest = spark.read.parquet(f"{sf001}/txn_test.parquet").where("unix_time >= 1793491200 and is_fraud is not null")
    assert {(r.n_rows, r.n_fraud) for r in found.values()} == {(latest.count(), latest.where("is_fraud = 1").count())}
    better = found["challenger"].auc > found["current"].auc
    assert (found["challenger"].live, found["current"].live) == (better, not better)
    live = P.live_models(spark, sf001)["GBT"]
    auc = P.EV.exact_auc(M.p1(live.transform(latest)), "p1").first().auc
    assert auc == max(r.auc for r in found.values())


def test_held_out_rows_are_scored_once(spark, sf0001):
    """Every labelled row of the test part has one prediction, 1 exactly where P(1) exceeds one half."""
    held_out = P.train_logistic_regression(spark, sf0001)
    assert held_out.columns == ["row_index", "is_fraud", "prediction", "probability"]
    expected = P.train_test_split(spark, sf0001).where("split = 'test'").join(
        spark.read.parquet(f"{sf0001}/txn_train.parquet").where("is_fraud is not null").select("row_index"), "row_index")
    assert held_out.count() == expected.count()
    assert held_out.where("(prediction = 1) != (probability[1] > 0.5)").count() == 0


def test_reasons_add_up_to_the_score(spark, sf001):
    from txnrisk.operators.features import FEATURE_COLUMNS
    from txnrisk.plans import modeling

    flagged = {r.row_index: r.probability[1] for r in modeling.batch_score_history(spark, sf001).where("prediction = 1").collect()}
    reasons = {}
    for row in modeling.fraud_reasons(spark, sf001).collect():
        reasons.setdefault(row.row_index, []).append(row)
    assert flagged and reasons.keys() == flagged.keys()
    for key, rows in reasons.items():
        rows.sort(key=lambda r: r["rank"])
        assert {r.feature for r in rows} == set(FEATURE_COLUMNS) and [r["rank"] for r in rows] == list(range(1, 15))
        assert [(-r.contribution, r.feature) for r in rows] == sorted((-r.contribution, r.feature) for r in rows)
        assert abs(rows[0].base + sum(r.contribution for r in rows) - rows[0].raw_score) < 1e-9
        assert abs(1 / (1 + math.exp(-2 * rows[0].raw_score)) - flagged[key]) < 1e-9 and rows[0].probability == flagged[key]


def test_rows_are_not_shuffled_to_derive_features(spark, sf0001):
    """Each row meets its category's mean where it is; a shuffle would put a frequent category into one task."""
    from txnrisk.operators.features import TransactionFeatures

    history = spark.read.parquet(f"{sf0001}/txn_train.parquet")
    plan = TransactionFeatures(groupCol="category", impute=True).fit(history).transform(history)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_large_partitions_are_dealt_out_before_fitting(spark, monkeypatch):
    from txnrisk.operators import models as M

    monkeypatch.setattr(M, "ROWS_PER_TASK", 100)
    rows = M.spread(spark.range(1_000).coalesce(1), 1_000)
    sizes = [r["count"] for r in rows.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 1_000 and max(sizes) < 250
    assert M.spread(spark.range(50).coalesce(1), 50).rdd.getNumPartitions() == 1
