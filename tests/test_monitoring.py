"""Monitoring jobs against independent SQL, and on small made-up rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from txnrisk.operators import monitoring as O
from txnrisk.plans import monitoring as P


def test_card_windows_are_open_at_their_start(spark):
    times = ["2026-01-01 00:00:00", "2026-01-01 00:59:59", "2026-01-01 01:00:00", "2026-01-01 01:00:00",
             "2026-01-02 00:00:00", "2026-01-02 00:59:58", "no time"]
    amounts = [1.0, 2.0, 4.0, float("nan"), 16.0, -32.0, 64.0]
    rows = spark.createDataFrame([(str(i), "7", t, a) for i, (t, a) in enumerate(zip(times, amounts))],
                                 "transaction_id string, cc_num string, trans_date_trans_time string, amt double")
    found = {r.transaction_id: tuple(r)[3:] for r in O.card_velocity(rows).collect()}
    assert found == {
        "0": (1, 1.0, 1, 1.0), "1": (2, 3.0, 2, 3.0), "2": (3, 6.0, 4, 7.0), "3": (3, 6.0, 4, 7.0),
        "4": (1, 16.0, 4, 22.0), "5": (2, -16.0, 5, -10.0)}


def test_equal_inputs_do_not_drift(spark, sf0001):
    train = spark.read.parquet(f"{sf0001}/txn_train.parquet")
    assert {r.ks for r in O.input_drift(train, train).collect()} == {0.0}
    nothing = O.input_drift(train, train.limit(0)).collect()
    assert len(nothing) == 10 and all(r.ks is None and r.mean_live is None and r.n_live == 0 for r in nothing)


def test_equal_scores_are_flagged_together(spark):
    rows = [("A", 1, 0.0, [0.1, 0.9]), ("A", 0, 1.0, [0.1, 0.9]), ("A", 1, 1.0, [0.5, 0.5]), ("A", 0, 0.0, [0.9, 0.1]),
            ("A", 1, 1.0, None), ("B", 0, 0.0, [0.2, 0.8])]
    holdout = spark.createDataFrame(rows, "model string, is_fraud int, prediction double, probability array<double>")
    found = O.best_thresholds(holdout).collect()
    assert [tuple(r) for r in found] == [("A", 0.5, 2 / 3, 1.0, 0.8, 0.5)]


def test_alerts_are_held_against_the_topics_labels(spark, sf001):
    from tests.test_messages import _classify, _raw_messages

    latest = {}
    for partition, offset, timestamp, value in _raw_messages(sf001):
        reason, message = _classify(value)
        if reason is None:
            at = (timestamp, partition, offset)
            known = latest.get(message["trans_num"])
            if known is None or at > known[0]:
                latest[message["trans_num"]] = at, message.get("is_fraud")
    alerts = {tuple(r) for r in spark.read.parquet(f"{sf001}/alert_log.parquet").select("transaction_id", "model").collect()}
    expected = {}
    for key, (at, fraud) in latest.items():
        if fraud in (0, 1):
            for model in {m for _, m in alerts}:
                row = expected.setdefault((at[0].date(), model), [0, 0, 0, 0])
                raised = (key, model) in alerts
                for i, more in enumerate((1, fraud, raised, raised and fraud)):
                    row[i] += more
    found = {(r.day, r.model): r for r in P.live_alert_accuracy(spark, sf001).collect()}
    assert {k: list(r)[2:6] for k, r in found.items()} == expected
    for r in found.values():
        assert r.precision == (r.n_caught / r.n_alerts if r.n_alerts else None)
        assert r.recall == (r.n_caught / r.n_fraud if r.n_fraud else None)
