"""Jobs that watch the topic and the alerts, against plain Python over the same rows."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from txnrisk.functions.schema import TOPIC_SCHEMA
from txnrisk.operators.topic import joined_stretches, message_stretches
from txnrisk.streaming import watch as W

START = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def _messages(spark, rows):
    """Made-up messages: (partition, offset, seconds after the start, JSON fields)."""
    return spark.createDataFrame(
        [(None, json.dumps(value).encode(), "t", p, o, START + dt.timedelta(seconds=s), 0) for p, o, s, value in rows], TOPIC_SCHEMA)


def _found(df):
    return {r.partition: tuple(r)[2:] for r in df.collect()}


def _completeness(rows):
    found = {}
    for p in {r[0] for r in rows}:
        at = sorted((o, s) for q, o, s, _ in rows if q == p)
        steps = [b[0] - a[0] - 1 for a, b in zip(at, at[1:])]
        found[p] = (len(at), at[0][0], at[-1][0], sum(steps), sum(s > 0 for s in steps),
                    max((float(b[1] - a[1]) for a, b in zip(at, at[1:])), default=None))
    return found


ROWS = [(p, o, (o * 37) % 100 + o, {}) for p in (0, 1) for o in range(3, 60) if o % 7 and not 20 < o < 33] + [(2, 9, 5, {})]


@pytest.mark.parametrize("offsets", [1, 4, 1000])
def test_gaps_and_silences_do_not_depend_on_stretches(spark, offsets):
    stretches = message_stretches(_messages(spark, ROWS), offsets)
    whole = joined_stretches(stretches, "topic", "partition").drop("first_time", "last_time")
    assert _found(whole) == _completeness(ROWS)


def test_topic_is_read_in_bounded_batches_and_resumed(spark, scratch_dir):
    topic, base = f"{scratch_dir}/txn_messages.parquet", scratch_dir + "/run"
    early = [r for r in ROWS if r[1] < 40]
    # The later offsets come first in the folder, so neither names nor times give the order.
    _messages(spark, early[::-1]).coalesce(1).write.parquet(topic)
    assert _found(W.topic_completeness(spark, scratch_dir, base, batch_offsets=10)) == _completeness(early)
    _messages(spark, ROWS[len(ROWS) // 2:]).where("offset >= 40").union(
        _messages(spark, ROWS).where("offset >= 40 and partition = 0")).write.mode("append").parquet(topic)
    assert _found(W.topic_completeness(spark, scratch_dir, base, batch_offsets=10)) == _completeness(ROWS)
    stored = spark.read.parquet(base + "/stretches")
    widest = stored.groupBy("batch_id", "partition").agg((F.max("last_offset") - F.min("first_offset")).alias("width"))
    assert widest.agg(F.max("width")).first()[0] < 10 and stored.agg(F.sum("n_messages")).first()[0] == len(ROWS)


def _incidents(alerts, messages, gap_hours=24):
    """``alerts``: (transaction, model) pairs; ``messages``: (timestamp, partition, offset, value text or null)."""
    first = {}
    for at, partition, offset, text in sorted(messages, key=lambda m: m[:3]):
        try:
            value = json.loads(text)
        except (TypeError, ValueError):
            continue
        if isinstance(value, dict) and isinstance(value.get("trans_num"), str):
            first.setdefault(value["trans_num"], (at, value))
    cards = {}
    for key in {t for t, _ in alerts} & set(first):
        at, value = first[key]
        if value.get("cc_num") is not None:
            amount = value.get("amt") or 0.0
            cards.setdefault(str(value["cc_num"]), []).append(
                (at, len({m for t, m in alerts if t == key}), 0.0 if amount != amount else amount))
    found = []
    for card, rows in cards.items():
        bursts = []
        for row in sorted(rows):
            if bursts and row[0] - bursts[-1][-1][0] <= dt.timedelta(hours=gap_hours):
                bursts[-1].append(row)
            else:
                bursts.append([row])
        found += [(card, b[0][0], b[-1][0], len(b), sum(r[1] for r in b), round(sum(r[2] for r in b), 4)) for b in bursts]
    return sorted(found)


def _result(df):
    return sorted((*tuple(r)[:5], round(r.total_amount, 4)) for r in df.collect())


@pytest.mark.parametrize("table,gap", [("sf001", 24), ("sf001", 3), ("odd", 24)])
def test_incidents_match_a_plain_count(spark, request, table, gap):
    root = request.getfixturevalue(table)
    alerts = [tuple(r) for r in spark.read.parquet(f"{root}/alert_log.parquet").select("transaction_id", "model").collect()]
    messages = [tuple(r) for r in spark.read.parquet(f"{root}/txn_messages.parquet").select(
        "timestamp", "partition", "offset", F.col("value").cast("string")).collect()]
    assert _result(W.alert_incidents(spark, root, gap)) == _incidents(alerts, messages, gap)


def test_incidents_follow_late_messages_and_alerts(spark, scratch_dir):
    base, hour = scratch_dir + "/run", 3600
    write = lambda rows: _messages(spark, rows).write.mode("append").parquet(f"{scratch_dir}/txn_messages.parquet")
    alert = lambda *rows: spark.createDataFrame(rows, "transaction_id string, model string").write.mode("append").parquet(
        f"{scratch_dir}/alert_log.parquet")
    found = lambda: [(r.cc_num, r.n_transactions, r.n_alerts, r.total_amount)
                     for r in W.alert_incidents(spark, scratch_dir, base=base).orderBy("cc_num", "started_at").collect()]
    write([(0, 5, 0, {"trans_num": "a", "cc_num": 7, "amt": 1.0}), (0, 6, 40 * hour, {"trans_num": "b", "cc_num": "7", "amt": 2.0}),
           (0, 7, hour, {"trans_num": "c", "cc_num": 7, "amt": 4.0})])
    alert(("a", "RF"), ("b", "RF"), ("a", "RF"))
    assert found() == [("7", 1, 1, 1.0), ("7", 1, 1, 2.0)]
    # An alert on a message read before, and one between both incidents, which joins them.
    alert(("c", "RF"), ("c", "LR"), ("d", "RF"))
    write([(0, 8, 20 * hour, {"trans_num": "d", "cc_num": 7, "amt": None})])
    assert found() == [("7", 4, 5, 7.0)]
    # Earlier deliveries that name another card arrive last.
    write([(0, i, -1, {"trans_num": t, "cc_num": 8, "amt": 1.0}) for i, t in enumerate("abcd")])
    assert found() == [("8", 4, 5, 4.0)]
