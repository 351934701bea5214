"""Message decoding and validation against a plain-Python reading of each message."""

from __future__ import annotations

import json
import math

import duckdb
import pytest

from txnrisk.functions.schema import HISTORY_FIELDS
from txnrisk.plans import messages as P


def _raw_messages(root):
    con = duckdb.connect()
    return con.execute(
        f"SELECT partition, \"offset\", \"timestamp\", value FROM read_parquet('{root}/txn_messages.parquet')"
    ).fetchall()


def _classify(value):
    if value is None or len(value) == 0:
        return "empty", None
    try:
        obj = json.loads(bytes(value).decode("utf-8"))
    except ValueError:
        return "malformed", None
    if not isinstance(obj, dict):
        return "malformed", None
    key = obj.get("trans_num")
    if not isinstance(key, str) or key.strip() == "":
        return "no_key", None
    return None, obj


def _field(obj, name, dtype):
    v = obj.get(name)
    if v is None:
        return None
    kind = dtype.typeName()
    if name == "cc_num":
        return str(v) if not isinstance(v, bool) else None
    if kind == "string":
        return v if isinstance(v, str) else None
    if kind in ("integer", "long"):
        return v if isinstance(v, int) and not isinstance(v, bool) else None
    if kind == "double":
        return float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None
    return v


def _norm(x):
    if isinstance(x, float) and math.isnan(x):
        return "NaN"
    return x


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_decode_and_rejects_match_python(spark, folder, request):
    root = request.getfixturevalue(folder)
    expected_valid, expected_bad = {}, {}
    for part, off, _ts, value in _raw_messages(root):
        reason, obj = _classify(value)
        if reason:
            expected_bad[(part, off)] = reason
        else:
            expected_valid[(part, off)] = tuple(_norm(_field(obj, n, t)) for n, t in HISTORY_FIELDS)
    got_valid = {
        (r[0], r[1]): tuple(_norm(x) for x in r[2:]) for r in P.message_decode(spark, root).collect()
    }
    got_bad = {(r["partition"], r["offset"]): r["reason"] for r in P.message_rejects(spark, root).collect()}
    assert got_bad == expected_bad
    assert got_valid.keys() == expected_valid.keys()
    for k, v in expected_valid.items():
        assert got_valid[k] == v, k


def test_clean_fill_zero_fills_numbers_only(spark, odd):
    decoded = {(r[0], r[1]): r for r in P.message_decode(spark, odd).collect()}
    cleaned = P.stream_clean_fill(spark, odd).collect()
    assert len(cleaned) == len(decoded)
    numeric = ["amt", "zip", "lat", "long", "city_pop", "unix_time", "merch_lat", "merch_long", "is_fraud"]
    for r in cleaned:
        before = decoded[(r["partition"], r["offset"])]
        for c in numeric:
            v = r[c]
            assert v is not None and not (isinstance(v, float) and math.isnan(v))
            b = before[c]
            if b is not None and not (isinstance(b, float) and math.isnan(b)):
                assert v == b
        for c in ["merchant", "city", "job", "trans_date_trans_time", "cc_num"]:
            assert r[c] == before[c]


def _rule(name, amt, unix_time):
    if amt is None or math.isnan(amt):
        return 0
    if name == "RULE_B":
        return int(amt > 1200)
    if unix_time is None:
        return 0
    s = math.fmod(unix_time, 86400)
    return int(amt > 700 and (s >= 79200 or s < 14400))


def test_multi_model_scoring_matches_python(spark, sf001):
    latest = {}
    for part, off, ts, value in _raw_messages(sf001):
        reason, obj = _classify(value)
        if reason:
            continue
        pos = (ts, part, off)
        key = obj["trans_num"]
        if key not in latest or pos > latest[key][0]:
            latest[key] = (pos, obj)
    expected = set()
    for key, (_pos, obj) in latest.items():
        amt = obj.get("amt")
        amt = 0.0 if amt is None or (isinstance(amt, float) and math.isnan(amt)) else float(amt)
        ut = obj.get("unix_time") or 0
        for m in ("RULE_A", "RULE_B"):
            expected.add((key, m, amt, _rule(m, amt, ut)))
    got = {
        (r["transaction_id"], r["model"], r["amt"], r["prediction"])
        for r in P.multi_model_scoring(spark, sf001).collect()
    }
    assert got == expected


def test_only_one_complete_json_object_is_a_message(spark):
    """The values here are made up."""
    from txnrisk.sources.messages import decode_all, reject_reason

    cases = {
        '{"trans_num":"x"},1] garbage': "malformed", '{"trans_num":"x"},1] }': "malformed",
        '{"trans_num":"x"},"end":1} ]': "malformed", '{"trans_num":"x"} garbage': "malformed",
        "{'trans_num':'q'}": "malformed", '[{"trans_num":"x"}]': "malformed", '"{a"': "malformed",
        '{"trans_num":3}': "no_key", "{}": "no_key", '{"trans_num":"x","trans_num":"y"}': None,
        '{"trans_num":"x","amt":NaN,"job":"[a]"} \n': None,
    }
    rows = spark.createDataFrame([(0, i, text.encode()) for i, text in enumerate(cases)], "partition int, offset bigint, value binary")
    assert [r[0] for r in rows.orderBy("offset").select(reject_reason()).collect()] == list(cases.values())
    read = decode_all(rows).where("trans_num is not null").orderBy("offset").collect()
    assert [r.trans_num for r in read] == ["3", "y", "x"]
