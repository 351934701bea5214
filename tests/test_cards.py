"""What the past of cards tells, on made-up rows and against plain Python."""

from __future__ import annotations

import unicodedata

import pytest

from txnrisk.operators import cards as C
from txnrisk.plans import monitoring as P

DAY = 86_400


@pytest.mark.parametrize("block_days", [1, 7, 10_000])
def test_past_of_a_purchase_ends_before_its_second(spark, block_days):
    nan = float("nan")
    rows = [(0, "a", 7, 0, 10.0, 0.0, 0.0), (1, "b", 7, 3600, 30.0, None, 0.0), (2, "c", 7, 3600, nan, 0.0, 1.0),
            (3, "d", 7, 9 * DAY, 5.0, 0.0, 2.0), (4, "a", 7, 5 * DAY, 99.0, 0.0, 0.0), (5, "e", 8, 50, None, 0.0, 0.0)]
    purchases = spark.createDataFrame(
        rows, "row_index long, trans_num string, cc_num long, unix_time long, amt double, merch_lat double, merch_long double")
    found = {r.row_index: tuple(r)[1:] for r in C.card_history_features(purchases, block_days).collect()}
    degree = pytest.approx(111.1949, abs=1e-3)
    assert found == {0: (0, None, None, None), 1: (1, 1.0, 3.0, None), 2: (1, 1.0, None, degree),
                     3: (3, 9 * 24 - 1.0, 0.25, degree), 5: (0, None, None, None)}


def _merchants(rows, days):
    first, used = {}, {}
    for card, _, at, fraud in rows:
        if fraud == 1:
            first[card] = min(at, first.get(card, at))
    for card, merchant, at, fraud in rows:
        name = unicodedata.normalize("NFC", merchant or "").casefold().strip()
        if name and fraud == 0 and (card not in first or at < first[card]):
            hit = card in first and first[card] - at <= days * DAY
            used.setdefault(name, {})[card] = used.get(name, {}).get(card, False) or hit
    return {name: (len(cards), sum(cards.values())) for name, cards in used.items()}


@pytest.mark.parametrize("table,days", [("sf001", 30), ("odd", 5)])
def test_merchants_match_a_plain_count(spark, request, table, days):
    root = request.getfixturevalue(table)
    rows = [tuple(r) for t in ("txn_train", "txn_test") for r in
            spark.read.parquet(f"{root}/{t}.parquet").select("cc_num", "merchant", "unix_time", "is_fraud").collect()]
    found = P.compromised_merchants(spark, root, days).collect()
    expected = _merchants(rows, days)
    assert {r.merchant: (r.n_cards, r.n_hit) for r in found} == expected
    usual = sum(h for _, h in expected.values()) / sum(n for n, _ in expected.values())
    for r in found:
        assert r.hit_rate == r.n_hit / r.n_cards and r.lift == pytest.approx(r.hit_rate / usual)


def test_spellings_are_one_merchant_and_no_fraud_gives_no_lift(spark):
    # Made-up spellings of one name: composed, decomposed, sharp s, outer blanks.
    names = ["Café Groß", " CAFÉ GROSS ", "", None]
    schema = "cc_num long, merchant string, unix_time long, is_fraud int"
    calm = spark.createDataFrame([(1, n, 5, 0) for n in names], schema)
    assert [tuple(r) for r in C.compromised_merchants(calm).collect()] == [("café gross", 1, 0, 0.0, None)]
    assert C.compromised_merchants(calm.limit(0)).collect() == []
