"""Streaming jobs: stream equals batch, restarts and replays add nothing."""

from __future__ import annotations

from tests.oracle import normalise
from txnrisk.functions.schema import STORE_SCHEMA
from txnrisk.operators.monitoring import live_figures


def _rows(df, cols):
    return normalise([tuple(r) for r in df.select(*cols).collect()])


def test_an_empty_store_has_a_total(spark):
    empty = spark.createDataFrame([], STORE_SCHEMA)
    assert [tuple(r) for r in live_figures(empty).collect()] == [("total", "all", 0, 0, 0.0, 0.0)]
