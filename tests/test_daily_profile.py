"""The daily profile against exact counts, and added to in steps."""

from __future__ import annotations

import math
from collections import defaultdict

from txnrisk.functions.schema import HISTORY_COLUMNS
from txnrisk.plans.history import daily_data_profile


def test_profile_is_close_to_exact_counts(spark, odd):
    days = defaultdict(list)
    for table in ("txn_train", "txn_test"):
        for row in spark.read.parquet(f"{odd}/{table}.parquet").select(*HISTORY_COLUMNS).collect():
            days[row.unix_time // 86_400].append(row)
    found = {((r.day.toordinal() - 719_163), r.column): r for r in daily_data_profile(spark, odd).collect()}
    assert len(found) == len(days) * len(HISTORY_COLUMNS)
    missing = lambda v: v is None or isinstance(v, float) and math.isnan(v)
    for i, column in enumerate(HISTORY_COLUMNS):
        seen = set()
        for day in sorted(days):
            values = [row[i] for row in days[day]]
            seen.update(v for v in values if not missing(v))
            got = found[day, column]
            assert (got.n_rows, got.n_missing) == (len(values), sum(map(missing, values)))
            assert abs(got.n_distinct_to_date - len(seen)) <= 0.05 * len(seen)


def test_adding_rows_in_steps_equals_one_profile(spark, sf001, scratch_dir):
    tables = {t: spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("txn_train", "txn_test")}
    base = scratch_dir + "/store"
    for step, until in enumerate((500, 6000, 100_000)):
        root = f"{scratch_dir}/{step}"
        for name, rows in tables.items():
            rows.where(f"row_index % 1000000 < {until}").write.parquet(f"{root}/{name}.parquet")
        profile = daily_data_profile(spark, root, base)
    assert sorted(profile.collect()) == sorted(daily_data_profile(spark, sf001).collect())
    summaries = spark.read.parquet(base)
    # Each row was summarised once.
    assert summaries.where("column = 'amt'").selectExpr("sum(n_rows)").first()[0] == sum(t.count() for t in tables.values())
    assert summaries.select("batch_id").distinct().count() == 3
