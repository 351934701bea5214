"""How far a fraud model can be trusted: replayed training months and a cross-validated tree depth."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.operators import evaluate as EV
from txnrisk.operators import features as FE
from txnrisk.operators import models as M
from txnrisk.plans.modeling import model_dir
from txnrisk.sources.tables import TRAIN_TABLE, history_with_order, read_table
from txnrisk.sources.workspace import run_stamp, shared_path

FOREST = "RF"


def _month_start(shift: int = 0):
    """Epoch seconds at which the month of ``unix_time`` (UTC), moved by ``shift`` months, starts."""
    day = F.date_from_unix_date(F.floor(F.col("unix_time") / 86_400).cast("int"))
    return F.unix_date(F.add_months(F.trunc(day, "month"), shift)).cast("bigint") * 86_400


@contextmanager
def reused_rows(history: DataFrame, *keys: str) -> Iterator[DataFrame]:
    """Labelled rows with ``keys`` and all that models read, held because many models are fitted and tried on them."""
    rows = FE.with_own_inputs(history).select("amt", "category", FE.LABEL, *keys, *FE.OWN_INPUTS)
    rows = M.spread(rows, history.count()).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield rows
    finally:
        rows.unpersist()


def monthly_backtest(spark: SparkSession, root: str) -> DataFrame:
    """For each month of the test history, fit the random forest on all earlier months and score the month.

    Fails with a clear error if the earlier months lack fraud or legitimate rows.
    """
    history = history_with_order(spark, root).where("is_fraud is not null")
    months = history.where("source = 1").select(
        _month_start().alias("start"), _month_start(1).alias("end")).distinct().orderBy("start").collect()  # one a month
    base, results = shared_path(spark, "backtest", run_stamp()), []
    with reused_rows(history, "unix_time") as history:
        for month in months:
            with M.prepared(history.where(F.col("unix_time") < month.start)) as past:
                model, n_before = M.fit(FOREST, past), past.n_rows
            rows = history.where((F.col("unix_time") >= month.start) & (F.col("unix_time") < month.end))
            path = f"{base}/{month.start}"
            M.p1(model.transform(rows)).select("is_fraud", "prediction", "p1").write.parquet(path)
            scored = spark.read.parquet(path)
            counts, area = EV.confusion_counts(scored, by=None).first(), EV.exact_auc(scored, "p1").first()
            results.append((month.start, n_before, sum(counts), counts.tp + counts.fn, counts.tp + counts.fp, counts.tp, area.auc))
    found = spark.createDataFrame(
        results, "start bigint, n_before bigint, n_rows bigint, n_fraud bigint, n_flagged bigint, n_caught bigint, auc double")
    month = F.date_format(F.date_from_unix_date((F.col("start") / 86_400).cast("int")), "yyyy-MM")
    return found.select(month.alias("month"), *found.columns[1:])


def tune_random_forest(spark: SparkSession, root: str, depths: Sequence[int] = (3, 5, 10), folds: int = 3) -> DataFrame:
    """Choose the forest's depth by cross-validation on the training part, then check it on the test part.

    Rows sharing a ``trans_num`` stay in one fold. A fold counts only if it and the rest
    both hold both classes. The chosen model is saved as the current one of the ``tuned`` folder.
    """
    train, test = M.split_history(read_table(spark, root, TRAIN_TABLE))
    # Other digits of the hash than those that split off the test part.
    fold = F.conv(F.substring(F.md5("trans_num"), 9, 8), 16, 10).cast("bigint") % folds
    areas: dict[int, list[float]] = {depth: [] for depth in depths}
    with reused_rows(train.withColumn("fold", fold), "fold") as train:
        sizes = {(r.fold, r.is_fraud): r["count"] for r in train.groupBy("fold", FE.LABEL).count().collect()}
        usable = [k for k in range(folds) if all(
            (k, c) in sizes and any((other, c) in sizes for other in range(folds) if other != k) for c in (0, 1))]
        for k in usable:
            with M.prepared(train.where(F.col("fold") != k)) as rest:
                for depth in depths:
                    model = M.fit(FOREST, rest, maxDepth=depth)
                    scored = M.p1(model.transform(train.where(F.col("fold") == k)))
                    areas[depth].append(EV.exact_auc(scored, "p1").first().auc)
        means = {depth: sum(found) / len(found) if found else None for depth, found in areas.items()}
        chosen = min(means, key=lambda depth: (-(means[depth] or 0.0), depth))
        with M.prepared(train) as rows:
            model = M.fit(FOREST, rows, maxDepth=chosen)
    M.save(model, model_dir(spark, root) + "/tuned", FOREST)
    area = EV.exact_auc(M.p1(model.transform(test)), "p1").first().auc
    return spark.createDataFrame(
        [(depth, mean, depth == chosen, area if depth == chosen else None) for depth, mean in means.items()],
        "max_depth int, cv_auc double, chosen boolean, test_auc double")
