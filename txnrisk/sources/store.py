"""Keyed stores on plain files: an append-only log read through a latest-row view.

A store write puts each micro-batch in a partition of its own (``batch_id``), so
rewriting a batch after a restart replaces that partition instead of adding rows. Readers resolve each key to its latest row
with one shuffle on the key. Keys such as ``(transaction_id, model)`` are close
to unique, so that shuffle has no hot partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnrisk.functions.columns import parse_txn_time, utc_date
from txnrisk.functions.schema import STORE_COLUMNS

PREDICTION_KEY = ("transaction_id", "model")
ALERT_KEY = ("alert_id",)


def latest_by_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep, per key, the first row under ``order`` (put the newest first).

    Spark plans a rank-limited window here (``WindowGroupLimit``), which trims
    rows before and after the shuffle on the key.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def current_predictions(log: DataFrame, model: str | None = None) -> DataFrame:
    """The prediction store as an upserted table: last write per (transaction, model).

    ``log`` is the write log with a ``write_id`` that increases in write order.
    With ``model`` only that model's rows are kept (the filter runs before the
    shuffle and reaches the Parquet scan).
    """
    if model is not None:
        log = log.where(F.col("model") == model)
    return latest_by_key(log, PREDICTION_KEY, [F.col("write_id").desc()]).select(*STORE_COLUMNS)


def compacted(log: DataFrame, earlier: DataFrame | None = None) -> DataFrame:
    """The last write per key with all its columns, ``n_writes`` (writes of the key) and ``event_date``.

    With ``earlier``, the result of the last run, only the writes after it are
    merged in, so the work follows the store's keys and not the whole log.
    """
    writes = log.withColumn("n_writes", F.lit(1).cast("bigint"))
    if earlier is not None:
        last = earlier.agg(F.max("write_id")).first()[0]
        if last is not None:
            writes = writes.where(F.col("write_id") > last)
        writes = earlier.drop("event_date").unionByName(writes)
    key = Window.partitionBy(*PREDICTION_KEY)
    latest = (
        writes.withColumn("_rn", F.row_number().over(key.orderBy(F.desc("write_id"))))
        .withColumn("n_writes", F.sum("n_writes").over(key))
        .where("_rn = 1").drop("_rn")
    )
    return latest.withColumn("event_date", utc_date(parse_txn_time("trans_date_trans_time")))


def write_batch(df: DataFrame, path: str, batch_id: int, fmt: str = "parquet") -> None:
    """Write one micro-batch as its own ``batch_id`` partition, replacing an earlier copy even if ``df`` is empty."""
    df.drop("batch_id").write.mode("overwrite").format(fmt).save(f"{path}/batch_id={int(batch_id)}")


def read_log(spark: SparkSession, path: str, fmt: str = "parquet", schema=None) -> DataFrame:
    """Read a batch-partitioned log. With ``schema``, a log that has no rows yet
    (missing folder, or only empty batches) reads as an empty table."""
    if schema is None:
        return spark.read.format(fmt).load(path)
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    has_batches = fs.exists(hpath) and any(
        st.isDirectory() and st.getPath().getName().startswith("batch_id=") for st in fs.listStatus(hpath)
    )
    if not has_batches:
        return spark.createDataFrame([], schema)
    return spark.read.format(fmt).schema(schema).load(path)


def read_current(
    spark: SparkSession, path: str, keys: Sequence[str], order: Sequence[Column], fmt: str = "parquet",
    schema=None,
) -> DataFrame:
    """Latest row per key of a batch-partitioned log."""
    return latest_by_key(read_log(spark, path, fmt, schema), keys, order)


def write_cassandra(df: DataFrame, keyspace: str, table: str) -> None:
    """Upsert into a Cassandra table (needs the Spark Cassandra connector on the classpath).

    Cassandra writes are upserts by primary key, so a replayed batch is harmless.
    """
    (
        df.write.format("org.apache.spark.sql.cassandra")
        .mode("append")
        .options(keyspace=keyspace, table=table)
        .save()
    )
