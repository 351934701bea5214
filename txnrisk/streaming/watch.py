"""Jobs that watch the topic and the alerts while they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.operators.incidents import INCIDENT_COLUMNS, alert_incidents as incidents_of
from txnrisk.operators.topic import STRETCH_SCHEMA, joined_stretches, message_stretches
from txnrisk.sources.messages import decode_fields, message_key
from txnrisk.sources.offsets import offset_stream
from txnrisk.sources.store import read_log, write_batch
from txnrisk.sources.tables import ALERT_LOG_TABLE, MESSAGES_TABLE, table_path
from txnrisk.sources.workspace import run_stamp, shared_path
from txnrisk.streaming.scoring import FILES_PER_BATCH, file_stream, topic_stream


def _stored_stretches(spark: SparkSession, base: str) -> DataFrame:
    return read_log(spark, base + "/stretches", schema=STRETCH_SCHEMA + ", batch_id bigint")


def topic_completeness(spark: SparkSession, root: str, base: str | None = None, batch_offsets: int = 1_000_000) -> DataFrame:
    """Per partition of the topic, messages read, offsets without a message and the longest silence.

    The topic is read by partition and offset, in batches of at most ``batch_offsets``
    offsets each. What a batch found and how far it read are one write, so with ``base``, the
    folder of an earlier run, reading goes on right after the last stored batch.
    """
    base = base or shared_path(spark, "topic_completeness", run_stamp())
    earlier = _stored_stretches(spark, base).groupBy("partition").agg(
        F.max("last_offset").alias("last"), F.max("batch_id").alias("batch")).collect()  # one row per partition
    first_batch = max((r.batch + 1 for r in earlier), default=0)
    stream = offset_stream(spark, table_path(root, MESSAGES_TABLE), batch_offsets, {r.partition: r.last + 1 for r in earlier})

    def store(batch: DataFrame, batch_id: int) -> None:
        write_batch(message_stretches(batch), base + "/stretches", first_batch + batch_id)

    query = stream.writeStream.foreachBatch(store).option("checkpointLocation", f"{base}/checkpoints/{run_stamp()}").start()
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    return joined_stretches(_stored_stretches(spark, base), "topic", "partition").drop("first_time", "last_time")


ALERTED_SCHEMA = (
    "transaction_id string, models array<string>, batch_id bigint, "
    "message struct<timestamp: timestamp, partition: int, offset: bigint, cc_num: string, amt: double>"
)


class _IncidentUpdates:
    """Per batch: store the alerts that met their message, then the incidents of the cards they touch."""

    def __init__(self, base: str, gap_hours: float):
        self.base = base
        self.gap_hours = gap_hours

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark, path = batch.sparkSession, self.base + "/alerted"
        write_batch(batch.groupBy("transaction_id").agg(
            F.collect_set("model").alias("models"), F.min("message").alias("message")), path, batch_id)
        log = read_log(spark, path, schema=ALERTED_SCHEMA).where(F.col("batch_id") <= batch_id)
        # An earlier delivery that arrives late can move a transaction from one card to another: both are touched.
        changed = log.where(F.col("batch_id") == batch_id).select("transaction_id")
        touched = log.join(changed, "transaction_id", "left_semi").select("message.cc_num").where("cc_num is not null").distinct()
        alerted = log.groupBy("transaction_id").agg(
            F.min("message").alias("message"), F.size(F.array_distinct(F.flatten(F.collect_list("models")))).alias("n_alerts"))
        current = alerted.select("message.cc_num", F.col("message.timestamp").alias("time"), "message.amt", "n_alerts")
        incidents = incidents_of(current.join(touched, "cc_num", "left_semi"), self.gap_hours)
        # A card that lost its only incident keeps a row without times, which hides the earlier one.
        write_batch(touched.join(incidents, "cc_num", "left"), self.base + "/incidents", batch_id)


INCIDENT_SCHEMA = ("cc_num string, started_at timestamp, ended_at timestamp, n_transactions bigint, n_alerts bigint, "
                   "total_amount double, batch_id bigint")


def stored_incidents(spark: SparkSession, base: str) -> DataFrame:
    """The incidents known so far: per card, those of the last batch that touched it."""
    log = read_log(spark, base + "/incidents", schema=INCIDENT_SCHEMA)
    last = log.groupBy("cc_num").agg(F.max("batch_id").alias("batch_id"))
    return log.join(last, ["cc_num", "batch_id"], "left_semi").where("started_at is not null").select(*INCIDENT_COLUMNS)


def alert_incidents(spark: SparkSession, root: str, gap: float = 24, base: str | None = None) -> DataFrame:
    """Group each card's alerts into incidents as alerts and messages arrive.

    An incident goes on while the next alerted transaction follows within ``gap`` hours.
    Alerts and messages may come in any order, so the join of both streams keeps all
    keys as its state; for a large topic, keep that state in Spark's RocksDB store. With
    ``base``, the folder of an earlier run, only new files are read.
    """
    base = base or shared_path(spark, "alert_incidents", run_stamp())
    path = table_path(root, ALERT_LOG_TABLE)
    reader = spark.readStream.schema(spark.read.parquet(path).schema).option("maxFilesPerTrigger", FILES_PER_BATCH)
    alerts = file_stream(reader, spark, path).select("transaction_id", "model")
    fields = decode_fields("value")
    messages = topic_stream(spark, table_path(root, MESSAGES_TABLE)).select(
        message_key().alias("transaction_id"),
        F.struct("timestamp", "partition", "offset", fields["cc_num"].alias("cc_num"), fields["amt"].alias("amt")).alias("message"),
    ).where("transaction_id is not null")
    query = (
        alerts.join(messages, "transaction_id").writeStream.foreachBatch(_IncidentUpdates(base, gap))
        .option("checkpointLocation", base + "/checkpoint").trigger(availableNow=True).start()
    )
    query.awaitTermination()
    return stored_incidents(spark, base)
