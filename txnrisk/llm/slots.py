"""Shards of equal size through fixed virtual slots.

Records are hashed into some thousands of slots, which never change. A small map
says which shard holds each slot. The map is made from the bytes in each slot,
stored with a version, and edited when shards are rebalanced or added, so only the
slots that change their shard have to move.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnrisk.sources.tables import read_table
from txnrisk.sources.workspace import run_stamp, shared_path

SLOTS = 4096
RECORD_OVERHEAD = 16


@dataclass(frozen=True)
class SlotMap:
    """One version of the slot-to-shard map."""

    version: int
    shards: int
    shard_of: dict[int, int]

    def save(self, spark: SparkSession, folder: str) -> None:
        rows = [(self.version, self.shards, slot, shard) for slot, shard in sorted(self.shard_of.items())]
        table = spark.createDataFrame(rows, "version int, shards int, virtual_slot int, shard int")
        table.coalesce(1).write.parquet(f"{folder}/version={self.version}")

    @classmethod
    def load(cls, spark: SparkSession, folder: str, version: int) -> SlotMap:
        rows = spark.read.parquet(f"{folder}/version={version}").collect()  # one row per slot
        return cls(version, rows[0].shards, {r.virtual_slot: r.shard for r in rows})


def latest_map(spark: SparkSession, folder: str) -> SlotMap | None:
    """The newest version stored in ``folder``, if any."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [f.getPath().getName() for f in files.listStatus(path)] if files.exists(path) else []
    versions = [int(name.removeprefix("version=")) for name in names if name.startswith("version=")]
    return SlotMap.load(spark, folder, max(versions)) if versions else None


def first_map(slot_bytes: dict[int, int], shards: int, slots: int = SLOTS) -> SlotMap:
    """Slots dealt out from the heaviest, each to the lightest shard so far."""
    loads = [(0, 0, shard) for shard in range(shards)]
    shard_of = {}
    for slot in sorted(range(slots), key=lambda s: (-slot_bytes.get(s, 0), s)):
        size, held, shard = heapq.heappop(loads)
        shard_of[slot] = shard
        heapq.heappush(loads, (size + slot_bytes.get(slot, 0), held + 1, shard))
    return SlotMap(1, shards, shard_of)


def rebalanced(current: SlotMap, slot_bytes: dict[int, int], shards: int | None = None) -> SlotMap:
    """The next version: slots move from the heaviest shard to the lightest while that evens them out.

    ``shards`` may be larger than before; the new shards then start empty.
    """
    shards = max(shards or 0, current.shards)
    shard_of, held = dict(current.shard_of), defaultdict(list)
    for slot, shard in shard_of.items():
        held[shard].append(slot)
    load = [sum(slot_bytes.get(slot, 0) for slot in held[shard]) for shard in range(shards)]
    while True:
        heavy, light = max(range(shards), key=load.__getitem__), min(range(shards), key=load.__getitem__)
        gap = load[heavy] - load[light]
        fitting = [slot for slot in held[heavy] if 0 < slot_bytes.get(slot, 0) < gap]
        if not fitting:
            return SlotMap(current.version + 1, shards, shard_of)
        slot = min(fitting, key=lambda s: (abs(gap - 2 * slot_bytes[s]), s))
        held[heavy].remove(slot)
        held[light].append(slot)
        shard_of[slot] = light
        load[heavy] -= slot_bytes[slot]
        load[light] += slot_bytes[slot]


def in_slots(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", slots: int = SLOTS) -> DataFrame:
    """id, size (UTF-8 bytes plus the record's overhead), text_crc32 and virtual_slot of each row; null text is empty."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(
        F.col(id_col), (F.octet_length(text) + F.lit(RECORD_OVERHEAD)).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        # Rows without an id are spread by their text.
        F.pmod(F.xxhash64(id_col, F.when(F.col(id_col).isNull(), text)), F.lit(slots)).cast("int").alias("virtual_slot"))


def sharded(records: DataFrame, slot_map: SlotMap, slot_rows: dict[int, int], id_col: str = "doc_id") -> DataFrame:
    """``records`` with their shard and ``slot``, the record's place in the shard, gapless from 0."""
    rows, used = [], defaultdict(int)
    for virtual_slot, shard in sorted(slot_map.shard_of.items()):
        rows.append((virtual_slot, shard, used[shard]))
        used[shard] += slot_rows.get(virtual_slot, 0)
    places = records.sparkSession.createDataFrame(rows, "virtual_slot int, shard int, first bigint")
    in_slot = Window.partitionBy("virtual_slot").orderBy(id_col, "text_crc32")
    return (
        records.withColumn("number", F.row_number().over(in_slot))
        .join(F.broadcast(places), "virtual_slot")  # one row per slot
        .withColumn("slot", F.col("first") + F.col("number") - 1)
        .drop("first", "number")
    )


def shard_documents(docs: DataFrame, map_folder: str, shards: int = 40) -> DataFrame:
    """Each row's id, size, text_crc32, virtual_slot, shard, slot and map_version; shards are near equal in bytes.

    The newest slot map in ``map_folder`` is rebalanced for these rows and for
    ``shards``, if they are more, and saved as its next version; without one, a first
    map is made.
    """
    records = in_slots(docs)
    held = records.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("n")).collect()
    slot_bytes = {r.virtual_slot: r.bytes for r in held}
    current = latest_map(docs.sparkSession, map_folder)
    slot_map = rebalanced(current, slot_bytes, shards) if current else first_map(slot_bytes, shards)
    slot_map.save(docs.sparkSession, map_folder)
    placed = sharded(records, slot_map, {r.virtual_slot: r.n for r in held})
    return placed.withColumn("map_version", F.lit(slot_map.version))


def document_shards(spark: SparkSession, tables: str) -> DataFrame:
    """All documents in 40 shards of near equal bytes."""
    folder = shared_path(spark, "slot-maps", run_stamp())
    return shard_documents(read_table(spark, tables, "documents"), folder).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot", "map_version")
