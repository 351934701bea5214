"""A manifest that proves of each row that it belongs to a table.

Rows are hashed, and runs of consecutive digests are hashed together until one
digest is left: first in each part of the table, then over the parts. The manifest
stores which children each digest was made from. A row's proof is found by
descending from the root: the digits of its rank say which child to follow, and the
children left aside are what a verifier needs to get from the row back to the root.

The records of 12 levels are stored together, so that a tree over billions of rows
is built and descended in three steps, and no task holds more than 4,096 nodes.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnrisk.llm.running import running_total
from txnrisk.llm.text import durable

FANOUT = 2
#: Levels of the tree that are stored together.
LEVELS = 12

_BLOCKS = ("key string, block bigint, size bigint, finished boolean, height int, top string, "
           "digests array<string>, children array<array<string>>")
_PATHS = [T.StructField(name, kind) for name, kind in (
    ("subroot", T.StringType()), ("before", T.ArrayType(T.StringType())), ("after", T.ArrayType(T.StringType())))]


def record_digest(*values: Column | str) -> Column:
    """SHA-256 (hex) of some values: ``-`` for null, else the UTF-8 length, a colon and the value as text."""
    def field(value: Column | str) -> Column:
        text = (F.col(value) if isinstance(value, str) else value).cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(field, values)), 256)


def _digest(nodes: list[str]) -> str:
    return hashlib.sha256("".join(nodes).encode()).hexdigest()


def _ranked(nodes: DataFrame, order: list[str]) -> DataFrame:
    """``nodes`` with their rank from 0 in their key's ``order`` and the key's size."""
    spread = durable(nodes.repartitionByRange("key", *order).withColumns(
        {"_part": F.spark_partition_id(), "_one": F.lit(1)}))
    sizes = durable(spread.groupBy("key").agg(F.count(F.lit(1)).alias("size")))
    ranked = running_total(spread, ["key"], F.col("_part"), order, "_one", "rank")
    return ranked.withColumn("rank", F.col("rank") - 1).drop("_part", "_one").join(sizes, "key")


def _block(nodes: pa.Table, levels: int) -> pa.Table:
    """The records of one block of up to ``levels`` levels, and the digest on top."""
    nodes = nodes.sort_by("rank")
    level, size = nodes["digest"].to_pylist(), nodes["size"][0].as_py()
    made, height = {}, 0
    # A block of a larger tree always has its full height, even if its last run is short.
    while len(level) > 1 or size > FANOUT**levels and height < levels:
        runs = [level[i : i + FANOUT] for i in range(0, len(level), FANOUT)]
        level = [_digest(run) for run in runs]
        made.update(zip(level, runs))
        height += 1
    return pa.table({
        "key": nodes["key"][:1], "block": pa.array([nodes["rank"][0].as_py() // FANOUT**levels], pa.int64()),
        "size": pa.array([size], pa.int64()), "finished": [size <= FANOUT**levels], "height": pa.array([height], pa.int32()), "top": level,
        "digests": pa.array([list(made)], pa.list_(pa.string())),
        "children": pa.array([list(made.values())], pa.list_(pa.list_(pa.string()))),
    })


def _blocks(nodes: DataFrame, levels: int) -> list[DataFrame]:
    """Blocks over ``nodes`` (key, rank, size, digest), then blocks over their tops, until each key has one top."""
    floors = []
    while True:
        made = nodes.select("key", "rank", "size", "digest").groupBy("key", F.floor(F.col("rank") / FANOUT**levels))
        floors.append(durable(made.applyInArrow(lambda block: _block(block, levels), _BLOCKS)))
        split = floors[-1].where("not finished")
        if split.isEmpty():
            return floors
        nodes = split.select("key", F.col("block").alias("rank"), F.ceil(F.col("size") / FANOUT**levels).alias("size"),
                             F.col("top").alias("digest"))


def _tops(floors: list[DataFrame]) -> DataFrame:
    """(key, digest) of each key's last digest."""
    tops = [floor.where("finished").select("key", F.col("top").alias("digest")) for floor in floors]
    found = tops[0]
    for more in tops[1:]:
        found = found.unionByName(more)
    return found


def _descend(requests: pa.Table, block: pa.Table) -> pa.Table:
    """``requests`` (rank, ...) with the siblings on the way from each node up to the root."""
    if not len(requests):
        block = block.slice(0, 0)
    before, after, subroots = [], [], []
    for row in block.to_pylist():
        children = dict(zip(row["digests"], row["children"]))
        for rank in requests["rank"].to_pylist():
            node, path = row["top"], []
            for level in reversed(range(row["height"])):
                run, digit = children[node], rank // FANOUT**level % FANOUT
                path.append(("".join(run[:digit]), "".join(run[digit + 1 :])))
                node = run[digit]
            path.reverse()
            before.append([left for left, _ in path] + row["before"])
            after.append([right for _, right in path] + row["after"])
            subroots.append(row["subroot"])
    texts = pa.list_(pa.string())
    return (requests.drop_columns(["block"]).append_column("subroot", pa.array(subroots, pa.string()))
            .append_column("before", pa.array(before, texts)).append_column("after", pa.array(after, texts)))


def _with_paths(requests: DataFrame, floors: list[DataFrame], above: DataFrame, levels: int) -> DataFrame:
    """``requests`` (key, rank, ...) with subroot, before and after; ``above`` has these for each key's top."""
    paths = None
    for at in reversed(range(len(floors))):
        blocks = floors[at].where("finished").join(above, "key")
        if paths is not None:
            blocks = blocks.unionByName(floors[at].where("not finished").join(
                paths.withColumnRenamed("rank", "block"), ["key", "block"]))
        asked = requests if at == 0 else floors[at - 1].where("not finished").select(
            "key", F.col("block").alias("rank"))
        asked = asked.withColumn("block", F.floor(F.col("rank") / FANOUT**levels))
        schema = T.StructType([*asked.drop("block").schema.fields, *_PATHS])
        paths = asked.groupBy("key", "block").cogroup(blocks.groupBy("key", "block")).applyInArrow(_descend, schema)
    return paths


def with_proofs(rows: DataFrame, id_col: str, part_col: str, leaf_col: str, levels: int = LEVELS) -> DataFrame:
    """``rows`` with subroot, root, and the siblings ``before`` and ``after`` each node from the leaf up to the root.

    Leaves ascend by id within a part (ties by digest), parts by their bytes, null
    first. Every two consecutive nodes become the digest of both, a last single one
    its own digest, until one is left. An empty table has no rows and no root.
    Columns of ``rows`` must not be called key, rank, size, subroot, root, before or after.
    """
    part = F.col(part_col).cast("string")
    leaves = durable(_ranked(rows.withColumn("key", F.coalesce(F.concat(F.lit("="), part), F.lit(""))), [id_col, leaf_col]))
    floors = _blocks(leaves.withColumn("digest", F.col(leaf_col)), levels)
    parts = _tops(floors).select(F.lit("").alias("key"), F.col("key").alias("part"), "digest")
    parts = durable(_ranked(parts, ["part"]))
    roof = _blocks(parts, levels)
    root = _tops(roof).select(F.col("digest").alias("root"))
    nothing = F.array().cast("array<string>")
    start = root.select(F.lit("").alias("key"), F.col("root").alias("subroot"), nothing.alias("before"), nothing.alias("after"))
    above = durable(_with_paths(parts.drop("size"), roof, start, levels).select(
        F.col("part").alias("key"), F.col("digest").alias("subroot"), "before", "after"))
    proven = _with_paths(leaves.drop("size"), floors, above, levels).drop("key", "rank")
    found = root.first()
    return proven.withColumn("root", F.lit(found.root if found else None).cast("string"))


def proof_digest() -> Column:
    """SHA-256 of all siblings of a proof, from the leaf up."""
    return F.sha2(F.concat_ws("", F.zip_with("before", "after", lambda left, right: F.concat(left, right))), 256)


def folded_root(leaf: str | Column) -> Column:
    """The root that follows from a leaf and the siblings of its proof."""
    leaf = F.col(leaf) if isinstance(leaf, str) else leaf
    siblings = F.arrays_zip("before", "after")
    return F.aggregate(siblings, leaf, lambda node, s: F.sha2(F.concat(s["before"], node, s["after"]), 256))


def verified_documents(docs: DataFrame, received: dict[str, str], levels: int = LEVELS) -> DataFrame:
    """For each document: leaf, subroot, root, proof_sha256, folded_root and verified.

    ``received`` names, for fields of a document, the columns that hold them as they
    arrived elsewhere; a document is verified if they lead to the same root. Null
    fields are hashed as null. Repeated rows have a leaf each.
    """
    fields = ["doc_id", "source", "lang", "n_chars", "text"]
    arrived = record_digest(*[received.get(field, field) for field in fields])
    unchanged = [F.col(column).eqNullSafe(F.col(field)) for field, column in received.items()]
    same = F.forall(F.array(F.lit(True), *unchanged), lambda x: x)
    leaves = docs.select("doc_id", "lang", record_digest(*fields).alias("leaf"), F.when(~same, arrived).alias("arrived"))
    folded = folded_root(F.coalesce("arrived", "leaf"))
    return with_proofs(leaves, "doc_id", "lang", "leaf", levels).select(
        "doc_id", "leaf", "subroot", "root", proof_digest().alias("proof_sha256"), folded.alias("folded_root")
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
