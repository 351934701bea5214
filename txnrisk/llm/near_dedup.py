"""Near-duplicate documents by bottom-k sketches and exact Jaccard similarity.

One hash function orders all word shingles. A document keeps its ``k`` smallest
hashes, and an inverted list per retained hash brings documents together. Documents
with equal shingle sets form one class, handled once, and each enters only the lists
of its rarest hashes: sets of size k that share t elements share one of them within
their k - t + 1 rarest (the prefix-filter principle).

* In a short list, pairs pass an estimate from the union of both sketches and are then
  confirmed on the full shingle sets, most promising ones first.
* A long list comes from many near copies of one text. Its documents are compared with
  each other where they are, through an index of their full sets, and only as many
  links leave the task as connect them. A document whose group is settled is not
  compared again, and lists too large for one task are compared block by block.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.llm.text import distinct, durable, hash_shingles, hash_words, sized_for_join
from txnrisk.sources.tables import read_table

SKETCH_SIZE = 24
#: Retained hashes that two documents at the similarity limit share, at least, in
#: all but about 1 of 100,000 cases (binomial tail for 24 draws at 0.8).
SHARED_AT_LEAST = 11
#: Members up to which a list is short.
SHORT_LIST = 32
#: Shingles of the documents that are compared in one task, on average.
SHINGLES_PER_BLOCK = 2_000_000


def _shingle_set(text: pa.StringScalar, width: int) -> np.ndarray:
    """The hashed shingles of one text, read from its Arrow batch without copies of the other texts."""
    words = hash_words(bytes(text.as_buffer() or b"").lower())  # lower() of bytes changes A-Z only
    return distinct(hash_shingles(words, width))


def _sketch_udf(width: int, k: int):
    @F.arrow_udf("n_shingles bigint, digest string, sketch array<bigint>")
    def sketch(texts: pa.Array) -> pa.Array:
        sizes, digests, sketches = [], [], []
        for text in texts:
            found = _shingle_set(text, width)
            sizes.append(len(found))
            digests.append(xxhash.xxh3_128_hexdigest(found.tobytes()) if len(found) else None)
            sketches.append(found[:k].astype(np.int64))
        return pa.StructArray.from_arrays(
            [pa.array(sizes, pa.int64()), pa.array(digests, pa.string()), pa.array(sketches, pa.list_(pa.int64()))],
            names=["n_shingles", "digest", "sketch"])

    return sketch


def _similar_udf(width: int, percent: int):
    def similar(a: pa.StringScalar, b: pa.StringScalar) -> bool:
        a, b = _shingle_set(a, width), _shingle_set(b, width)
        both = len(np.intersect1d(a, b, assume_unique=True))
        return both * 100 >= (len(a) + len(b) - both) * percent

    @F.arrow_udf("boolean")
    def compare(texts_a: pa.Array, texts_b: pa.Array) -> pa.Array:
        return pa.array(map(similar, texts_a, texts_b), pa.bool_())

    return compare


def _rare_lists(classes: DataFrame, percent: int) -> DataFrame:
    """(value, doc) rows: each document in the lists of its rarest retained hashes that others share."""
    size = F.size("sketch")
    # Small sets are kept whole and share at least `percent` of their elements with any partner.
    shared = F.when(F.col("n_shingles") * 100 <= SKETCH_SIZE * percent,
                    F.ceil(F.col("n_shingles") * percent / 100)).otherwise(SHARED_AT_LEAST)
    entries = classes.select("doc", size.alias("size"), (size - shared + 1).cast("int").alias("prefix"),
                             F.explode("sketch").alias("value"))
    lists = entries.groupBy("value").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    return (
        entries.join(lists, "value")
        .groupBy("doc", "size", "prefix")
        .agg(F.sort_array(F.collect_list(F.struct("members", "value"))).alias("common"))
        # Hashes that no other document has are the rarest and fill the prefix first.
        .withColumn("room", F.col("prefix") - (F.col("size") - F.size("common")))
        .where("room > 0")
        .select("doc", F.explode(F.expr("slice(common, 1, room)")).alias("entry"))
        .select("entry.value", "doc")
    )


def _union_estimate(a: Column, b: Column) -> Column:
    """Share of the union's smallest hashes that both sketches hold."""
    union = F.slice(F.array_sort(F.array_union(a, b)), 1, SKETCH_SIZE)
    return F.size(F.array_intersect(union, F.array_intersect(a, b))) / F.size(union)


def _promising_pairs(lists: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """(a, b, estimate) of documents that meet in a list and may be similar by size and sketch."""
    entries = lists.join(classes.select("doc", "n_shingles", "sketch"), "doc")
    side = lambda c: entries.select("value", F.col("doc").alias(c), F.col("sketch").alias(f"sketch_{c}"),
                                    F.col("n_shingles").alias(f"n_{c}"))
    estimate = _union_estimate(F.col("sketch_a"), F.col("sketch_b"))
    possible = (
        (F.col("a") < F.col("b"))
        & (F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * percent)
        & (estimate * SKETCH_SIZE >= SHARED_AT_LEAST)
    )
    return side("a").join(side("b"), "value").where(possible).groupBy("a", "b").agg(F.first(estimate).alias("estimate"))


def _confirmed(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs whose full shingle sets are similar enough."""
    pairs = durable(pairs.select("a", "b"))
    wanted = sized_for_join(pairs.select(F.explode(F.array("a", "b")).alias("doc")).distinct())
    # Texts travel instead of their sets: they compress, hashes do not.
    wanted_texts = texts.join(wanted, "doc", "left_semi")
    side = lambda c: wanted_texts.select(F.col("doc").alias(c), F.col("text").alias(f"text_{c}"))
    return (
        pairs.join(side("a"), "a").join(side("b"), "b")
        .where(_similar_udf(width, percent)("text_a", "text_b")).select("a", "b")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """(doc, component): the smallest id that each document of an edge table (a, b) can reach.

    Alternates two steps that hang a node's neighbours on the smallest of them,
    once for larger and once for smaller neighbours, until nothing changes. The
    number of rounds grows with the logarithm of the longest chain.
    """
    def hang(pairs: DataFrame) -> DataFrame:
        smallest = pairs.groupBy("node").agg(F.min("other").alias("least"))
        return pairs.join(smallest, "node")

    edges = durable(edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other"))
                    .where("node != other").distinct())
    state = None
    while True:
        both_ways = edges.unionByName(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
        larger = hang(both_ways).where("other > node").select(
            F.col("other").alias("node"), F.least("node", "least").alias("other"))
        smaller = hang(larger)
        edges = durable(
            smaller.select(F.col("other").alias("node"), F.col("least").alias("other"))
            .unionByName(smaller.select("node", F.col("least").alias("other")))
            .where("node != other").distinct()
        )
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("node").alias("doc"), F.col("other").alias("component"))
        state = now


def connecting_links(sets: list[np.ndarray], groups: np.ndarray, asked: np.ndarray, percent: int,
                     settled: bool = True) -> list[tuple[int, int]]:
    """Links (positions in ``sets``) that connect the groups of similar sets; links within a group add nothing.

    Only ``asked`` sets are compared with all others. Of those, a set is left out if it
    has joined the largest group (unless not ``settled``): what links that group to
    another one is found from the other one.
    """
    sizes, groups = np.array([len(s) for s in sets]), groups.copy()
    owners, values = np.repeat(np.arange(len(sets)), sizes), np.concatenate(sets)
    order = np.argsort(values, kind="stable")
    owners, values = owners[order], values[order]
    links, compared = [], np.zeros(len(sets), dtype=bool)

    def compare(x: int) -> None:
        compared[x] = True
        first, last = np.searchsorted(values, sets[x], "left"), np.searchsorted(values, sets[x], "right")
        counts = last - first
        at = np.arange(counts.sum()) + np.repeat(first - np.concatenate([[0], np.cumsum(counts)[:-1]]), counts)
        both = np.bincount(owners[at], minlength=len(sets))
        similar = np.flatnonzero(both * 100 >= (sizes[x] + sizes - both) * percent)
        for y in similar[np.unique(groups[similar], return_index=True)[1]]:
            if groups[y] != groups[x]:
                links.append((x, int(y)))
                groups[groups == groups[y]] = groups[x]

    if settled:
        for x in np.flatnonzero(asked):
            if np.count_nonzero(groups == groups[x]) == 1:
                compare(x)
        names, members = np.unique(groups, return_counts=True)
        asked = asked & (groups != names[np.argmax(members)])
    for x in np.flatnonzero(asked & ~compared):
        compare(x)
    return links


def _links_in_blocks(entries: DataFrame, texts: DataFrame, width: int, percent: int, settled: bool) -> DataFrame:
    """(a, b) links between the groups that meet in a block; ``entries`` has block columns, doc, component and asked."""
    blocks = [c for c in entries.columns if c not in ("doc", "component", "asked")]

    def link(docs: pa.Table) -> pa.Table:
        sets = [_shingle_set(text, width) for text in docs["text"]]
        names = docs["doc"]
        groups = docs["component"].dictionary_encode().combine_chunks().indices.to_numpy()
        links = connecting_links(sets, groups, docs["asked"].to_numpy(), percent, settled)
        return pa.table({"a": names.take(pa.array([a for a, _ in links], pa.int64())),
                         "b": names.take(pa.array([b for _, b in links], pa.int64()))})

    kind = dict(entries.dtypes)["doc"]
    return texts.join(sized_for_join(entries), "doc").groupBy(*blocks).applyInArrow(link, f"a {kind}, b {kind}")


def _links_in_long_lists(lists: DataFrame, classes: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """(a, b) links that connect all similar documents that meet in ``lists``."""
    sized = lists.join(classes.select("doc", "n_shingles"), "doc")
    blocks = sized.groupBy("value").agg(F.ceil(F.sum("n_shingles") / SHINGLES_PER_BLOCK).alias("blocks"))
    placed = durable(lists.join(blocks, "value").withColumn("block", F.pmod(F.xxhash64("doc"), F.col("blocks"))))
    first = durable(_links_in_blocks(
        placed.select("value", "block", "doc", F.col("doc").alias("component"), F.lit(True).alias("asked")),
        texts, width, percent, settled=True))
    split = placed.where("blocks > 1")
    if split.isEmpty():
        return first
    # Documents outside the largest group of their list are compared with the other blocks, too.
    grouped = split.join(connected_components(first), "doc", "left").withColumn("component", F.coalesce("component", "doc"))
    sizes = grouped.groupBy("value", "component").agg(F.count(F.lit(1)).alias("n"))
    largest = sizes.groupBy("value").agg(F.max_by("component", F.struct("n", "component")).alias("largest"))
    grouped = durable(grouped.join(largest, "value").withColumn("asked", F.col("component") != F.col("largest")))
    every = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    asked = grouped.where("asked").select("value", F.col("block").alias("of"), every.alias("block"), "doc", "component", "asked")
    askers = grouped.where("asked").select("value", F.col("block").alias("of")).distinct()
    held = grouped.join(askers, "value").where("not asked or of != block").select(
        "value", "of", "block", "doc", "component", F.lit(False).alias("asked"))
    return first.unionByName(_links_in_blocks(asked.unionByName(held), texts, width, percent, settled=False))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    width: int = 5, percent: int = 80) -> DataFrame:
    """One row per row of ``docs``: ``id_col``, n_shingles, component_id and kept.

    Documents whose sets of ``width``-word shingles (A-Z lower-cased) have a
    Jaccard similarity of at least ``percent`` / 100 are linked; component_id is
    the smallest id reachable over links, and kept marks the document with that
    id. A text of fewer words is one shingle. Null texts and texts without words
    have no shingles and stand alone. Rows that share an id are one document,
    linked by any of its texts; a row without an id stands alone and is kept.
    """
    texts = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text"))
    sketched = durable(texts.select("doc", _sketch_udf(width, SKETCH_SIZE)("text").alias("s")).select("doc", "s.*"))
    classes = durable(
        sketched.where("digest is not null and doc is not null").groupBy("digest")
        .agg(F.min("doc").alias("doc"), F.first("n_shingles").alias("n_shingles"), F.first("sketch").alias("sketch"))
    )
    lists = durable(_rare_lists(classes, percent))

    sizes = lists.groupBy("value").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    lists = durable(lists.join(sizes, "value"))
    long, short = lists.where(F.col("members") > SHORT_LIST), lists.where(F.col("members") <= SHORT_LIST)

    links = [durable(_links_in_long_lists(long.drop("members"), classes, texts, width, percent))]
    pairs = durable(_promising_pairs(short.drop("members"), classes, percent))
    closest = pairs.groupBy("b").agg(F.max_by("a", F.struct("estimate", "a")).alias("a"))
    links.append(durable(_confirmed(closest, texts, width, percent)))
    groups = connected_components(reduce(DataFrame.unionByName, links))
    group_of = lambda c: groups.select(F.col("doc").alias(c), F.col("component").alias(f"of_{c}"))
    apart = pairs.join(closest, ["a", "b"], "left_anti").join(group_of("a"), "a", "left").join(group_of("b"), "b", "left")
    late = _confirmed(apart.where(F.coalesce("of_a", "a") != F.coalesce("of_b", "b")), texts, width, percent)

    # A document whose rows fall into several classes links those classes.
    same_id = sketched.join(classes.select("digest", F.col("doc").alias("a")), "digest").select(
        "a", F.col("doc").alias("b")).where("a != b").distinct()
    shared_ids = same_id.groupBy("b").agg(F.min("a").alias("a"), F.max("a").alias("most")).where("a < most")
    late = durable(late.unionByName(same_id.join(shared_ids.select("b"), "b", "left_semi").select("a", "b")))
    known = groups.select(F.col("component").alias("a"), F.col("doc").alias("b"))
    components = groups if late.isEmpty() else connected_components(known.unionByName(late))

    verdicts = classes.select("digest", "doc").join(components, "doc", "left").select(
        "digest", F.coalesce("component", "doc").alias("component"))
    component = F.when(F.col("doc").isNotNull(), F.coalesce("component", "doc"))
    return sketched.join(verdicts, "digest", "left").select(
        F.col("doc").alias(id_col), "n_shingles", component.alias("component_id"),
        F.coalesce(F.col("doc") == component, F.lit(True)).alias("kept"))


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate groups of all documents, on two-word shingles."""
    return near_duplicates(read_table(spark, tables, "documents"), width=2)


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` without all but one document of each near-duplicate group, on five-word shingles.

    Of rows with the same id and text one stays; rows without an id all stay.
    """
    dropped = near_duplicates(docs).where("not kept").select("doc_id").distinct()
    left = docs.join(dropped, "doc_id", "left_anti")
    return left.where("doc_id is not null").dropDuplicates(["doc_id", "text"]).unionByName(left.where("doc_id is null")).select(*docs.columns)
