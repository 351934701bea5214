"""A training mix in which every source gets the share of words that its weight asks for.

The mix works like weighted fair queueing on a network link. Each source is a
queue of shuffled documents, and a document's virtual finish time is the number
of words that its source has sent by then, divided by the source's target. Taking
documents in the order of these times serves all sources in proportion, and the
mix ends where its total budget is used up. A source with fewer words than its
target sends its documents again, up to three times in all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.llm.running import hash_position, running_total, slices_for
from txnrisk.llm.text import durable, sized_for_join, word_count
from txnrisk.sources.tables import read_table

WEIGHTS = (5.0, 2.0, 1.0)
MAX_REPEATS = 3


def capped_targets(sizes: list[int], weights: list[float], budget: float, repeats: int = MAX_REPEATS) -> list[float]:
    """``budget`` shared by weight, no share above ``repeats`` times its size; what is cut off goes to the others."""
    targets = [0.0] * len(sizes)
    open_ = [i for i, size in enumerate(sizes) if size > 0]
    while open_:
        unit = budget / sum(weights[i] for i in open_)
        full = [i for i in open_ if weights[i] * unit > repeats * sizes[i]]
        for i in full or open_:
            targets[i] = float(repeats * sizes[i]) if full else weights[i] * unit
        if not full:
            break
        budget -= sum(targets[i] for i in full)
        open_ = [i for i in open_ if i not in full]
    return targets


def mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
        weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """One row per row of ``docs``: id, source, size, source_size, target, copies and taken (all sizes in words).

    Sources in code-point order, null last, get the weights in turn. The targets
    share as many words as ``docs`` has. Only whole documents are taken; where the
    budget ends, one fitting document per source closes most of the gap that is left. Rows without words are
    never taken. Rows that share an id are told apart only by their size.
    """
    sized = durable(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                                word_count(F.col(text_col)).alias("size")))
    sources = sized.groupBy("source").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("n")).collect()
    sources.sort(key=lambda r: (r.source is None, r.source or ""))  # one row per source
    budget = sum(r.size for r in sources)
    targets = capped_targets([r.size for r in sources], [weights[i % len(weights)] for i in range(len(sources))], budget)
    facts = docs.sparkSession.createDataFrame(
        [(r.source, r.size, target) for r, target in zip(sources, targets)],
        "of_source string, source_size bigint, target double")
    queued = sized.join(sized_for_join(facts), F.col("source").eqNullSafe(F.col("of_source"))).drop("of_source")
    queued = queued.withColumn("at", hash_position("id", F.lit("mix")))

    slices = slices_for(sum(r.n for r in sources))
    sent = running_total(queued, ["source"], F.floor(F.col("at") * slices), ["at", "id", "size"], "size", "sent")
    offers = (
        sent.where("size > 0").withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(MAX_REPEATS - 1))))
        .withColumn("finish", (F.col("sent") + F.col("copy") * F.col("source_size")) / F.col("target"))
    )
    # Finish times are spread evenly up to 1, where the budget ends; the logarithm keeps later ones in few slices.
    served = running_total(offers, [], F.floor(F.log2(1 + F.col("finish")) * slices),
                           ["finish", "source", "id", "copy"], "size", "total")
    copies = served.where(F.col("total") <= budget).groupBy("id", "source", "size", "sent").agg(
        F.count(F.lit(1)).alias("copies"))
    taken = durable(_joined(sent, copies, "copies"))
    last = _closing_documents(taken)
    return _joined(taken, last, "more").withColumn("copies", F.col("copies") + F.col("more")).select(
        F.col("id").alias(id_col), F.col("source").alias(source_col), "size", "source_size", "target",
        "copies", (F.col("copies") * F.col("size")).alias("taken"))


def _joined(rows: DataFrame, counts: DataFrame, name: str) -> DataFrame:
    """``rows`` with the count ``name`` of their document, 0 where ``counts`` has none."""
    keys = ["id", "source", "size", "sent"]
    counts = counts.select(*[F.col(k).alias(f"_{k}") for k in keys], F.col(name).alias("_count"))
    return rows.join(counts, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys], "left").select(
        *rows.columns, F.coalesce("_count", F.lit(0)).alias(name))


def _closing_documents(taken: DataFrame) -> DataFrame:
    """For each source short of its target, the one document that brings it nearest."""
    gaps = taken.groupBy("source").agg(
        (F.first("target") - F.sum(F.col("copies") * F.col("size"))).alias("gap")).where("gap > 0")
    left = taken.where((F.col("copies") < MAX_REPEATS) & (F.col("size") > 0)).join(
        sized_for_join(gaps.withColumnRenamed("source", "_of")), F.col("source").eqNullSafe(F.col("_of")))
    misses = F.abs(F.col("size") - F.col("gap"))
    return (
        left.where(misses < F.col("gap")).groupBy("source")
        .agg(F.min_by(F.struct("id", "size", "sent"), F.struct(misses, "id", "sent")).alias("d"))
        .select("d.*", "source", F.lit(1).alias("more"))
    )


def document_mix(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of each document the mix takes."""
    return mix(read_table(spark, tables, "documents")).drop("source", "copies")


def mixed(docs: DataFrame) -> DataFrame:
    """The documents of the mix with all columns of ``docs``, each as often as the mix takes it.

    Rows are told apart by all their columns, so they need no id. Of equal rows one
    stands for all, as often as the mix takes them together.
    """
    row = F.concat_ws(":", F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.xxhash64(*docs.columns).cast("string"))
    rows = docs.select(row.alias("_row"), F.struct("*").alias("_document"))
    sized = rows.select("_row", "_document.text", "_document.source")
    copies = mix(sized, "_row").groupBy("_row").agg(F.sum("copies").alias("_copies"), F.count(F.lit(1)).alias("_equal"))
    taken = rows.join(copies.where("_copies > 0"), "_row")
    each = taken.where("_equal = 1").unionByName(taken.where("_equal > 1").dropDuplicates(["_row"]))
    return each.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int")))).select("_document.*")
