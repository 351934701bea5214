"""Batches of similar length with as little padding as possible.

Texts in a batch are padded to a common length. A histogram of all lengths is
gathered once, and dynamic programming over it finds the bucket boundaries with
the least total padding. Inside each bucket, shuffled documents form batches
that fill a token budget.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.llm.running import hash_position, running_total, slices_for
from txnrisk.llm.text import durable, word_count
from txnrisk.sources.tables import read_table

#: Lengths up to this many tokens are boundaries of their own; longer ones are
#: rounded up to this many steps per doubling, which bounds the histogram.
EXACT_LENGTHS = 1024


def length_bin(length: Column) -> Column:
    """The length itself if short, else rounded up by less than 0.2 %."""
    step = F.greatest(F.pow(2.0, F.floor(F.log2(F.greatest(length, F.lit(1)))) - 9), F.lit(1.0))
    return F.when(length <= EXACT_LENGTHS, length).otherwise(F.ceil(length / step) * step).cast("bigint")


def best_boundaries(lengths: np.ndarray, counts: np.ndarray, buckets: int) -> list[int]:
    """Upper lengths of at most ``buckets`` buckets with the least padding.

    ``lengths`` ascend; every text counts at its bin's length, so padding is
    ``boundary * texts - tokens`` for the texts of a bucket.
    """
    texts = np.concatenate([[0], np.cumsum(counts, dtype=float)])
    n = len(lengths)
    # padded[j]: least total of padded tokens for the first j bins. Tokens are fixed, so this settles the padding.
    padded = np.concatenate([[0.0], lengths * texts[1:]])
    cuts = []
    for _ in range(min(buckets, n) - 1):
        better, cut = padded.copy(), np.zeros(n + 1, dtype=int)
        for j in range(1, n + 1):
            totals = padded[:j] + lengths[j - 1] * (texts[j] - texts[:j])
            cut[j] = np.argmin(totals)
            better[j] = totals[cut[j]]
        padded = better
        cuts.append(cut)
    ends, j = [], n
    for cut in reversed(cuts):
        ends.append(int(lengths[j - 1]))
        j = cut[j]
        if not j:
            break
    if j:
        ends.append(int(lengths[j - 1]))
    return ends[::-1]


def pack(docs: DataFrame, length: Column, id_col: str = "doc_id", buckets: int = 8,
         tokens_per_batch: int = 32_768, keep: Sequence[str] = ()) -> DataFrame:
    """One row per row of ``docs``: id, n_tokens, bucket_length, batch, slot, padding and the columns in ``keep``.

    Every batch holds texts of one bucket, at most ``tokens_per_batch`` tokens
    after padding to ``bucket_length``; a text longer than that is a batch of its
    own. ``batch`` counts from 0 within a bucket, whose texts are dealt out evenly, so
    that copies of a text go to different batches; ``slot`` is the place in the batch. Texts without tokens need no
    training step: their bucket_length is 0 and they have no batch.
    """
    lengths = docs.select(F.col(id_col).alias("id"), length.cast("bigint").alias("n_tokens"),
                          F.struct(*keep).alias("kept") if keep else F.lit(None).alias("kept"))
    lengths = lengths.withColumn("bin", length_bin(F.col("n_tokens")))
    if not keep:  # whole texts are counted again rather than stored
        lengths = durable(lengths)
    histogram = lengths.where("bin > 0").groupBy("bin").agg(F.count(F.lit(1)).alias("n")).orderBy("bin").collect()
    bins = np.array([r.bin for r in histogram], dtype=float)
    counts = np.array([r.n for r in histogram])
    ends = best_boundaries(bins, counts, buckets) if histogram else []

    bucket = batches = F.when(F.col("bin") <= 0, 0)
    held = 0
    for end in ends:
        texts = int(counts[bins <= end].sum()) - held
        held += texts
        bucket = bucket.when(F.col("bin") <= end, end)
        batches = batches.when(F.col("bin") <= end, -(-texts // max(tokens_per_batch // end, 1)))
    placed = lengths.withColumns({
        "bucket_length": bucket.cast("bigint"), "batches": batches.cast("bigint"), "at": hash_position("id", F.lit("pack")), "one": F.lit(1)})
    slices = slices_for(int(counts.sum()))
    numbered = running_total(placed, ["bucket_length"], F.floor(F.col("at") * slices), ["at", "id"], "one", "number")
    used = F.col("bucket_length") > 0
    return numbered.select(
        F.col("id").alias(id_col), "n_tokens", "bucket_length",
        F.when(used, (F.col("number") - 1) % F.col("batches")).alias("batch"),
        F.when(used, F.floor((F.col("number") - 1) / F.col("batches"))).alias("slot"),
        (F.col("bucket_length") - F.col("n_tokens")).alias("padding"), *[F.col("kept")[c].alias(c) for c in keep],
    )


def packed(docs: DataFrame) -> DataFrame:
    """Batches of ``docs``, counting words as tokens."""
    return pack(docs, word_count(F.col("text")))


def packed_texts(docs: DataFrame) -> DataFrame:
    """Batches of ``docs`` with all their columns; columns named like one of the packing are replaced."""
    new = {"doc_id", "n_tokens", "bucket_length", "batch", "slot", "padding"}
    return pack(docs, word_count(F.col("text")), keep=[c for c in docs.columns if c not in new])


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Training batches of all documents."""
    return packed(read_table(spark, tables, "documents"))
