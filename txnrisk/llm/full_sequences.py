"""Training sequences that are as full as possible.

Texts become token ids and are cut only where they are longer than a sequence. The
pieces are packed by minimum bin slack: each sequence takes the longest piece left
and, found by subset sums held in the bits of one number, the other lengths that
fill it best. A combination that fits is used as often as its lengths last, so the
plan follows the number of different lengths and not the number of pieces.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.llm.running import hash_position, running_total, slices_for
from txnrisk.llm.text import durable
from txnrisk.sources.tables import read_table

SEQUENCE_TOKENS = 2048
#: Follows every document.
END_ID = 0
#: How the byte-pair vocabulary splits text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = "<|endoftext|>"


@lru_cache(maxsize=2)
def _encoder(vocabulary: str) -> Callable[[str], list[int]]:
    """Token ids of a text, by the vocabulary stored as ``<vocabulary>.tiktoken`` and ``<vocabulary>.json``."""
    import tiktoken
    from tokenizers import Tokenizer

    with open(vocabulary + ".tiktoken", "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    fast = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={SPECIAL: len(ranks)})

    def encode(text: str) -> list[int]:
        try:
            return fast.encode(text, allowed_special="all")
        except ValueError:  # it gives up on runs of some 100,000 blanks
            return Tokenizer.from_file(vocabulary + ".json").encode(text, add_special_tokens=False).ids

    return encode


def token_pieces(docs: DataFrame, vocabulary: str, capacity: int = SEQUENCE_TOKENS, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """(id, piece, start, length, ids): the tokens of each text and an end mark, cut to ``capacity``.

    ``ids`` are little-endian unsigned 32-bit numbers. Only the first piece of a cut
    text may be shorter than ``capacity``. A null text is empty: one end mark.
    """
    kind = pa.struct([("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary())])

    def cut(text: str | None) -> list[tuple]:
        ids = _encoder(vocabulary)(text or "")
        ids = np.append(np.array(ids, dtype="<u4"), np.uint32(END_ID))
        ends = range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)
        starts = [0, *ends[:-1]]
        return [(i, a, b - a, ids[a:b].tobytes()) for i, (a, b) in enumerate(zip(starts, ends))]

    @F.arrow_udf("array<struct<piece: int, start: bigint, length: bigint, ids: binary>>")
    def pieces(texts: pa.Array) -> pa.Array:
        return pa.array([[dict(zip(("piece", "start", "length", "ids"), p)) for p in cut(text.as_py())] for text in texts],
                        pa.list_(kind))

    return docs.select(F.col(id_col), F.explode(pieces(text_col)).alias("_piece")).select(id_col, "_piece.*")


def fullest_combination(left: dict[int, int], capacity: int) -> dict[int, int]:
    """Copies of each length for one sequence: the longest length left, and what fills the rest best.

    ``left`` maps lengths, longest first, to the pieces left of them. Bit ``n`` of
    ``sums`` says that the lengths tried so far can fill ``n`` tokens.
    """
    longest = next(iter(left))
    room, sums, tried = capacity - longest, 1, []
    within = (1 << room + 1) - 1
    for length, count in left.items():
        count = min(count - (length == longest), room // length)
        copies = 1
        while count > 0 and not sums >> room & 1:
            copies = min(copies, count)
            tried.append((length, copies, sums))
            sums |= sums << length * copies & within
            count -= copies
            copies *= 2
        if sums >> room & 1:
            break
    chosen, filled = {longest: 1}, sums.bit_length() - 1
    for length, copies, without in reversed(tried):
        if not without >> filled & 1:
            chosen[length] = chosen.get(length, 0) + copies
            filled -= length * copies
    return chosen


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[int, dict[int, int]]]:
    """(repeats, copies of each length) until no piece is left; each entry at least halves some length's count."""
    left = dict(sorted(((length, n) for length, n in counts.items() if n), reverse=True))
    plan = []
    while left:
        chosen = fullest_combination(left, capacity)
        repeats = min(left[length] // copies for length, copies in chosen.items())
        plan.append((repeats, chosen))
        for length, copies in chosen.items():
            left[length] -= repeats * copies
            if not left[length]:
                del left[length]
    return plan


def _places(plan: list[tuple[int, dict[int, int]]]) -> np.ndarray:
    """Rows (length, first rank, copies, first sequence, offset), ascending: where pieces of a length go by their rank."""
    rows, used, sequence = [], {}, 0
    for repeats, chosen in plan:
        offset = 0
        for length, copies in chosen.items():
            first = used.get(length, 0)
            rows.append((length, first, copies, sequence, offset))
            used[length] = first + copies * repeats
            offset += copies * length
        sequence += repeats
    return np.array(sorted(rows), dtype=np.int64).reshape(-1, 5)


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, id_col: str = "doc_id") -> DataFrame:
    """``pieces`` (id, piece, length, ...) with sequence_id and offset, the piece's place in the sequence.

    Every length lies between 1 and ``capacity``. Repeated rows are packed one by one.
    """
    pieces = durable(pieces)
    counts = {r.length: r.n for r in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    places = pieces.sparkSession.sparkContext.broadcast(_places(plan_sequences(counts, capacity)))

    @F.arrow_udf("sequence_id bigint, offset bigint")
    def place(lengths: pa.Array, ranks: pa.Array) -> pa.Array:
        table = places.value
        length, rank = lengths.to_numpy(zero_copy_only=False), ranks.to_numpy(zero_copy_only=False)
        # One sort key for (length, rank): ranks stay below 2**50.
        row = table[np.searchsorted((table[:, 0] << 50) + table[:, 1], (length << 50) + rank, side="right") - 1]
        nth = rank - row[:, 1]
        return pa.StructArray.from_arrays(
            [pa.array(row[:, 3] + nth // row[:, 2]), pa.array(row[:, 4] + nth % row[:, 2] * length)], ["sequence_id", "offset"])

    slices = slices_for(sum(counts.values()))
    order = pieces.withColumns({"_at": hash_position(id_col, "piece"), "_one": F.lit(1)})
    ranked = running_total(order, ["length"], F.floor(F.col("_at") * slices), ["_at", id_col, "piece"], "_one", "_rank")
    return ranked.withColumn("_place", place("length", F.col("_rank") - 1)).select(*pieces.columns, "_place.*")


def sequences(packed: DataFrame) -> DataFrame:
    """(sequence_id, ids) of packed pieces that still have their ids."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))  # at most one sequence's tokens
    return packed.groupBy("sequence_id").agg(parts.alias("_parts")).select(
        "sequence_id", F.aggregate(F.col("_parts.ids"), F.lit(b""), lambda a, b: F.concat(a, b)).alias("ids"))


def packed_sequences(spark: SparkSession, tables: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where the tokens of every document lie in the training sequences, with a checksum of each piece."""
    vocabulary = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k")
    pieces = token_pieces(read_table(spark, tables, "documents"), vocabulary)
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))
