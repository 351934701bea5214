"""Words, hashed shingles and durable intermediate tables shared by the corpus operators.

A word is a run of characters other than space and the control characters
tab to carriage return; no other white space separates words.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.sources.workspace import ensure_checkpoint_dir

GAPS = " \t\n\x0b\f\r"
GAP_PATTERN = "[\\x20\\x09-\\x0D]+"

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_FINISH = np.uint64(0xC2B2AE3D27D4EB4F)
#: Texts are hashed in parts of about this many bytes, which bounds the memory for a very long one.
_PART = 1 << 20

#: Tables of a few numbers a row are sent whole to every executor up to this many rows (some 30 MB).
BROADCAST_ROWS = 500_000


def word_count(text: Column) -> Column:
    """Number of words of a text column as bigint; null has none."""
    trimmed = F.btrim(text, F.lit(GAPS))
    return F.when(F.length(trimmed) > 0, F.size(F.split(trimmed, GAP_PATTERN))).otherwise(0).cast("bigint")


def bytes_outside(gaps: bytes) -> np.ndarray:
    """For each byte value, whether it belongs to a word when ``gaps`` separate words."""
    inside = np.ones(256, dtype=bool)
    inside[list(gaps)] = False
    return inside


WORD_BYTES = bytes_outside(GAPS.encode())


@lru_cache(maxsize=4)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the multiplier and of its inverse modulo 2**64, for 2**bits exponents."""
    def run(base: int) -> np.ndarray:
        steps = np.full(1 << bits, base, dtype=np.uint64)
        steps[0] = 1
        return np.cumprod(steps)

    return run(int(_MULTIPLIER)), run(pow(int(_MULTIPLIER), -1, 1 << 64))


def hash_words(text: bytes, inside: np.ndarray = WORD_BYTES) -> np.ndarray:
    """A 64-bit hash of each word of a UTF-8 text, in order, computed for all words at once.

    A word's hash is its bytes' polynomial in the multiplier: the difference of two
    running sums, shifted to exponent 0.
    """
    if len(text) > 2 * _PART:
        parts, start = [], 0
        while start < len(text):
            cut = next((at for at in range(start + _PART, len(text)) if not inside[text[at]]), len(text))
            parts.append(_hash_part(text[start:cut], inside))
            start = cut
        return np.concatenate(parts)
    return _hash_part(text, inside)


def _hash_part(text: bytes, inside: np.ndarray) -> np.ndarray:
    codes = np.frombuffer(text, dtype=np.uint8)
    within = np.zeros(len(codes) + 2, dtype=bool)
    within[1:-1] = inside[codes]
    edges = np.flatnonzero(within[1:] != within[:-1])
    starts, ends = edges[::2], edges[1::2]
    powers, inverses = _powers(max(16, len(text).bit_length()))
    sums = np.zeros(len(codes) + 1, dtype=np.uint64)
    np.cumsum((codes + np.uint64(1)) * powers[: len(codes)], out=sums[1:])
    hashes = (sums[ends] - sums[starts]) * inverses[starts]
    hashes ^= hashes >> np.uint64(31)
    return hashes * _FINISH


def distinct(values: np.ndarray) -> np.ndarray:
    """The different values, ascending."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])] if len(values) else values


def hash_shingles(hashes: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of every run of ``width`` words; a shorter text is one run."""
    width = min(width, len(hashes))
    if not width:
        return hashes
    count = len(hashes) - width + 1
    mixed = np.full(count, width, dtype=np.uint64)
    for at in range(width):
        mixed *= _MULTIPLIER
        mixed += hashes[at : at + count]
    mixed ^= mixed >> np.uint64(32)
    mixed *= _FINISH
    return mixed ^ (mixed >> np.uint64(29))


def durable(df: DataFrame) -> DataFrame:
    """``df`` computed once into the shared checkpoint folder, so that a lost executor costs no recomputation."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def sized_for_join(small: DataFrame) -> DataFrame:
    """``small`` made durable and, when it has at most ``BROADCAST_ROWS`` rows, marked for broadcast.

    A larger table is left to the planner, which joins it by a shuffle and
    splits hot keys at run time.
    """
    small = durable(small)
    return F.broadcast(small) if small.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS else small
