"""Spelling variants: words one edit apart, and the frequent form that a rare one stands for.

Words are found in each other's neighbourhood through an index of variable-length
grams. Pairs of characters are always grams; longer ones are only if they are
frequent, so the gram dictionary is small. Each word is decomposed into its longest
grams, once from the front and once from the back. An edit can only affect the grams
at its place, and this bounds what two neighbours must share: all grams before it
from the front and all grams behind it from the back. The places of a word that
affect the same grams make one entry, and words that meet in such an entry are
compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.llm.text import durable

LETTERS = "A-Za-zÀ-ÿ"
#: Length of the longest grams. An edit in a word of twice as many characters and more leaves one untouched.
LONGEST = 3
#: A gram of more than two characters is kept if it makes up at least this share of all; so there are at most as many.
KEPT_SHARE = 1 / 2000
#: Longer words have an entry for each half instead.
LONG_WORD = 48
#: A form is at least this many times as frequent as its variants.
RATIO = 10


def word_frequencies(docs: DataFrame, text_col: str = "text", least_length: int = 7, least: int = 2) -> DataFrame:
    """(word, n) of all runs of Latin letters in whole texts, A-Z in lower case. Null texts have none."""
    runs = F.regexp_extract_all(F.col(text_col), F.lit(f"([{LETTERS}]{{{least_length},}})"), F.lit(1))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return (
        docs.select(F.explode(runs).alias("run"))
        .groupBy(F.translate("run", upper, upper.lower()).alias("word")).agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") >= least)
    )


def frequent_grams(words: DataFrame) -> set[str]:
    """The grams of three characters and more that are frequent among ``words``."""
    def grams(length: int):
        starts = F.sequence(F.lit(1), F.length("word") - length + 1)
        return F.when(F.length("word") >= length, F.transform(starts, lambda at: F.substring(F.col("word"), at, length)))

    lengths = [F.coalesce(grams(q), F.array().cast("array<string>")) for q in range(3, LONGEST + 1)]
    counted = durable(words.select(F.explode(F.concat(*lengths)).alias("gram")).groupBy("gram").agg(F.count(F.lit(1)).alias("n")))
    total = counted.agg(F.sum("n")).first()[0] or 0
    return {r.gram for r in counted.where(F.col("n") >= total * KEPT_SHARE).collect()}  # at most 1 / KEPT_SHARE


class GramIndex:
    """Decomposes words by a gram dictionary and lists the entries in which their neighbours meet them."""

    def __init__(self, grams: set[str]):
        self._ahead = grams, {gram[:-1] for gram in grams}
        back = {gram[::-1] for gram in grams}
        self._back = back, {gram[:-1] for gram in back}

    @staticmethod
    def _settled(word: str, dictionary: tuple[set[str], set[str]]) -> list[int]:
        """For each place, the characters before it in grams that no edit from there on can affect."""
        grams, growing = dictionary
        size = len(word)
        settled, start = [0] * (size + 1), 0
        while start < size - 1:
            end = start + 2
            while end < size and end - start < LONGEST and word[start : end + 1] in grams:
                end += 1
            # A gram that could have been longer depends on the character after it.
            known = end + (word[start:end] in growing)
            if known <= size:
                settled[known] = end
            start = end
        for place in range(size):
            settled[place + 1] = max(settled[place + 1], settled[place])
        return settled

    def entries(self, word: str) -> tuple[list[int], list[int]]:
        """Hashed entries shared with words of the same length or one less, and with words one longer."""
        size = len(word)
        front = back = []
        if size < LONG_WORD + 1:
            front, back = self._settled(word, self._ahead), self._settled(word[::-1], self._back)

        def listed(longer: int) -> list[int]:
            """``longer`` is the greater length of the two words that meet."""
            if longer > LONG_WORD:
                half = longer // 2
                kept = {(half, 0), (0, longer - half - 1)}
            else:
                kept = {(front[place], back[longer - 1 - place]) for place in range(longer)}
            return [xxhash.xxh3_64_intdigest(f"{longer} {word[:head]} {word[size - tail:]}") - (1 << 63) for head, tail in kept]

        return listed(size), listed(size + 1)


def near_words(words: DataFrame) -> DataFrame:
    """(word, near, near_n): each pair of ``words`` (word, n) one inserted, deleted or replaced character apart, both ways."""
    index = words.sparkSession.sparkContext.broadcast(GramIndex(frequent_grams(words)))

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.int64())
        for batch in batches:
            found = [index.value.entries(word) for word in batch["word"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch["word"], batch["n"], pa.array([a for a, _ in found], kind), pa.array([b for _, b in found], kind)],
                names=["word", "n", "same", "longer"])

    lists = durable(words.select("word", "n").mapInArrow(listed, "word string, n bigint, same array<bigint>, longer array<bigint>"))
    same = lists.select(F.explode("same").alias("entry"), "word", "n", F.lit(False).alias("shorter"))
    other = same.unionByName(lists.select(F.explode("longer").alias("entry"), "word", "n", F.lit(True).alias("shorter")))
    other = other.select("entry", F.col("word").alias("near"), F.col("n").alias("near_n"), "shorter")
    pairs = same.drop("shorter").join(other, "entry").where(
        (F.col("shorter") | (F.col("word") < F.col("near"))) & (F.levenshtein("word", "near", 1) == 1))
    ways = F.array(F.struct("word", "near", "near_n"), F.struct(
        F.col("near").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n")))
    # Neighbours may meet in several entries.
    return pairs.select(F.explode(ways).alias("pair")).select("pair.*").repartition("word").distinct()


def _last_forms(forms: DataFrame) -> DataFrame:
    """(word, root): the last of the forms (word, form) that follow from each word."""
    roots = durable(forms.select("word", F.col("form").alias("root")))
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        further = durable(roots.join(onward, "root", "left"))
        if further.where("_next is not null").isEmpty():
            return roots
        roots = further.select("word", F.coalesce("_next", "root").alias("root"))


def spelling_variants(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """One row per word of at least 7 letters that occurs twice or more: word, form, root, n, n_near and form_n.

    ``n_near`` words are one edit away. The most frequent of them (the first in
    code-point order among equals) is the word's form if it is at least ten times as
    frequent; the root is the last form reached from the word, or the word itself.
    """
    words = durable(word_frequencies(docs, text_col))
    first = F.min_by("near", F.struct(-F.col("near_n"), F.col("near")))
    near = near_words(words).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.max("near_n").alias("top_n"), first.alias("top"))
    found = durable(words.join(near, "word", "left"))
    is_form = F.col("top_n") >= RATIO * F.col("n")
    forms = found.where(is_form).select("word", F.col("top").alias("form"))
    return found.join(_last_forms(forms), "word", "left").select(
        "word", F.when(is_form, F.col("top")).alias("form"), F.coalesce("root", "word").alias("root"), "n",
        F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"), F.when(is_form, F.col("top_n")).alias("form_n"))
