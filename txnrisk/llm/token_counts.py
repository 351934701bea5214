"""Number of tokens that a unigram tokenizer makes of each text, without making them.

A unigram tokenizer splits text into the vocabulary pieces whose log-probabilities
sum highest. To count them, an Aho-Corasick automaton lists all pieces that end at
each character, and dynamic programming carries the best score and its number of
pieces. As in the tokenizer, the longer last piece wins a tie, and a character
without a piece of its own scores ten below the rarest piece and becomes its UTF-8
bytes. Pieces never reach across a blank, so words are counted one by one and
frequent words only once.
"""

from __future__ import annotations

import math
import os
from functools import lru_cache

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.sources.tables import read_table

BLANK = "▁"
UNKNOWN_PENALTY = 10.0
#: Words whose count a Python worker remembers.
REMEMBERED_WORDS = 500_000


def piece_scores(model_file: str) -> dict[str, float]:
    """Pieces and log-probabilities from a sentencepiece file.

    A file whose scores are merge ranks (whole numbers from 0 down) has no
    probabilities; its pieces get those of Zipf's law for their rank. Pieces that
    hold a blank after their first character are left out.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    ids = [i for i in range(model.get_piece_size())
           if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    scores = {model.id_to_piece(i): model.get_score(i) for i in ids}
    scores = {piece: score for piece, score in scores.items() if piece and BLANK not in piece[1:]}
    if all(score == int(score) for score in scores.values()):
        return {piece: -math.log(2 - score) for piece, score in scores.items()}
    return scores


class PieceCounter:
    """Counts the pieces of texts; ``scores`` maps each piece to its log-probability."""

    def __init__(self, scores: dict[str, float]):
        self._scores = scores
        self._pieces = ahocorasick.Automaton()
        for piece, score in scores.items():
            self._pieces.add_word(piece, (len(piece), score))
        self._pieces.make_automaton()
        self._unknown = min(scores.values()) - UNKNOWN_PENALTY
        self._of_word = lru_cache(REMEMBERED_WORDS)(self._count)

    def __reduce__(self):
        return PieceCounter, (self._scores,)  # each Python worker builds its own and remembers words over its tasks

    def _count(self, word: str) -> int:
        word = BLANK + word
        ending: list[list[tuple[int, float]]] = [[] for _ in word]
        for end, piece in self._pieces.iter(word):  # longest first
            ending[end].append(piece)
        best, pieces = [0.0], [0]
        for end, found in enumerate(ending):
            top, count = -math.inf, 0
            for length, score in found:
                total = best[end + 1 - length] + score
                if total > top:
                    top, count = total, pieces[end + 1 - length] + 1
            if not found or found[-1][0] > 1:
                total = best[end] + self._unknown
                if total > top:
                    top, count = total, pieces[end] + len(word[end].encode())
            best.append(top)
            pieces.append(count)
        return pieces[-1]

    def count(self, text: str | None) -> int:
        """Pieces of a text whose words each start with a blank; null and empty texts have none."""
        if not text:
            return 0
        words = text.replace(BLANK, " ").split(" ")
        return sum(map(self._of_word, words if words[0] else words[1:]))


def with_token_counts(docs: DataFrame, scores: dict[str, float], text_col: str = "text") -> DataFrame:
    """``docs`` with n_tokens (bigint), replacing a column of that name."""
    counter = docs.sparkSession.sparkContext.broadcast(PieceCounter(scores))

    def count(texts: pd.Series) -> pd.Series:
        return pd.Series([counter.value.count(text) for text in texts], dtype="int64")

    return docs.withColumn("n_tokens", F.pandas_udf(count, "bigint")(text_col))


def document_token_counts(spark: SparkSession, tables: str, model_file: str | None = None) -> DataFrame:
    """Tokens of every document under ``model_file``, by default the piece vocabulary in $TOKENIZER_DIR."""
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return with_token_counts(read_table(spark, tables, "documents"), piece_scores(model_file)).select("doc_id", "n_tokens")
