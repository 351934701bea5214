"""Language identification by the nearest of several centroids per language.

A text becomes a vector of hashed letter trigrams, weighted by TF-IDF and scaled
to length one. Each language is described by a few centroids, found by spherical
k-means over a bounded sample of labelled texts, so that a language may hold
several kinds of text. The nearest centroid by cosine names the language; a text
farther from it than nearly all sampled texts were is rejected.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.llm.text import durable
from txnrisk.sources.tables import read_table

FEATURES = 1 << 13
UNKNOWN = "und"
_TEXTS_AT_ONCE = 500


@cache
def _letters() -> np.ndarray:
    """For every code point, whether it is a letter."""
    return np.fromiter((chr(code).isalpha() for code in range(sys.maxunicode + 1)), dtype=bool)


def _has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


def _trigrams(text: str) -> np.ndarray:
    """How often each hashed trigram occurs in the lower-cased words, with one blank for all between them."""
    codes = np.frombuffer(f"  {text.lower()}  ".encode("utf-32-le"), dtype=np.uint32)
    letter = _letters()[codes]
    codes = np.where(letter, codes, np.uint32(32))[1:][letter[1:] | letter[:-1]]
    codes = np.concatenate([[np.uint32(32)], codes, [np.uint32(32)]])
    mixed = (codes[:-2] * np.uint32(0x9E3779B1) + codes[1:-1]) * np.uint32(0x85EBCA77) + codes[2:]
    mixed *= np.uint32(0xC2B2AE3D)
    return np.bincount(mixed >> np.uint32(19), minlength=FEATURES)


def _vectors(texts: list[str], idf: np.ndarray) -> np.ndarray:
    """Unit TF-IDF vectors, one row per text."""
    rows = np.stack([_trigrams(text) for text in texts]).astype(np.float32)
    rows = np.log1p(rows) * idf
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def _cluster(rows: np.ndarray, clusters: int, rounds: int = 10) -> np.ndarray:
    """Unit centroids of spherical k-means, started from rows far from each other."""
    centres = rows.mean(axis=0, keepdims=True)
    for _ in range(min(clusters, len(rows))):
        farthest = np.argmin((rows @ centres.T).max(axis=1))
        centres = np.vstack([centres, rows[farthest]])
    centres = centres[1:]
    for _ in range(rounds):
        nearest = np.argmax(rows @ centres.T, axis=1)
        centres = np.stack([rows[nearest == c].sum(axis=0) if (nearest == c).any() else centres[c]
                            for c in range(len(centres))])
        centres /= np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-9)
    return centres


@dataclass(frozen=True)
class LanguageModel:
    """IDF weights, and for each centroid its language and the least cosine that is accepted."""

    idf: np.ndarray
    languages: list[str]
    centroids: np.ndarray
    least: np.ndarray

    def predict(self, texts: list[str | None]) -> pd.DataFrame:
        """lang_pred, score (cosine, 0 to 1) and rejected for each text."""
        found = pd.DataFrame({"lang_pred": UNKNOWN, "score": 0.0, "rejected": True}, index=range(len(texts)))
        known = [i for i, text in enumerate(texts) if text and _has_letter(text)] if self.languages else []
        for start in range(0, len(known), _TEXTS_AT_ONCE):
            some = known[start : start + _TEXTS_AT_ONCE]
            cosines = _vectors([texts[i] for i in some], self.idf) @ self.centroids.T
            nearest = np.argmax(cosines, axis=1)
            score = np.clip(cosines[np.arange(len(some)), nearest], 0, 1).astype(float)
            found.loc[some, "lang_pred"] = [self.languages[c] for c in nearest]
            found.loc[some, "score"] = score
            found.loc[some, "rejected"] = score < self.least[nearest]
        return found


def fit_languages(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang",
                  texts_per_language: int = 1000, clusters: int = 4, margin: float = 0.5) -> LanguageModel:
    """Fit centroids to about ``texts_per_language`` distinct texts of each language.

    The sample is chosen by a hash of the text. A text is accepted down to
    ``margin`` times the cosine that 99 % of the sampled texts of its centroid
    reach. Rows without text, letters or language are ignored; without any
    others the model knows no language and rejects everything.
    """
    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where(
        "lang is not null and length(text) > 0")
    # Copies count once, so that a language of a few much repeated texts is learned from all of them.
    share = rows.groupBy("lang").agg((texts_per_language / F.approx_count_distinct(F.xxhash64("text"))).alias("share"))
    draw = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / float(1 << 30)
    sample = durable(rows.join(F.broadcast(share), "lang").where(draw < F.col("share")).select("lang", "text").distinct())

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            seen = sum((_trigrams(text) > 0).astype(np.int64) for text in batch["text"])
            yield pd.DataFrame({"feature": np.arange(FEATURES), "texts": seen})

    counted = sample.mapInPandas(features, "feature int, texts bigint").groupBy("feature").agg(F.sum("texts").alias("texts"))
    seen = np.zeros(FEATURES)
    for feature, texts in counted.collect():  # at most FEATURES rows
        seen[feature] = texts
    idf = np.log((1 + sample.count()) / (1 + seen)).astype(np.float32) + np.float32(1)

    def train(group: pd.DataFrame) -> pd.DataFrame:
        texts = [text for text in sorted(group["text"]) if _has_letter(text)]
        if not texts:
            return pd.DataFrame({"lang": [], "centroid": [], "least": []})
        vectors = _vectors(texts, idf)
        centres = _cluster(vectors, clusters)
        cosines = vectors @ centres.T
        own = np.argmax(cosines, axis=1)
        least = [margin * np.quantile(cosines[own == c, c], 0.01) if (own == c).any() else 0.0
                 for c in range(len(centres))]
        return pd.DataFrame({"lang": group["lang"].iloc[0], "centroid": list(centres), "least": least})

    found = sample.groupBy("lang").applyInPandas(train, "lang string, centroid array<float>, least double")
    centroids = sorted(found.collect())  # `clusters` rows per language
    return LanguageModel(
        idf, [r.lang for r in centroids],
        np.array([r.centroid for r in centroids], dtype=np.float32).reshape(-1, FEATURES),
        np.array([r.least for r in centroids]),
    )


def identify(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """``docs`` with lang_pred, score and rejected, replacing columns of these names.

    Null texts and texts without letters get the language "und", score 0 and are
    rejected.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(texts: pd.Series) -> pd.DataFrame:
        return shared.value.predict(texts.tolist())

    predicted = F.pandas_udf(predict, "lang_pred string, score double, rejected boolean")
    return docs.withColumn("_p", predicted(text_col)).withColumns(
        {c: F.col(f"_p.{c}") for c in ("lang_pred", "score", "rejected")}).drop("_p")


def held_out(id_col: str = "doc_id") -> Column:
    """True for the quarter of the documents that no model is fitted to."""
    return F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit("")).cast("binary")) % 4 == 2


def _with_language(docs: DataFrame) -> DataFrame:
    return identify(docs, fit_languages(docs.where(~held_out())))


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The predicted language of every document, by a model fitted to three quarters of the labelled ones."""
    docs = _with_language(read_table(spark, tables, "documents"))
    return docs.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "rejected")


def documents_in_known_languages(docs: DataFrame) -> DataFrame:
    """The documents close enough to a language of the corpus, with all columns of ``docs`` as they are."""
    return _with_language(docs.select("doc_id", "text", "lang", F.struct("*").alias("_document"))).where(
        "not rejected").select("_document.*")
