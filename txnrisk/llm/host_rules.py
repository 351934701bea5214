"""Quality verdicts on documents and on the hosts that they come from.

Each document is measured and held against simple rules. Failures are summed by
host, and each host's failure rate is shrunk towards the corpus by a beta prior
fitted to all hosts, so that a host with two bad pages is not judged like one
with two million. A document stays if it passes the basic rules itself and its
host does not fail as a whole.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.llm.text import GAPS, hash_shingles, hash_words, sized_for_join
from txnrisk.sources.tables import read_table

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 8
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _repeated_words(words: np.ndarray) -> int:
    """Words inside windows of eight words that occur more than once."""
    if len(words) <= REPEAT_WINDOW:
        return 0
    windows = hash_shingles(words, REPEAT_WINDOW)
    order = np.argsort(windows)
    same = np.diff(windows[order]) == 0
    starts = order[np.append(same, False) | np.append(False, same)]
    steps = np.zeros(len(words) + 1, dtype=np.int64)
    steps[starts] += 1
    steps[starts + REPEAT_WINDOW] -= 1
    return int(np.count_nonzero(np.cumsum(steps)))


def _measure(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = hash_words(text.encode())
    lines = [line for line in text.split("\n") if line.strip(GAPS)]
    return (
        len(words),
        len(text) - sum(map(text.count, GAPS)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        _repeated_words(words),
    )


def _measures(texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([_measure(text) for text in texts], columns=MEASURES)


def _rules() -> dict[str, Column]:
    """The rules, by name; each column is true where a document fails."""
    words = F.greatest("n_words", F.lit(1))
    return {
        "too_short": F.col("n_words") < 20,
        "repetitive": F.col("n_repeat_words") * 100 > F.col("n_words") * 30,
        "symbols": F.col("n_symbols") * 10 > words,
        "repeated_lines": F.col("n_dup_lines") * 20 > words,
        "word_length": ~(F.col("word_chars") / words).between(2, 15),
    }


def host_rates(measured: DataFrame, host_col: str) -> DataFrame:
    """Per host: documents, failures and the failure rate under the fitted beta prior.

    The prior's mean is the corpus failure rate. Its weight follows from how much
    host rates spread beyond what chance explains (method of moments); hosts that
    do not spread are all given the corpus rate.
    """
    hosts = sized_for_join(measured.groupBy(host_col).agg(
        F.count(F.lit(1)).alias("host_documents"), F.count_if(F.size("failed_rules") > 0).alias("host_failures")))
    n, k = F.col("host_documents"), F.col("host_failures")
    total = hosts.agg(F.sum(n), F.sum(k), F.count(n), F.sum(n.cast("double") * n)).first()
    documents, failures, count, squares = (float(x or 0) for x in total)
    mean = failures / documents if documents else 0.0
    spread = hosts.agg(F.sum(n * (k / n - mean) ** 2)).first()[0] or 0.0
    noise = mean * (1 - mean)
    effective = documents - squares / documents if documents else 0.0
    between = max(0.0, (spread - (count - 1) * noise) / effective) if effective > 0 else 0.0
    weight = max(noise / between - 1, 1.0) if between > 0 else float("inf")
    rate = F.lit(mean) if weight == float("inf") else (k + mean * weight) / (n + weight)
    return hosts.withColumn("host_failure_rate", rate)


def judge_documents(docs: DataFrame, text_col: str = "text", host_col: str = "source",
                    max_host_rate: float = 0.5) -> DataFrame:
    """``docs`` with measures, failed_rules, base_failed, host_failure_rate and kept.

    base_failed: under 20 words, or over 30 % of the words in repeated windows.
    kept: not base_failed, and the host's failure rate is at most
    ``max_host_rate``. Null texts have no words. Rows without a host form one.
    Columns of ``docs`` that have a name of a new column are replaced.
    """
    measures = F.pandas_udf(_measures, ", ".join(f"{m} bigint" for m in MEASURES))
    measured = docs.withColumn("_m", measures(text_col))
    measured = measured.withColumns({m: F.col(f"_m.{m}") for m in MEASURES}).drop("_m")
    failed = F.array_compact(F.array(*[F.when(test, F.lit(name)) for name, test in _rules().items()]))
    measured = measured.withColumn("failed_rules", failed)
    rates = host_rates(measured, host_col).select(F.col(host_col).alias("_host"), F.col("host_failure_rate").alias("_rate"))
    base_failed = F.arrays_overlap("failed_rules", F.array(F.lit("too_short"), F.lit("repetitive")))
    return (
        measured.join(rates, F.col(host_col).eqNullSafe(F.col("_host")), "left")
        .withColumns({"host_failure_rate": F.col("_rate"), "base_failed": base_failed})
        .withColumn("kept", ~F.col("base_failed") & (F.col("host_failure_rate") <= max_host_rate))
        .drop("_host", "_rate")
    )


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Measures and verdict of every document; its source is its host."""
    judged = judge_documents(read_table(spark, tables, "documents"))
    return judged.select("doc_id", *MEASURES, "base_failed", "kept", "failed_rules", "host_failure_rate")


def good_documents(docs: DataFrame) -> DataFrame:
    """The documents that the quality rules keep, with all columns of ``docs`` as they are."""
    judged = judge_documents(docs.select("text", "source", F.struct("*").alias("_document")))
    return judged.where("kept").select("_document.*")
