"""From raw documents to training batches.

The stages drop bad documents, documents in no known language and near duplicates,
draw a mix of sources from what is left, and pack it into batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txnrisk.llm import host_rules, language, mixing, near_dedup, packing
from txnrisk.sources.tables import read_table
from txnrisk.sources.workspace import run_stamp, shared_path


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return host_rules.good_documents(docs)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return language.documents_in_known_languages(docs)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return near_dedup.without_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return mixing.mixed(docs)


def pack_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return packing.packed_texts(docs)


STAGES = [
    ("quality rules", keep_good),
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_each_group),
    ("source mix", mix_sources),
    ("packing", pack_batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed corpus of ``documents``; each stage is written before the next reads it."""
    docs = read_table(spark, sf_dir, "documents")
    folder = shared_path(spark, "corpus", run_stamp())
    for name, stage in STAGES:
        path = f"{folder}/{name.replace(' ', '-')}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
