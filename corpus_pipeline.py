"""Prepare a text corpus for training, stage by stage.

Each stage takes (spark, docs, folder) and returns what it keeps of ``docs``; its result is
written as Parquet and read again as the next stage's documents. ``folder`` holds the tables
``documents``, ``labels`` and ``benchmark``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.llm import contamination, mixing, near_duplicates, quality, token_records
from tessera.session import fresh_path


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return quality.keep_good(docs, quality.acceptable(spark.read.parquet(f"{folder}/labels.parquet")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies: those that share at least 80% of their
    runs of five words, directly or through others."""
    return near_duplicates.keep_one_of_each_group(docs, words=5, percent=80)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold benchmark passages."""
    return contamination.remove_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat and thin documents so that the sources reach their target weights."""
    return mixing.mix_sources(docs)


def write_token_records(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Write token ids to record files, and list what they hold."""
    path = fresh_path(spark, "corpus-records")
    token_records.write_records(docs, path, token_records.default_tokenizer())
    return token_records.token_digest(token_records.read_records(spark, path))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near-duplicate join", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("source mixing", mix_sources),
    ("token records", write_token_records),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        path = fresh_path(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
