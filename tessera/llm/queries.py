"""The training-corpus operators applied to the tables of a folder.

Each function takes (spark, folder) and returns a DataFrame over whole tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import (contamination, conversation_trie, mixing, near_duplicates, neighbours, pieces, quality,
                         secrets, shards, token_records, url_filter, whitening)
from tessera.session import fresh_path


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages found in each document."""
    return contamination.contamination_report(
        _table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def token_records_digest(spark: SparkSession, folder: str) -> DataFrame:
    """Tokenize all documents into record files and summarise what the files hold."""
    path = fresh_path(spark, "token-records")
    token_records.write_records(_table(spark, folder, "documents"), path, token_records.default_tokenizer())
    return token_records.token_digest(token_records.read_records(spark, path))


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign every document to one of 24 evenly filled shards."""
    return shards.shard_report(_table(spark, folder, "documents"))


def weighted_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix with target weights takes from each document."""
    return mixing.mixture_report(_table(spark, folder, "documents"))


def linked_credentials(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document."""
    return secrets.credential_report(_table(spark, folder, "documents"))


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by its URL."""
    return url_filter.judge_urls(_table(spark, folder, "pages"))


def near_duplicates_by_prefix(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents whose word shingles largely agree."""
    return near_duplicates.near_duplicate_groups(_table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors for every fiftieth one."""
    return neighbours.nearest(_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents with a classifier taught by the labelled ones."""
    return quality.score_quality(_table(spark, folder, "documents"), quality.acceptable(_table(spark, folder, "labels")))


def piece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode all documents to pieces, decode them again and summarise both."""
    return pieces.round_trip_digest(_table(spark, folder, "documents"), pieces.default_model())


def shared_conversation_starts(spark: SparkSession, folder: str) -> DataFrame:
    """The prefix tree of all conversations, each rebuilt on the first one of its group."""
    turns = _table(spark, folder, "conversations")
    return conversation_trie.prefix_trie(turns, conversation_trie.grouped_rebuilds(turns))


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector's coordinates along the leading components, scaled to deviation 1."""
    return whitening.whitening_report(_table(spark, folder, "embeddings"))
