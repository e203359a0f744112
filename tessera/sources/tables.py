"""Declared schemas of the input tables, and a reader that applies them.

Inputs are read with a declared schema, never an inferred one, so a changed file fails
loudly instead of silently retyping a column. Readers select only the columns a job
needs; Spark pushes that projection (and any filter) into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RATING_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file_path", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

RATING_MANIFESTS = T.StructType([
    T.StructField("entry_id", T.LongType()),
    T.StructField("manifest", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("path", T.StringType()),
])

CORPUS_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file_path", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

SOCIAL_POSTS = T.StructType([
    T.StructField("post_id", T.LongType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("user_name", T.StringType()),
    T.StructField("text", T.StringType()),
])

POST_LABELS = T.StructType([
    T.StructField("post_id", T.LongType()),
    T.StructField("sentiment", T.IntegerType()),
])

TRACK_PHRASES = T.StructType([
    T.StructField("phrase_id", T.IntegerType()),
    T.StructField("phrase", T.StringType()),
])

SENTIMENT_LEXICON = T.StructType([
    T.StructField("word", T.StringType()),
    T.StructField("score", T.IntegerType()),
])

ENTITY_GAZETTEER = T.StructType([
    T.StructField("entity", T.StringType()),
    T.StructField("entity_type", T.StringType()),
])

LEMMA_MAP = T.StructType([
    T.StructField("word", T.StringType()),
    T.StructField("lemma", T.StringType()),
])

RELATION_VERBS = T.StructType([
    T.StructField("lemma", T.StringType()),
])

SCHEMAS = {
    "rating_lines": RATING_LINES,
    "clean_rating_lines": RATING_LINES,
    "rating_manifests": RATING_MANIFESTS,
    "corpus_lines": CORPUS_LINES,
    "social_posts": SOCIAL_POSTS,
    "post_labels": POST_LABELS,
    "track_phrases": TRACK_PHRASES,
    "sentiment_lexicon": SENTIMENT_LEXICON,
    "entity_gazetteer": ENTITY_GAZETTEER,
    "lemma_map": LEMMA_MAP,
    "relation_verbs": RELATION_VERBS,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, columns=None) -> DataFrame:
    """Read table ``name`` from ``folder`` with its declared schema, keeping ``columns``."""
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))
    if columns:
        df = df.select(*columns)
    return df
