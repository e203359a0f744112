"""Streaming sources: the post stream and the first delivery of every post.

Posts arrive as Parquet (or JSON) files in a landing folder, in delivery order, with the
declared post schema; any other stream with the same columns works with the operators.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState

from tessera.operators.posts import POST_COLUMNS
from tessera.sources.tables import SOCIAL_POSTS


def read_post_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
                     file_format: str = "parquet", glob: str | None = None) -> DataFrame:
    """Stream the post files landing anywhere under ``path`` with the declared post
    schema; each file is taken once (the query's checkpoint records which ones were)."""
    reader = (spark.readStream.schema(SOCIAL_POSTS).format(file_format)
              .option("recursiveFileLookup", "true"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.load(path)


def first_delivery_stream(posts: DataFrame, *keep: str, buckets: int = 16, tracked: str | None = None) -> DataFrame:
    """Every post of a delivery stream once, as its earliest copy, with ``keep`` columns (all by default).

    The ids let through are stream state, a packed list for each posting day and each of ``buckets``
    shares of the ids, so a batch touches only the lists of its own days. Copies in one batch may come
    in any order; a copy in a later batch is a later delivery. With ``tracked``, a boolean column, posts
    where it does not hold lose their text: they only tell how far the stream has come.
    """
    columns = list(keep) or list(POST_COLUMNS)
    taken = list(dict.fromkeys(["post_id", "received_at", *columns, *([tracked] if tracked else [])]))
    order = ["received_at", tracked] if tracked else ["received_at"]

    def fresh(_: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        seen = np.frombuffer(state.get[0], np.int64) if state.exists else np.zeros(0, np.int64)
        rows = pd.concat(list(frames)).sort_values(order, ascending=[True, False][:len(order)]).drop_duplicates("post_id")
        rows = rows[~np.isin(rows["post_id"], seen)]
        state.update((np.append(seen, rows["post_id"].to_numpy(np.int64)).tobytes(),))
        if tracked:
            rows["text"] = rows["text"].where(rows[tracked], None)
        yield rows[columns]

    schema = T.StructType([posts.schema[c] for c in columns])
    return (posts.select(*taken, F.pmod(F.xxhash64("post_id"), F.lit(buckets)).alias("_share"), F.to_date("created_at").alias("_day"))
            .groupBy("_share", "_day").applyInPandasWithState(fresh, schema, "ids binary", "append", "NoTimeout"))
