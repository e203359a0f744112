"""Divide documents over a fixed number of shards, balancing bytes, words and rows together.

Documents with equal texts form a group and stay on one shard. A group is placed on the shard
where the dot product of its needs with the shard's free capacity is highest, largest groups
first. Groups that take a noticeable part of a shard are placed before all others; their number
is bounded by that part. All others are dealt into cells of bounded size, and each cell fills
the remaining capacity evenly, so cells are packed independently of each other.

Only a group with more bytes than one shard can hold is split, into pieces of half a shard or less
that are placed like groups.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.mixing import count_words
from tessera.session import fresh_path

SHARDS = 24
LARGE = 1 / 200       # of a shard's capacity: groups above it are placed first
CELL_GROUPS = 20_000  # groups packed together, on average
_NEEDS = ["size", "words", "rows"]
_WEIGHTS = np.array([4.0, 1.0, 1.0])   # even bytes matter most


def pack(needs: np.ndarray, free: np.ndarray) -> np.ndarray:
    """The shard for each row of ``needs``, largest first. Both have a column for each quantity
    to balance; ``free``, with a row for each shard, is reduced by what is placed."""
    placed = np.zeros(len(needs), np.int32)
    for i in np.argsort(-needs.max(axis=1), kind="stable"):
        placed[i] = best = int(np.argmax(free @ (needs[i] * _WEIGHTS)))
        free[best] -= needs[i]
    return placed


def assign_shards(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot): slots number a shard's documents from 0.

    ``size`` is the text's UTF-8 length plus 8 bytes for its frame. Null texts count as
    empty. Rows with equal ids are placed as separate rows.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col("text"), F.lit(""))
    path = fresh_path(spark, "shard-groups")
    docs.select("doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
                count_words(text).alias("words"), F.md5(text).alias("group")).write.parquet(path)
    rows = spark.read.parquet(path)

    summed = [F.sum("size").alias("size"), F.sum("words").alias("words"), F.count(F.lit(1)).alias("rows")]
    groups = rows.groupBy("group").agg(*summed)
    total = groups.agg(*[F.sum(c).alias(c) for c in _NEEDS], F.count(F.lit(1)).alias("n")).first()
    capacity = np.array([max(total[c] or 0, 1) / shards for c in _NEEDS])
    part = F.greatest(*[F.col(c) / float(x) for c, x in zip(_NEEDS, capacity)])
    # each takes over LARGE of a shard in one of three ways, so they are at most 3 * shards / LARGE
    filled = F.col("size") / float(capacity[_NEEDS.index("size")])
    pieces = F.when(filled > 1, F.least(F.ceil(2 * filled), F.col("rows"))).otherwise(1).cast("long")
    large = groups.where(part > LARGE).select("group", pieces.alias("pieces"))
    large = spark.createDataFrame(large.toPandas(), "group string, pieces bigint")
    rows = (rows.join(F.broadcast(large), "group", "left")
            .withColumn("piece", F.pmod(F.xxhash64("doc_id"), F.col("pieces"))).drop("pieces"))

    first = rows.where("piece is not null").groupBy("group", "piece").agg(*summed).orderBy("group", "piece").toPandas()
    free = np.ones((shards, len(_NEEDS)))
    first["shard"] = pack(first[_NEEDS].to_numpy(float) / capacity, free)
    open_part = np.maximum(free, 0) / np.maximum(np.maximum(free, 0).sum(axis=0), 1e-12)
    cells = max(1, -(-total["n"] // CELL_GROUPS))

    def place(cell: pd.DataFrame) -> pd.DataFrame:
        cell = cell.sort_values("group", ignore_index=True)
        needs = cell[_NEEDS].to_numpy(float)
        # cells begin with different shards, so that what is left over does not add up on one
        turn = int(cell["cell"].iloc[0]) % shards
        shard = (pack(needs / np.maximum(needs.sum(axis=0), 1), np.roll(open_part, -turn, axis=0)) + turn) % shards
        return cell[["group", "cell"]].assign(shard=shard.astype("int32"))

    small = rows.where("piece is null")
    placed = (small.groupBy("group").agg(*summed)
              .withColumn("cell", F.pmod(F.xxhash64("group"), F.lit(cells)))
              .groupBy("cell").applyInPandas(place, "group string, cell bigint, shard int"))
    known = spark.createDataFrame(first[["group", "piece", "shard"]], "group string, piece bigint, shard int")
    columns = ["doc_id", "size", "text_crc32", "shard", "cell"]
    located = small.join(placed, "group").select(*columns).unionByName(
        rows.join(F.broadcast(known), ["group", "piece"])
        .withColumn("cell", -1 - F.pmod(F.xxhash64("doc_id"), F.lit(cells))).select(*columns))
    path = fresh_path(spark, "shard-places")
    located.write.parquet(path)
    located = spark.read.parquet(path)
    counts = located.groupBy("shard", "cell").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("shard").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("shard", "cell", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    own = Window.partitionBy("shard", "cell").orderBy("doc_id", "text_crc32")
    return (located.withColumn("at", F.row_number().over(own) - 1).join(starts, ["shard", "cell"])
            .select("doc_id", "size", "text_crc32", "shard", (F.col("start") + F.col("at")).alias("slot")))


def shard_report(docs: DataFrame) -> DataFrame:
    """Each document's shard and slot; the balance kept is that of bytes."""
    return assign_shards(docs).select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                                      F.lit(None).cast("int").alias("grown_shard"))
