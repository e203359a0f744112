"""Learn users' tastes from ratings, predict ratings and recommend items.

A rating is explained by the mean, how generous the user is, how well liked the item is, and a
product of short taste vectors for what is left, factorised by Spark's alternating least
squares. Users and items that were not learned from fall back to what is known: the item's
or the user's part alone, or the mean.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.session import ensure_checkpoint_dir, fresh_path

RANK, PENALTY, ROUNDS = 8, 0.1, 12
DAMPING = 5.0           # ratings at the mean that every user and item is given
BLOCK = 4096            # users and items compared in one task
_ROWS = 256             # users compared at once within it


@dataclass
class Tastes:
    """What was learned, as tables in ``path``: ``users`` and ``items`` (id, bias, taste), and
    the mean, least and greatest rating learned from."""
    path: str
    mean: float
    least: float
    greatest: float

    def table(self, spark: SparkSession, name: str) -> DataFrame:
        return spark.read.parquet(f"{self.path}/{name}")


def _numbered(ids: DataFrame, path: str) -> DataFrame:
    """Number the rows from 0 without gaps. Rows are written first, so that the numbers hold."""
    spark = ids.sparkSession
    place = F.monotonically_increasing_id()      # partition number, then the row's place in it
    ids.withColumn("_part", F.shiftright(place, 33)).withColumn("_row", place.bitwiseAND((1 << 33) - 1)).write.parquet(path)
    rows = spark.read.parquet(path)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("_part").count().select("_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    return (rows.join(starts, "_part").withColumn("number", (F.col("_start") + F.col("_row")).cast("int"))
            .drop("_part", "_row", "_start"))


def _biases(ratings: DataFrame, key: str, rest) -> DataFrame:
    return ratings.groupBy(key).agg((F.sum(rest) / (F.count(F.lit(1)) + DAMPING)).alias(f"{key}_bias"))


def learn_tastes(ratings: DataFrame, path: str | None = None, rank: int = RANK, penalty: float = PENALTY,
                 rounds: int = ROUNDS) -> Tastes:
    """Learn from (user_id, item_id, rating) rows; what was learned is saved in ``path``, which must
    not exist. Users and items may number up to 2**31 each. Fails without ratings."""
    spark = ratings.sparkSession
    ensure_checkpoint_dir(spark)
    path = path or fresh_path(spark, "tastes")
    whole = ratings.agg(F.avg("rating").alias("mean"), F.min("rating").alias("least"), F.max("rating").alias("greatest")).first()
    if whole["mean"] is None:
        raise ValueError("there are no ratings to learn from")
    mean = F.lit(whole["mean"])
    items = _numbered(_biases(ratings, "item_id", F.col("rating") - mean), fresh_path(spark, "items")).withColumnRenamed("number", "item")
    with_items = ratings.join(items, "item_id")
    users = _numbered(_biases(with_items, "user_id", F.col("rating") - mean - F.col("item_id_bias")),
                      fresh_path(spark, "users")).withColumnRenamed("number", "user")
    rest = with_items.join(users, "user_id").select(
        "user", "item", (F.col("rating") - mean - F.col("item_id_bias") - F.col("user_id_bias")).cast("float").alias("rest"))
    model = ALS(userCol="user", itemCol="item", ratingCol="rest", rank=rank, regParam=penalty, maxIter=rounds, seed=1).fit(rest)
    for name, known, number, factors in (("users", users, "user", model.userFactors), ("items", items, "item", model.itemFactors)):
        (known.join(factors.withColumnRenamed("id", number), number, "left")
         .select(F.col(f"{number}_id").alias("id"), F.col(number).alias("number"), F.col(f"{number}_id_bias").alias("bias"),
                 F.col("features").alias("taste")).write.parquet(f"{path}/{name}"))
    found = Tastes(path, whole["mean"], whole["least"], whole["greatest"])
    spark.createDataFrame([(found.mean, found.least, found.greatest)], "mean double, least double, greatest double") \
        .coalesce(1).write.parquet(f"{path}/scale")
    return found


def load_tastes(spark: SparkSession, path: str) -> Tastes:
    """What :func:`learn_tastes` saved in ``path``."""
    return Tastes(path, *spark.read.parquet(f"{path}/scale").select("mean", "least", "greatest").first())


def predict_ratings(pairs: DataFrame, tastes: Tastes) -> DataFrame:
    """``pairs`` of (user_id, item_id, ...) with the rating ``predicted`` for each, never null."""
    spark = pairs.sparkSession
    side = lambda name, key: tastes.table(spark, name).select(
        F.col("id").alias(key), F.col("bias").alias(f"_{key}_bias"), F.col("taste").alias(f"_{key}_taste"))
    product = F.aggregate(F.zip_with("_user_id_taste", "_item_id_taste", lambda a, b: a.cast("double") * b),
                          F.lit(0.0), lambda total, x: total + x)
    none = F.lit(0.0)
    value = (F.lit(tastes.mean) + F.coalesce("_user_id_bias", none) + F.coalesce("_item_id_bias", none)
             + F.coalesce(product, none))
    return (pairs.join(side("users", "user_id"), "user_id", "left").join(side("items", "item_id"), "item_id", "left")
            .withColumn("predicted", F.greatest(F.lit(tastes.least), F.least(F.lit(tastes.greatest), value)))
            .select(*pairs.columns, "predicted"))


def _best(left: pa.Table, right: pa.Table, k: int) -> pa.Table:
    """The ``k`` best items for each user, and as many more as the user has rated of these items."""
    users, items, scores = [], [], []
    if len(left) and len(right):
        vectors = lambda t: np.stack([np.asarray(x, np.float32) for x in t["taste"].to_pylist()])
        tastes, wanted, number = vectors(right), vectors(left), right["number"].to_numpy()
        bias, n_rated, user = right["bias"].to_numpy(), left["n_rated"].to_numpy(), left["number"].to_numpy()
        for at in range(0, len(wanted), _ROWS):
            score = wanted[at:at + _ROWS] @ tastes.T + bias
            for row, i in zip(score, range(at, len(wanted))):
                keep = min(len(row), k + int(n_rated[i]))
                best = np.argpartition(-row, keep - 1)[:keep]
                users.append(np.full(keep, user[i]))
                items.append(number[best])
                scores.append(row[best])
    join = lambda parts, kind: pa.array(np.concatenate(parts) if parts else [], kind)
    return pa.table({"user": join(users, pa.int32()), "item": join(items, pa.int32()), "score": join(scores, pa.float64())})


def recommend_items(tastes: Tastes, rated: DataFrame, k: int = 10) -> DataFrame:
    """(user_id, rank, item_id, predicted): for every known user the ``k`` known items with the highest
    predictions among those not in ``rated`` (user_id, item_id); fewer if fewer are left.

    Blocks of users meet blocks of items, each pair of blocks in a task of its own, and only the
    best of each leave it: as many as are needed once the rated ones are taken out."""
    spark = rated.sparkSession
    users, items = tastes.table(spark, "users"), tastes.table(spark, "items")
    n_users, n_items = users.count(), items.count()
    user_blocks, item_blocks = -(-n_users // BLOCK) or 1, -(-n_items // BLOCK) or 1
    known = (rated.select("user_id", "item_id").distinct()
             .join(users.select(F.col("id").alias("user_id"), F.col("number").alias("user")), "user_id")
             .join(items.select(F.col("id").alias("item_id"), F.col("number").alias("item")), "item_id").select("user", "item"))
    counts = (known.groupBy(F.col("user").alias("number"), (F.col("item") % item_blocks).alias("items"))
              .agg(F.count(F.lit(1)).alias("n_rated")))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = (users.select("number", "taste", (F.col("number") % user_blocks).alias("users"), every(item_blocks).alias("items"))
            .join(counts, ["number", "items"], "left").fillna(0, ["n_rated"]))
    right = items.select("number", "taste", "bias", every(user_blocks).alias("users"), (F.col("number") % item_blocks).alias("items"))
    best = left.groupBy("users", "items").cogroup(right.groupBy("users", "items")).applyInArrow(
        lambda a, b: _best(a, b, k), "user int, item int, score double")
    order = Window.partitionBy("user").orderBy(F.desc("score"), "item")
    top = (best.join(known, ["user", "item"], "left_anti").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k))
    named = (top.join(users.select(F.col("number").alias("user"), F.col("id").alias("user_id")), "user")
             .join(items.select(F.col("number").alias("item"), F.col("id").alias("item_id")), "item"))
    return predict_ratings(named.select("user_id", "rank", "item_id"), tastes)
