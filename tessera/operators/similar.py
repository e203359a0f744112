"""Items liked by the same users."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.common import top_k_per_group

PART = 500      # likes of one user that meet the user's other likes in one place


def similar_items(likes: DataFrame, k: int = 10, least_both: int = 3) -> DataFrame:
    """(item_id, rank, similar_id, n_both, similarity) from (user_id, item_id) rows: for each item the
    ``k`` others with the largest share of common users among the users who like either, if at least
    ``least_both`` like both; ties by similar_id. Repeated rows count once.

    Two items are counted together once for each common user. A user's likes are cut into parts
    that meet the whole list apart from each other, so very active users are spread over many tasks, and
    counts are added up within tasks before they move."""
    likes = likes.select("user_id", "item_id").distinct()
    parts = likes.groupBy("user_id").agg(F.ceil(F.count(F.lit(1)) / PART).cast("int").alias("parts"))
    sized = likes.join(parts, "user_id")
    left = sized.select("user_id", F.col("item_id").alias("a"), F.pmod(F.hash("item_id"), "parts").alias("part"))
    right = sized.select("user_id", F.col("item_id").alias("b"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    both = (left.join(right, ["user_id", "part"]).where(F.col("a") < F.col("b")).groupBy("a", "b")
            .agg(F.count(F.lit(1)).alias("n_both")).where(F.col("n_both") >= least_both))
    users = likes.groupBy("item_id").agg(F.count(F.lit(1)).alias("n"))
    of = lambda side: users.select(F.col("item_id").alias(side), F.col("n").alias(f"n_{side}"))
    scored = (both.join(of("a"), "a").join(of("b"), "b")
              .withColumn("similarity", F.col("n_both") / (F.col("n_a") + F.col("n_b") - F.col("n_both"))))
    pair = lambda x, y: F.struct(F.col(x).alias("item_id"), F.col(y).alias("similar_id"))
    ways = (scored.select(F.explode(F.array(pair("a", "b"), pair("b", "a"))).alias("way"), "n_both", "similarity")
            .select("way.*", "n_both", "similarity"))
    return top_k_per_group(ways, ["item_id"], k, [F.desc("similarity"), F.asc("similar_id")]).select(
        "item_id", "rank", "similar_id", "n_both", "similarity")
