"""Connected components of a link graph, as distributed DataFrame iterations.

Every round moves links towards the smallest vertex of their component: each vertex hands its
larger neighbours, and then its smaller ones, to the smallest vertex it knows. Links between
far ends of a chain appear early, so the number of rounds grows with the logarithm of the
longest chain, however its vertices are named. The work ends when every vertex is linked to its
component's smallest vertex and nothing else.

Each round's links are written under ``spark.checkpoint.dir`` and read back, which keeps plans
small and lets lost executors resume from the last round. Neighbours are only ever reduced to a
minimum; no task gathers those of one vertex.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import hashtag_set, pairs_within
from tessera.operators.common import explode_all
from tessera.session import fresh_path


def _hand_over(links: DataFrame) -> DataFrame:
    """One round over links (hi, lo) with hi > lo: a vertex passes its larger neighbours to the
    smallest vertex it knows, then every vertex joins its smaller neighbours the same way."""
    both = links.unionByName(links.select(F.col("lo").alias("hi"), F.col("hi").alias("lo")))
    least = both.groupBy("hi").agg(F.min("lo").alias("m"))
    passed = (links.join(least.withColumnRenamed("hi", "lo"), "lo")
              .select("hi", F.least("lo", "m").alias("lo")).distinct())
    down = passed.groupBy("hi").agg(F.min("lo").alias("m"))
    joined = passed.join(down, "hi").where(F.col("lo") != F.col("m")).select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
    return joined.unionByName(down.select("hi", F.col("m").alias("lo"))).distinct()


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """(vertex, component) where component is the smallest vertex of its component.

    ``edges`` holds undirected links; vertices without a link to another one do not appear.
    """
    spark = edges.sparkSession

    def settled(links: DataFrame) -> tuple[DataFrame, tuple]:
        path = fresh_path(spark, "links")
        links.write.parquet(path)
        links = spark.read.parquet(path)
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()
        return links, tuple(state)

    links, state = settled(edges.where(F.col(src) != F.col(dst)).select(
        F.greatest(src, dst).alias("hi"), F.least(src, dst).alias("lo")).distinct())
    while True:
        links, new = settled(_hand_over(links))
        if new == state:
            break
        state = new
    roots = links.select(F.col("lo").alias("vertex"), F.col("lo").alias("component")).distinct()
    return links.select(F.col("hi").alias("vertex"), F.col("lo").alias("component")).unionByName(roots)


def hashtag_links(posts: DataFrame, min_posts: int = 3) -> DataFrame:
    """(tag_a, tag_b): tag pairs (bare '#' excluded) carried together by at least
    ``min_posts`` distinct posts."""
    sets = posts.select(F.filter(hashtag_set("text"), lambda t: t != F.lit("#")).alias("_s"))
    pairs = explode_all(sets.where(F.size("_s") >= 2), pairs_within("_s"), "_p")
    return (pairs.groupBy(F.col("_p.a").alias("tag_a"), F.col("_p.b").alias("tag_b"))
            .agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_posts)
            .select("tag_a", "tag_b"))


def hashtag_clusters(posts: DataFrame, min_posts: int = 3) -> DataFrame:
    """(tag, cluster, size): tags grouped into connected components of the link graph;
    cluster is the component's smallest tag in byte order."""
    comp = connected_components(hashtag_links(posts, min_posts), "tag_a", "tag_b")
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return (comp.join(sizes, "component")
            .select(F.col("vertex").alias("tag"), F.col("component").alias("cluster"), "size"))
