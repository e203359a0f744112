"""Approximate and threshold summaries over word streams.

- Distinct words per file use HyperLogLog++ (``approx_count_distinct``): a fixed-size
  register array per group, merged across tasks, so a file's vocabulary is never held.
- Heavy hitters keep the words whose count reaches a share of all words. Counts are
  partial-aggregated per task (Spark's hash aggregate spills when it runs out of memory,
  so memory stays bounded), and the total is a scalar subquery over the same shuffle
  output, so the input is scanned once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import whitespace_words
from tessera.operators.common import explode_all


def approx_distinct_words_per_file(lines: DataFrame, rsd: float = 0.02) -> DataFrame:
    """(file_path, n_words, n_distinct_est): exact word occurrences and an estimate of the
    distinct words of each file (relative standard error ``rsd``)."""
    occ = lines.select("file_path", F.explode_outer(whitespace_words("line")).alias("word"))
    return occ.groupBy("file_path").agg(
        F.count("word").alias("n_words"),
        F.approx_count_distinct("word", rsd).alias("n_distinct_est"))


def heavy_hitter_words(lines: DataFrame, support: float = 0.001) -> DataFrame:
    """(word, n_est, total_words): words making up at least ``support`` of all words."""
    counts = (explode_all(lines, whitespace_words("line"), "word")
              .groupBy("word").agg(F.count(F.lit(1)).alias("n_est")))
    total = counts.agg(F.sum("n_est").alias("t")).scalar()
    return (counts.where(F.col("n_est") >= F.lit(support) * total)
            .select("word", "n_est", total.cast("bigint").alias("total_words")))
