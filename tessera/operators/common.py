"""Shared plan helpers: array rows, sort orders and top-k ranking."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

def explode_all(df: DataFrame, array: Column, name: str, *keep, pos: str | None = None) -> DataFrame:
    """One row per element of ``array`` (named ``name``, with its 0-based index as ``pos``
    when asked) carrying the ``keep`` columns; empty and null arrays give no rows.

    Written as an outer explode followed by a null filter above it. A plain explode lets
    the optimizer add a "non-empty array" filter below the generator, which evaluates the
    whole array expression (regular expressions, name matching) a second time per row.
    Elements are never null here, so the filter only removes the outer explode's rows.
    """
    if pos:
        gen = F.posexplode_outer(array).alias(pos, name)
    else:
        gen = F.explode_outer(array).alias(name)
    return df.select(*keep, gen).where(F.col(name).isNotNull())


def sort_by_key(df: DataFrame, key: str) -> DataFrame:
    """Rows ordered by a text key in ascending byte order (``10`` before ``2``, ``B``
    before ``a``), nulls first. A range-partitioned sort: no single task sorts all."""
    return df.orderBy(F.asc_nulls_first(key))


def count_order(key: str, count: str = "n") -> list[Column]:
    """Most frequent first, ties by key in byte order."""
    return [F.desc(count), F.asc(key)]


def sort_by_count(df: DataFrame, key: str, count: str = "n") -> DataFrame:
    """(count, key) rows, most frequent first, ties by key in byte order."""
    return df.select(count, key).orderBy(*count_order(key, count))


def top_k(df: DataFrame, k: int, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """The first k rows in ``order`` with a 1-based rank. Spark plans this as a
    TakeOrderedAndProject: each task keeps its own top k, so nothing big is sorted."""
    ranked = df.orderBy(*order).limit(k)
    return ranked.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def top_k_per_group(df: DataFrame, group: list[str], k: int, order: list[Column],
                    rank_col: str = "rank") -> DataFrame:
    """The first k rows of every group with a 1-based rank. The rank filter becomes a
    WindowGroupLimit, so each task trims its groups to k rows before the shuffle."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)
