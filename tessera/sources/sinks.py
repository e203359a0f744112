"""Text sinks for job results, and readers that parse them back.

- ``kv_text``: ``key<TAB>value`` lines, ordered by key across part files (part 0 holds the
  smallest keys), as a sorted single-reducer job would write them;
- ``tuple_text``: ``(key,value)`` lines in any order.

Both refuse to write into an existing folder. Writes go through Spark's commit protocol,
so a failed job leaves no partial output files behind.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.common import sort_by_key


def _text(c: str | Column) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(c.cast("string"), F.lit(""))


def write_kv_text(df: DataFrame, key: str, value: str, path: str,
                  order: list[Column] | None = None) -> None:
    """Write ``key<TAB>value`` lines sorted by ``order`` (default: key ascending, byte
    order). The sort is a range-partitioned shuffle, so no single task sorts everything."""
    ordered = df.orderBy(*order) if order else sort_by_key(df, key)
    (ordered.select(F.concat_ws("\t", _text(key), _text(value)).alias("value"))
     .write.mode("errorifexists").option("lineSep", "\n").text(path))


def write_tuple_text(df: DataFrame, key: str, value: str, path: str) -> None:
    """Write ``(key,value)`` lines in any order."""
    line = F.concat(F.lit("("), _text(key), F.lit(","), _text(value), F.lit(")"))
    df.select(line.alias("value")).write.mode("errorifexists").option("lineSep", "\n").text(path)


def read_kv_text(spark: SparkSession, path: str, key: str, value: str,
                 value_type: str = "bigint") -> DataFrame:
    """Parse ``key<TAB>value`` lines back; the value is everything after the last TAB."""
    raw = spark.read.option("lineSep", "\n").text(path)
    parts = F.regexp_extract("value", r"(?s)^(.*)\t([^\t]*)\z", 1), \
        F.regexp_extract("value", r"(?s)^(.*)\t([^\t]*)\z", 2)
    return raw.select(parts[0].alias(key), parts[1].try_cast(value_type).alias(value))


def read_tuple_text(spark: SparkSession, path: str, key: str, value: str,
                    value_type: str = "bigint") -> DataFrame:
    """Parse ``(key,value)`` lines back; the value is the text after the last comma."""
    raw = spark.read.option("lineSep", "\n").text(path)
    pattern = r"(?s)^\((.*),([^,]*)\)\z"
    return raw.select(F.regexp_extract("value", pattern, 1).alias(key),
                      F.regexp_extract("value", pattern, 2).try_cast(value_type).alias(value))
