"""Mix sources to target weights by repeating and thinning their documents.

Words are summed per source, each source gets a target, and the ratio of target to size is
the source's repetition rate. A document is emitted as often as the rate's whole part says
and once more with a probability equal to its fraction, decided by a hash of its id, so a
rerun emits the same documents. A few very long documents can carry a source far from its
target; each source therefore uses the best of several hash seeds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import fresh_path

SHARE = 1.5          # words of the mix for each word of the input
MAX_REPEATS = 2.0    # a source is repeated at most so often
SEEDS = 32           # hash seeds tried for each source


def count_words(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    inner = F.btrim(text, F.lit(" \t\n\x0b\x0c\r"))
    return F.when(F.length(inner) > 0, F.size(F.split(inner, r"[\x20\x09-\x0D]+"))).otherwise(0).cast("long")


def cyclic_weights(sources: DataFrame, cycle: tuple[float, ...] = (3, 1, 2), source: str = "source") -> Column:
    """Weights for one row per source: ``cycle``, repeated, in code point order with null last."""
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last(source))) - 1
    return F.element_at(F.array(*[F.lit(float(w)) for w in cycle]), (place % len(cycle) + 1).cast("int"))


def source_targets(sizes: DataFrame, share: float = SHARE, max_repeats: float = MAX_REPEATS) -> DataFrame:
    """Add ``target`` to rows of (source_size, weight, ...), one per source.

    ``share`` of all words is dealt out by weight. No target exceeds ``max_repeats`` times its
    source; what a source cannot take goes to the others by weight. With sources in the order in
    which they fill up, the level (words for each unit of weight) computed as if all before were
    full rises until the first source that stays below its limit and falls after it, so the
    highest one is the level of the solution.
    """
    limit = max_repeats * F.col("source_size")
    order = Window.orderBy(limit / F.col("weight"), F.asc_nulls_last("source"))
    everywhere = Window.partitionBy()
    full = F.coalesce(F.sum(limit).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    total = share * F.sum("source_size").over(everywhere)
    return (sizes.withColumn("_level", (total - full) / open_weight)
            .withColumn("target", F.least(limit, F.col("weight") * F.max("_level").over(everywhere)))
            .drop("_level"))


def _key(docs: DataFrame) -> Column:
    """What a document's draws depend on: its id, or its text where it has none."""
    return F.xxhash64(docs["doc_id"], F.when(docs["doc_id"].isNull(), docs["text"]))


def copies(key: Column, rate: Column, seed: Column) -> Column:
    """How often a document is emitted: the rate's whole part, and one more with a probability
    equal to its fraction."""
    chance = F.shiftrightunsigned(F.xxhash64(seed, key), 11) / F.lit(float(1 << 53))
    return (F.floor(rate) + F.when(chance < rate - F.floor(rate), 1).otherwise(0)).cast("long")


def _with_sources(docs: DataFrame, sources: DataFrame) -> DataFrame:
    """``docs`` with a struct column ``_s`` of their source's row."""
    own = sources.select(F.col("source").alias("_source"), F.struct(*sources.columns).alias("_s"))
    return docs.join(own, docs["source"].eqNullSafe(F.col("_source")), "left").drop("_source")


def plan_mixture(docs: DataFrame, cycle: tuple[float, ...] = (3, 1, 2), share: float = SHARE,
                 max_repeats: float = MAX_REPEATS, seeds: int = SEEDS) -> tuple[DataFrame, DataFrame]:
    """(sizes, sources): every document's (doc_id, source, key, size), and for each source its
    source_size, target, rate and seed.

    Null and blank texts have size 0; a source without words has the target 0 and its
    documents are not emitted. Documents without a source form a source of their own.
    """
    spark = docs.sparkSession
    path = fresh_path(spark, "document-sizes")
    docs.select("doc_id", "source", _key(docs).alias("key"), count_words(F.col("text")).alias("size")).write.parquet(path)
    sizes = spark.read.parquet(path)
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(totals.withColumn("weight", cyclic_weights(totals, cycle)), share, max_repeats)
    targets = targets.withColumn("rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size"))
                                 .otherwise(0.0))
    missed = [F.struct(F.abs(F.sum(F.col("size") * copies(F.col("key"), F.col("_s.rate"), F.lit(k)))
                             - F.first("_s.target")).alias("by"), F.lit(k).alias("seed")) for k in range(seeds)]
    chosen = (_with_sources(sizes, targets).groupBy("_s").agg(F.least(*missed).alias("_best"))
              .select("_s.*", "_best.seed"))
    path = fresh_path(spark, "source-targets")
    chosen.write.parquet(path)
    return sizes, spark.read.parquet(path)


def mix_sources(docs: DataFrame, **options) -> DataFrame:
    """The mix: every document as often as its source's target asks for, columns unchanged."""
    _, sources = plan_mixture(docs, **options)
    # all columns in one, so that none can clash with those added here
    rows = docs.select(F.struct("*").alias("doc"), "source", _key(docs).alias("key"))
    mixed = _with_sources(rows, sources).withColumn("_n", copies(F.col("key"), F.col("_s.rate"), F.col("_s.seed")))
    repeated = mixed.where("_n > 0").withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_n").cast("int"))))
    return repeated.select("doc.*")


def mixture_report(docs: DataFrame) -> DataFrame:
    """Per document: its words, its source's words and target, and the words the mix takes."""
    sizes, sources = plan_mixture(docs)
    taken = F.col("size") * copies(F.col("key"), F.col("_s.rate"), F.col("_s.seed"))
    return _with_sources(sizes, sources).select("doc_id", "size", "_s.source_size", "_s.target", taken.alias("taken"))
