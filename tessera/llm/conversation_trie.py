"""The prefix tree of conversations that share their beginnings.

Conversations may be rebuilt from parts: the head of a base conversation, then the turns of their
own behind it. No rebuilt text is ever put together. Every stored turn has a hash, and a run of
turns a fingerprint: the pair of its length and the sum of its hashes times rising powers of a
base, modulo a prime. Such pairs form a monoid, (n, x) * (m, y) = (n + m, x + base**n * y), so the
fingerprint of each rebuilt prefix follows from those of a stored head and a stored run. Four sums
with bases of their own make 124 bits. Equal fingerprints are then held against the stored turns
they refer to: turns of equal hash must have equal texts, and the prefixes of one node equal last turns.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.mixing import count_words
from tessera.session import fresh_path

PRIME = (1 << 31) - 1
BASES = [pow(7, 1_000_003 * k, PRIME) for k in (1, 2, 3, 4)]     # 7 generates all residues
_DIGITS, _DIGIT_BITS = 4, 8                                       # for runs of up to 2**32 turns
_BLOCK_BITS = 10                                                  # ids joined in one string at most, as a power of 2
_SUMS = [f"x{i}" for i in range(len(BASES))]
_ENDS = "node long, depth long, ends_sha256 string"


def _times_power(value: Column, base: int, exponent: Column) -> Column:
    """``value`` times ``base ** exponent`` modulo the prime, from tables for each 8 bits of the exponent."""
    for digit in range(_DIGITS):
        step = pow(base, 1 << digit * _DIGIT_BITS, PRIME)
        table = F.split(F.lit(" ".join(str(pow(step, i, PRIME)) for i in range(1 << _DIGIT_BITS))), " ").cast("array<long>")
        at = F.shiftright(exponent, digit * _DIGIT_BITS).bitwiseAND((1 << _DIGIT_BITS) - 1)
        value = value * F.get(table, at.cast("int")) % PRIME
    return value


def _stored_turns(turns: DataFrame) -> DataFrame:
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    return turns.where(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").alias("turn"), role.alias("role"), text.alias("text"),
        F.xxhash64(role, text).alias("a"), F.xxhash64(F.lit(1), text, role).alias("b"))


def _check_hashes(stored: DataFrame) -> None:
    """Fail where turns of equal hashes have different roles or texts."""
    differ = (F.min("role") != F.max("role")) | (F.min("text") != F.max("text"))
    if stored.groupBy("a", "b").agg(differ.alias("differ")).where("differ").limit(1).count():
        raise ValueError("two different turns have the same hashes")


def _prefixes(stored: DataFrame, rebuilds: DataFrame) -> DataFrame:
    """Each stored turn with the fingerprint of its conversation up to it (``x``) and of the part of
    that which begins behind the conversation's first ``n_head`` turns (``y``)."""
    # names and beginnings settle almost every tie; hashes settle the rest alike in every run
    order = Window.partitionBy("conv_id").orderBy(
        F.asc_nulls_first("turn"), "role", "start", "a", "b")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    mask = (1 << 31) - 1
    hashes = [F.col("a"), F.shiftrightunsigned("a", 31), F.col("b"), F.shiftrightunsigned("b", 31)]
    rows = (stored.select("conv_id", "turn", "role", F.left("text", F.lit(64)).alias("start"), "a", "b",
                          count_words(F.col("text")).alias("words"))
            .join(rebuilds.select("conv_id", "n_head"), "conv_id", "left")
            .withColumn("pos", F.row_number().over(order).cast("long") - 1))
    rows = rows.withColumns({f"t{i}": _times_power(h.bitwiseAND(mask), base, F.col("pos"))
                             for i, (h, base) in enumerate(zip(hashes, BASES))})
    sums = [(F.sum(f"t{i}").over(so_far) % PRIME).alias(f"x{i}") for i in range(len(BASES))]
    behind = [(F.coalesce(F.sum(F.when(F.col("pos") >= F.col("n_head"), F.col(f"t{i}"))).over(so_far), F.lit(0)) % PRIME)
              .alias(f"y{i}") for i in range(len(BASES))]
    return rows.select("conv_id", "pos", "n_head", "a", "b", "words", *sums, *behind)


def _rebuilt(prefixes: DataFrame, rebuilds: DataFrame) -> DataFrame:
    """(conv_id, depth, fingerprint, last turn's hashes and words, whether it is the whole) of every
    prefix of every rebuilt conversation, the empty one included."""
    last = ["a", "b", "words"]
    heads = (rebuilds.join(prefixes.drop("n_head").withColumnRenamed("conv_id", "base_id"), "base_id")
             .where(F.col("pos") < F.col("n_head")))
    head_ends = heads.groupBy("conv_id").agg(F.count(F.lit(1)).alias("n_taken"),
                                             *[F.max_by(x, "pos").alias(f"h{x}") for x in _SUMS])
    own = prefixes.groupBy("conv_id").agg(F.count(F.lit(1)).alias("n_own"))
    none = F.lit(0).cast("long")
    shapes = (rebuilds.select("conv_id", "n_head").join(head_ends, "conv_id", "left").join(own, "conv_id", "left")
              .select("conv_id", "n_head", *[F.coalesce(c, none).alias(c) for c in ["n_taken", *[f"h{x}" for x in _SUMS]]],
                      (F.coalesce("n_taken", none) + F.greatest(F.coalesce("n_own", none) - F.col("n_head"), none)).alias("length")))
    behind = (prefixes.where(F.col("pos") >= F.col("n_head")).drop("n_head").join(shapes, "conv_id")
              .withColumn("gap", F.col("n_head") - F.col("n_taken")))
    # where the base had fewer turns than asked for, the own part moves forward by the gap
    joined = [((F.col(f"h{x}") + _times_power(F.col(f"y{i}"), pow(base, -1, PRIME), F.col("gap"))) % PRIME).alias(x)
              for i, (x, base) in enumerate(zip(_SUMS, BASES))]
    whole = (F.col("depth") == F.col("length")).alias("whole")
    return (heads.join(shapes.select("conv_id", "length"), "conv_id")
            .withColumn("depth", F.col("pos") + 1).select("conv_id", "depth", *_SUMS, *last, whole)
            .unionByName(behind.withColumn("depth", F.col("pos") + 1 - F.col("gap")).select("conv_id", "depth", *joined, *last, whole))
            .unionByName(shapes.withColumn("depth", none).select(
                "conv_id", "depth", *[none.alias(c) for c in [*_SUMS, *last]], whole)))


def _end_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ascending ids in each (node, depth), comma-joined. Ids are joined block by block
    in parallel; only the blocks of one node then pass one task, one after the other."""
    blocks = (ends.groupBy("node", "depth", F.shiftright("conv_id", _BLOCK_BITS).alias("block"))
              .agg(F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, state = None, None
        for batch in batches:
            done = []
            for node, depth, ids in zip(*(c.to_pylist() for c in batch.columns)):
                if (node, depth) == at:
                    state.update(b"," + ids.encode())
                    continue
                if at:
                    done.append((*at, state.hexdigest()))
                at, state = (node, depth), hashlib.sha256(ids.encode())
            yield _rows(done)
        if at:
            yield _rows([(*at, state.hexdigest())])

    def _rows(found: list) -> pa.RecordBatch:
        columns = list(zip(*found)) or [(), (), ()]
        return pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()),
                                           pa.array(columns[2], pa.string())], ["node", "depth", "ends_sha256"])

    return (blocks.repartition("node", "depth").sortWithinPartitions("node", "depth", "block")
            .select("node", "depth", "ids").mapInArrow(digest, _ENDS))


def prefix_trie(turns: DataFrame, rebuilds: DataFrame) -> DataFrame:
    """One row for each distinct run of first turns of the conversations in ``rebuilds``.

    ``turns`` has (conv_id, turn, role, text), in the order of ``turn`` with null first; equal
    numbers go by role, then by the text's beginning. Null roles and texts count as empty, turns
    without conv_id belong to no conversation. ``rebuilds`` has one row (conv_id, base_id, n_head) for
    each conversation: it begins with the first ``n_head`` turns of ``base_id`` (all if fewer, none if it
    has none) and goes on with its own turns behind its first ``n_head``.

    A node is named by its smallest conversation and its depth. ``n_leaves`` and ``saved_tokens`` are
    sums over the nodes below and itself; ``saved_tokens`` counts the words of a node's last turn once for
    every further conversation that shares it. Ids of conversations that end at the node are hashed
    into ``ends_sha256``. Without conversations there are no rows.
    """
    spark = turns.sparkSession
    path = fresh_path(spark, "conversation-trie")
    rebuilds = rebuilds.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("base_id").cast("long").alias("base_id"),
                               F.col("n_head").cast("long").alias("n_head"))
    stored = _stored_turns(turns)
    _check_hashes(stored)
    _prefixes(stored, rebuilds).write.parquet(f"{path}/prefixes")
    _rebuilt(spark.read.parquet(f"{path}/prefixes"), rebuilds).write.parquet(f"{path}/rebuilt")
    rebuilt = spark.read.parquet(f"{path}/rebuilt")

    same = (F.min("a") == F.max("a")) & (F.min("b") == F.max("b"))
    nodes = (rebuilt.groupBy("depth", *_SUMS)
             .agg(F.when(same, F.min("conv_id")).otherwise(F.raise_error(F.lit("prefixes of one fingerprint differ"))).alias("node"),
                  F.count(F.lit(1)).alias("n_convs"), F.sum(F.col("whole").cast("long")).alias("n_ends"),
                  F.max("words").alias("node_words")))
    (rebuilt.select("conv_id", "depth", *_SUMS, "whole").join(nodes, ["depth", *_SUMS]).drop(*_SUMS)
     .write.parquet(f"{path}/paths"))
    paths = spark.read.parquet(f"{path}/paths")

    # The smallest conversation of a node is also the smallest of one child at least, so it stands for
    # nodes from some depth down to its end. Sums over subtrees are sums along these ends of paths, added up.
    upward = Window.partitionBy("conv_id").orderBy(F.desc("depth"))
    below = upward.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    stands = F.col("conv_id") == F.col("node")
    up = paths.select(
        "node", "depth", "n_convs", F.when(stands, F.lead("node").over(upward)).alias("parent"),
        F.coalesce(F.lag(stands.cast("long")).over(upward), F.lit(0)).alias("child"),
        F.sum((stands & (F.col("n_convs") == F.col("n_ends"))).cast("long")).over(below).alias("leaves"),
        F.sum(F.when(stands, (F.col("n_convs") - 1) * F.col("node_words")).otherwise(0)).over(below).alias("saved"))
    trie = up.groupBy("node", "depth").agg(
        F.max("parent").alias("parent_conv_id"), F.max("n_convs").alias("n_convs"), F.sum("child").alias("n_children"),
        F.sum("leaves").alias("n_leaves"), F.sum("saved").alias("saved_tokens"))
    return (trie.join(_end_digests(paths.where("whole").select("node", "depth", "conv_id")), ["node", "depth"], "left")
            .select(F.col("node").alias("conv_id"), "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
                    "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256")))


def grouped_rebuilds(turns: DataFrame, group: int = 20, longest_head: int = 4) -> DataFrame:
    """Rebuild every conversation on the first one of its group of ``group`` ids, taking a head of
    fewer than ``longest_head`` turns chosen by a checksum of its own id."""
    conv = F.col("conv_id")
    return turns.select(conv.cast("long").alias("conv_id")).where(conv.isNotNull()).distinct().select(
        "conv_id", (conv - conv % group).alias("base_id"),
        (F.crc32(conv.cast("string").cast("binary")) % longest_head).alias("n_head"))
