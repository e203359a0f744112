"""Join documents whose word shingles have a Jaccard similarity above a threshold, exactly.

Each document's shingles are sorted from rare to common. Two documents that are similar enough
share at least l shingles among the first ``n - needed + l`` of each, for any l. A document picks
its l by the candidates to expect: where its rare end is common elsewhere, a longer prefix with
more required matches lets fewer pairs through to verification.

Groups of many near copies would still give all their pairs. Two steps avoid that:
documents with equal shingle sets count as one; and every document is first compared with the
most typical holder of each shared shingle, then with the most typical of those that this left
apart. Pairs that this connects already, directly or through others, need no comparison. All other
pairs meet only where their first shared shingle can be, not once for each one that they share.
Sketches rule out those that differ in too many shingles: short ones where documents meet, then ones
as long as the documents ask for. What remains is verified on whole shingle sets, so no link between
unconnected documents is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.hashed_counts import count_features
from tessera.llm.words import BLANKS, hash_words, mix, separator_table
from tessera.operators.graph import connected_components
from tessera.session import fresh_path

WORDS = 4              # per shingle
PERCENT = 85           # least similarity
MOST_MATCHES = 8       # largest l
SLOTS = 1 << 20        # counters for shingle frequencies
ID_ROWS = 2_000_000    # rows whose numbers are broadcast; more are joined by a shuffle
_ROWS = 1000           # texts hashed at once
ROW = "_row"           # column that tells rows apart, as ids may be missing or repeated
SKETCH = [f"sketch_{i}" for i in range(4)]    # columns of 64 bits each
HUB_ROUNDS = 3         # times that documents are compared with typical ones before all remaining pairs are
MARKS = 1 << 26        # bits that tell which shingles several documents share
_VERIFY = 0.01         # cost of comparing one shingle of a candidate, in index entries
_SEPARATES = separator_table(BLANKS)
_PLACES = mix(np.arange(1, 65, dtype=np.uint64)) | np.uint64(1)   # factors for a word's place in a shingle


def shingles(texts: pa.Array, words: int = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, bounds): hashes of all runs of ``words`` words of each row; a row with fewer
    words has one for all of them, a row without words none. Repeats are kept."""
    hashes, bounds = hash_words(texts, _SEPARATES)
    size = np.diff(bounds)
    total = np.zeros(len(hashes), np.uint64)
    for k in range(words):
        # within the last words of a row this is the hash of fewer words, used for short rows
        inside = np.ones(len(hashes) - k, bool) if k < len(hashes) else np.zeros(0, bool)
        for j in range(1, k + 1):
            at = bounds[1:-1] - j
            inside[at[(at >= 0) & (at < len(inside))]] = False
        total[:len(inside)] += np.where(inside, hashes[k:] * np.uint64(_PLACES[k % len(_PLACES)]) + np.uint64(k), 0)
    count = np.where(size >= words, size - words + 1, np.minimum(size, 1))
    ends = np.cumsum(count)
    place = np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - count, count) + np.repeat(bounds[:-1], count)
    return mix(total[place]), np.concatenate([[0], ends])


def _sets(texts: pa.Array, words: int = WORDS) -> Iterator[np.ndarray]:
    """Each row's distinct shingles, sorted."""
    for k in range(0, len(texts), _ROWS):
        hashes, bounds = shingles(texts.slice(k, _ROWS), words)
        for a, b in zip(bounds[:-1], bounds[1:]):
            yield np.unique(hashes[a:b])


def _class_of(items: np.ndarray) -> int | None:
    """A 64-bit digest of a shingle set."""
    return int(mix(items + np.uint64(len(items))).sum().astype(np.int64)) if len(items) else None


def _sketch_of(items: np.ndarray) -> np.ndarray:
    """64 bits for each column: whether an odd number of shingles falls on each bit. Every bit in which
    two sketches differ stands for at least one shingle that only one of the sets has."""
    odd = np.bincount((items >> np.uint64(32)).astype(np.int64) % (64 * len(SKETCH)), minlength=64 * len(SKETCH)) & 1
    return np.packbits(odd.astype(bool)).view(np.int64)


def _long_sketch_of(items: np.ndarray) -> bytes:
    """The same with a bit or more for each shingle, in a power of two."""
    bits = max(64, 1 << (len(items) - 1).bit_length()) if len(items) else 64
    odd = np.bincount((items & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(bool)).tobytes()


def _differ(x: bytes, y: bytes) -> int:
    """Bits in which two long sketches differ; the longer one is folded to the length of the other."""
    a, b = sorted((np.frombuffer(x, np.uint8), np.frombuffer(y, np.uint8)), key=len)
    return int(np.bitwise_count(a ^ np.bitwise_xor.reduce(b.reshape(-1, len(a)), axis=0)).sum())


def _rare_first(items: np.ndarray, levels: np.ndarray) -> np.ndarray:
    """The shingles with their frequency level in the upper bits, sorted."""
    level = levels[(items & np.uint64(len(levels) - 1)).astype(np.int64)].astype(np.uint64)
    return np.sort((items >> np.uint64(6)) | (level << np.uint64(58)))


def shingle_classes(docs: DataFrame, words: int = WORDS) -> DataFrame:
    """(_row, doc_id, n_shingles, class, sketch_0, ..., long_sketch): documents with equal shingle sets have
    the same class, a 64-bit digest of the set, and sketches. The class is null for documents without words."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            n, own, sketch, long = zip(*[(len(s), _class_of(s), _sketch_of(s), _long_sketch_of(s))
                                         for s in _sets(batch.column(2), words)])
            yield pa.RecordBatch.from_pydict({ROW: batch.column(0), "doc_id": batch.column(1), "n_shingles": pa.array(n, pa.int64()),
                                              "class": pa.array(own, pa.int64()), **dict(zip(SKETCH, np.stack(sketch, 1))),
                                              "long_sketch": pa.array(long, pa.binary())})

    return docs.select(ROW, F.col("doc_id").cast("long"), "text").mapInArrow(
        digest, ", ".join(f"{c} bigint" for c in (ROW, "doc_id", "n_shingles", "class", *SKETCH)) + ", long_sketch binary")


def frequency_levels(docs: DataFrame, words: int = WORDS, slots: int = SLOTS) -> np.ndarray:
    """For each slot, the number of binary digits of what it holds above the background."""
    counts = count_features(docs, "text", lambda texts: shingles(texts, words)[0], slots)
    usual = np.median(counts)
    return np.ceil(np.log2(1 + np.maximum(counts - usual - 4 * np.sqrt(usual + 1), 0))).astype(np.uint8)


def _prefix(n: int, ordered: np.ndarray, percent: int) -> tuple[int, int]:
    """(length, l) of a document's prefix: the l with the least expected cost."""
    base = n - -(-percent * n // 100)
    most = min(MOST_MATCHES, n - base)
    holders = np.exp2((ordered[:base + most] >> np.uint64(58)).astype(float)) - 1
    if not holders[:base + 1].any():
        return base + 1, 1
    entries = np.cumsum(holders)[base:base + most]
    matches = np.arange(1, most + 1)
    best = int(np.argmin(entries * (1 + _VERIFY * n / matches)))
    return base + 1 + best, best + 1


def _pack(n: np.ndarray, pos: np.ndarray, l: np.ndarray) -> np.ndarray:
    """n, pos and l in one number: the index is shuffled, and narrow rows halve it."""
    return (n << 32) | (pos << 4) | l


def _unpacked(info: str = "info") -> list[Column]:
    bits = lambda at, n: F.shiftright(info, at).bitwiseAND(F.lit((1 << n) - 1)).cast("long")
    return [bits(32, 28).alias("n"), bits(4, 28).alias("pos"), bits(0, 4).alias("l")]


def _marks(shingles: DataFrame) -> np.ndarray:
    """A bit for each shingle, ``MARKS`` in all; some other shingles fall on the same bits."""
    place = F.col("shingle").bitwiseAND(F.lit(MARKS - 1))
    bit = F.expr("shiftleft(1L, cast(shingle & 63 as int))")
    found = shingles.groupBy(F.shiftright(place, 6).alias("at")).agg(F.bit_or(bit).alias("bits")).toArrow()
    marks = np.zeros(MARKS // 64, np.int64)
    marks[found["at"].to_numpy()] = found["bits"].to_numpy()
    return marks.view(np.uint64)


def _marked(items: np.ndarray, marks: np.ndarray) -> np.ndarray:
    at = ((items & np.uint64(MARKS - 1)) >> np.uint64(6)).astype(np.int64)
    return (marks[at] >> (items & np.uint64(63))) & np.uint64(1) > 0


def prefix_index(docs: DataFrame, levels: np.ndarray, words: int = WORDS, percent: int = PERCENT,
                 marks: np.ndarray | None = None) -> DataFrame:
    """(shingle, class, info) for every shingle in every document's prefix; info packs the number
    of shingles n, the shingle's place among them and the document's l. With ``marks``, shingles
    without a mark are left out."""
    shared = docs.sparkSession.sparkContext.broadcast((levels, marks))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        levels, marks = shared.value
        for batch in batches:
            for k in range(0, len(batch), _ROWS):
                kept, own, info = [], [], []
                for items in _sets(batch.column(0).slice(k, _ROWS), words):
                    if len(items):
                        ordered = _rare_first(items, levels)
                        length, matches = _prefix(len(items), ordered, percent)
                        place = np.arange(length) if marks is None else np.flatnonzero(_marked(ordered[:length], marks))
                        kept.append(ordered[place])
                        own.append(np.full(len(place), _class_of(items)))
                        info.append(_pack(len(items), place, matches))
                if kept:
                    yield pa.RecordBatch.from_pydict({"shingle": np.concatenate(kept).view(np.int64),
                                                      "class": np.concatenate(own), "info": np.concatenate(info)})

    return docs.select("text").mapInArrow(index, "shingle bigint, class bigint, info bigint")


def _close(n_a: Column, n_b: Column, percent: int) -> Column:
    """Whether sets of these sizes can be similar."""
    return 100 * F.least(n_a, n_b) >= percent * F.greatest(n_a, n_b)


def _first_shared(x: str, y: str, percent: int) -> Column:
    """Whether a shingle can be the first that two similar sets share. They then share no more than
    what follows it in each, and the shared shingle before it, if any, is not the same in both."""
    most = F.least(F.col(f"{x}.n") - F.col(f"{x}.pos"), F.col(f"{y}.n") - F.col(f"{y}.pos"))
    return ((100 + percent) * most >= percent * (F.col(f"{x}.n") + F.col(f"{y}.n"))) & F.coalesce(
        F.col(f"{x}.before") != F.col(f"{y}.before"), F.lit(True))


def _agree(x: str, y: str, percent: int) -> Column:
    """Whether the sketches of two sets leave room for their similarity."""
    differ = sum(F.bit_count(F.col(f"{x}.{s}").bitwiseXOR(F.col(f"{y}.{s}"))) for s in SKETCH)
    return (100 + percent) * differ <= (100 - percent) * (F.col(f"{x}.n") + F.col(f"{y}.n"))


def _rest(n: Column, l: Column, percent: int) -> Column:
    """Shingles beyond a document's prefix."""
    return F.ceil(percent * n / 100) - l


def _likely(shared: Column, rest: Column, n: Column, percent: int) -> Column:
    """Whether two sets of ``n`` shingles together can be similar: all they have in common is
    ``shared`` by their prefixes or lies in the ``rest`` of the one whose prefix ends first."""
    return 100 * (shared + rest) >= percent * (n - shared - rest)


def verify(docs: DataFrame, classes: DataFrame, pairs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """The pairs (a, b) of classes with ``linked``, decided on whole shingle sets."""
    spark = docs.sparkSession
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("class")).distinct()
    holders = classes.join(wanted, "class").groupBy("class").agg(F.min(ROW).alias(ROW))
    holders = _stored(holders, "holders")
    listed = F.broadcast(holders) if holders.count() <= ID_ROWS else holders
    # texts take less room than their shingle sets, and travel with every pair
    texts = _stored(docs.select(ROW, "text").join(listed, ROW).select("class", "text"), "texts-compared")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for x, y in zip(_sets(batch.column(2), words), _sets(batch.column(3), words)):
                both = np.sort(np.concatenate([x, y]), kind="stable")
                common = int((both[1:] == both[:-1]).sum())
                linked.append(100 * common >= percent * (len(both) - common))
            yield pa.RecordBatch.from_pydict({"a": batch.column(0), "b": batch.column(1), "linked": pa.array(linked, pa.bool_())})

    first = pairs.join(texts.select(F.col("class").alias("a"), F.col("text").alias("x")), "a")
    both = first.join(texts.select(F.col("class").alias("b"), F.col("text").alias("y")), "b")
    return _stored(both.select("a", "b", "x", "y").mapInArrow(
        compare, "a bigint, b bigint, linked boolean").distinct(), "verified")


def _maybe_similar(classes: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of classes whose long sketches leave room for their similarity."""
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("class")).distinct()
    known = _stored(classes.join(wanted, "class").groupBy("class").agg(
        F.min(F.struct("n_shingles", "long_sketch")).alias("set")), "sketches-compared")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            differ = np.array([_differ(x.as_py(), y.as_py()) for x, y in zip(batch.column(3), batch.column(4))], np.int64)
            room = (100 + percent) * differ <= (100 - percent) * batch.column(2).to_numpy()
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["a", "b"]).filter(pa.array(room))

    both = (pairs.join(known.select(F.col("class").alias("a"), F.col("set").alias("x")), "a")
            .join(known.select(F.col("class").alias("b"), F.col("set").alias("y")), "b"))
    return both.select("a", "b", (F.col("x.n_shingles") + F.col("y.n_shingles")).alias("n"), F.col("x.long_sketch").alias("x"),
                       F.col("y.long_sketch").alias("y")).mapInArrow(compare, "a bigint, b bigint")


def _stored(df: DataFrame, name: str) -> DataFrame:
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _typical(index: DataFrame) -> DataFrame:
    """(shingle, hub, hub_n) for every shingle that several classes hold: the most typical holder is
    the one with the fewest rarer shingles before this one."""
    # the rank also carries the holder's number of shingles
    part = F.col("pos") * (1 << 16) / F.col("n")
    rank = F.shiftleft(part.cast("long"), 44) + F.shiftleft("n", 16) + F.col("class").bitwiseAND(F.lit(0xFFFF))
    return (index.groupBy("shingle").agg(F.min_by("class", rank).alias("hub"), F.min(rank).alias("_r"),
                                         F.min("class").alias("_a"), F.max("class").alias("_b"))
            .where("_a <> _b").select("shingle", "hub", F.shiftright("_r", 16).bitwiseAND(F.lit((1 << 28) - 1)).alias("hub_n")))


def _near_hub(held: DataFrame, percent: int) -> DataFrame:
    """(a, b): classes and typical holders that share enough of their prefixes to be similar."""
    return (held.where((F.col("class") != F.col("hub")) & _close(F.col("n"), F.col("hub_n"), percent))
            .groupBy(F.least("class", "hub").alias("a"), F.greatest("class", "hub").alias("b"))
            .agg(F.count(F.lit(1)).alias("shared"), F.max(_rest(F.col("n"), F.col("l"), percent)).alias("rest"),
                 F.max(F.col("n") + F.col("hub_n")).alias("n"))
            .where(_likely(F.col("shared"), F.col("rest"), F.col("n"), percent)).select("a", "b"))


def _labels(links: DataFrame, labels: DataFrame | None) -> DataFrame:
    """(class, label) for linked classes: the least label among a class and those linked to it, at
    first the classes themselves. Classes with a common label are connected."""
    both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    both = both.unionByName(links.select("a", F.col("a").alias("b"))).unionByName(links.select(F.col("b").alias("a"), "b"))
    if labels is None:
        return both.groupBy(F.col("a").alias("class")).agg(F.min("b").alias("label"))
    known = labels.select(F.col("class").alias("b"), "label")
    return (both.join(known, "b", "left").groupBy(F.col("a").alias("class"))
            .agg(F.min(F.coalesce("label", "b")).alias("label")))


def _labelled(held: DataFrame, labels: DataFrame) -> DataFrame:
    hubs = labels.select(F.col("class").alias("hub"), F.col("label").alias("hub_label"))
    return (held.join(labels, "class", "left").join(hubs, "hub", "left")
            .withColumns({"label": F.coalesce("label", "class"), "hub_label": F.coalesce("hub_label", "hub")}))


def similar_classes(docs: DataFrame, classes: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """(a, b): links between classes, enough to connect all that are connected."""
    levels = frequency_levels(docs, words)
    several = (prefix_index(docs, levels, words, percent).groupBy("shingle")
               .agg(F.min("class").alias("a"), F.max("class").alias("b")).where("a <> b"))
    index = _stored(prefix_index(docs, levels, words, percent, _marks(several)), "prefix-index")
    index = index.select("shingle", "class", *_unpacked())
    held = _stored(index.join(_typical(index), "shingle").distinct(), "shared-shingles")

    tested = verify(docs, classes, _near_hub(held, percent), words, percent)
    labels = _stored(_labels(tested.where("linked"), None), "labels")
    apart = held
    for _ in range(HUB_ROUNDS - 1):
        apart = _stored(_labelled(apart, labels).where("label <> hub_label").select("shingle", "class", "n", "pos", "l"), "apart")
        apart = apart.join(_typical(apart), "shingle")
        near = _near_hub(apart, percent).join(tested, ["a", "b"], "left_anti")
        new = verify(docs, classes, near, words, percent)
        tested = tested.unionByName(new)
        labels = _stored(_labels(tested.where("linked"), labels), "labels")

    sketches = classes.groupBy("class").agg(*[F.min(s).alias(s) for s in SKETCH])
    # the shingle before is the last one that the document shares with any other
    before = F.lag("shingle").over(Window.partitionBy("class").orderBy("pos"))
    placed = held.withColumn("before", before).where(100 * (F.col("n") - F.col("pos")) >= percent * F.col("n"))
    labelled = _stored(_labelled(placed, labels).join(sketches, "class").select(
        "shingle", "class", "n", "pos", "before", *SKETCH, "label", "hub_label"), "labelled-shingles")
    # of two documents with different labels, at least one has another label than the typical holder
    left = labelled.where("label <> hub_label").alias("x")
    right = labelled.alias("y")
    met = left.join(right, (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.label") != F.col("y.label"))
                    & ((F.col("y.label") == F.col("y.hub_label")) | (F.col("x.class") < F.col("y.class")))
                    & _first_shared("x", "y", percent) & _agree("x", "y", percent))
    pairs = met.select(F.least("x.class", "y.class").alias("a"), F.greatest("x.class", "y.class").alias("b")).distinct()
    likely = _stored(_maybe_similar(classes, _stored(pairs.join(tested, ["a", "b"], "left_anti"), "pairs-met"), percent), "pairs-left")
    rest = verify(docs, classes, likely, words, percent)
    return tested.unionByName(rest).where("linked").select("a", "b")


def _numbered(docs: DataFrame) -> DataFrame:
    """The rows with a number each, written so that it stays the same whenever they are read."""
    path = fresh_path(docs.sparkSession, "numbered-documents")
    docs.withColumn(ROW, F.monotonically_increasing_id()).write.option("compression", "zstd").parquet(path)
    return docs.sparkSession.read.parquet(path)


def _grouped(rows: DataFrame, words: int, percent: int) -> DataFrame:
    """(_row, doc_id, n_shingles, group) for every numbered row; rows without words have no group."""
    classes = _stored(shingle_classes(rows, words), "shingle-classes")
    linked = connected_components(similar_classes(rows, classes.where("class is not null"), words, percent), "a", "b")
    return classes.join(linked.withColumnRenamed("vertex", "class"), "class", "left").select(
        ROW, "doc_id", "n_shingles", F.coalesce("component", "class").alias("group"))


def near_duplicate_groups(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every document: the smallest doc_id that links
    lead to. Documents without words are linked with nothing."""
    joined = _grouped(_numbered(docs.select("doc_id", "text")), words, percent)
    least = joined.where("group is not null").groupBy("group").agg(F.min("doc_id").alias("least"))
    return joined.join(least, "group", "left").select("doc_id", "n_shingles", F.coalesce("least", "doc_id").alias("component_id"))


def keep_one_of_each_group(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """The document with the smallest id of each group, with all its columns: the first of those
    that share this id, and one without an id only if the whole group has none. Documents without
    words all stay."""
    # all columns in one, so that none can clash with the row's number
    rows = _numbered(docs.select(F.struct("*").alias("doc")))
    grouped = _stored(_grouped(rows.select(ROW, "doc.doc_id", "doc.text"), words, percent), "groups")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", ROW)
    first = grouped.where("group is not null").groupBy("group").agg(F.min_by(ROW, order).alias(ROW))
    kept = first.select(ROW).unionByName(grouped.where("group is null").select(ROW))
    return rows.join(kept, ROW, "left_semi").select("doc.*")
