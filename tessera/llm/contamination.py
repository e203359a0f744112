"""Find benchmark passages in documents with suffix arrays, and drop affected documents.

Each task lays the words of its documents out in suffix arrays: the sorted list of all word
sequences that could begin a match. Every window of every benchmark item is then found by
binary search, which gives all its occurrences at once. Documents are never shuffled.

A window is ``WINDOW`` consecutive words of an item; a shorter item is one window. Words are
lower-cased runs of letters and digits, where everything above ASCII counts as a letter.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.words import NOT_ALPHANUMERIC, hash_words, separator_table

WINDOW = 13
BLOCK_BYTES = 32 << 20       # benchmark text searched for in one pass over the documents
ARRAY_ROWS = 1 << 19         # suffixes in one suffix array

MATCH = T.StructType([T.StructField("item_id", T.StringType()), T.StructField("start", T.IntegerType()),
                      T.StructField("n_words", T.IntegerType())])
_ARROW_MATCH = pa.struct([("item_id", pa.string()), ("start", pa.int32()), ("n_words", pa.int32())])
_SEPARATES = separator_table(NOT_ALPHANUMERIC)


@dataclass
class Windows:
    """The distinct windows of a block of benchmark items, ready for binary search."""

    vocabulary: np.ndarray   # sorted word hashes; word number i + 1 is vocabulary[i]
    low: np.ndarray          # each window's word numbers as bytes, padded below
    high: np.ndarray         # the same, padded above
    length: np.ndarray       # words in each window
    first_owner: np.ndarray  # owners[first_owner[w]:first_owner[w + 1]] hold window w
    owners: np.ndarray
    item_ids: list
    width: int


def _as_keys(numbers: np.ndarray) -> np.ndarray:
    """Rows of word numbers as byte strings that sort like the rows."""
    flat = np.ascontiguousarray(numbers.astype(">u4"))
    return flat.view(f"S{4 * numbers.shape[1]}").ravel()


def index_windows(item_ids: list, texts: list, width: int = WINDOW) -> Windows | None:
    """Index all windows of the items; None when no item has a word."""
    hashes, bounds = hash_words(pa.array(texts, pa.string()), _SEPARATES)
    if not len(hashes):
        return None
    vocabulary, numbers = np.unique(hashes, return_inverse=True)
    names = {}
    rows, lengths, owners = [], [], []
    for item, a, b in zip(item_ids, bounds[:-1], bounds[1:]):
        if a == b:
            continue
        n = min(width, int(b - a))
        found = np.zeros((b - a - n + 1, width), np.int64)
        found[:, :n] = np.lib.stride_tricks.sliding_window_view(numbers[a:b] + 1, n)
        rows.append(found)
        lengths.append(np.full(len(found), n))
        owners.append(np.full(len(found), names.setdefault(item, len(names))))
    rows, lengths, owners = np.concatenate(rows), np.concatenate(lengths), np.concatenate(owners)
    low, first, window = np.unique(_as_keys(rows), return_index=True, return_inverse=True)
    length = lengths[first]
    above = np.where(np.arange(width) < length[:, None], rows[first], 0xFFFFFFFF)
    pairs = np.unique(np.stack([window.ravel(), owners], 1), axis=0)
    return Windows(vocabulary, low, _as_keys(above), length,
                   np.searchsorted(pairs[:, 0], np.arange(len(low) + 1)), pairs[:, 1], list(names), width)


def _ranges(first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(which, value) for every value in each range first[i]:last[i]."""
    n = last - first
    which = np.repeat(np.arange(len(n)), n)
    return which, np.arange(len(which)) - np.repeat(np.cumsum(n) - n, n) + first[which]


def find_windows(hashes: np.ndarray, bounds: np.ndarray, windows: Windows) -> tuple[np.ndarray, np.ndarray]:
    """(position, window) of every occurrence of a window in the rows' words."""
    at = np.searchsorted(windows.vocabulary, hashes)
    at[at == len(windows.vocabulary)] = 0
    known = windows.vocabulary[at] == hashes
    numbers = np.zeros(len(hashes) + windows.width, np.uint32)
    numbers[:len(hashes)] = np.where(known, at + 1, 0)
    # a match ends before the next word that no item holds and before the row's end
    stops = np.union1d(np.flatnonzero(~known), bounds[1:])
    begins = np.flatnonzero(known)
    room = stops[np.searchsorted(stops, begins, "right")] - begins if len(begins) else begins
    fits = room >= windows.length.min()
    begins, room = begins[fits], np.minimum(room[fits], windows.width)
    positions, found = [], []
    for k in range(0, len(begins), ARRAY_ROWS):
        start, size = begins[k:k + ARRAY_ROWS], room[k:k + ARRAY_ROWS]
        suffixes = numbers[start[:, None] + np.arange(windows.width)]
        suffixes[np.arange(windows.width) >= size[:, None]] = 0
        keys = _as_keys(suffixes)
        order = np.argsort(keys)
        keys = keys[order]
        which, rank = _ranges(np.searchsorted(keys, windows.low, "left"),
                              np.searchsorted(keys, windows.high, "right"))
        positions.append(start[order[rank]])
        found.append(which)
    if not positions:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate(positions), np.concatenate(found)


def _matches(texts: pa.Array, windows: Windows) -> tuple[np.ndarray, pa.Array]:
    """Words in each row, and its matches: for each item, runs of words that its windows cover."""
    hashes, bounds = hash_words(texts, _SEPARATES)
    position, window = find_windows(hashes, bounds, windows)
    which, owner = _ranges(windows.first_owner[window], windows.first_owner[window + 1])
    position, length, item = position[which], windows.length[window[which]], windows.owners[owner]
    order = np.lexsort((position, item))
    position, length, item = position[order], length[order], item[order]
    row = np.searchsorted(bounds, position, "right") - 1
    new = np.ones(len(position), bool)
    new[1:] = (item[1:] != item[:-1]) | (row[1:] != row[:-1]) | (position[1:] > position[:-1] + 1)
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(position))[:len(first)] - 1
    by_row = np.argsort(row[first], kind="stable")
    first, last = first[by_row], last[by_row]
    ids = pa.array(windows.item_ids, pa.string()).take(pa.array(item[first]))
    values = pa.StructArray.from_arrays(
        [ids, pa.array((position[first] - bounds[row[first]]).astype(np.int32)),
         pa.array((position[last] + length[last] - position[first]).astype(np.int32))],
        fields=list(_ARROW_MATCH))
    offsets = np.searchsorted(row[first], np.arange(len(texts) + 1)).astype(np.int32)
    return np.diff(bounds), pa.ListArray.from_arrays(pa.array(offsets), values)


def _blocks(benchmark: DataFrame, id_col: str, text_col: str) -> Iterator[tuple[list, list]]:
    """The benchmark in blocks of bounded size, so that neither the driver nor a task ever
    holds more than one block, however large the benchmark is."""
    items = benchmark.select(F.col(id_col).cast("string").alias("i"), F.col(text_col).alias("t"))
    ids, texts, size = [], [], 0
    for row in items.where(F.col("t").isNotNull()).toLocalIterator():
        ids.append(row.i)
        texts.append(row.t)
        size += len(row.t)
        if size >= BLOCK_BYTES:
            yield ids, texts
            ids, texts, size = [], [], 0
    if ids:
        yield ids, texts


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, keep: list[str], text_col: str = "text",
                      item_col: str = "item_id", item_text_col: str = "text", width: int = WINDOW,
                      names: tuple[str, str] = ("n_words", "matches")) -> DataFrame:
    """The ``keep`` columns of every document with two more: its number of words, and an
    array of (item_id, start, n_words), the runs of its words that an item's windows cover.
    For a passage that the item holds once, that is the longest verbatim match.

    Documents and items without words match nothing. A benchmark above ``BLOCK_BYTES`` is
    searched for block by block, each in a further pass over the same partitions. ``names``
    renames the two new columns where documents have columns of these names already.
    """
    n_words, matches = names
    spark = docs.sparkSession
    keep = list(dict.fromkeys(keep))
    carried = list(dict.fromkeys([*keep, text_col]))
    found = docs.select(*carried).withColumns({
        n_words: F.lit(0), matches: F.array().cast(T.ArrayType(MATCH))})
    for ids, texts in _blocks(benchmark, item_col, item_text_col):
        windows = index_windows(ids, texts, width)
        if windows is None:
            continue
        shared = spark.sparkContext.broadcast(windows)

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                count, new = _matches(batch.column(text_col), shared.value)
                columns = {c: batch.column(c) for c in carried}
                yield pa.RecordBatch.from_pydict(columns | {
                    n_words: pa.array(count.astype(np.int32)), matches: _joined(batch.column(matches), new)})

        found = found.mapInArrow(search, found.schema)
    return found.select(*keep, n_words, matches)


def _joined(old: pa.Array, new: pa.Array) -> pa.Array:
    """Row by row, the matches of earlier blocks followed by the new ones."""
    if not len(old.flatten()):
        return new
    both = [a + b for a, b in zip(old.to_pylist(), new.to_pylist())]
    return pa.array(both, pa.list_(_ARROW_MATCH))


def covered_words(matches: Column) -> Column:
    """Number of different words that lie inside any match."""
    spans = F.array_sort(F.transform(matches, lambda m: F.struct(
        m["start"].alias("a"), (m["start"] + m["n_words"]).alias("b"))))
    zero = F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n"))
    return F.aggregate(spans, zero, lambda s, m: F.struct(
        F.greatest(s["end"], m["b"]).alias("end"),
        (s["n"] + F.greatest(F.lit(0), m["b"] - F.greatest(s["end"], m["a"]))).alias("n")),
        lambda s: s["n"])


def is_contaminated(n_words: Column, matches: Column) -> Column:
    """At least a twentieth of the words, and at least one, lie inside a match."""
    hit = covered_words(matches)
    return (F.size(matches) > 0) & (20 * hit >= n_words)


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The documents that are not contaminated, with all their columns."""
    names = ("_contamination_words", "_contamination_matches")
    found = benchmark_matches(docs, benchmark, docs.columns, names=names, **options)
    return found.where(~is_contaminated(F.col(names[0]), F.col(names[1]))).drop(*names)


def contamination_report(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """For every document: words, words inside a match, items found, a digest of their ids
    (sorted as strings and comma-joined) and whether the document counts as contaminated."""
    found = benchmark_matches(docs, benchmark, ["doc_id"])
    items = F.array_sort(F.array_distinct(F.transform("matches", lambda m: m["item_id"])))
    return found.select(
        "doc_id", F.col("n_words").cast("long").alias("n_words"),
        covered_words(F.col("matches")).alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", items), 256).alias("items_sha256"),
        is_contaminated(F.col("n_words"), F.col("matches")).alias("contaminated"), "matches")
