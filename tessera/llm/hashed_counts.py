"""Frequencies of hashed features over a whole corpus, in a table of fixed size.

Features share ``slots`` counters by their hash. Every row counts, the table stays small enough
to broadcast whatever the corpus holds, and frequent features stand out from the even background
of rare ones that share their counter.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

_CHUNK = 1 << 13
_ROWS = 1000      # texts worked on at once
_SCHEMA = "chunk int, counts binary"


def count_features(docs: DataFrame, column: str, features: Callable[[pa.Array], np.ndarray], slots: int) -> np.ndarray:
    """How many features fall on each slot; ``features`` gives the hashes of a batch of texts.

    Tasks send one row for each part of the table that they have counts for, and these are
    added up part by part.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(slots, np.int64)
        for batch in batches:
            for k in range(0, len(batch), _ROWS):
                own = (features(batch.column(0).slice(k, _ROWS)) & np.uint64(slots - 1)).astype(np.int64)
                np.add.at(table, own, 1)
        parts = table.reshape(-1, min(_CHUNK, slots))
        used = np.flatnonzero(parts.any(axis=1))
        yield pa.RecordBatch.from_pydict({"chunk": pa.array(used, pa.int32()),
                                          "counts": pa.array([parts[i].tobytes() for i in used], pa.binary())})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for chunk, counts in zip(batch.column(0).to_pylist(), batch.column(1)):
                own = np.frombuffer(counts.as_buffer(), np.int64)
                total[chunk] = total[chunk] + own if chunk in total else own
        yield pa.RecordBatch.from_pydict({"chunk": pa.array(list(total), pa.int32()),
                                          "counts": pa.array([x.tobytes() for x in total.values()], pa.binary())})

    added = docs.select(column).mapInArrow(count, _SCHEMA).repartition("chunk").mapInArrow(add, _SCHEMA)
    table = np.zeros((slots // min(_CHUNK, slots), min(_CHUNK, slots)), np.int64)
    for row in added.collect():      # never more than the table itself
        table[row.chunk] = np.frombuffer(row.counts, np.int64)
    return table.reshape(-1)
