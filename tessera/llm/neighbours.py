"""Approximate nearest neighbours by cosine, with a forest of random-projection trees.

The trees are grown on a bounded sample; every vector is then filed in one leaf of each tree. A
query ranks the leaves of all trees in one order: the leaf whose worst split was closest comes
next, whichever tree it is in. The leaves' members are ranked by their exact cosine.

The vectors are dealt into parts of bounded size. A task holds one part at a time, files it by the
trees, and answers the queries as they stream past, so its memory depends neither on the number of
vectors nor on that of queries. Of equal vectors only as many as an answer can hold are filed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import fresh_path

TREES = 4
SAMPLE = 20_000       # vectors that the trees are grown on
LEAF = 512            # vectors in a leaf, as far as the sample can tell leaves apart
DEPTH = 8             # splits above a leaf, at most; larger tables have larger leaves
SHARE = 0.4           # of all leaves, those that a query visits
PART = 1 << 24        # vector components in one part
PARTS = 8             # parts of small tables
NEIGHBOURS = 5
SEED = 5
_QUERIES = 1024       # queries answered at once
_MEMBERS = 1024       # vectors compared with them at once
_COMPONENTS = 1 << 22    # components multiplied at once in double precision


@dataclass
class Forest:
    """Complete binary trees of one depth; node i has the children 2i + 1 and 2i + 2."""

    depth: int
    planes: np.ndarray    # (trees, inner nodes, dimensions)
    cuts: np.ndarray      # (trees, inner nodes)

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector in each tree, numbered through the forest."""
        found = []
        for tree, (planes, cuts) in enumerate(zip(self.planes, self.cuts)):
            node = np.zeros(len(vectors), np.int64)
            for _ in range(self.depth):
                node = 2 * node + 1 + (np.einsum("ij,ij->i", vectors, planes[node]) > cuts[node])
            found.append(node - (1 << self.depth) + 1 + (tree << self.depth))
        return np.stack(found, 1)

    def visited(self, vectors: np.ndarray, count: int) -> np.ndarray:
        """For each vector, which ``count`` leaves of the forest to look into."""
        worst = np.zeros((len(vectors), len(self.planes), 1))
        for level in range(self.depth):
            nodes = slice((1 << level) - 1, (2 << level) - 1)
            margins = np.tensordot(vectors, self.planes[:, nodes], (1, 2)) - self.cuts[:, nodes]
            # the side where a vector lies costs nothing, the other one its distance from the split
            worst = np.stack([np.maximum(worst, margins), np.maximum(worst, -margins)], -1).reshape(*worst.shape[:2], -1)
        worst = worst.reshape(len(vectors), -1)
        found = np.zeros(worst.shape, bool)
        np.put_along_axis(found, np.argsort(worst, axis=1, kind="stable")[:, :count], True, axis=1)
        return found


def grow(sample: np.ndarray, depth: int, trees: int = TREES, seed: int = SEED) -> Forest:
    """Split at the median between two random members, down to ``depth``."""
    rng = np.random.default_rng(seed)
    inner = (1 << depth) - 1
    planes, cuts = np.zeros((trees, inner, sample.shape[1])), np.zeros((trees, inner))
    for tree in range(trees):
        node = np.zeros(len(sample), np.int64)
        for i in range(inner):
            own = np.flatnonzero(node == i)
            a, b = sample[rng.choice(own, 2)] if len(own) else rng.normal(size=(2, sample.shape[1]))
            plane = a - b if (a != b).any() else rng.normal(size=sample.shape[1])
            plane /= np.linalg.norm(plane)
            side = sample[own] @ plane
            planes[tree, i], cuts[tree, i] = plane, np.median(side) if len(own) else 0.0
            node[own] = 2 * i + 1 + (side > cuts[tree, i])
    return Forest(depth, planes, cuts)


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: no missing or non-finite component and not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _unit(vectors: np.ndarray) -> np.ndarray:
    # scaled first, so that squares of very large and very small components stay finite
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.sqrt((scaled * scaled).sum(axis=1, keepdims=True))


class Part:
    """Some of the vectors, filed by the leaves of a forest."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, forest: Forest):
        self.ids, self.vectors, self.forest = ids, vectors, forest
        self.units = np.empty(vectors.shape, np.float32)
        leaves = np.empty((len(ids), len(forest.planes)), np.int32)
        for i in range(0, len(ids), _MEMBERS):
            units = _unit(vectors[i:i + _MEMBERS].astype(np.float64))
            self.units[i:i + _MEMBERS], leaves[i:i + _MEMBERS] = units, forest.leaves(units)
        self.members = []
        for tree, own in enumerate(leaves.T):
            bounds = np.cumsum(np.bincount(own - (tree << forest.depth), minlength=1 << forest.depth))
            self.members += np.split(np.argsort(own, kind="stable"), bounds[:-1])

    def nearest(self, query_ids: np.ndarray, queries: np.ndarray, visits: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """(ids, cosines) of each query's ``k`` nearest members other than itself, among those in the
        leaves it visits; ties go to the smaller id, and missing ones have the cosine -inf. Products
        in single precision select, with room for their error; cosines are then computed in double
        precision, pair by pair, so that a pair has the same cosine wherever it is met."""
        units = _unit(queries)
        visited = self.forest.visited(units, visits)
        units = units.astype(np.float32)
        room = (units.shape[1] + 4) * 2.0 ** -22
        best_ids, best = np.zeros((len(queries), k), np.int64), np.full((len(queries), k), -np.inf)
        for leaf, members in enumerate(self.members):
            asking = np.flatnonzero(visited[:, leaf])
            for i in range(0, len(members) if len(asking) else 0, _MEMBERS):
                own = members[i:i + _MEMBERS]
                near = units[asking] @ self.units[own].T
                least = best[asking, -1]
                new = np.isneginf(least)
                if new.any() and len(own) > k + 1:    # one of them may be the query itself
                    least[new] = np.partition(near[new], -k - 1, axis=1)[:, -k - 1]
                row, column = np.divmod(np.flatnonzero(near >= (least - room).astype(np.float32)[:, None]), len(own))
                row, column = asking[row], own[column]
                other = query_ids[row] != self.ids[column]
                row, column = row[other], column[other]
                step = max(1, _COMPONENTS // units.shape[1])
                for j in range(0, len(row), step):
                    self._improve(best_ids, best, queries, row[j:j + step], column[j:j + step])
        return best_ids, best

    def _improve(self, best_ids: np.ndarray, best: np.ndarray, queries: np.ndarray, row: np.ndarray, column: np.ndarray) -> None:
        """Let members compete for the best places of queries."""
        k = best.shape[1]
        a, b = self.vectors[column].astype(np.float64), queries[row]
        cosine = (a * b).sum(axis=1) / np.sqrt((a ** 2).sum(axis=1) * (b ** 2).sum(axis=1))
        changed = np.unique(row)
        rows = np.concatenate([row, np.repeat(changed, k)])
        ids = np.concatenate([self.ids[column], best_ids[changed].ravel()])
        cosines = np.concatenate([cosine, best[changed].ravel()])
        order = np.lexsort((ids, -cosines, rows))
        rows, ids, cosines = rows[order], ids[order], cosines[order]
        # a member met in several trees has equal rows here
        fresh = np.ones(len(rows), bool)
        fresh[1:] = (rows[1:] != rows[:-1]) | (ids[1:] != ids[:-1]) | (cosines[1:] != cosines[:-1])
        rows, ids, cosines = rows[fresh], ids[fresh], cosines[fresh]
        place = np.arange(len(rows)) - np.searchsorted(rows, rows)
        kept = place < k
        best[changed] = -np.inf
        best_ids[rows[kept], place[kept]], best[rows[kept], place[kept]] = ids[kept], cosines[kept]


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, bool, np.ndarray, np.ndarray]]:
    """(part, asks, ids, vectors) of neighbouring rows of one part and kind."""
    for batch in filter(len, batches):
        part, asks = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
        starts = np.flatnonzero(np.concatenate([[True], (part[1:] != part[:-1]) | (asks[1:] != asks[:-1])]))
        ids, vectors = batch.column(2).to_numpy(), batch.column(3).flatten().to_numpy(zero_copy_only=False).reshape(len(batch), -1)
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield int(part[start]), bool(asks[start]), ids[start:end], vectors[start:end]


def nearest(embeddings: DataFrame, queries: Column, k: int = NEIGHBOURS, trees: int = TREES, share: float = SHARE,
            sample_rows: int = SAMPLE) -> DataFrame:
    """(query_id, rank, vec_id, score) for every row where ``queries`` holds, against all rows.

    Vectors without a direction take no part, nor do those of another length than most. Repeated
    rows count once. With no more than ``LEAF`` vectors the search is exhaustive.
    """
    spark = embeddings.sparkSession
    valid = embeddings.where(usable(F.col("embedding"))).select(
        F.col("vec_id").cast("long").alias("vec_id"), "embedding", F.coalesce(queries, F.lit(False)).alias("asks"))
    size = valid.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    size = size["size"] if size else 1
    valid = valid.where(F.size("embedding") == size)
    # an answer holds at most k of several equal vectors, besides the query itself
    same = Window.partitionBy("embedding").orderBy("vec_id")
    path = fresh_path(spark, "filed-vectors")
    (valid.dropDuplicates(["vec_id"]).withColumn("_n", F.row_number().over(same)).where(F.col("_n") <= k + 1)
     .select("vec_id", "embedding").write.parquet(path))
    filed = spark.read.schema(valid.select("vec_id", "embedding").schema).parquet(path)
    n = filed.count()
    order = F.xxhash64("vec_id")
    chosen = (filed.where(F.pmod(order, F.lit(max(1, n // (2 * sample_rows)))) == 0)
              .orderBy(order, "vec_id").limit(sample_rows).select("embedding").toArrow())
    sample = _unit(_matrix(chosen.column(0).combine_chunks())) if len(chosen) else np.zeros((0, size))
    depth = max(0, min(int(np.ceil(np.log2(max(n, 1) / LEAF))), int(np.log2(max(len(sample), 8) / 8)), DEPTH))
    forest = spark.sparkContext.broadcast(grow(sample, depth, trees if depth else 1))
    visits = max(1, round(share * (trees << depth))) if depth else 1
    parts = max(PARTS, -(-n * size // PART))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each query's nearest vectors in each part. A part's vectors come before its queries."""
        current, members, held = None, [], None
        for part, asks, ids, vectors in _runs(batches):
            if part != current:
                current, members, held = part, [], None
            if not asks:
                members.append((ids, vectors))
                continue
            if members:
                own_ids, own = (np.concatenate(x) for x in zip(*members))
                members, held = [], Part(own_ids, own, forest.value)
            for i in range(0, len(ids) if held else 0, _QUERIES):
                asked = ids[i:i + _QUERIES]
                found, score = held.nearest(asked, vectors[i:i + _QUERIES].astype(np.float64), visits, k)
                row, place = np.nonzero(score > -np.inf)
                yield pa.RecordBatch.from_pydict({"query_id": asked[row], "vec_id": found[row, place], "score": score[row, place]})

    members = filed.select(F.pmod(F.xxhash64("vec_id"), F.lit(parts)).alias("part"), F.lit(False).alias("asks"), "vec_id", "embedding")
    asked = valid.where("asks").dropDuplicates(["vec_id"]).select(
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))).alias("part"), "asks", "vec_id", "embedding")
    met = (members.unionByName(asked).repartition("part").sortWithinPartitions("part", "asks")
           .mapInArrow(search, "query_id bigint, vec_id bigint, score double"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return met.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
