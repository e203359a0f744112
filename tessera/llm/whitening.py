"""Whiten vectors: turn them to their principal components, each with deviation 1.

The components are the right singular vectors of the centred rows X, found by Golub-Kahan-Lanczos
bidiagonalisation: from a unit vector v, products X v and X'u in turn build orthonormal bases of both
sides in which X is bidiagonal, and that small matrix's singular vectors and values give X's. A
left vector u is as long as the table, but always is X w for a short vector w; only w is kept, so each
step is one pass in which every task multiplies its own rows both ways, and nothing but sums of
the vectors' length leaves a task. Both bases are orthogonalised in full at every step.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMPONENTS = 32
_BLOCK_NUMBERS = 1 << 20      # numbers of centred rows kept in one block
_CONVERGED = 1e-13            # of the largest deviation
_NO_SPREAD = 1e-7             # components below this share of the largest deviation have no direction of their own
_FIXED = {"scale": 64, "offset": 1_000_000}


@dataclass
class Whitening:
    """``n`` rows with per-dimension ``sums``; components in the columns of ``directions``, by
    falling ``deviations``; ``total`` is the sum of the variances of all dimensions."""
    n: int
    sums: np.ndarray
    directions: np.ndarray
    deviations: np.ndarray
    total: float

    @property
    def mean(self) -> np.ndarray:
        return self.sums / self.n

    @property
    def explained(self) -> np.ndarray:
        return self.deviations ** 2 / self.total


def usable(vector: Column) -> Column:
    """Whether a vector is there, has entries and all of them are finite numbers."""
    value = lambda x: x.cast("double")
    finite = F.forall(vector, lambda x: F.coalesce(~F.isnan(value(x)) & (F.abs(value(x)) < float("inf")), F.lit(False)))
    return F.coalesce((F.size(vector) > 0) & finite, F.lit(False))


def _matrix(column: pa.Array, kind: type) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(len(column), -1)


def _sums(rows: DataFrame, work: Callable[[pa.Array], np.ndarray], kind: str) -> np.ndarray:
    """The sum, over the batches of a one-column table, of the arrays that ``work`` makes of them."""
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in filter(len, batches):
            own = work(batch.column(0))
            total = own if total is None else total + own
        if total is not None:
            yield pa.RecordBatch.from_pydict({"at": np.arange(total.size), "x": total.ravel()})

    found = rows.mapInArrow(partial, f"at long, x {kind}").groupBy("at").agg(F.sum("x").alias("x")).toArrow()
    out = np.zeros(len(found), np.int64 if kind == "long" else np.float64)
    out[found["at"].to_numpy()] = found["x"].to_numpy()
    return out


def _blocks(rows: DataFrame, mean: np.ndarray) -> DataFrame:
    """Centred rows, many in one binary value."""
    step = max(1, _BLOCK_NUMBERS // len(mean))

    def centre(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), step):
                x = _matrix(batch.column(0).slice(at, step), np.float64) - mean
                yield pa.RecordBatch.from_pydict({"rows": pa.array([x.tobytes()], pa.binary())})

    return rows.mapInArrow(centre, "rows binary")


def _each(blocks: pa.Array, size: int, work: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    return reduce(np.add, (work(np.frombuffer(b.as_buffer(), np.float64).reshape(-1, size)) for b in blocks))


def _orthogonal(x: np.ndarray, basis: np.ndarray) -> np.ndarray:
    for _ in range(2):
        x = x - basis.T @ (basis @ x)
    return x


def _bidiagonalise(blocks: DataFrame, size: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(directions, singular values) of the centred rows, the ``k`` largest or more."""
    random = np.random.default_rng(1)
    rights, lefts, images = np.zeros((0, size)), np.zeros((0, size)), np.zeros((0, size))
    v, beta = random.standard_normal(size), 0.0
    v /= np.linalg.norm(v)
    diagonal, beside = [], []
    while True:
        w = v - beta * lefts[-1] if len(lefts) else v

        def both_ways(column: pa.Array, w: np.ndarray = w) -> np.ndarray:
            def products(x: np.ndarray) -> np.ndarray:
                u = x @ w
                return np.append(u @ x, u @ u)
            return _each(column, size, products)

        *image, square = _sums(blocks, both_ways, "double")
        image = np.array(image)
        rights = np.vstack([rights, v])
        if len(lefts):      # orthogonalise u = X w against all before it, by what is known of X'u
            overlap = lefts @ image
            w, image, square = w - overlap @ lefts, image - overlap @ images, square - overlap @ overlap
        alpha = np.sqrt(max(square, 0.0))
        largest = max([alpha, *diagonal])
        if alpha <= 1e-14 * largest or alpha == 0:
            w, image, alpha = np.zeros(size), np.zeros(size), 0.0
        else:
            w, image = w / alpha, image / alpha
        lefts, images = np.vstack([lefts, w]), np.vstack([images, image])
        diagonal.append(alpha)
        small = np.diag(diagonal) + np.diag(beside, 1)
        left, values, right = np.linalg.svd(small)
        rest = _orthogonal(image - alpha * v, rights)
        beta = np.linalg.norm(rest)
        done = len(rights) == size or (
            len(rights) >= k + 2 and beta * np.abs(left[-1, :k]).max() <= _CONVERGED * values[0])
        if done:
            return rights.T @ right.T, values
        if beta <= 1e-14 * largest or beta == 0:      # these directions are closed under X'X: go on with a new one
            beta, rest = 0.0, _orthogonal(random.standard_normal(size), rights)
        beside.append(beta)
        v = rest / np.linalg.norm(rest)


def fit(vectors: DataFrame, column: str, components: int = COMPONENTS) -> tuple[Whitening, DataFrame]:
    """Fit on a table whose vectors are usable and of one length; also returns the centred rows in
    blocks, held until ``unpersist``. Components without spread are left out, so there may be fewer
    than asked for: none for a single row or equal rows."""
    rows = vectors.select(column)
    whole = isinstance(vectors.schema[column].dataType.elementType, T.LongType)
    kind = np.int64 if whole else np.float64
    *sums, n = _sums(rows, lambda c: np.append(_matrix(c, kind).sum(0), kind(len(c))), "long" if whole else "double")
    sums, n = np.array(sums), int(n)
    # few blocks want few tasks: each step is a pass over them
    tasks = max(vectors.sparkSession.sparkContext.defaultParallelism, n * len(sums) * 8 >> 27)
    blocks = _blocks(rows, sums / n).coalesce(tasks).persist()
    total = _sums(blocks, lambda c: _each(c, len(sums), lambda x: np.array([np.vdot(x, x)])), "double")[0]
    if total == 0:
        return Whitening(n, sums, np.zeros((len(sums), 0)), np.zeros(0), 0.0), blocks
    directions, values = _bidiagonalise(blocks, len(sums), min(components, len(sums)))
    kept = np.flatnonzero(values > _NO_SPREAD * values[0])[:components]
    return Whitening(n, sums, directions[:, kept], values[kept] / np.sqrt(n), total / n), blocks


def identity_error(blocks: DataFrame, found: Whitening) -> float:
    """The largest difference between the covariance of the whitened rows and the identity."""
    turn, size, k = found.directions / found.deviations, len(found.sums), len(found.deviations)
    if not k:
        return 0.0
    mean = _sums(blocks, lambda c: _each(c, size, lambda x: (x @ turn).sum(0)), "double") / found.n

    def products(x: np.ndarray) -> np.ndarray:
        y = x @ turn - mean
        return y.T @ y
    covariance = _sums(blocks, lambda c: _each(c, size, products), "double").reshape(k, k) / found.n
    return float(np.abs(covariance - np.eye(k)).max())


def whiten(vectors: DataFrame, column: str, found: Whitening, into: str = "whitened") -> DataFrame:
    """``vectors`` with a column of their whitened coordinates, one for each component."""
    turn, mean = found.directions / found.deviations, found.mean
    kept = vectors.drop(into)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            y = (_matrix(batch.column(column), np.float64) - mean) @ turn
            offsets = pa.array(np.arange(len(batch) + 1) * y.shape[1], pa.int32())
            yield batch.append_column(into, pa.ListArray.from_arrays(offsets, pa.array(y.ravel())))

    schema = T.StructType([*kept.schema.fields, T.StructField(into, T.ArrayType(T.DoubleType()))])
    return kept.mapInArrow(project, schema)


def whitening_report(embeddings: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """One row for each vector and component: the whitened value, the component's share of all variance,
    the vector's exact squared distance from the mean (times the number of vectors squared) and the
    largest error of the whole whitening.

    Vectors that are null, empty or hold null or non-finite entries have no rows. Entries are
    counted in steps of 1/64, rounded down, from an offset that keeps them positive. Vectors of different
    lengths are whitened apart, each length by itself. Repeated rows count as often as they come."""
    value = lambda c: (F.floor(c.cast("double") * _FIXED["scale"]) + _FIXED["offset"]).cast("long")
    rows = embeddings.where(usable(F.col("embedding"))).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.transform("embedding", value).alias("x"))
    report = None
    for size, in rows.select(F.size("x")).distinct().orderBy(F.size("x")).collect():
        own = rows.where(F.size("x") == size)
        found, blocks = fit(own, "x", components)
        error = identity_error(blocks, found)
        blocks.unpersist()
        part = _report(own, found, error)
        report = part if report is None else report.unionByName(part)
    return report if report is not None else _report(rows.where(F.lit(False)), Whitening(
        1, np.zeros(1, np.int64), np.zeros((1, 0)), np.zeros(0), 0.0), 0.0)


def _report(rows: DataFrame, found: Whitening, error: float) -> DataFrame:
    n, sums, explained = found.n, found.sums, found.explained if len(found.deviations) else np.zeros(0)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            y = batch.column("whitened").flatten().to_numpy()
            k = len(y) // len(batch)
            apart = n * _matrix(batch.column("x"), np.int64) - sums
            if np.abs(apart).max().astype(float) ** 2 * len(sums) >= 2 ** 63:
                raise OverflowError("squared distances of so many vectors do not fit 64 bits")
            yield pa.RecordBatch.from_pydict({
                "vec_id": batch.column("vec_id").take(pa.array(np.repeat(np.arange(len(batch)), k))),
                "component": pa.array(np.tile(np.arange(1, k + 1), len(batch)), pa.int32()),
                "n": pa.array(np.full(len(y), n), pa.int64()), "deviation": np.repeat((apart ** 2).sum(1), k),
                "whitened": y, "explained": np.tile(explained, len(batch)), "identity_error": np.full(len(y), error)})

    return whiten(rows, "x", found).mapInArrow(
        measure, "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
