"""Idempotent micro-batch sinks.

Every sink writes micro-batch ``N`` into its own ``batch_id=N`` folder with overwrite, so
a batch that is replayed after a failure replaces its earlier attempt instead of adding
to it; the streaming checkpoint makes sure a committed batch is never run again. The
table a sink maintains is the union of its batch folders.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import delete_path, list_files, path_exists


def batch_path(root: str, batch_id) -> str:
    return f"{root}/batch_id={batch_id}"


@contextmanager
def held(batch: DataFrame) -> Iterator[DataFrame]:
    """The batch, persisted so that every output of it shares one evaluation."""
    batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield batch
    finally:
        batch.unpersist()


def read_batches(spark: SparkSession, root: str, schema=None) -> DataFrame:
    """The union of all batch folders under ``root`` (without the batch_id column)."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(root)
    return df.drop("batch_id") if "batch_id" in df.columns else df


class BatchTableSink:
    """foreachBatch callable: ``outputs`` maps an output name to a function of the batch
    DataFrame; each output is written under ``root/<name>/batch_id=N``. The batch is
    persisted once, so all outputs share one evaluation of the batch plan."""

    def __init__(self, root: str, outputs: dict[str, Callable[[DataFrame], DataFrame]]):
        self.root = root
        self.outputs = outputs

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        with held(batch) as batch:
            for name, fn in self.outputs.items():
                fn(batch).write.mode("overwrite").parquet(
                    batch_path(f"{self.root}/{name}", batch_id))

    def table(self, spark: SparkSession, name: str) -> DataFrame:
        return read_batches(spark, f"{self.root}/{name}")


class ConsoleSink:
    """foreachBatch callable that prints the first ``rows`` rows of each output of a
    batch, for watching a live stream; only that many rows reach the driver."""

    def __init__(self, outputs: dict[str, Callable[[DataFrame], DataFrame]], rows: int = 20):
        self.outputs, self.rows = outputs, rows

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        with held(batch) as batch:
            for name, fn in self.outputs.items():
                print(f"-- batch {batch_id}: {name}")
                fn(batch).show(self.rows, truncate=False)


class RunningTotalsSink:
    """foreachBatch callable keeping running sums per key in ``totals/batch_id=N``: the
    previous batch's totals plus this batch's partial sums. The newest two tables stay, and those
    that earlier runs left."""

    def __init__(self, root: str, keys: list[str], partial):
        self.root, self.keys, self.partial = root, keys, partial
        self._written: list[int] = []

    def _path(self, batch_id) -> str:
        return f"{self.root}/totals/batch_id={batch_id}"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        part = self.partial(batch)
        if batch_id > 0 and path_exists(spark, self._path(batch_id - 1)):
            part = part.unionByName(spark.read.parquet(self._path(batch_id - 1)))
        sums = [F.sum(c).alias(c) for c in part.columns if c not in self.keys]
        part.groupBy(*self.keys).agg(*sums).write.mode("overwrite").parquet(self._path(batch_id))
        self._written.append(batch_id)
        while len(self._written) > 2:
            delete_path(spark, self._path(self._written.pop(0)))

    def table(self, spark: SparkSession) -> DataFrame:
        ids = [int(n.split("=", 1)[1]) for n in list_files(spark, f"{self.root}/totals")
               if n.startswith("batch_id=")]
        if not ids:
            raise RuntimeError("the stream has not completed a batch yet")
        return spark.read.parquet(self._path(max(ids)))
