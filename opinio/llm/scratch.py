"""Intermediate tables of one job run, kept on the cluster's shared checkpoint folder."""

from __future__ import annotations

import ctypes
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from opinio.session import checkpoint_root, hadoop_fs, ship_package


#: Spark setting: remove the shuffle files of a query when it ends. Once its table is written, nothing reads them.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Scratch:
    """Writes tables below a new folder of its own, so a lost executor never loses them.

    Reading a table back cuts the lineage: later steps start from durable files.
    ``drop`` removes a table that this run wrote and no longer needs.
    """

    def __init__(self, spark: SparkSession, job: str) -> None:
        self.spark = spark
        self.root = f"{checkpoint_root(spark)}/opinio/{job}-{uuid.uuid4().hex}"
        self._made: set[str] = set()

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        path = f"{self.root}/{name}"
        before = self.spark.conf.get(FREE_SHUFFLES, "false")
        self.spark.conf.set(FREE_SHUFFLES, "true")
        try:
            df.write.parquet(path)
        finally:
            self.spark.conf.set(FREE_SHUFFLES, before)
        self._made.add(name)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, *names: str) -> None:
        for name in names:
            self._made.remove(name)
            fs, path = hadoop_fs(self.spark, f"{self.root}/{name}")
            fs.delete(path, True)


def free_memory() -> None:
    """Hand a Python worker's free memory back to the system at the end of a task, as the worker stays for later ones."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only the GNU C library has it
    if trim:
        trim(0)


def map_batches(df: DataFrame, function: Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]], schema: str | StructType) -> DataFrame:
    """Apply ``function`` to every Arrow batch of ``df`` on the executors."""
    ship_package(df.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from function(batch)
        free_memory()

    return df.mapInArrow(run, schema)


def lists(values: list) -> pa.ListArray:
    """An Arrow list column from NumPy arrays of 64-bit values."""
    import numpy as np

    offsets = np.cumsum([0, *map(len, values)]).astype(np.int32)
    flat = np.concatenate(values).view(np.int64) if values else np.zeros(0, np.int64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat))


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores behind it if ``df`` has such a column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
