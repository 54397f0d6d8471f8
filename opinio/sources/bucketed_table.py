"""A table kept in buckets of its key, so that a change rewrites only the buckets it touches.

``data/<write>/_bucket=B`` holds a bucket as one write left it. Each version of
the table is a manifest, a small table that names the latest write of every
bucket. A version exists once its manifest is committed, so readers never see
half a change, and a failed write leaves only files that no manifest names.
There may be any number of readers, but only one writer at a time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from opinio.session import hadoop_fs, path_exists

MANIFEST = "_bucket int, write string"


class BucketedTable:
    def __init__(self, spark: SparkSession, root: str, schema: StructType, key: str, buckets: int = 64) -> None:
        """``buckets`` must stay as it was when the table was first written."""
        self.spark, self.root, self.schema, self.key, self.buckets = spark, root, schema, key, buckets

    def bucket(self) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int")

    def _started(self) -> list[int]:
        """Numbers of all versions, latest first, with those whose writer stopped."""
        fs, path = hadoop_fs(self.spark, f"{self.root}/versions")
        names = [s.getPath().getName() for s in fs.listStatus(path)] if fs.exists(path) else []
        return sorted((int(n) for n in names if n.isdigit()), reverse=True)

    def version(self) -> int:
        """Number of the latest committed version; 0 before the first."""
        return next((v for v in self._started() if path_exists(self.spark, f"{self.root}/versions/{v:06d}/_SUCCESS")), 0)

    def manifest(self, version: int | None = None) -> dict[int, str]:
        """The write that holds each bucket, at most ``buckets`` entries."""
        version = self.version() if version is None else version
        if not version:
            return {}
        return dict(self.spark.read.schema(MANIFEST).parquet(f"{self.root}/versions/{version:06d}").collect())

    def read(self, buckets: set[int] | None = None, version: int | None = None) -> DataFrame:
        """The table, or only some of its buckets, as of the latest or an earlier version."""
        paths = [f"{self.root}/data/{write}/_bucket={b}" for b, write in sorted(self.manifest(version).items())
                 if buckets is None or b in buckets]
        return self.spark.read.schema(self.schema).parquet(*paths) if paths else self.spark.createDataFrame([], self.schema)

    def replace(self, rows: DataFrame, buckets: set[int] | None = None) -> int:
        """Make ``rows`` the whole content of ``buckets`` (all, by default) and return the new version."""
        kept = {} if buckets is None else {b: w for b, w in self.manifest().items() if b not in buckets}
        write = uuid.uuid4().hex
        target = f"{self.root}/data/{write}"
        rows.select(*self.schema.names, self.bucket().alias("_bucket")).repartition("_bucket").write.partitionBy("_bucket").parquet(target)
        fs, path = hadoop_fs(self.spark, target)
        names = [s.getPath().getName() for s in fs.listStatus(path)]
        kept |= {int(n.split("=")[1]): write for n in names if n.startswith("_bucket=")}
        version = max(self._started(), default=0) + 1
        self.spark.createDataFrame(sorted(kept.items()), MANIFEST).coalesce(1).write.parquet(f"{self.root}/versions/{version:06d}")
        return version
