"""Session helpers: building a session and locating the folders jobs write to.

Jobs write their tables (vocabularies, features, models, checkpoints) below
the cluster's shared checkpoint folder, read from ``spark.checkpoint.dir``.
Only a local-mode session without that setting gets a fresh private folder.
"""

from __future__ import annotations

import hashlib
import os
import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str = "local[*]", app_name: str = "opinio",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume."""
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "4g")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, setting one only for local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="opinio-checkpoints-"))
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError("set spark.checkpoint.dir to a folder that every executor can reach")


def source_fingerprint(spark: SparkSession, source: str) -> str:
    """Short digest of a source folder's path and of each file's path, size and modification time.

    Derived tables are keyed by it, so changed inputs never reuse stale results.
    """
    fs, jpath = hadoop_fs(spark, source)
    parts = [os.path.abspath(source) if "://" not in source and not source.startswith("file:") else source]
    if fs.exists(jpath):
        files, found = fs.listFiles(jpath, True), []
        while files.hasNext():
            status = files.next()
            found.append(f"{status.getPath()} {status.getLen()} {status.getModificationTime()}")
        parts += sorted(found)
    return hashlib.sha1("|".join(parts).encode("utf-8")).hexdigest()[:12]


def job_dir(spark: SparkSession, job: str, source: str, *settings) -> str:
    """Folder where ``job`` keeps the tables it derives from the tables in ``source`` under ``settings``.

    ``settings`` are all arguments that change the result.
    """
    if settings:
        job = f"{job}-{hashlib.sha1(repr(settings).encode('utf-8')).hexdigest()[:8]}"
    base = re.sub(r"[^A-Za-z0-9_.-]", "_", os.path.basename(os.path.normpath(source))) or "tables"
    return f"{checkpoint_root(spark)}/opinio/{job}/{base}-{source_fingerprint(spark, source)}"


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                options: dict[str, str] | None = None) -> DataFrame:
    """Overwrite ``path`` with ``df`` as Parquet and return the table read back.

    Reading the written table back cuts the lineage, so later actions start
    from durable files instead of recomputing the plan.
    """
    writer = df.write.mode("overwrite").options(**(options or {}))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


#: Bytes of a file that one task reads while a table is derived. Picking current reviews sorts all rows that a task
#: has read, and these can take twenty times as much memory as they take in the file.
READ_TOGETHER = 8 << 20


@contextmanager
def small_reads(spark: SparkSession) -> Iterator[None]:
    """Tables are read in parts of at most ``READ_TOGETHER`` bytes by the jobs that run inside."""
    setting = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(setting)
    spark.conf.set(setting, str(READ_TOGETHER))
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def written_once(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder of its own and return it read back, for steps that read it several times."""
    with small_reads(df.sparkSession):
        return write_table(df, f"{checkpoint_root(df.sparkSession)}/opinio/{name}-{uuid.uuid4().hex}")


def stored_table(spark: SparkSession, path: str, build, partition_by: list[str] | None = None) -> DataFrame:
    """Read the table at ``path`` if its write committed; otherwise write ``build()`` there first.

    Derived tables are deterministic functions of their inputs, so a committed
    table is reused instead of recomputed, and a path is never overwritten
    while a lazy read of it may still be in use.
    """
    if not path_exists(spark, f"{path}/_SUCCESS"):
        table = build()
        with small_reads(spark):
            return write_table(table, path, partition_by)
    return spark.read.parquet(path)


def hadoop_fs(spark: SparkSession, path: str):
    """Hadoop FileSystem and Path objects for ``path`` (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = hadoop_fs(spark, path)
    return bool(fs.exists(jpath))


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``opinio`` importable in Python workers (once per application).

    Jobs that run Python on executors (Arrow batch functions) call this. The
    package is zipped next to the checkpoint folder when that is local, else in
    the driver's scratch space, and added with ``addPyFile``, which copies it
    to every executor.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    import zipfile

    package_dir = os.path.dirname(os.path.abspath(__file__))
    root = checkpoint_root(spark)
    local_root = root[len("file:"):] if root.startswith("file:") else (root if root.startswith("/") else None)
    target_dir = tempfile.mkdtemp(prefix="opinio-pkg-", dir=local_root) if local_root else tempfile.mkdtemp(prefix="opinio-pkg-")
    archive = os.path.join(target_dir, "opinio.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.join("opinio", os.path.relpath(full, package_dir)))
    sc.addPyFile(archive)
    _SHIPPED.add(app)
