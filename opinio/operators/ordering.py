"""Distributed ordering helpers: exact top-k and exact positions without a global sort.

A window without ``partitionBy`` moves every row into one task. These helpers
keep each task bounded instead:

* ``top_k`` keeps the first k rows under an ordering in rounds. Each round
  hashes rows into groups and keeps the first k per group, so the final,
  single-task round sees at most about ``fanout * k`` candidate rows. (For k
  up to ``spark.sql.optimizer.windowGroupLimitThreshold`` Spark also applies
  the per-group limit before the shuffle.)
* ``positions`` numbers rows within groups in a numeric key order. The key
  range is cut into chunks at approximate quantiles; chunk sizes give each
  chunk's offset, and a window inside each chunk gives the exact position.
  The cut points are fixed literals, so a recomputed task yields the same
  numbers.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opinio.operators.safety import bounded_broadcast

FANOUT = 16
ROWS_PER_CHUNK = 1_000_000


def top_k(df: DataFrame, k: int, order: list[Column], hash_cols: list[str],
          rank_col: str = "rank", groups: int | None = None) -> DataFrame:
    """The first ``k`` rows of ``df`` under ``order`` (a total order), with 1-based ranks."""
    spark = df.sparkSession
    n_groups = groups or int(spark.conf.get("spark.sql.shuffle.partitions"))
    current = df
    while n_groups > 1:
        bucket = F.pmod(F.xxhash64(*hash_cols), F.lit(n_groups))
        w = Window.partitionBy(bucket).orderBy(*order)
        current = (current.withColumn("_r", F.row_number().over(w))
                   .filter(F.col("_r") <= k).drop("_r"))
        n_groups = n_groups // FANOUT
    final = Window.orderBy(*order)
    return current.withColumn(rank_col, F.row_number().over(final)).filter(F.col(rank_col) <= k)


def _cut_points(df: DataFrame, key: str, n_rows: int, rows_per_chunk: int) -> list[float]:
    n_chunks = max(1, math.ceil(n_rows / rows_per_chunk))
    if n_chunks == 1:
        return []
    probs = [i / n_chunks for i in range(1, n_chunks)]
    cuts = df.select(F.col(key).cast("double").alias("_k")).approxQuantile("_k", probs, 1.0 / (4 * n_chunks))
    return sorted(set(c for c in cuts if c is not None and not math.isnan(c)))


def with_chunk(df: DataFrame, key: Column, cuts: list[float], out_col: str = "_chunk") -> DataFrame:
    """Add the index of the chunk holding ``key``: the number of cut points not above it.

    Uses MLlib's Bucketizer, a binary search over the sorted cut points.
    """
    if not cuts:
        return df.withColumn(out_col, F.lit(0))
    from pyspark.ml.feature import Bucketizer
    staged = df.withColumn("_bucket_key", key.cast("double"))
    splits = [float("-inf")] + list(cuts) + [float("inf")]
    bucketed = Bucketizer(splits=splits, inputCol="_bucket_key", outputCol="_bucket",
                          handleInvalid="keep").transform(staged)
    return bucketed.withColumn(out_col, F.col("_bucket").cast("int")).drop("_bucket_key", "_bucket")


def positions(df: DataFrame, group_cols: list[str], key: str, tie_cols: list[str],
              out_col: str = "position", rows_per_chunk: int | None = None) -> DataFrame:
    """1-based position of each row within ``group_cols``, ordered by ``key`` then ``tie_cols``.

    ``key`` is numeric. Rows tied on ``key`` are ordered by ``tie_cols``.
    """
    n_rows = df.count()
    cuts = _cut_points(df, key, n_rows, rows_per_chunk or ROWS_PER_CHUNK)
    chunked = with_chunk(df, F.col(key), cuts)
    order = [F.col(key)] + [F.col(c) for c in tie_cols]
    inner = Window.partitionBy(*group_cols, "_chunk").orderBy(*order)
    if not cuts:
        return chunked.withColumn(out_col, F.row_number().over(inner)).drop("_chunk")
    sizes = chunked.groupBy(*group_cols, "_chunk").agg(F.count("*").alias("_n"))
    before = Window.partitionBy(*group_cols).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    # One offset row per group and chunk: its size is bounded by groups x chunks.
    joined = chunked.join(bounded_broadcast(offsets, n_rows_bound=None), [*group_cols, "_chunk"])
    return (joined.withColumn(out_col, F.col("_offset") + F.row_number().over(inner))
            .drop("_chunk", "_offset"))


def exclusive_running_sums(df: DataFrame, key: str, sum_cols: list[str],
                           rows_per_chunk: int | None = None) -> DataFrame:
    """Add ``<c>_before``: the sum of ``c`` over rows with a smaller ``key``.

    ``key`` must be unique per row (for example, a table aggregated by key).
    """
    n_rows = df.count()
    cuts = _cut_points(df, key, n_rows, rows_per_chunk or ROWS_PER_CHUNK)
    chunked = with_chunk(df, F.col(key), cuts)
    inner = Window.partitionBy("_chunk").orderBy(key).rowsBetween(Window.unboundedPreceding, -1)
    out = chunked
    for c in sum_cols:
        out = out.withColumn(f"{c}_before", F.coalesce(F.sum(c).over(inner), F.lit(0)))
    if cuts:
        totals = chunked.groupBy("_chunk").agg(*[F.sum(c).alias(f"_t_{c}") for c in sum_cols])
        prior = Window.orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
        offsets = totals.select("_chunk", *[
            F.coalesce(F.sum(f"_t_{c}").over(prior), F.lit(0)).alias(f"_o_{c}") for c in sum_cols])
        out = out.join(bounded_broadcast(offsets, n_rows_bound=len(cuts) + 1), "_chunk")
        for c in sum_cols:
            out = out.withColumn(f"{c}_before", F.col(f"{c}_before") + F.col(f"_o_{c}")).drop(f"_o_{c}")
    return out.drop("_chunk")
