"""Seeded hash splits that do not depend on partitioning or row order.

bucket = first 8 hex digits of md5('<seed>:' + key), as an unsigned integer,
modulo 10,000. Consecutive bucket ranges form the splits.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

N_BUCKETS = 10_000
TRAIN_TEST = (("train", 8_000), ("test", N_BUCKETS))
TRAIN_VAL_TEST = (("train", 6_000), ("val", 8_000), ("test", N_BUCKETS))


def hash_bucket(key: Column, seed: int = 42, n_buckets: int = N_BUCKETS) -> Column:
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % F.lit(n_buckets)


def text_hash_bucket(text: Column, seed: int = 42, n_buckets: int = N_BUCKETS) -> Column:
    """Bucket of the text exactly as stored (null counts as ''), keeping copies together."""
    return hash_bucket(F.coalesce(text, F.lit("")), seed, n_buckets)


def split_of(bucket: Column, bounds=TRAIN_VAL_TEST) -> Column:
    """Name of the split whose upper bucket bound is the first one above ``bucket``."""
    expr = None
    for name, upper in bounds:
        expr = F.when(bucket < upper, F.lit(name)) if expr is None else expr.when(bucket < upper, F.lit(name))
    return expr
