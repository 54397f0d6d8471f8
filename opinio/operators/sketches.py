"""Bounded-memory sketches for corpora too large for exact counts.

* distinct terms: HyperLogLog sketches per split, merged for the total;
* length quantiles: Spark's percentile_approx;
* frequent terms: Misra-Gries summaries built per partition on Arrow
  batches, then added up by a keyed aggregation. Each partition keeps at
  most ``m`` counters, and every estimate undercounts by at most
  ``T / (m + 1)`` for ``T`` tokens in total.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opinio.operators.ordering import top_k
from opinio.session import ship_package

HLL_LG_K = 14
QUANTILE_ACCURACY = 10_000


def approx_distinct_terms(docs: DataFrame, tokens: str = "filtered") -> DataFrame:
    """Per split and overall ('all'): exact review counts and estimated distinct terms.

    Terms get a one-character prefix before sketching so that the empty
    string is counted like any other term.
    """
    exploded = docs.select("split", F.posexplode_outer(tokens).alias("pos", "term"))
    per_split = exploded.groupBy("split").agg(
        F.count_if(F.col("pos").isNull() | (F.col("pos") == 0)).alias("n_reviews"),
        F.hll_sketch_agg(F.concat(F.lit("#"), F.col("term")), HLL_LG_K).alias("sketch"))
    total = per_split.agg(F.lit("all").alias("split"), F.sum("n_reviews").cast("bigint").alias("n_reviews"),
                          F.hll_union_agg("sketch").alias("sketch"))
    return per_split.unionByName(total).select(
        "split", "n_reviews", F.hll_sketch_estimate("sketch").cast("bigint").alias("approx_terms"))


def approx_length_quantiles(docs: DataFrame, tokens: str = "filtered") -> DataFrame:
    n = F.size(tokens)
    q = F.percentile_approx(n, [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return docs.agg(F.count("*").alias("n_reviews"), q.alias("_q"), F.max(n).cast("bigint").alias("max_tokens")
                    ).select("n_reviews", *[F.col("_q")[i].cast("bigint").alias(name)
                                            for i, name in enumerate(["q50", "q90", "q99"])], "max_tokens")


def _prune(summary: pd.Series, m: int) -> pd.Series:
    """Misra-Gries reduction: subtract the (m+1)-th largest count, keep positive counters."""
    if len(summary) <= m:
        return summary
    cut = np.partition(summary.to_numpy(), len(summary) - (m + 1))[len(summary) - (m + 1)]
    reduced = summary - cut
    return reduced[reduced > 0]


def _frequent_terms_partition(column: str, m: int):
    def run(batches):
        summary = pd.Series(dtype="int64")
        for batch in batches:
            values = pc.list_flatten(batch.column(column))
            if len(values) == 0:
                continue
            counts = pc.value_counts(values)
            add = pd.Series(counts.field("counts").to_numpy(zero_copy_only=False).astype("int64"),
                            index=counts.field("values").to_pylist())
            summary = _prune(summary.add(add, fill_value=0).astype("int64"), m)
        if len(summary):
            yield pa.RecordBatch.from_arrays(
                [pa.array(summary.index.tolist(), pa.string()), pa.array(summary.to_numpy(), pa.int64())],
                names=["term", "est_count"])
    return run


def approx_top_terms(docs: DataFrame, k: int, tokens: str = "filtered", counters: int | None = None) -> DataFrame:
    """Approximate the ``k`` most frequent terms: ``(term, est_count, rank)``.

    Each partition streams its Arrow batches through a Misra-Gries summary of
    ``counters`` entries (default ``2 k``, at least 20,000); the summaries are
    added per term, and the top ``k`` by estimate (ties by term) are ranked.
    """
    m = counters or max(2 * k, 20_000)
    ship_package(docs.sparkSession)
    summaries = docs.select(tokens).mapInArrow(_frequent_terms_partition(tokens, m), "term string, est_count bigint")
    merged = summaries.groupBy("term").agg(F.sum("est_count").alias("est_count"))
    ranked = top_k(merged, k, [F.desc("est_count"), F.asc("term")], ["term"])
    return ranked.select("term", "est_count", F.col("rank").cast("int").alias("rank"))
