"""Current versions of reviews.

A review can arrive several times: exact copies, and later versions with the
same ``review_id`` and a later ``ingested_at``. The current review is the
version with the latest ``ingested_at``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opinio.sources.tables import REVIEW_COLUMNS


def current_reviews(reviews: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per ``review_id``: the version with the latest ``ingested_at``.

    Only ``columns`` (default: all eleven) are carried, so the Parquet scan
    reads just those. The latest version is picked with ``max_by`` in a keyed
    aggregation whose map-side partial step collapses copies before the single
    shuffle on ``review_id`` (so a group of copies holding a large share of all
    rows never lands in one task), and the result stays hash-partitioned by
    ``review_id`` for later per-review aggregations.
    """
    wanted = list(columns or REVIEW_COLUMNS)
    carried = [c for c in wanted if c != "review_id"]
    payload = list(dict.fromkeys(carried + ["ingested_at"]))
    latest = reviews.groupBy("review_id").agg(
        F.max_by(F.struct(*payload), F.col("ingested_at")).alias("_latest"))
    flat = latest.select("review_id", *[F.col(f"_latest.{c}").alias(c) for c in carried])
    return flat.select(*wanted)


def merge_latest(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge incoming review rows into stored ones, keeping each id's latest version.

    On equal ``ingested_at`` an incoming row beats a stored one, and among
    incoming rows the greatest ``(file_name, line_no)`` wins. ``incoming``
    carries ``file_name`` and ``line_no``; stored rows rank below any of them.
    """
    stored_c = stored.select(*REVIEW_COLUMNS,
                             F.lit(0).alias("_src"), F.lit(None).cast("string").alias("_file"),
                             F.lit(None).cast("bigint").alias("_line"))
    incoming_c = incoming.select(*REVIEW_COLUMNS, F.lit(1).alias("_src"),
                                 F.col("file_name").alias("_file"), F.col("line_no").alias("_line"))
    candidates = stored_c.unionByName(incoming_c)
    rank = F.struct("ingested_at", "_src", "_file", "_line")
    payload = [c for c in REVIEW_COLUMNS if c != "review_id"]
    latest = candidates.groupBy("review_id").agg(F.max_by(F.struct(*payload), rank).alias("_latest"))
    return latest.select("review_id", *[F.col(f"_latest.{c}").alias(c) for c in payload])
