"""Feed jobs: scan, validate, ingest and merge raw JSON-lines review deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from opinio.operators import feed as FD
from opinio.session import job_dir, stored_table
from opinio.sources.bucketed_table import BucketedTable
from opinio.sources.json_lines import scan_review_lines
from opinio.sources.tables import REVIEWS_SCHEMA, read_reviews, read_table


def read_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "review_feed")


def checked_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All feed lines with the first check each fails, parsed and stored once for the jobs below."""
    return stored_table(spark, job_dir(spark, "checked_feed", tables_dir), lambda: FD.check_lines(read_feed(spark, tables_dir)))


def scan_review_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every feed line read with the fixed review schema, flagged ``corrupt`` when it does not fit."""
    return scan_review_lines(read_feed(spark, tables_dir), ["file_name", "line_no"])


def feed_validation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per delivered file and validation outcome."""
    return FD.outcome_counts(checked_lines(spark, tables_dir))


def ingest_review_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate the feed, write quarantined lines and the kept reviews, return the kept reviews.

    Both tables are overwritten, so a rerun on the same feed writes the same tables.
    """
    root = job_dir(spark, "ingest_review_feed", tables_dir)
    kept, quarantine = FD.sort_out(checked_lines(spark, tables_dir))
    stored_table(spark, f"{root}/quarantine", lambda: quarantine)
    return stored_table(spark, f"{root}/reviews", lambda: kept)


def review_store(spark: SparkSession, tables_dir: str, store: str | None = None) -> BucketedTable:
    """The stored reviews that ``upsert_reviews`` merges deliveries into."""
    return BucketedTable(spark, store or job_dir(spark, "upsert_reviews", tables_dir), REVIEWS_SCHEMA, "review_id")


def upsert_reviews(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Merge validated feed rows into the stored reviews, keeping each review's latest version.

    Only buckets in which the feed changes a review are rewritten, and all of
    them take effect together; a delivery that changes nothing writes nothing.
    The first run starts from the ``reviews`` table, later ones from the stored
    reviews. Invalid lines go to the quarantine table of ``ingest_review_feed``.
    ``store`` names the folder that remembers all earlier deliveries; without
    it, every state of the input tables has a store of its own.
    """
    table = review_store(spark, tables_dir, store)
    kept = ingest_review_feed(spark, tables_dir)
    if not table.version():
        table.replace(FD.upsert(read_reviews(spark, tables_dir), kept))
        return table.read()
    buckets = lambda rows: {r[0] for r in rows.select(table.bucket()).distinct().collect()}
    stored = table.read(buckets(kept))
    changed = buckets(FD.changes(stored, kept))
    if changed:
        table.replace(FD.upsert(table.read(changed), kept.filter(table.bucket().isin(changed))), changed)
    return table.read()
