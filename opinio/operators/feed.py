"""Validating, de-duplicating and merging review feed deliveries.

Feed rows are ``(file_name, line_no, arrived_at, line)``. Lines are checked
in order: one JSON object, required fields present, field types, rating
range. A line that passes them all and repeats, byte for byte, the text of
an earlier passing line (ordered by ``arrived_at, file_name, line_no``) is a
resend. The earliest copy of each passing text is found with a keyed
aggregation, which combines copies before the shuffle, so a text resent
many times cannot overload one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opinio.operators.current import merge_latest
from opinio.sources.json_lines import outcome_before_resend, review_fields, with_line_checks
from opinio.sources.tables import REVIEW_COLUMNS, REVIEW_FIELDS_SCHEMA

ORDER = ["arrived_at", "file_name", "line_no"]
FIELD_NAMES = [f.name for f in REVIEW_FIELDS_SCHEMA.fields]


def check_lines(feed: DataFrame) -> DataFrame:
    """Feed rows with ``reason``: the first failing check, or null for a passing line."""
    checked = with_line_checks(feed)
    return checked.select("file_name", "line_no", "arrived_at", "line", outcome_before_resend().alias("reason"))


def first_copies(passing: DataFrame) -> DataFrame:
    """The earliest row of each distinct passing line text: ``(line, arrived_at, file_name, line_no)``."""
    first = passing.groupBy("line").agg(F.min(F.struct(*ORDER)).alias("_first"))
    return first.select("line", *[F.col(f"_first.{c}").alias(c) for c in ORDER])


def kept_rows(firsts: DataFrame) -> DataFrame:
    """Parse the kept lines into review rows with ``ingested_at = arrived_at``."""
    parsed = firsts.withColumn("_v", F.expr("try_parse_json(line)"))
    return parsed.select("file_name", "line_no", *review_fields(), F.col("arrived_at").alias("ingested_at"))


def ingest(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a feed into (kept review rows, quarantined lines with a reason)."""
    return sort_out(check_lines(feed))


def sort_out(checked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``ingest`` for lines that ``check_lines`` has checked."""
    quarantine = checked.filter(F.col("reason").isNotNull()).select("file_name", "line_no", "arrived_at", "reason", "line")
    kept = kept_rows(first_copies(checked.filter(F.col("reason").isNull())))
    return kept, quarantine


def validation_report(feed: DataFrame) -> DataFrame:
    """``outcome_counts`` of a raw feed."""
    return outcome_counts(check_lines(feed))


def outcome_counts(checked: DataFrame) -> DataFrame:
    """Checked lines per file and outcome: failing checks, 'resend' or 'valid'.

    Resends per file are the file's passing lines minus its first copies,
    so no join back to the feed is needed.
    """
    failed = (checked.filter(F.col("reason").isNotNull())
              .groupBy("file_name", F.col("reason").alias("outcome")).agg(F.count("*").alias("n_lines")))
    passing = checked.filter(F.col("reason").isNull())
    per_file = passing.groupBy("file_name").agg(F.count("*").alias("_passing"))
    valid = first_copies(passing).groupBy("file_name").agg(F.count("*").alias("_valid"))
    split = per_file.join(valid, "file_name", "left").select(
        "file_name", F.coalesce("_valid", F.lit(0)).alias("_valid"), "_passing")
    passed = split.select("file_name", F.explode(F.array(
        F.struct(F.lit("valid").alias("outcome"), F.col("_valid").alias("n_lines")),
        F.struct(F.lit("resend").alias("outcome"), (F.col("_passing") - F.col("_valid")).alias("n_lines")),
    )).alias("o")).select("file_name", "o.outcome", F.col("o.n_lines").cast("bigint").alias("n_lines"))
    return failed.unionByName(passed).filter(F.col("n_lines") > 0)


def upsert(stored: DataFrame, kept: DataFrame) -> DataFrame:
    """Merge kept feed rows into stored reviews, keeping each review_id's latest version."""
    return merge_latest(stored, kept)


def changes(stored: DataFrame, kept: DataFrame) -> DataFrame:
    """``review_id`` of every review that merging ``kept`` into ``stored`` (one row a review) would add or alter."""
    row = lambda df: df.select("review_id", F.struct(*REVIEW_COLUMNS).alias("row"))
    after = row(merge_latest(stored.join(kept, "review_id", "left_semi"), kept))
    before = row(stored).select("review_id", F.col("row").alias("before"))
    return after.join(before, "review_id", "left").filter(~F.col("row").eqNullSafe(F.col("before"))).select("review_id")
