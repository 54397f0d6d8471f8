"""Reading the review tables.

Every table is a Parquet file or folder named ``<name>.parquet`` inside a
tables folder. Reads are lazy, so Catalyst prunes columns and pushes filters
into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The eleven columns of a stored review, in table order.
REVIEW_COLUMNS = [
    "review_id", "reviewerID", "asin", "reviewerName", "helpful", "reviewText",
    "overall", "summary", "unixReviewTime", "reviewTime", "ingested_at",
]

# The ten review fields a JSON line carries (no ingest time).
REVIEW_FIELDS_SCHEMA = T.StructType([
    T.StructField("review_id", T.LongType()),
    T.StructField("reviewerID", T.StringType()),
    T.StructField("asin", T.StringType()),
    T.StructField("reviewerName", T.StringType()),
    T.StructField("helpful", T.ArrayType(T.IntegerType())),
    T.StructField("reviewText", T.StringType()),
    T.StructField("overall", T.DoubleType()),
    T.StructField("summary", T.StringType()),
    T.StructField("unixReviewTime", T.LongType()),
    T.StructField("reviewTime", T.StringType()),
])

REVIEWS_SCHEMA = T.StructType(REVIEW_FIELDS_SCHEMA.fields + [T.StructField("ingested_at", T.TimestampType())])

FEED_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("arrived_at", T.TimestampType()),
    T.StructField("line", T.StringType()),
])


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def read_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "reviews")
