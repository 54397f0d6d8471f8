"""Parsing and validating JSON-lines review deliveries with a fixed schema.

Each line is parsed once into Spark's VARIANT type. The JSON type of every
review field is read from the variant, so the checks are exact: an integer
must be written as one (``5`` is an integer, ``5.0`` and ``"5"`` are not), a
string must be a JSON string, ``helpful`` must be an array of integers. No
schema is inferred from the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from opinio.sources.tables import REVIEW_FIELDS_SCHEMA

# JSON kind each review field must have when present and not null.
FIELD_KINDS = {
    "review_id": "integer",
    "reviewerID": "string",
    "asin": "string",
    "reviewerName": "string",
    "helpful": "integer_array",
    "reviewText": "string",
    "overall": "number",
    "summary": "string",
    "unixReviewTime": "integer",
    "reviewTime": "string",
}
# Fields a valid delivery line must carry.
REQUIRED_FIELDS = ["review_id", "reviewerID", "asin", "unixReviewTime"]
RATING_RANGE = (1.0, 5.0)

INT_MIN, INT_MAX = -(2 ** 31), 2 ** 31 - 1


def _field(v: str, name: str, sql_type: str | None = None) -> Column:
    if sql_type is None:
        return F.expr(f"variant_get({v}, '$.{name}')")
    return F.expr(f"try_variant_get({v}, '$.{name}', '{sql_type}')")


def _kind_ok(v: str, name: str, kind: str) -> Column:
    t = F.expr(f"schema_of_variant(variant_get({v}, '$.{name}'))")
    if kind == "integer":
        return t == "BIGINT"
    if kind == "string":
        return t == "STRING"
    if kind == "number":
        return (t == "BIGINT") | t.startswith("DECIMAL") | (t == "DOUBLE") | (t == "FLOAT")
    if kind == "integer_array":
        arr = _field(v, name, "array<bigint>")
        in_range = F.forall(arr, lambda x: x.isNotNull() & (x >= INT_MIN) & (x <= INT_MAX))
        return ((t == "ARRAY<BIGINT>") & in_range) | (t == "ARRAY<VOID>") & (F.size(arr) == 0)
    raise ValueError(kind)


def _present(v: str, name: str) -> Column:
    t = F.expr(f"schema_of_variant(variant_get({v}, '$.{name}'))")
    return t.isNotNull() & (t != "VOID")


def with_line_checks(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``_v`` (parsed variant) and the check columns ``_is_object``, ``_types_ok``, ``_has_required``, ``_in_range``.

    A line is one JSON object only if it parses as an object and nothing
    follows it (the line wrapped in brackets is an array of exactly one value).
    """
    parsed = lines.withColumn("_v", F.expr(f"try_parse_json({line_col})"))
    is_object = (F.col("_v").isNotNull()
                 & F.expr("schema_of_variant(_v)").startswith("OBJECT")
                 & (F.json_array_length(F.concat(F.lit("["), F.col(line_col), F.lit("]"))) == 1))
    types_ok = F.lit(True)
    for name, kind in FIELD_KINDS.items():
        types_ok = types_ok & (~_present("_v", name) | _kind_ok("_v", name, kind))
    has_required = F.lit(True)
    for name in REQUIRED_FIELDS:
        has_required = has_required & _present("_v", name)
    rating = _field("_v", "overall", "double")
    in_range = rating.isNull() | ((rating >= RATING_RANGE[0]) & (rating <= RATING_RANGE[1]))
    return parsed.select("*", F.coalesce(is_object, F.lit(False)).alias("_is_object"),
                         types_ok.alias("_types_ok"), has_required.alias("_has_required"),
                         in_range.alias("_in_range"))


def review_fields(v: str = "_v") -> list[Column]:
    """The ten review fields read from a parsed line, typed as the review schema."""
    return [_field(v, f.name, f.dataType.simpleString()).alias(f.name) for f in REVIEW_FIELDS_SCHEMA.fields]


def scan_review_lines(lines: DataFrame, keep: list[str], line_col: str = "line") -> DataFrame:
    """One row per line: ``keep`` columns, the ten fields and ``corrupt``.

    A line fits when it is one JSON object whose present fields have JSON
    types the schema can hold; otherwise all fields are null and ``corrupt``
    is true. Values are not range-checked and extra fields are ignored.
    """
    checked = with_line_checks(lines, line_col)
    fits = F.col("_is_object") & F.col("_types_ok")
    fields = [F.when(fits, _field("_v", f.name, f.dataType.simpleString())).alias(f.name)
              for f in REVIEW_FIELDS_SCHEMA.fields]
    return checked.select(*keep, *fields, (~fits).alias("corrupt"))


def outcome_before_resend() -> Column:
    """First failing check of a line, or null when it passes every check before the resend test."""
    return (F.when(~F.col("_is_object"), F.lit("not_json"))
            .when(~F.col("_has_required"), F.lit("missing_field"))
            .when(~F.col("_types_ok"), F.lit("wrong_type"))
            .when(~F.col("_in_range"), F.lit("out_of_range")))


def read_json_lines(spark, path: str, min_partitions: int | None = None) -> DataFrame:
    """Raw lines of JSON-lines files (plain or gzipped) with the path of their file.

    A gzipped file cannot be split, so it is read by one task; pass
    ``min_partitions`` to spread the parsing that follows over the cluster.
    """
    lines = spark.read.text(path).select(F.col("_metadata.file_path").alias("file_name"),
                                         F.col("value").alias("line"))
    return lines.repartition(min_partitions) if min_partitions else lines


def read_reviews_json(spark, path: str, min_partitions: int | None = None,
                      infer_schema: bool = False) -> DataFrame:
    """Reviews from JSON-lines files with the fixed review schema, one row per line.

    No schema is inferred. ``corrupt`` marks lines that are no JSON object or
    have a field of another type; what cannot be read of them is null. Ratings
    of NaN, which other writers put down as ``NaN`` or ``"NaN"``, stay NaN.

    With ``infer_schema`` the files are read by Spark's JSON reader with schema
    inference instead (an extra pass over the data, lenient typing, a
    ``_corrupt_record`` column for unparsable lines): useful for exploring
    unknown deliveries, not for production ingest.
    """
    if infer_schema:
        reader = spark.read.option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", "_corrupt_record")
        rows = reader.json(path)
        return rows.repartition(min_partitions) if min_partitions else rows
    schema = StructType([*REVIEW_FIELDS_SCHEMA.fields, StructField("_unread", StringType())])
    parsed = F.from_json("line", schema, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_unread"})
    return read_json_lines(spark, path, min_partitions).select("file_name", parsed.alias("r")).select(
        "file_name", *(f"r.{f.name}" for f in REVIEW_FIELDS_SCHEMA.fields),
        (F.col("r").isNull() | F.col("r._unread").isNotNull()).alias("corrupt"))


def with_line_ids(rows: DataFrame, id_col: str = "review_id") -> DataFrame:
    """Give every row a number of its own as ``id_col``. Write the result: another read may number the rows differently."""
    return rows.withColumn(id_col, F.monotonically_increasing_id())
