"""Writing and reading WARC archives with Spark's own text source.

Archives are written as text whose records end with the format's two line
breaks. For reading, files are cut at every ``WARC/1.`` they hold, in parallel
and wherever Spark splits them. Such a cut may lie inside a payload, so each
one only proposes a record and, from its length fields, where the next record
starts. Jumping along these pointers from the start of the file, in steps that
double, finds the true records; all other cuts are payload.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from opinio.llm.scratch import Scratch, lists, map_batches
from opinio.session import ship_package

MAGIC = "WARC/1."
_END = "\r\n\r\n"
_HEAD = re.compile(rb"[01]\r\n((?:[^\r\n]+\r\n)+)\r\n")
_FIELD = re.compile(rb"([^\r\n:]+):[ \t]*([^\r\n]*)\r\n")
_RECORD = ("record_type string, record_id string, target_uri string, refers_to string, payload_digest string, "
           "payload_bytes long, payload binary")


def _field(name: str, value: Column) -> Column:
    """A header line, left out when its value is null; line breaks would end it early."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), F.regexp_replace(value.cast("string"), r"[\r\n]+", " "), F.lit("\r\n")), F.lit(""))


def write_warc(pages: DataFrame, path: str, compression: str = "gzip", least_revisit: int = 100) -> None:
    """Write one record per row of ``pages`` (``page_id, url, html``) to archives below the new folder ``path``.

    Payloads are the UTF-8 text, empty for null. Of pages with equal payloads
    of at least ``least_revisit`` bytes the smallest ``page_id`` is stored as a
    response; the others become revisits that refer to it and hold no payload.
    """
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")).withColumn(
        "digest", F.sha2(F.col("html").cast("binary"), 256)).withColumn("size", F.octet_length("html"))
    first = (rows.where(F.col("size") >= least_revisit).groupBy("digest")
             .agg(F.min("page_id").alias("original"), F.count("*").alias("copies")).where("copies > 1").drop("copies"))
    joined = rows.join(first, "digest", "left").withColumn("revisit", F.coalesce(F.col("page_id") != F.col("original"), F.lit(False)))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("size"), F.lit(_END))
    block = F.octet_length(http) + F.when(F.col("revisit"), 0).otherwise(F.col("size"))
    kind = F.when(F.col("revisit"), "revisit").otherwise("response")
    record = F.concat(
        F.lit(f"{MAGIC}1\r\n"), _field("WARC-Type", kind),
        _field("WARC-Record-ID", F.concat(F.lit("<urn:page:"), "page_id", F.lit(">"))), _field("WARC-Target-URI", F.col("url")),
        _field("WARC-Refers-To", F.when(F.col("revisit"), F.concat(F.lit("<urn:page:"), "original", F.lit(">")))),
        _field("WARC-Profile", F.when(F.col("revisit"), F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))),
        _field("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        F.lit("Content-Type: application/http;msgtype=response\r\n"), _field("Content-Length", block), F.lit("\r\n"),
        http, F.when(F.col("revisit"), "").otherwise(F.col("html")))
    joined.select(record.alias("value")).write.option("lineSep", _END).option("compression", compression).text(path)


def _cuts(spark: SparkSession, path: str) -> DataFrame:
    """Every stretch of text behind a ``MAGIC``, with the part of the file it was read in and its offset there."""
    source = spark.read.option("lineSep", MAGIC).text(path).select(
        F.col("value").cast("binary").alias("value"), F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("part"))
    ship_package(spark)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, at = None, 0
        for batch in batches:
            sizes = np.diff(np.frombuffer(batch.column(0).cast(pa.large_binary()).buffers()[1], np.int64)[batch.column(0).offset:][:len(batch) + 1])
            starts = np.zeros(len(batch), np.int64)
            for i, (now, size) in enumerate(zip(zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()), sizes.tolist())):
                if now != part:
                    part, at = now, 0
                starts[i] = at
                at += size + len(MAGIC)
            yield pa.RecordBatch.from_arrays([batch.column(1), batch.column(2), pa.array(starts), batch.column(0)],
                                             ["file", "part", "at", "value"])

    return source.mapInArrow(place, "file string, part long, at long, value binary")


def _length(value: bytes) -> int:
    """Bytes from behind the magic to the next record, or -1 if this is no record header."""
    head = _HEAD.match(value)
    fields = {k.lower(): v for k, v in _FIELD.findall(head[1])} if head else {}
    size = fields.get(b"content-length", b"").strip()
    return head.end() + int(size) + len(_END) if size.isdigit() else -1


def _propose(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    values = batch.column(3)
    yield pa.RecordBatch.from_arrays([
        *batch.columns[:3], pa.array([len(v.as_py()) for v in values], pa.int64()), pa.array([_length(v.as_py()) for v in values], pa.int64()),
    ], ["file", "part", "at", "size", "length"])


def reachable(starts: np.ndarray, following: np.ndarray) -> np.ndarray:
    """Which of the sorted ``starts`` lie on the chain from the first one; ``following`` has each one's successor."""
    known = np.searchsorted(starts, following)
    known[(known < len(starts)) & (starts[np.minimum(known, len(starts) - 1)] != following)] = len(starts)
    jump = np.append(known, len(starts))
    found = np.zeros(len(starts) + 1, bool)
    found[0] = True
    while True:
        more = found.copy()
        more[jump[found]] = True
        if (more == found).all():
            return found[:-1]
        found, jump = more, jump[jump]


def _verify(table: pa.Table) -> pa.Table:
    """Cuts of one file that do not start a record, each with the record that holds it."""
    table = table.sort_by([("part", "ascending"), ("at", "ascending")])
    size = table["size"].to_numpy() + len(MAGIC)
    # Behind each cut's magic; the stretch before the file's first magic belongs to no record.
    behind = np.cumsum(size) - size
    starts, following = behind[1:], behind[1:] + table["length"].to_numpy()[1:] + len(MAGIC)
    following = np.where(table["length"].to_numpy()[1:] < 0, -1, following)
    true = reachable(starts, following) if len(starts) else np.zeros(0, bool)
    owner = np.maximum.accumulate(np.where(true, np.arange(len(true)), 0))
    broken = np.isin(owner, owner[~true])
    rows = table.slice(1).filter(pa.array(broken))
    return pa.table({"file": rows["file"], "part": rows["part"], "at": rows["at"], "order": pa.array(starts[broken]),
                     "owner": pa.array(starts[owner[broken]])})


def _parse(value: bytes) -> tuple:
    head = _HEAD.match(value)
    fields = {k.strip().lower().decode("latin-1"): v.strip().decode("utf-8", "replace") for k, v in _FIELD.findall(head[1])}
    block = value[head.end():head.end() + int(fields["content-length"])]
    payload, size = block, len(block)
    if fields.get("content-type", "").startswith("application/http"):
        http, _, payload = block.partition(b"\r\n\r\n")
        stated = re.search(rb"(?im)^content-length:\s*(\d+)", http)
        size = int(stated[1]) if stated and fields.get("warc-type") == "revisit" else len(payload)
    return (fields.get("warc-type"), fields.get("warc-record-id"), fields.get("warc-target-uri"), fields.get("warc-refers-to"),
            fields.get("warc-payload-digest"), size, payload)


def _records(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    names = [f.split(" ")[0] for f in _RECORD.split(", ")]
    kinds = [*[pa.string()] * 5, pa.int64(), pa.binary()]
    rows = [_parse(v.as_py()) for v in batch.column(0)]
    columns = zip(*rows) if rows else [[]] * len(names)
    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read every record of the archives below ``path``, plain or compressed as a whole.

    Returns ``record_type, record_id, target_uri, refers_to, payload_digest,
    payload_bytes, payload``. For HTTP records the payload is the body; a
    revisit has none, and its ``payload_bytes`` is the size its headers state.
    One file's list of offsets, 40 bytes a record, must fit a task.
    """
    scratch = Scratch(spark, "warc")
    ship_package(spark)
    proposed = map_batches(_cuts(spark, path), _propose, "file string, part long, at long, size long, length long")
    split = scratch.keep(proposed.groupBy("file").applyInArrow(
        _verify, "file string, part long, at long, order long, owner long"), "split-records")
    cuts = _cuts(spark, path)
    at = ["file", "part", "at"]
    # The stretch before a file's first record is empty.
    whole = cuts.where("not (part = 0 and at = 0)").join(split, at, "left_anti").select("value")
    parts = cuts.join(split, at).groupBy("file", "owner").agg(
        F.array_sort(F.collect_list(F.struct("order", "value"))).alias("parts"))
    joined = parts.select(F.expr(
        f"aggregate(slice(parts, 2, size(parts)), parts[0].value, (a, p) -> concat(a, cast('{MAGIC}' as binary), p.value))").alias("value"))
    return map_batches(whole if split.isEmpty() else whole.union(joined), _records, _RECORD)
