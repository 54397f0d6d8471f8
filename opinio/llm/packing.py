"""Packing tokenised documents into training sequences of one length with little padding.

Documents are cut into pieces of at most the sequence length. Only the
histogram of piece lengths, which has one row per length whatever the corpus
size, decides how pieces combine: lengths are placed longest first into the
shortest packs that still have room. The resulting patterns, each with a count,
are then joined back to the pieces by their rank among pieces of that length.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from opinio.llm.scratch import Scratch, map_batches
from opinio.llm.tokens import Encoder, read_vocabulary
from opinio.llm.words import text_slices

#: Pieces of one length are ranked in groups of about this many rows.
RANKED_TOGETHER = 100_000

#: The encoder of a Python worker, kept from task to task.
_encoders: dict[str, Encoder] = {}


def token_pieces(docs: DataFrame, vocabulary: str, capacity: int = 1024, end: int = 0,
                 text: str = "text", key: str = "doc_id") -> DataFrame:
    """Tokenise whole texts and cut them into pieces of ``capacity`` ids, the last one shorter.

    ``vocabulary`` is the path of a byte-level BPE file; only the driver reads
    it. Each document's ids are followed by the id ``end``; a null or empty
    text has that id alone. Returns ``doc_id, start, length, doc_tokens,
    tokens``, the last being little-endian unsigned 32-bit ids.
    """
    model = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary))

    def cut(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        if vocabulary not in _encoders:
            _encoders[vocabulary] = Encoder(*model.value)
        encoder = _encoders[vocabulary]
        for a, b in text_slices(batch.column(1)):
            rows = []
            for doc_id, value in zip(batch.column(0)[a:b].to_pylist(), batch.column(1)[a:b].to_pylist()):
                ids = encoder.ids(value, end)
                rows += [(doc_id, at, len(part := ids[at:at + capacity]), len(ids), part.tobytes())
                         for at in range(0, len(ids), capacity)]
            columns = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, [*[pa.int64()] * 4, pa.binary()])],
                ["doc_id", "start", "length", "doc_tokens", "tokens"])

    return map_batches(docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text")), cut,
                       "doc_id long, start long, length long, doc_tokens long, tokens binary")


def shortest_pack_first(histogram: dict[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Patterns of lengths, each with its number of packs, that hold all of ``histogram``."""
    packs: dict[int, list[tuple[tuple[int, ...], int]]] = defaultdict(list)
    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        for total in range(length, capacity - length + 1):
            while left and packs[total]:
                pattern, count = packs[total].pop()
                used = min(left, count)
                if count > used:
                    packs[total].append((pattern, count - used))
                packs[total + length].append(((*pattern, length), used))
                left -= used
        most = capacity // length
        for size, count in ((most, left // most), (left % most, 1)):
            if size and count:
                packs[size * length].append(((length,) * size, count))
    return [pack for group in packs.values() for pack in group]


def _slots(patterns: list[tuple[tuple[int, ...], int]]) -> list[tuple[int, list[int], list[int], list[int]]]:
    """For each length: the first rank, first sequence and offset of every place that patterns have for it."""
    taken, slots, sequence = defaultdict(int), defaultdict(lambda: ([], [], [])), 0
    for pattern, count in patterns:
        offset = 0
        for length in pattern:
            for values, value in zip(slots[length], (taken[length], sequence, offset)):
                values.append(value)
            taken[length] += count
            offset += length
        sequence += count
    return [(length, *values) for length, values in slots.items()]


def pack(pieces: DataFrame, capacity: int = 1024, order: tuple[str, ...] = ("doc_id", "start")) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to every row of ``pieces``, which has a ``length`` of 1 to ``capacity``.

    Rows of one sequence lie gapless from offset 0. Repeated rows are pieces of
    their own. An empty table gives an empty result.
    """
    spark = pieces.sparkSession
    kept = Scratch(spark, "packing").keep(pieces.withColumn("_spread", F.xxhash64(*order)), "pieces")
    histogram = {r.length: r["count"] for r in kept.groupBy("length").count().collect()}
    slots = spark.createDataFrame(
        [(*slot, histogram[slot[0]] // RANKED_TOGETHER + 1) for slot in _slots(shortest_pack_first(histogram, capacity))],
        "length long, _ranks array<long>, _sequences array<long>, _offsets array<long>, _groups long")
    grouped = kept.join(F.broadcast(slots.select("length", "_groups")), "length").withColumn(
        "_group", F.expr("pmod(_spread, _groups)")).drop("_groups")
    before = grouped.groupBy("length", "_group").count().select(
        "length", "_group", (F.sum("count").over(Window.partitionBy("length").orderBy("_group")) - F.col("count")).alias("_before"))
    ranked = grouped.withColumn(
        "_rank", F.row_number().over(Window.partitionBy("length", "_group").orderBy(*order)) - 1)
    placed = (ranked.join(before, ["length", "_group"]).withColumn("_rank", F.col("_rank") + F.col("_before"))
              .join(F.broadcast(slots), "length")
              .withColumn("_slot", F.expr("size(filter(_ranks, r -> r <= _rank)) - 1")))
    return placed.select(
        *pieces.columns, F.expr("_sequences[_slot] + _rank - _ranks[_slot]").alias("sequence_id"),
        F.expr("_offsets[_slot]").alias("offset"))
