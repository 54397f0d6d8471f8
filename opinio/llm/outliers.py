"""Quality rules from text statistics: fixed limits, then robust outliers per language and source.

Each group's typical text is described by a minimum-covariance-determinant
estimate: centre and covariance of the statistics of the most central share of
its texts, found by repeated concentration. Texts far from it in Mahalanobis
distance are rejected. Every step is an aggregation that combines before its
shuffle, so a group may hold any share of the rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opinio.llm.scratch import Scratch, map_batches
from opinio.llm.words import mix, split_words, text_slices, windows

SYMBOLS = "#*$%&|<>"
#: Transformed statistics with the least spread that counts as variation, in the statistic's own unit.
STATISTICS = {
    "log1p(n_words)": 0.7,
    "coalesce(try_divide(word_chars, n_words), 0)": 0.5,
    "sqrt(coalesce(try_divide(n_symbols, n_words), 0))": 0.1,
    "log1p(n_dup_lines)": 0.4,
    "sqrt(coalesce(try_divide(n_repeat_words, n_words), 0))": 0.1,
}
#: Share of a group's texts that its estimate rests on, and rounds of concentration.
CENTRAL = 0.5
ROUNDS = 4
#: Chance that a text of a normal group is rejected.
REJECTED = 1e-3
_SYMBOL = np.zeros(256, np.int64)
_SYMBOL[[ord(c) for c in SYMBOLS]] = 1


def _repeats(hashes: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each value: whether its text holds it more than once, and whether it came earlier there."""
    if not len(hashes):
        return np.zeros(0, bool), np.zeros(0, bool)
    _, first, group, count = np.unique(hashes ^ mix(owner.astype(np.uint64)), return_index=True, return_inverse=True, return_counts=True)
    return count[group] > 1, first[group] != np.arange(len(hashes))


def _statistics(texts: pa.Array, size: int) -> list[np.ndarray]:
    words = split_words(texts, lower=False)
    first, data, offsets = words.first, words.data, words.offsets
    doc = np.repeat(np.arange(len(texts)), np.diff(first))
    starts_character = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    characters = np.concatenate([[0], np.cumsum(starts_character[words.end] - starts_character[words.start])])
    symbols = np.concatenate([[0], np.cumsum(_SYMBOL[data])])

    hashes = windows(words.hashes, size)
    inside = np.flatnonzero(doc[:len(hashes)] == doc[size - 1:]) if len(hashes) else np.zeros(0, np.int64)
    repeated = inside[_repeats(hashes[inside], doc[inside])[0]]
    cover = np.zeros(len(doc) + 1, np.int64)
    np.add.at(cover, repeated, 1)
    np.add.at(cover, repeated + size, -1)
    covered = np.concatenate([[0], np.cumsum(np.cumsum(cover[:-1]) > 0)])

    # A line ends at each line feed and at the end of its text.
    feeds = np.flatnonzero(data == 10)
    starts = np.unique(np.concatenate([offsets[:-1], feeds + 1]))
    starts = starts[starts < len(data)]
    ends = np.minimum(np.append(starts[1:], len(data)), len(data))
    ends = ends - (data[ends - 1] == 10) if len(ends) else ends
    filled = np.searchsorted(words.start, starts) < np.searchsorted(words.start, ends)
    starts, ends = starts[filled], ends[filled]
    line_doc = np.searchsorted(offsets, starts, "right") - 1
    earlier = np.bincount(line_doc[_repeats(words.spans(starts, ends), line_doc)[1]], minlength=len(texts))
    return [np.diff(first), characters[first[1:]] - characters[first[:-1]], symbols[offsets[1:]] - symbols[offsets[:-1]],
            earlier, covered[first[1:]] - covered[first[:-1]]]


def text_statistics(docs: DataFrame, groups: tuple[str, ...] = (), text: str = "text", key: str = "doc_id",
                    window: int = 5) -> DataFrame:
    """Count per text: words, their characters, symbols, repeated lines and words in repeated windows.

    Words are separated by ASCII white space. ``n_dup_lines`` counts lines
    with a word that equal an earlier line; ``n_repeat_words`` counts words in
    runs of ``window`` words that occur at least twice. A null text has none.
    """
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    def count(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for a, b in text_slices(batch.column(0)):
            part = batch.slice(a, b - a)
            yield pa.RecordBatch.from_arrays(
                [*part.columns[1:], *(pa.array(c.astype(np.int64)) for c in _statistics(part.column(0), window))],
                ["doc_id", *(f"group_{i}" for i in range(len(groups))), *names])

    source = docs.select(F.col(text).alias("text"), F.col(key).cast("long").alias("doc_id"),
                         *(F.col(g).cast("string").alias(f"group_{i}") for i, g in enumerate(groups)))
    schema = ["doc_id long", *(f"group_{i} string" for i in range(len(groups))), *(f"{n} long" for n in names)]
    return map_batches(source, count, ", ".join(schema))


def fails_base_rules() -> Column:
    """Fewer than 10 words, or over a fifth of them in repeated passages."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def chi_square_quantile(chance: float, degrees: int) -> float:
    """Wilson and Hilferty's approximation of the chi-square quantile."""
    spread = 2 / (9 * degrees)
    return degrees * (1 - spread + NormalDist().inv_cdf(chance) * spread**0.5)**3


def chi_square_chance(value: float, degrees: int) -> float:
    """The same approximation of the chance of at most ``value``."""
    spread = 2 / (9 * degrees)
    return NormalDist().cdf(((value / degrees)**(1 / 3) - 1 + spread) / spread**0.5)


def _estimates(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Centre and inverse covariance of each group from its count, sums and sums of products."""
    size = len(STATISTICS)
    least = np.diag([floor**2 for floor in STATISTICS.values()])
    # The most central share of a normal cloud understates its covariance by this factor.
    wider = CENTRAL / chi_square_chance(chi_square_quantile(CENTRAL, size), size + 2)
    centres, inverses = [], []
    for count, sums, products in zip(*(batch.column(i).to_pylist() for i in range(1, 4))):
        centre = np.array(sums) / count
        covariance = np.array(products).reshape(size, size) / count - np.outer(centre, centre)
        centres.append(centre.tolist())
        inverses.append(np.linalg.inv(covariance * wider + least).ravel().tolist())
    kind = pa.list_(pa.float64())
    yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(centres, kind), pa.array(inverses, kind)],
                                     ["group", "centre", "inverse"])


def _distance() -> Column:
    """Squared Mahalanobis distance of ``x`` from ``centre``."""
    size = len(STATISTICS)
    off = [F.col("x")[i] - F.col("centre")[i] for i in range(size)]
    return sum((off[i] * off[j] * F.col("inverse")[i * size + j] for i in range(size) for j in range(size)), F.lit(0.0))


def robust_distances(statistics: DataFrame, groups: tuple[str, ...]) -> DataFrame:
    """Add ``distance``, each text's squared distance from the typical text of its group.

    Null group values form groups of their own. Rows are neither dropped nor merged.
    """
    size = len(STATISTICS)
    scratch = Scratch(statistics.sparkSession, "outliers")
    rows = scratch.keep(statistics.withColumn("group", F.to_json(F.array(*groups))).withColumn(
        "x", F.array(*(F.expr(value).cast("double") for value in STATISTICS))), "statistics")

    def moments(part: DataFrame) -> DataFrame:
        sums = F.array(*(F.sum(F.col("x")[i]) for i in range(size)))
        products = F.array(*(F.sum(F.col("x")[i] * F.col("x")[j]) for i in range(size) for j in range(size)))
        return map_batches(part.groupBy("group").agg(F.count("*").alias("n"), sums.alias("s"), products.alias("p")),
                           _estimates, "group string, centre array<double>, inverse array<double>")

    # The start is robust by itself: medians, with the least spread in every direction.
    middle = rows.groupBy("group").agg(F.array(*(F.percentile_approx(F.col("x")[i], 0.5) for i in range(size))).alias("centre"))
    floors = F.array(*(F.lit(float(v)) for v in np.diag([1 / floor**2 for floor in STATISTICS.values()]).ravel()))
    estimate = scratch.keep(middle.withColumn("inverse", floors), "estimate-0")
    for turn in range(1, ROUNDS + 1):
        measured = rows.select("group", "x").join(estimate, "group").withColumn("distance", _distance())
        limit = measured.groupBy("group").agg(F.percentile_approx("distance", CENTRAL).alias("limit"))
        central = measured.join(limit, "group").where("distance <= limit")
        estimate = scratch.keep(moments(central), f"estimate-{turn}")
    return rows.join(estimate, "group").withColumn("distance", _distance()).drop("group", "x", "centre", "inverse")


def judge_quality(docs: DataFrame, groups: tuple[str, ...] = ("lang", "source"), text: str = "text",
                  key: str = "doc_id") -> DataFrame:
    """Statistics of every text with ``base_failed``, ``distance`` and ``kept``.

    The estimates rest on texts that pass the base rules; a text that fails
    them is never kept and has no distance.
    """
    measured = text_statistics(docs, groups, text, key).withColumn("base_failed", fails_base_rules())
    names = tuple(f"group_{i}" for i in range(len(groups)))
    counted = Scratch(docs.sparkSession, "text-statistics").keep(measured, "statistics")
    limit = chi_square_quantile(1 - REJECTED, len(STATISTICS))
    passed = robust_distances(counted.where("not base_failed"), names)
    failed = counted.where("base_failed").withColumn("distance", F.lit(None).cast("double"))
    return passed.unionByName(failed).withColumn(
        "kept", ~F.col("base_failed") & F.coalesce(F.col("distance") <= limit, F.lit(False))).drop(*names)
