"""Hashed word features of texts and online learning of the weights that classifiers put on them."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opinio.llm.scratch import free_memory, map_batches
from opinio.session import ship_package


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


class FollowRegularisedLeader:
    """Weights of a logistic model under follow-the-regularised-leader updates with per-feature rates."""

    def __init__(self, size: int, rate: float = 0.1, l1: float = 0.0, l2: float = 1.0) -> None:
        self.sums, self.squares = np.zeros(size), np.zeros(size)
        self.rate, self.l1, self.l2 = rate, l1, l2

    def weights(self, at: np.ndarray | slice) -> np.ndarray:
        sums = self.sums[at]
        shrunk = np.sign(sums) * np.maximum(np.abs(sums) - self.l1, 0)
        return -shrunk / ((1 + np.sqrt(self.squares[at])) / self.rate + self.l2)

    def update(self, at: np.ndarray, gradient: np.ndarray) -> None:
        """Move the weights of the distinct features ``at`` against ``gradient``."""
        before = self.squares[at]
        after = before + gradient * gradient
        self.sums[at] += gradient - (np.sqrt(after) - np.sqrt(before)) / self.rate * self.weights(at)
        self.squares[at] = after


def fit_on_sample(docs: DataFrame, labels: DataFrame, rows: int, features: Callable[[pa.Array], Iterator[tuple]],
                  fit: Callable[[list, np.ndarray], np.ndarray]) -> np.ndarray:
    """Train in one task on at most ``rows`` labelled documents.

    ``docs`` has the columns ``doc_id`` and ``text``, ``labels`` has ``doc_id``
    and ``label``. The sample follows a hash of the key, so it is the same in
    every run, and only its texts leave the scan. Rows without a key or a label
    are left out; of several labels of one document the largest counts.
    Without any labelled document ``fit`` gets empty inputs.
    """
    chosen = (labels.where("doc_id is not null and label is not null").groupBy("doc_id")
              .agg(F.max("label").cast("double").alias("label"))
              .withColumn("place", F.xxhash64("doc_id")).orderBy("place", "doc_id").limit(rows))
    sample = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(chosen), "doc_id").select(
        "text", "label", "place")

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[tuple] = []
        for batch in batches:
            found += zip(batch.column(2).to_pylist(), features(batch.column(0)), batch.column(1).to_pylist())
        found.sort(key=lambda row: row[0])
        if found:
            weights = fit([row[1] for row in found[:rows]], np.array([row[2] for row in found[:rows]]))
            yield pa.RecordBatch.from_arrays([pa.array([weights.astype(np.float32).tobytes()], pa.binary())], ["weights"])
        found.clear()
        free_memory()

    ship_package(docs.sparkSession)
    found = sample.repartition(1).mapInArrow(train, "weights binary").collect()
    return np.frombuffer(found[0].weights, np.float32) if found else fit([], np.zeros(0)).astype(np.float32)


def score_texts(docs: DataFrame, text: str, score: Callable[[pa.Array, np.ndarray], list[pa.Array]],
                weights: np.ndarray, schema: list[tuple[str, str]]) -> DataFrame:
    """Add the columns of ``schema`` (name, type) that ``score`` computes from every text; all others stay."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)
    at = docs.columns.index(text)
    names = [*docs.columns, *(name for name, _ in schema)]

    def run(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        yield pa.RecordBatch.from_arrays([*batch.columns, *score(batch.column(at), shared.value)], names)

    types = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema] + [f"`{name}` {kind}" for name, kind in schema]
    return map_batches(docs, run, ", ".join(types))
