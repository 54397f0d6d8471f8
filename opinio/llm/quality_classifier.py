"""Text quality by logistic regression over hashed word n-grams.

Training follows the regularised leader over a bounded sample of labelled
texts; scoring is one sparse dot product per document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from opinio.llm.features import FollowRegularisedLeader, fit_on_sample, score_texts, sigmoid
from opinio.llm.words import mix, split_words, text_slices

BITS = 20
#: Most labelled texts used for training.
SAMPLE = 20_000
_PAIR = np.uint64(0x9E3779B97F4A7C15)
_REPEATED = np.uint64(0x5851F42D4C957F2D)


def ngram_features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Each text's distinct hashed words and word pairs with their weights, of length 1 together.

    A word that follows itself gives one common feature, whatever the word.
    """
    for a, b in text_slices(texts):
        words = split_words(texts[a:b])
        left, right = words.hashes[:-1], words.hashes[1:]
        pairs = np.where(left == right, _REPEATED, mix(left * _PAIR + right))
        single = (words.hashes >> np.uint64(64 - BITS)).astype(np.int32)
        double = (pairs >> np.uint64(64 - BITS)).astype(np.int32)
        for start, end in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
            found, counts = np.unique(np.concatenate([single[start:end], double[start:max(start, end - 1)]]), return_counts=True)
            yield found, np.sqrt(counts / max(1, counts.sum())).astype(np.float32)


def fit_weights(rows: list, labels: np.ndarray, passes: int = 3) -> np.ndarray:
    """Weights of all features, then the bias. Without rows they are all 0."""
    model = FollowRegularisedLeader((1 << BITS) + 1, rate=1.0, l2=0.1)
    bias = np.array([1 << BITS])
    order = np.random.default_rng(0)
    for _ in range(passes):
        for i in order.permutation(len(rows)):
            at, value = np.concatenate([rows[i][0], bias]), np.append(rows[i][1], 1.0)
            model.update(at, (sigmoid(model.weights(at) @ value) - labels[i]) * value)
    return model.weights(slice(None))


def _score(texts: pa.Array, weights: np.ndarray) -> list[pa.Array]:
    return [pa.array([float(sigmoid(weights[at] @ value + weights[-1])) for at, value in ngram_features(texts)], pa.float64())]


def fit_quality(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE) -> np.ndarray:
    """Learn from the texts of ``docs`` and the ``label`` (1: good, 0: poor) that ``labels`` has for at most ``rows`` of them."""
    return fit_on_sample(docs, labels, rows, ngram_features, fit_weights)


def score_quality(docs: DataFrame, weights: np.ndarray, text: str = "text", to: str = "score") -> DataFrame:
    """Add the column ``to``, the probability that the text is good; a null text scores as an empty one."""
    return score_texts(docs, text, _score, weights, [(to, "double")])
