"""Toxic documents and their offending sentences, learnt from labels of whole documents.

Every sentence has its own probability of being toxic; a document is toxic
unless all its sentences are harmless (noisy-or). Training pushes a document's
error back to its sentences in proportion to their own probability, so labels
of documents are enough to find the sentences.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from opinio.llm.features import FollowRegularisedLeader, fit_on_sample, score_texts, sigmoid
from opinio.llm.words import NOT_ALPHANUMERIC, split_words, text_slices

BITS = 20
SAMPLE = 20_000
#: Bytes of a word's beginning that are a feature beside the whole word.
STEM = 5
#: Log-odds of a sentence in which nothing has been learnt.
HARMLESS = -8.0
_ENDS = np.zeros(256, bool)
_ENDS[[ord(c) for c in ".!?\n"]] = True


def sentence_features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each text: its hashed words and word beginnings, the sentence number of each, and every sentence's byte range.

    Sentences end at ``.``, ``!``, ``?`` or a line break; those without a word are left out.
    """
    for a, b in text_slices(texts):
        words = split_words(texts[a:b], NOT_ALPHANUMERIC)
        ends = np.cumsum(_ENDS[words.data])
        features = (np.stack([words.hashes, ~words.stems(STEM)], 1) >> np.uint64(64 - BITS)).astype(np.int32)
        for i, (start, end) in enumerate(zip(words.first[:-1].tolist(), words.first[1:].tolist())):
            if start == end:
                yield np.zeros(0, np.int32), np.zeros(0, np.int32), np.zeros((0, 2), np.int64)
                continue
            _, first, sentence = np.unique(ends[words.start[start:end]], return_index=True, return_inverse=True)
            last = np.append(first[1:], end - start) - 1
            spans = np.stack([words.start[start + first], words.end[start + last]], 1) - words.offsets[i]
            yield features[start:end].ravel(), np.repeat(sentence, 2).astype(np.int32), spans


def _sentences(row: tuple, weights: np.ndarray) -> np.ndarray:
    """Probability of each sentence, from the weights of the row's words."""
    return sigmoid(HARMLESS + np.bincount(row[1], weights, len(row[2])))


def fit_weights(rows: list, labels: np.ndarray, passes: int = 5) -> np.ndarray:
    model = FollowRegularisedLeader(1 << BITS, rate=1.0, l1=4.0, l2=0.1)
    order = np.random.default_rng(0)
    for _ in range(passes):
        for i in order.permutation(len(rows)):
            if not len(rows[i][0]):
                continue
            at, where = np.unique(rows[i][0], return_inverse=True)
            single = _sentences(rows[i], model.weights(at)[where])
            toxic = -np.expm1(np.log1p(-single).sum())
            push = single if labels[i] < 0.5 else -single * (1 - toxic) / max(toxic, 1e-9)
            model.update(at, np.bincount(where, push[rows[i][1]]))
    return model.weights(slice(None))


def _score(texts: pa.Array, weights: np.ndarray) -> list[pa.Array]:
    scores, spans = [], []
    for row in sentence_features(texts):
        single = _sentences(row, weights[row[0]])
        scores.append(float(-np.expm1(np.log1p(-single).sum())))
        spans.append([{"start": int(a), "end": int(b), "score": float(p)}
                      for (a, b), p in zip(row[2], single) if p >= 0.5])
    kind = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())])
    return [pa.array(scores, pa.float64()), pa.array(spans, pa.list_(kind))]


def fit_toxicity(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE) -> np.ndarray:
    """Learn from the texts of ``docs`` and the ``label`` (1: toxic, 0: not) that ``labels`` has for at most ``rows`` of them."""
    return fit_on_sample(docs, labels, rows, sentence_features, fit_weights)


def score_toxicity(docs: DataFrame, weights: np.ndarray, text: str = "text", to: str = "score",
                   sentences: str = "sentences") -> DataFrame:
    """Add ``to``, the probability that the text is toxic, and ``sentences``.

    The latter has the byte range and the score of every sentence that is more
    likely toxic than not. Null and empty texts score 0.
    """
    return score_texts(docs, text, _score, weights,
                       [(to, "double"), (sentences, "array<struct<start:bigint,end:bigint,score:double>>")])
