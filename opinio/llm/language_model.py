"""Log-likelihood of whole documents under corpus counts and a recurrent language model.

Texts are first encoded in chunks, each with its own list of distinct words.
Chunks send these lists, not their texts, to where each word is counted, and
get the corpus counts back. Counts give the unigram score and the choice of
words within rare classes; the recurrent network gives the rest. It learns from
all texts that are not held out, in shards whose states are averaged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opinio.llm import recurrent
from opinio.llm.recurrent import HEAD, RARE
from opinio.llm.scratch import Scratch, lists, map_batches
from opinio.llm.words import mix, split_words, text_slices
from opinio.session import ship_package

#: Bytes of text that are encoded together.
CHUNK = 6 << 20
#: Distinct words of all chunks that one task counts at once, on average.
COUNTED_TOGETHER = 1_000_000
#: Times that the network's shards are averaged, and tokens that one shard learns from in between, on average.
#: More text makes more shards, not longer ones.
AVERAGED = 4
SHARD_TOKENS = 500_000
#: Numbers of the network's state that are averaged together.
_PIECE = 16_384
#: The end of a text, as a word that no text contains.
_END = np.uint64(0)

_ENCODED = ("chunk long, documents array<long>, held_out array<long>, lengths array<long>, tokens binary, "
            "words binary, kinds binary, counts binary")


def _encode(texts: pa.Array, held_out: np.ndarray) -> tuple:
    """Token counts per text; tokens as places in the list of distinct words; that list with class and training counts."""
    hashes, kinds, lengths = [], [], []
    for a, b in text_slices(texts):
        words = split_words(texts[a:b])
        kind = (words.stems(3) % np.uint64(RARE - 1)).astype(np.uint8)
        hashes.append(np.insert(np.maximum(words.hashes, 1), words.first[1:], _END))
        kinds.append(np.insert(kind, words.first[1:], RARE - 1))
        lengths.append(np.diff(words.first) + 1)
    lengths = np.concatenate(lengths)
    words, first, tokens = np.unique(np.concatenate(hashes), return_index=True, return_inverse=True)
    counts = np.bincount(tokens[np.repeat(~held_out, lengths)], minlength=len(words))
    return lengths, tokens.astype(np.int32), words, np.concatenate(kinds)[first], counts


def _encoded(docs: DataFrame) -> DataFrame:
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        chunk = TaskContext.get().partitionId() << 32
        for batch in batches:
            for a, b in text_slices(batch.column(1), CHUNK):
                held_out = batch.column(2)[a:b].to_numpy(zero_copy_only=False).astype(bool)
                lengths, tokens, words, kinds, counts = _encode(batch.column(1)[a:b], held_out)
                # A null key comes back as null: it is written as the smallest number.
                keys = batch.column(0)[a:b].fill_null(-(1 << 63)).to_numpy()
                yield pa.RecordBatch.from_arrays(
                    [pa.array([chunk]), *(lists([v.astype(np.int64)]) for v in (keys, held_out, lengths)),
                     *(pa.array([v.tobytes()], pa.binary()) for v in (tokens, words, kinds, counts.astype(np.int64)))],
                    [f.strip().split(" ")[0] for f in _ENCODED.split(", ")])
                chunk += 1

    return docs.mapInArrow(run, _ENCODED)


def _distribute(buckets: int):
    """Cut each chunk's sorted list of words into ``buckets`` ranges of hashes."""
    edges = (np.arange(1, buckets, dtype=np.uint64) * np.uint64((1 << 64) // buckets)) if buckets > 1 else np.zeros(0, np.uint64)

    def run(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for chunk, words, kinds, counts in zip(*(c.to_pylist() for c in batch.columns)):
            words, kinds, counts = np.frombuffer(words, np.uint64), np.frombuffer(kinds, np.uint8), np.frombuffer(counts, np.int64)
            cuts = [0, *np.searchsorted(words, edges).tolist(), len(words)]
            rows = [(i, chunk, *(v[a:b].tobytes() for v in (words, kinds, counts)))
                    for i, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["bucket", "chunk", "words", "kinds", "counts"])
    return run


def _count(table: pa.Table) -> pa.Table:
    """Corpus counts for the words of every chunk in one bucket; the row without a chunk sums the bucket up."""
    joined = lambda name, kind: np.frombuffer(b"".join(table[name].to_pylist()), kind)
    words, where = np.unique(joined("words", np.uint64), return_inverse=True)
    total = np.bincount(where, joined("counts", np.int64), len(words)).astype(np.int64)
    kind = np.zeros(len(words), np.int64)
    kind[where] = joined("kinds", np.uint8)
    sums = np.stack([np.bincount(kind, total, RARE), np.bincount(kind[total > 0], minlength=RARE)]).astype(np.int64)
    top = np.lexsort((words, -total))[:HEAD]
    top = np.stack([words[top].view(np.int64), total[top], kind[top]])
    sizes = np.cumsum([0, *(len(w) // 8 for w in table["words"].to_pylist())])
    answers = total[where]
    return pa.table({
        "chunk": pa.array([None, *table["chunk"].to_pylist()], pa.int64()),
        "bucket": pa.array([table["bucket"][0].as_py()] * (len(table) + 1), pa.int64()),
        "totals": pa.array([sums.tobytes() + top.tobytes(), *(answers[a:b].tobytes() for a, b in zip(sizes, sizes[1:]))], pa.binary())})


class Vocabulary:
    """Corpus totals and the frequent words, from the sums of all buckets."""

    def __init__(self, sums: list[bytes]) -> None:
        parts = [np.frombuffer(s, np.int64) for s in sums]
        kinds = sum((p[:2 * RARE].reshape(2, RARE) for p in parts), np.zeros((2, RARE), np.int64))
        top = np.concatenate([np.zeros((3, 0), np.int64), *(p[2 * RARE:].reshape(3, -1) for p in parts)], 1)
        self.tokens, self.words = int(kinds[0].sum()), int(kinds[1].sum())
        top = top[:, (top[0] != 0) & (top[1] > 0)]
        top = top[:, np.lexsort((top[0], -top[1]))[:HEAD]]
        rare = kinds - np.stack([np.bincount(top[2], top[1], RARE), np.bincount(top[2], minlength=RARE)]).astype(np.int64)
        self.room = (rare[0] + rare[1] + 1).astype(np.float64)
        order = np.argsort(top[0].view(np.uint64))
        self.head, self.place = top[0].view(np.uint64)[order], order

    def ids(self, words: np.ndarray, kinds: np.ndarray) -> np.ndarray:
        """Model ids of sorted words: their place among the frequent ones, or their rare class."""
        out = HEAD + kinds.astype(np.int64)
        at = np.minimum(np.searchsorted(words, self.head), len(words) - 1)
        found = words[at] == self.head
        out[at[found]] = self.place[found]
        return out


def _trained(encoded: DataFrame, vocabulary: Vocabulary) -> dict[str, np.ndarray]:
    """The network after one pass over all texts that are not held out."""
    shards = vocabulary.tokens // (AVERAGED * SHARD_TOKENS) + 1
    known = encoded.sparkSession.sparkContext.broadcast(vocabulary)
    state = recurrent.untrained()

    def lessons(turn: int):
        def choose(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            for row in range(len(batch)):
                keys, held, lengths, tokens, words, kinds = (c[row].as_py() for c in batch.columns)
                words, tokens = np.frombuffer(words, np.uint64), np.frombuffer(tokens, np.int32)
                edges = np.cumsum([0, *lengths])
                # Key and words choose the place, so rows without a key spread as well.
                place = mix(np.array(keys, np.int64).view(np.uint64) + np.add.reduceat(words[tokens], edges[:-1]))
                chosen = np.flatnonzero((np.array(held) == 0) & (place % np.uint64(AVERAGED) == turn))
                ids = known.value.ids(words, np.frombuffer(kinds, np.uint8)).astype(np.int16)
                yield pa.RecordBatch.from_arrays([
                    pa.array((place[chosen] // np.uint64(AVERAGED) % np.uint64(shards)).astype(np.int64)), pa.array(place[chosen].view(np.int64)),
                    pa.array([ids[tokens[edges[i]:edges[i + 1]]].tobytes() for i in chosen], pa.binary())], ["shard", "place", "tokens"])
        return choose

    def learner(state: np.ndarray):
        def learn(table: pa.Table) -> pa.Table:
            rows = sorted(zip(table["place"].to_pylist(), table["tokens"].to_pylist()))
            texts = [np.frombuffer(tokens, np.int16).astype(np.int64) for _, tokens in rows]
            learnt, size = recurrent.fit(texts, state), sum(map(len, texts))
            pieces = [learnt[a:a + _PIECE].tobytes() for a in range(0, len(learnt), _PIECE)]
            return pa.table({"piece": pa.array(range(len(pieces)), pa.int64()), "shard": pa.array([table["shard"][0].as_py()] * len(pieces), pa.int64()),
                             "size": pa.array([size] * len(pieces), pa.int64()), "state": pa.array(pieces, pa.binary())})
        return learn

    def average(table: pa.Table) -> pa.Table:
        rows = sorted(zip(*(table[c].to_pylist() for c in ("shard", "size", "state"))))
        total = sum(size * np.frombuffer(state, np.float32).astype(np.float64) for _, size, state in rows)
        mean = (total / sum(size for _, size, _ in rows)).astype(np.float32)
        return pa.table({"piece": table["piece"][:1], "state": pa.array([mean.tobytes()], pa.binary())})

    source = encoded.select("documents", "held_out", "lengths", "tokens", "words", "kinds")
    for turn in range(AVERAGED):
        learnt = map_batches(source, lessons(turn), "shard long, place long, tokens binary").groupBy("shard").applyInArrow(
            learner(state), "piece long, shard long, size long, state binary")
        pieces = sorted(learnt.groupBy("piece").applyInArrow(average, "piece long, state binary").collect())
        if pieces:
            state = np.frombuffer(b"".join(p.state for p in pieces), np.float32)
    return recurrent.unpack(state)[1][0]


def score_likelihood(docs: DataFrame, text: str = "text", key: str = "doc_id", held_out: str = "held_out") -> DataFrame:
    """Score whole texts, learning only from rows whose column ``held_out`` is not true.

    Words are separated by ASCII white space, with A-Z lower-cased; the end of
    a text is one more token, the only one of a null or empty text. Returns
    ``doc_id, held_out, n_tokens, n_known`` (tokens seen in training),
    ``train_tokens, base_score`` (add-one unigrams) and ``score`` (the
    recurrent model), both log10 of the text's probability.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "language-model")
    encoded = scratch.keep(_encoded(docs.select(
        F.col(key).cast("long"), F.col(text), F.coalesce(held_out, F.lit(False)))), "encoded")
    size = encoded.agg(F.sum(F.octet_length("words"))).first()[0]
    buckets = (size or 0) // 8 // COUNTED_TOGETHER + 1
    counted = scratch.keep(map_batches(
        encoded.select("chunk", "words", "kinds", "counts"), _distribute(buckets),
        "bucket long, chunk long, words binary, kinds binary, counts binary",
    ).groupBy("bucket").applyInArrow(_count, "chunk long, bucket long, totals binary"), "counted")
    vocabulary = Vocabulary([r.totals for r in counted.where("chunk is null").select("totals").collect()])
    model = _trained(encoded, vocabulary)
    shared = spark.sparkContext.broadcast((vocabulary, model))

    def score(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        vocabulary, model = shared.value
        for row in range(len(batch)):
            keys, held, lengths, tokens, words, kinds, totals = (c[row].as_py() for c in batch.columns)
            words, kinds, tokens = np.frombuffer(words, np.uint64), np.frombuffer(kinds, np.uint8), np.frombuffer(tokens, np.int32)
            counts = np.frombuffer(b"".join(totals), np.int64)
            ids, first = vocabulary.ids(words, kinds), np.cumsum([0, *lengths])
            sums = lambda values: np.add.reduceat(values[tokens], first[:-1])
            inside = np.where(ids < HEAD, 0.0, np.log10((counts + 1) / vocabulary.room[kinds]))
            likelihood = recurrent.score(model, ids[tokens], first) / np.log(10) + sums(inside)
            base = sums(np.log10((counts + 1) / (vocabulary.tokens + vocabulary.words + 1)))
            yield pa.RecordBatch.from_arrays([
                pa.array([None if k == -(1 << 63) else k for k in keys], pa.int64()), pa.array([bool(h) for h in held]), pa.array(lengths, pa.int64()),
                pa.array(sums((counts > 0).astype(np.int64))), pa.array([vocabulary.tokens] * len(keys), pa.int64()), pa.array(base), pa.array(likelihood),
            ], ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    answers = counted.where("chunk is not null").groupBy("chunk").agg(
        F.array_sort(F.collect_list(F.struct("bucket", "totals"))).alias("a")).select("chunk", F.col("a.totals").alias("totals"))
    joined = encoded.drop("counts").join(answers, "chunk").select("documents", "held_out", "lengths", "tokens", "words", "kinds", "totals")
    return map_batches(joined, score, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
