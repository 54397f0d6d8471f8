"""Benchmark passages inside training documents, found with a suffix automaton of the benchmark.

The automaton holds every word sequence of every benchmark item. Document words
are streamed through it, which gives the longest match that ends at each word;
matches of at least ``window`` words (or of a whole shorter item) mark those
words as benchmark text. Only runs of words that occur in the benchmark at all
are streamed, as any other word ends every match.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opinio.llm.scratch import map_batches
from opinio.llm.words import NOT_ALPHANUMERIC, split_words, text_slices

#: Largest benchmark text, in bytes, that is sent to every executor.
MOST_BYTES = 200_000_000


class SuffixAutomaton:
    """All word sequences of several items; states know which items their sequences occur in."""

    def __init__(self, items: dict[str, list[int]], window: int) -> None:
        self.window = window
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.items: list[frozenset[str]] = []
        self.whole: dict[int, set[str]] = {}
        own: list[set[str]] = [set()]
        ends: dict[str, int] = {}
        for item, words in items.items():
            last = 0
            for word in words:
                last = self._extend(last, word)
                own += [set() for _ in range(len(self.link) - len(own))]
                own[last].add(item)
            ends[item] = last
        for state in sorted(range(1, len(self.link)), key=self.length.__getitem__, reverse=True):
            own[self.link[state]] |= own[state]
        self.items = [frozenset(s) for s in own]
        for item, state in ends.items():
            words = len(items[item])
            if 0 < words < window:
                # The state that holds the whole item is on the way from its end to the root.
                while self.length[self.link[state]] >= words:
                    state = self.link[state]
                self.whole.setdefault(state, set()).add(item)
        self.short = {state: max(len(items[i]) for i in found) for state, found in self.whole.items()}
        self.least = min([window, *self.short.values()])

    def _new(self, length: int, link: int, following: dict[int, int]) -> int:
        self.length.append(length)
        self.link.append(link)
        self.next.append(following)
        return len(self.link) - 1

    def _extend(self, last: int, word: int) -> int:
        """Add ``word`` behind the sequence of state ``last``; each item starts again at state 0."""
        known = self.next[last].get(word)
        if known is not None and self.length[known] == self.length[last] + 1:
            return known
        state = None if known is not None else self._new(self.length[last] + 1, 0, {})
        at = last
        while at >= 0 and word not in self.next[at]:
            self.next[at][word] = state
            at = self.link[at]
        if at < 0:
            return state
        target = self.next[at][word]
        if self.length[target] > self.length[at] + 1:
            split = self._new(self.length[at] + 1, self.link[target], dict(self.next[target]))
            self.link[target] = split
            while at >= 0 and self.next[at].get(word) == target:
                self.next[at][word] = split
                at = self.link[at]
            target = split
        if state is None:
            return target
        self.link[state] = target
        return state

    def matches(self, words: list[int]) -> Iterator[tuple[int, int, set[str]]]:
        """For each word that ends a counted match: its position, the match's length and the items found."""
        state = length = 0
        for at, word in enumerate(words):
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            state = self.next[state].get(word, 0)
            length = length + 1 if state else 0
            if length < self.least:
                continue
            found, most, here = set(), 0, state
            if length >= self.window:
                most = length
                while self.length[self.link[here]] >= self.window:
                    here = self.link[here]
                found |= self.items[here]
            here = state
            while here and self.whole:
                if here in self.whole and self.short[here] <= length:
                    most = max(most, self.short[here])
                    found |= self.whole[here]
                here = self.link[here]
            if found:
                yield at, most, found


def _item_words(texts: pa.Array) -> list[list[int]]:
    words = split_words(texts, NOT_ALPHANUMERIC)
    return [words.hashes[a:b].tolist() for a, b in zip(words.first[:-1], words.first[1:])]


def read_benchmark(benchmark: DataFrame, item: str = "item_id", text: str = "text") -> dict[str, list[int]]:
    """Normalised words of every benchmark item, after checking that the benchmark is small enough to send around.

    Rows that repeat an item with another text count as one more item under the same name.
    """
    size = benchmark.select(F.sum(F.octet_length(text))).first()[0] or 0
    if size > MOST_BYTES:
        raise ValueError(f"the benchmark has {size} bytes of text; split it into parts of at most {MOST_BYTES}")
    table = benchmark.where(F.col(item).isNotNull()).select(F.col(item).cast("string").alias("item"), F.col(text).alias("text")).toArrow()
    words = _item_words(table["text"].combine_chunks())
    return {f"{name}\0{i}": found for i, (name, found) in enumerate(zip(table["item"].to_pylist(), words))}


def _searcher(benchmark: DataFrame, window: int) -> Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]]:
    """Search for batches of keys and texts, with the columns that ``mark_contamination`` describes."""
    items = {k: v for k, v in read_benchmark(benchmark).items() if v}
    automaton = SuffixAutomaton(items, window)
    vocabulary = np.unique(np.array([w for words in items.values() for w in words], np.uint64))
    shared = benchmark.sparkSession.sparkContext.broadcast((automaton, vocabulary))

    def search(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        automaton, vocabulary = shared.value
        for a, b in text_slices(batch.column(1)):
            words = split_words(batch.column(1)[a:b], NOT_ALPHANUMERIC)
            hit = np.zeros(len(words.hashes), bool)
            found: list[set[str]] = [set() for _ in range(b - a)]
            if len(vocabulary) and len(hit):
                at = np.minimum(np.searchsorted(vocabulary, words.hashes), len(vocabulary) - 1)
                known = np.append(vocabulary[at] == words.hashes, False)
                cuts = np.zeros(len(known), bool)
                cuts[words.first] = True
                begins = np.flatnonzero(known & (cuts | ~np.concatenate([[False], known[:-1]])))
                stops = np.flatnonzero(~known | cuts)
                ends = stops[np.searchsorted(stops, begins, "right")]
                long_enough = ends - begins >= automaton.least
                for start, end in zip(begins[long_enough].tolist(), ends[long_enough].tolist()):
                    doc = int(np.searchsorted(words.first, start, "right")) - 1
                    for last, length, names in automaton.matches(words.hashes[start:end].tolist()):
                        hit[start + last + 1 - length:start + last + 1] = True
                        found[doc] |= names
            spans = []
            for doc, (x, y) in enumerate(zip(words.first[:-1].tolist(), words.first[1:].tolist())):
                edge = np.flatnonzero(np.diff(np.concatenate([[False], hit[x:y], [False]])))
                spans.append([{"start": int(words.start[x + i] - words.offsets[doc]), "end": int(words.end[x + j - 1] - words.offsets[doc])}
                              for i, j in zip(edge[::2], edge[1::2])])
            sums = np.concatenate([[0], np.cumsum(hit)])
            names = [sorted({n.rsplit("\0", 1)[0] for n in f}) for f in found]
            yield pa.RecordBatch.from_arrays([
                batch.column(0)[a:b], pa.array(np.diff(words.first)), pa.array(sums[words.first[1:]] - sums[words.first[:-1]]),
                pa.array(names, pa.list_(pa.string())),
                pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
            ], ["doc_id", "n_words", "n_hit", "items", "spans"])

    return search


def mark_contamination(docs: DataFrame, benchmark: DataFrame, window: int = 13, text: str = "text",
                       key: str = "doc_id") -> DataFrame:
    """Find benchmark passages in every document.

    Texts are lower-cased (A-Z) and cut into words of ASCII letters, digits and
    all other characters. A passage is ``window`` consecutive words of an item,
    or all words of a shorter item. Returns ``doc_id, n_words, n_hit`` (words
    inside any passage), ``items`` (sorted names of the items found) and
    ``spans`` (byte ranges of the hit words, neighbours joined). A null text
    has no words; an empty benchmark hits nothing.
    """
    return map_batches(docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text")), _searcher(benchmark, window),
                       "doc_id long, n_words long, n_hit long, items array<string>, spans array<struct<start:bigint,end:bigint>>")


def contaminated(percent: int = 5) -> Column:
    """Whether at least ``percent`` of a document's words are benchmark text."""
    return (F.col("n_hit") > 0) & (F.col("n_hit") * 100 >= F.col("n_words") * percent)


def item_digest() -> Column:
    """SHA-256 of the sorted item names, joined by commas."""
    return F.sha2(F.concat_ws(",", "items").cast("binary"), 256)


def without_passages(docs: DataFrame, benchmark: DataFrame, percent: int = 5, window: int = 13, text: str = "text") -> DataFrame:
    """Drop rows of which at least ``percent`` of the words are benchmark text; cut the passages out of all others.

    Every row is judged by its own text, with or without a key. Text that
    becomes a passage when one is cut out of its middle is cut out as well.
    """
    search, place = _searcher(benchmark, window), docs.columns.index(text)

    def cut(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        texts = batch.column(place)
        marks = [m for part in search(pa.RecordBatch.from_arrays([texts, texts], ["doc_id", "text"]))
                 for m in zip(*(part[c].to_pylist() for c in ("n_words", "n_hit", "spans")))]
        kept, new = [], texts.to_pylist()
        for row, (words, hit, spans) in enumerate(marks):
            kept.append(not (hit and hit * 100 >= words * percent))
            while kept[-1] and spans:
                data = new[row].encode()
                edges = [0, *(e for span in spans for e in (span["start"], span["end"])), len(data)]
                new[row] = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])).decode()
                again = pa.array([new[row]], texts.type)
                spans = next(search(pa.RecordBatch.from_arrays([again, again], ["doc_id", "text"])))["spans"][0].as_py()
        columns = [pa.array(new, texts.type) if i == place else c for i, c in enumerate(batch.columns)]
        yield pa.RecordBatch.from_arrays(columns, schema=batch.schema).filter(pa.array(kept, pa.bool_()))

    return map_batches(docs, cut, docs.schema)
