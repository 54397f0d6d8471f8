"""Best documents for every benchmark item, by a search over two trees at once.

Terms weigh more the fewer documents hold them; a term's effect in a document
rises with its occurrences and falls with the document's length. A document's
score for an item is the sum of weight times effect over the item's terms.

Documents with the same strongest term lie side by side in blocks, and blocks
in larger ones. Every block keeps the greatest effect of each term among its
documents, and every group of items the greatest weight of each term. The
scores of a block's documents for a group's items cannot exceed the sum of the
products of the two. If that is below the weakest score on every list of the
group, no pair of the two needs a score. All sums are whole numbers below 2**53,
so bounds and scores are exact as floating-point matrix products.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from opinio.llm.scratch import Scratch, free_memory, lists, map_batches
from opinio.llm.words import NOT_ALPHANUMERIC, split_words, text_slices

#: Size of the items that are searched for together, in bytes of text and 200 an item; more items take several searches.
BLOCK_BYTES = 1 << 17
#: Documents of one task of the search, of a block and blocks of a larger block.
DOCS, BLOCK, FANOUT = 16_384, 64, 16
#: Items of one group.
GROUP = 8


class Items:
    """The term weights of some items, and the greatest ones of every group of similar items."""

    def __init__(self, terms: list[np.ndarray], weights: np.ndarray) -> None:
        strongest = [int(t[np.argmax(weights[t])]) if len(t) else -1 for t in terms]
        self.order = np.argsort(strongest, kind="stable")
        self.weights = np.zeros((len(weights), len(terms)))
        for place, item in enumerate(self.order.tolist()):
            self.weights[terms[item], place] = weights[terms[item]]
        self.first = np.arange(0, len(terms), GROUP)
        self.greatest = np.maximum.reduceat(self.weights, self.first, axis=1)
        self.term_weights = weights


class Best:
    """The ``k`` highest scores above 0 of every item with their documents; on a tie the smaller document comes first."""

    def __init__(self, items: Items, k: int) -> None:
        self.items, self.k = items, k
        self.scores = np.zeros((items.weights.shape[1], k))
        self.docs = np.full(self.scores.shape, np.iinfo(np.int64).max)

    def add(self, places: np.ndarray, docs: np.ndarray, scores: np.ndarray) -> None:
        scores = np.concatenate([self.scores[places], scores], axis=1)
        docs = np.concatenate([self.docs[places], np.broadcast_to(docs, (len(places), len(docs)))], axis=1)
        order = np.lexsort((docs, -scores), axis=1)[:, :self.k]
        self.scores[places] = np.take_along_axis(scores, order, 1)
        self.docs[places] = np.take_along_axis(docs, order, 1)

    def weakest(self) -> np.ndarray:
        """Least score that can still enter each item's list."""
        return np.maximum(self.scores[:, -1], 1)

    def search(self, docs: np.ndarray, first: np.ndarray, terms: np.ndarray, effects: np.ndarray) -> None:
        """Look for better documents; those from ``first[i]`` to ``first[i + 1]`` are the terms of document i."""
        items, size = self.items, np.diff(first)
        full = np.flatnonzero(size)
        if not len(full):
            return
        # Documents with the same strongest term become neighbours.
        force = items.term_weights[terms] * effects
        row = np.repeat(np.arange(len(docs)), size)
        ranked = np.lexsort((-force, row))
        strongest = terms[ranked[first[full]]]
        full = full[np.argsort(strongest, kind="stable")]
        place = np.full(len(docs), -1)
        place[full] = np.arange(len(full))
        at = place[row]
        n_blocks = -(-len(full) // BLOCK)
        blocks = np.zeros((-(-n_blocks // FANOUT) * FANOUT, len(items.term_weights)))
        np.maximum.at(blocks, (at // BLOCK, terms), effects)
        by_block = np.argsort(at // BLOCK, kind="stable")
        edges = np.searchsorted(at[by_block] // BLOCK, np.arange(n_blocks + 1))
        large = blocks.reshape(-1, FANOUT, blocks.shape[1]).max(axis=1) @ items.greatest
        for node in np.argsort(-large.max(axis=1), kind="stable").tolist():
            groups = np.flatnonzero(large[node] >= np.minimum.reduceat(self.weakest(), items.first))
            if not len(groups):
                continue
            inside = blocks[node * FANOUT:(node + 1) * FANOUT]
            bounds = inside @ items.greatest[:, groups]
            for child in np.argsort(-bounds.max(axis=1), kind="stable").tolist():
                block = node * FANOUT + child
                weakest = self.weakest()
                near = groups[bounds[child] >= np.minimum.reduceat(weakest, items.first)[groups]]
                places = (near[:, None] * GROUP + np.arange(GROUP)).ravel()
                places = places[places < len(weakest)]
                places = places[inside[child] @ items.weights[:, places] >= weakest[places]]
                if not len(places):
                    continue
                mine = by_block[edges[block]:edges[block + 1]]
                used, column = np.unique(terms[mine], return_inverse=True)
                members = full[block * BLOCK:(block + 1) * BLOCK]
                dense = np.zeros((len(members), len(used)))
                dense[at[mine] - block * BLOCK, column] = effects[mine]
                self.add(places, docs[members], (dense @ items.weights[np.ix_(used, places)]).T)

    def rows(self) -> pa.RecordBatch:
        place, rank = np.nonzero(self.scores)
        return pa.RecordBatch.from_arrays([
            pa.array(self.items.order[place].astype(np.int64)), pa.array(self.docs[place, rank]),
            pa.array(self.scores[place, rank].astype(np.int64))], ["item", "doc_id", "score"])


def _profiles(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """``doc_id, n`` (its terms) and the numbers and occurrences of those terms that are in the sorted ``vocabulary``."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def profile(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for a, b in text_slices(batch.column(1)):
            words = split_words(batch.column(1)[a:b], NOT_ALPHANUMERIC)
            number = np.minimum(np.searchsorted(known, words.hashes), len(known) - 1)
            found = np.flatnonzero(known[number] == words.hashes)
            doc = np.searchsorted(words.first, found, "right") - 1
            pair, count = np.unique(doc * len(known) + number[found], return_counts=True)
            cuts = np.searchsorted(pair, np.arange(1, b - a) * len(known))
            yield pa.RecordBatch.from_arrays([
                batch.column(0)[a:b], pa.array(np.diff(words.first).astype(np.int64)),
                lists(np.split(pair % len(known), cuts)), lists(np.split(count, cuts))], ["doc_id", "n", "terms", "counts"])

    return map_batches(docs, profile, "doc_id long, n long, terms array<long>, counts array<long>")


def _flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The values of a list column, and where each list starts (one more for the end)."""
    starts = np.asarray(column.offsets)
    return np.asarray(column.values)[starts[0]:starts[-1]], starts - starts[0]


def _search_block(docs: DataFrame, items: pa.Table, k: int, scratch: Scratch, name: str) -> DataFrame:
    """``item`` (its place in ``items``), ``doc_id, score``: the best documents of every task, among them the best of all."""
    words = split_words(items["text"].combine_chunks(), NOT_ALPHANUMERIC)
    vocabulary = np.unique(words.hashes)
    if not len(vocabulary):
        return docs.sparkSession.createDataFrame([], "item long, doc_id long, score long")
    terms = [np.searchsorted(vocabulary, np.unique(words.hashes[a:b])) for a, b in zip(words.first[:-1], words.first[1:])]
    profiles = scratch.keep(_profiles(docs, vocabulary), name)
    n_docs, n_terms = profiles.where("n > 0").agg(F.count("*"), F.sum("n")).first()
    if not n_docs:
        return docs.sparkSession.createDataFrame([], "item long, doc_id long, score long")
    held = np.zeros(len(vocabulary), np.int64)
    for term, count in profiles.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        held[term] = count
    weights = np.array([floor(1000 * log((2 * n_docs + 2) / (2 * h + 1))) for h in held.tolist()], float)
    shared = docs.sparkSession.sparkContext.broadcast(Items(terms, weights))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(shared.value, k)
        for batch in batches:
            numbers, first = _flat(batch.column(2))
            counts, _ = _flat(batch.column(3))
            slowdown = np.repeat(50 + 50 * np.asarray(batch.column(1)) * n_docs // n_terms, np.diff(first))
            best.search(np.asarray(batch.column(0)), first, numbers, 1_000_000_000 * counts // (1000 * counts + 20 * slowdown))
        yield best.rows()
        free_memory()

    # Profiles are far smaller than texts, so they are dealt anew: as many tasks as there are blocks of documents.
    return (profiles.where("size(terms) > 0 and doc_id is not null").repartition(-(-n_docs // DOCS), "doc_id")
            .mapInArrow(search, "item long, doc_id long, score long"))


def best_documents(docs: DataFrame, items: DataFrame, k: int = 50, text: str = "text", key: str = "doc_id",
                   item: str = "item_id") -> DataFrame:
    """Rank all documents for every item and return the ``k`` best: ``item_id, rank, doc_id, score``.

    Terms are runs of ASCII letters, ASCII digits and all other characters
    beyond ASCII, with A-Z lower-cased. With N documents that have terms, L
    terms in them and n in one of them, a term in df documents weighs
    floor(1000 ln((2 N + 2) / (2 df + 1))), and its tf occurrences have the
    effect 10**9 tf div (1000 tf + 20 m) with m = 50 + 50 n N div L. Only
    scores above 0 are ranked, from rank 1; on a tie the smaller key comes
    first. Null and empty texts have no terms. Rows that repeat an item are
    one item with the terms of all, and so are rows without an item key. Rows
    without a document key count in N, L and df but are not ranked; rows that
    repeat a key are documents of their own.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "search")
    source = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))
    # All texts of an item lie in one block, joined by a space.
    size = items.agg(F.sum(F.coalesce(F.octet_length(text), F.lit(0)) + 200)).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    asked = items.select(F.col(item).alias("item_id"), F.col(text).alias("text"), F.pmod(F.xxhash64(item), F.lit(blocks)).alias("block"))
    found = []
    for block in range(blocks):
        table = (asked.where(F.col("block") == block).groupBy("item_id").agg(F.concat_ws(" ", F.collect_list("text")).alias("text"))
                 .orderBy("item_id").toArrow())
        best = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
        ranked = _search_block(source, table, k, scratch, f"profiles-{block}").withColumn(
            "rank", F.row_number().over(best)).where(F.col("rank") <= k)
        names = spark.createDataFrame(pa.table({"item": np.arange(len(table)), "item_id": table["item_id"]}))
        found.append(scratch.keep(ranked.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score"), f"best-{block}"))
        if block < blocks - 1:
            scratch.drop(f"profiles-{block}")
    whole = found[0]
    for part in found[1:]:
        whole = whole.union(part)
    return whole
