"""Vocabulary, term counts, IDF, TF-IDF and fixed-length token sequences.

Documents are rows with an id column and an array of tokens. Vocabulary
terms are ranked by total occurrences, ties broken by the term in code-point
order, so the fit does not depend on partitioning. Per-document counts are
kept in long form ``(id, term_id, tf)`` rather than as sparse vectors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opinio.operators.ordering import top_k
from opinio.operators.safety import bounded_broadcast

NEURAL_VOCAB_SIZE = 10_000
LINEAR_VOCAB_SIZE = 262_144
SEQUENCE_LENGTH = 128


def document_terms(docs: DataFrame, tokens: str, id_col: str = "review_id", distinct_ids: bool = False) -> DataFrame:
    """``(id, term, tf)``: occurrences of each term in each document.

    Terms are counted inside each row, so a task needs memory for one document
    only. Rows with the same id are one document; finding them takes a hash table
    of every pair of id and term, which ``distinct_ids`` (each id has one row) avoids.
    """
    by_term = docs.select(id_col, F.sort_array(tokens).alias("_terms"))
    at = F.filter(F.sequence(F.lit(0), F.size("_terms") - 1),
                  lambda i: (i == 0) | ~F.get("_terms", i).eqNullSafe(F.get("_terms", i - 1)))
    starts = by_term.filter(F.size("_terms") > 0).select(id_col, "_terms", at.alias("_starts"))
    counted = F.transform("_starts", lambda start, n: F.struct(
        F.get("_terms", start).alias("term"),
        (F.coalesce(F.get("_starts", n + 1), F.size("_terms")) - start).cast("bigint").alias("tf")))
    terms = starts.select(id_col, F.inline(counted))
    return terms if distinct_ids else terms.groupBy(id_col, "term").agg(F.sum("tf").alias("tf"))


def term_statistics(doc_terms: DataFrame) -> DataFrame:
    """``(term, term_count, doc_freq)`` over all documents (partially aggregated before the shuffle)."""
    return doc_terms.groupBy("term").agg(F.sum("tf").alias("term_count"), F.count("*").alias("doc_freq"))


def fit_vocabulary(doc_terms: DataFrame, k: int) -> DataFrame:
    """The ``k`` most frequent terms: ``(term, term_id, term_count, doc_freq)``, ids from 0."""
    stats = term_statistics(doc_terms)
    ranked = top_k(stats, k, [F.desc("term_count"), F.asc("term")], ["term"])
    return ranked.select("term", (F.col("rank") - 1).cast("int").alias("term_id"),
                         "term_count", "doc_freq")


def vocabulary_join_side(vocab: DataFrame, k: int) -> DataFrame:
    """The vocabulary as a join side: capped at ``k`` rows, so broadcasting is safe."""
    return bounded_broadcast(vocab, k)


def term_counts(doc_terms: DataFrame, vocab: DataFrame, k: int, id_col: str = "review_id") -> DataFrame:
    """``(id, term_id, tf)`` for vocabulary terms only; unknown terms are dropped."""
    side = vocabulary_join_side(vocab.select("term", "term_id"), k)
    return doc_terms.join(side, "term").select(id_col, "term_id", "tf")


def idf_weights(vocab: DataFrame, n_docs: Column) -> DataFrame:
    """``(term_id, df, idf)`` with ``idf = ln((N + 1) / (df + 1))``.

    ``n_docs`` is a scalar column (for example a scalar subquery counting the
    documents), so no cross join is needed.
    """
    return vocab.select(
        "term_id", F.col("doc_freq").alias("df"),
        F.log((n_docs.cast("double") + 1.0) / (F.col("doc_freq").cast("double") + 1.0)).alias("idf"))


def tfidf(counts: DataFrame, idf: DataFrame, k: int, id_col: str = "review_id") -> DataFrame:
    """``(id, term_id, tf, tfidf)``: raw count times IDF, no length normalisation."""
    side = bounded_broadcast(idf.select("term_id", "idf"), k)
    return counts.join(side, "term_id").select(id_col, "term_id", "tf",
                                               (F.col("tf") * F.col("idf")).alias("tfidf"))


def token_index(vocab: DataFrame) -> DataFrame:
    """``(term, token_id)`` numbered from 1; 0 is kept for padding and unknown terms."""
    return vocab.select("term", (F.col("term_id") + 1).cast("int").alias("token_id"))


def encode_tokens(docs: DataFrame, tokens: str, vocab: DataFrame, k: int,
                  id_col: str = "review_id", keep: list[str] | None = None,
                  max_len: int | None = None) -> DataFrame:
    """Replace each token by its index (``term_id + 1``) or 0, keeping order.

    With ``max_len`` only the first ``max_len`` tokens are encoded, so long
    texts are cut before exploding. The per-document regroup runs on the
    documents' existing ``id`` partitioning; the vocabulary is broadcast
    (capped at ``k`` rows).
    """
    keep = keep or []
    arr = F.col(tokens) if max_len is None else F.slice(F.col(tokens), 1, max_len)
    exploded = docs.select(id_col, *keep, F.posexplode_outer(arr).alias("pos", "term"))
    side = vocabulary_join_side(token_index(vocab), k)
    looked = exploded.join(side, "term", "left")
    item = F.when(F.col("pos").isNotNull(),
                  F.struct(F.col("pos"), F.coalesce(F.col("token_id"), F.lit(0)).alias("id")))
    grouped = looked.groupBy(id_col, *keep).agg(F.sort_array(F.collect_list(item)).alias("_items"))
    return grouped.select(id_col, *keep, F.transform("_items", lambda s: s["id"]).cast("array<int>").alias("token_ids"))


def pad_truncate(ids: Column, length: int = SEQUENCE_LENGTH) -> Column:
    """The first ``length`` ids, right-padded with 0 to exactly ``length`` values."""
    head = F.slice(ids, 1, length)
    pad = F.array_repeat(F.lit(0), F.lit(length) - F.size(head))
    return F.concat(head, pad).cast("array<int>")
