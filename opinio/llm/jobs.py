"""Jobs over the tables ``documents``, ``pages``, ``benchmark`` and ``labels`` of a folder.

Each job takes ``(spark, tables_dir)`` and returns one row per document, page
or piece, reduced to keys, counts, scores and digests.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from opinio.llm import (contamination, language_model, near_duplicates, outliers, packing, pseudonyms, quality_classifier,
                        ranked_search, toxicity, warc)
from opinio.llm.scratch import Scratch


def _read(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{table}.parquet")


def remainder(divisor: int) -> Column:
    """A document's fold: CRC-32 of its key written as text, modulo ``divisor``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % divisor


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 75% of their five-word shingles."""
    return near_duplicates.near_duplicates(_read(spark, tables_dir, "documents"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read these back and describe each page's record."""
    path = f"{Scratch(spark, 'archives').root}/pages"
    warc.write_warc(_read(spark, tables_dir, "pages"), path)
    page = lambda name: F.regexp_extract(name, r"^<urn:page:(-?\d+)>$", 1).cast("long")
    records = warc.read_warc(spark, path)
    stated = F.regexp_extract("payload_digest", "^sha256:([0-9a-f]{64})$", 1)
    return records.select(
        page("record_id").alias("page_id"), "payload_bytes",
        F.when(F.col("record_type") == "revisit", stated).otherwise(F.sha2("payload", 256)).alias("payload_digest"),
        "record_type", page("refers_to").alias("refers_to"))


def pseudonymised_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents with their personal values replaced, and how many each had.

    The secret is the session setting ``spark.opinio.pseudonymKey``.
    """
    key = spark.conf.get("spark.opinio.pseudonymKey", "unset")
    docs = _read(spark, tables_dir, "documents").select("doc_id", "text")
    return pseudonyms.pseudonymise(docs, key, changed="n_replaced")


def packed_documents(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Where every piece of every tokenised document lies in sequences of 1,024 tokens.

    ``tokenizers`` is the folder of vocabulary files, by default ``TOKENIZER_DIR``.
    """
    vocabulary = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = packing.token_pieces(_read(spark, tables_dir, "documents"), vocabulary)
    return packing.pack(pieces.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens"))


def _labels(spark: SparkSession, tables_dir: str, label: str, folds: int, held_out: int) -> DataFrame:
    """Labels of the documents outside the held-out fold."""
    return _read(spark, tables_dir, "labels").select("doc_id", F.col(label).alias("label")).where(remainder(folds) != held_out)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document; a third of the documents is held out from training."""
    docs = _read(spark, tables_dir, "documents").select("doc_id", "text")
    weights = quality_classifier.fit_quality(docs, _labels(spark, tables_dir, "quality", 3, 1))
    scored = quality_classifier.score_quality(docs, weights)
    return scored.select("doc_id", (remainder(3) == 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document with its offending sentences; a fifth is held out from training."""
    docs = _read(spark, tables_dir, "documents").select("doc_id", "text")
    weights = toxicity.fit_toxicity(docs, _labels(spark, tables_dir, "toxic", 5, 0))
    scored = toxicity.score_toxicity(docs, weights)
    return scored.select("doc_id", (remainder(5) == 0).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"), "sentences")


def document_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics of every document and whether rules and outlier test keep it."""
    return outliers.judge_quality(_read(spark, tables_dir, "documents"))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document is benchmark text, and from which items."""
    marked = contamination.mark_contamination(_read(spark, tables_dir, "documents"), _read(spark, tables_dir, "benchmark"))
    return marked.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                         contamination.item_digest().alias("items_sha256"), contamination.contaminated().alias("contaminated"))


def document_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-likelihood of every document; a seventh of the documents is held out from training."""
    docs = _read(spark, tables_dir, "documents").select("doc_id", "text", (remainder(7) == 2).alias("held_out"))
    return language_model.score_likelihood(docs)


def documents_for_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best, by their rare common terms."""
    return ranked_search.best_documents(_read(spark, tables_dir, "documents"), _read(spark, tables_dir, "benchmark"))
