"""From raw documents to packed training sequences, one written table per stage."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opinio.llm import contamination, near_duplicates, packing, pseudonyms, quality_classifier
from opinio.llm.scratch import Scratch, free_name


def good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the classifier, trained on the labelled ones, does not reject."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    weights = quality_classifier.fit_quality(docs, labels)
    score = free_name(docs, "score")
    return quality_classifier.score_quality(docs, weights, to=score).where(F.col(score) >= 0.5).drop(score)


def one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates; rows without a key all stay."""
    rejected = near_duplicates.near_duplicates(docs).where("not kept and doc_id is not null").select("doc_id").distinct()
    row = free_name(docs, "row")
    single = docs.join(rejected, "doc_id", "left_anti").select(docs.columns)
    return single.withColumn(row, F.when(F.col("doc_id").isNull(), F.monotonically_increasing_id())).dropDuplicates(
        ["doc_id", row]).drop(row)


def without_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents of which less than a twentieth is benchmark text, without that text."""
    cut = contamination.without_passages(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    return cut.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else cut


def without_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with pseudonyms in place of personal values."""
    changed = pseudonyms.pseudonymise(docs, spark.conf.get("spark.opinio.pseudonymKey", "unset"))
    return changed.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else changed


def packed_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every piece of every document and its place in a training sequence."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.pack(packing.token_pieces(docs, vocabulary))


STAGES = [
    ("quality classifier", good_quality),
    ("near duplicates", one_of_each),
    ("benchmark decontamination", without_benchmarks),
    ("personal data", without_personal_data),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's table is written before the next one reads it."""
    scratch = Scratch(spark, "corpus")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for i, (_, stage) in enumerate(STAGES):
        docs = scratch.keep(stage(spark, docs, tables_dir), f"stage-{i}")
    return docs
