"""Corpus jobs: current reviews, labels, tokens, splits, vocabularies and features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opinio.functions.labels import label_keep_null as _label_keep_null
from opinio.functions.labels import label_null_negative as null_negative_label
from opinio.functions.splits import TRAIN_TEST, TRAIN_VAL_TEST, hash_bucket, split_of, text_hash_bucket
from opinio.functions.text import remove_stop_words as _remove_stop_words
from opinio.functions.text import tokenize_regex as _tokenize_regex
from opinio.functions.text import tokenize_whitespace as _tokenize_whitespace
from opinio.operators import vocabulary as voc
from opinio.operators.cores import k_core
from opinio.operators.current import current_reviews
from opinio.session import job_dir, path_exists, stored_table, write_table
from opinio.sources.tables import read_reviews


# ---------------------------------------------------------------- building blocks

def current(spark: SparkSession, tables_dir: str, columns: list[str] | None = None) -> DataFrame:
    return current_reviews(read_reviews(spark, tables_dir), columns)


def neural_tokens(text_col: str = "reviewText"):
    """Filtered tokens of the neural path: white-space tokens minus stop words."""
    return _remove_stop_words(_tokenize_whitespace(F.col(text_col)))


def linear_tokens(text_col: str = "reviewText"):
    """Filtered tokens of the linear path: word-character tokens minus stop words."""
    return _remove_stop_words(_tokenize_regex(F.col(text_col)))


def with_split(df: DataFrame, bounds=TRAIN_VAL_TEST, seed: int = 42) -> DataFrame:
    return df.withColumn("split", split_of(hash_bucket(F.col("review_id"), seed), bounds))


def neural_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current reviews with rating, neural label, split and filtered tokens."""
    cur = current(spark, tables_dir, ["review_id", "reviewText", "overall"])
    return with_split(cur.select(
        "review_id", "overall", _label_keep_null(F.col("overall")).alias("label"),
        neural_tokens().alias("filtered")))


def linear_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current reviews with linear label, train/test split and filtered word tokens."""
    return label_and_split(current(spark, tables_dir, ["review_id", "reviewText", "overall"]))


def label_and_split(reviews: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Reviews with linear label, train/test split and filtered word tokens, and the columns ``keep``."""
    return with_split(reviews.select(
        "review_id", null_negative_label(F.col("overall")).alias("label"),
        linear_tokens().alias("filtered"), *(keep or [])), TRAIN_TEST)


# ---------------------------------------------------------------- current reviews and labels

def dedupe_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the current version of every review as a table and return it."""
    out = job_dir(spark, "current_reviews", tables_dir)
    return stored_table(spark, out, lambda: current(spark, tables_dir))


def label_keep_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Neural-path labels: 1.0 from four stars (NaN included), 0.0 below, null without a rating."""
    cur = current(spark, tables_dir, ["review_id", "overall"])
    return cur.select("review_id", "overall", _label_keep_null(F.col("overall")).alias("label"))


def label_null_negative(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Linear-path label alone: 1.0 from four stars (NaN included), else 0.0, a missing rating included."""
    cur = current(spark, tables_dir, ["review_id", "overall"])
    return cur.select("review_id", "overall", null_negative_label(F.col("overall")).alias("label"))


def load_labelled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Linear-path labels: as the neural ones, but a missing rating is negative."""
    cur = current(spark, tables_dir, ["review_id", "reviewText", "overall"])
    return cur.select("review_id", "reviewText", "overall", null_negative_label(F.col("overall")).alias("label"))


# ---------------------------------------------------------------- tokens

def tokenize_whitespace(spark: SparkSession, tables_dir: str) -> DataFrame:
    cur = current(spark, tables_dir, ["review_id", "reviewText"])
    return cur.select("review_id", _tokenize_whitespace(F.col("reviewText")).alias("tokens"))


def tokenize_regex(spark: SparkSession, tables_dir: str) -> DataFrame:
    cur = current(spark, tables_dir, ["review_id", "reviewText"])
    return cur.select("review_id", _tokenize_regex(F.col("reviewText")).alias("tokens"))


def remove_stop_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    cur = current(spark, tables_dir, ["review_id", "reviewText"])
    return cur.select("review_id", neural_tokens().alias("filtered"))


# ---------------------------------------------------------------- splits

def _split_job(spark, tables_dir, bounds, by_text=False):
    cur = current(spark, tables_dir, ["review_id", "reviewText"] if by_text else ["review_id"])
    bucket = text_hash_bucket(F.col("reviewText")) if by_text else hash_bucket(F.col("review_id"))
    return cur.select("review_id", bucket.alias("bucket")).withColumn("split", split_of(F.col("bucket"), bounds))


def split_train_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    """80/20 split by a seeded hash of the review id."""
    return _split_job(spark, tables_dir, TRAIN_TEST)


def split_train_val_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    """60/20/20 split by a seeded hash of the review id."""
    return _split_job(spark, tables_dir, TRAIN_VAL_TEST)


def split_by_text_hash(spark: SparkSession, tables_dir: str) -> DataFrame:
    """60/20/20 split by a seeded hash of the text, so identical texts share a split."""
    return _split_job(spark, tables_dir, TRAIN_VAL_TEST, by_text=True)


# ---------------------------------------------------------------- vocabularies and features

def neural_doc_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored ``(review_id, term, tf)`` of the neural tokens of all current reviews."""
    return stored_table(spark, job_dir(spark, "doc_terms_neural", tables_dir),
                        lambda: voc.document_terms(neural_docs(spark, tables_dir), "filtered", distinct_ids=True))


def linear_doc_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored ``(review_id, term, tf)`` of the linear tokens of all current reviews."""
    return stored_table(spark, job_dir(spark, "doc_terms_linear", tables_dir),
                        lambda: voc.document_terms(linear_docs(spark, tables_dir), "filtered", distinct_ids=True))


def vocabulary_top_k(spark: SparkSession, tables_dir: str, k: int = voc.NEURAL_VOCAB_SIZE) -> DataFrame:
    """Fit and write the neural vocabulary over all current reviews."""
    return stored_table(spark, job_dir(spark, f"vocabulary_neural_{k}", tables_dir),
                        lambda: voc.fit_vocabulary(neural_doc_terms(spark, tables_dir), k))


def vocabulary_fit_on_train(spark: SparkSession, tables_dir: str, k: int = voc.NEURAL_VOCAB_SIZE) -> DataFrame:
    """Fit the neural vocabulary on training reviews only, so evaluation text cannot leak in."""
    return voc.fit_vocabulary(with_split(neural_doc_terms(spark, tables_dir)).filter(F.col("split") == "train"), k)


def vocabulary_top_k_linear(spark: SparkSession, tables_dir: str, k: int = voc.LINEAR_VOCAB_SIZE) -> DataFrame:
    return voc.fit_vocabulary(linear_doc_terms(spark, tables_dir), k)


def token_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    return voc.token_index(vocabulary_top_k(spark, tables_dir))


def term_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    doc_terms = neural_doc_terms(spark, tables_dir)
    vocab = vocabulary_top_k(spark, tables_dir)
    return voc.term_counts(doc_terms, vocab, voc.NEURAL_VOCAB_SIZE)


def _n_current(spark, tables_dir):
    return current(spark, tables_dir, ["review_id"]).select(F.count("*")).scalar()


def idf_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return voc.idf_weights(vocabulary_top_k(spark, tables_dir), _n_current(spark, tables_dir))


def tfidf(spark: SparkSession, tables_dir: str) -> DataFrame:
    doc_terms = neural_doc_terms(spark, tables_dir)
    vocab = vocabulary_top_k(spark, tables_dir)
    idf = voc.idf_weights(vocab, _n_current(spark, tables_dir))
    counts = voc.term_counts(doc_terms, vocab, voc.NEURAL_VOCAB_SIZE)
    return voc.tfidf(counts, idf, voc.NEURAL_VOCAB_SIZE).select("review_id", "term_id", "tfidf")


def tfidf_linear_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    doc_terms = linear_doc_terms(spark, tables_dir)
    vocab = voc.fit_vocabulary(doc_terms, voc.LINEAR_VOCAB_SIZE)
    idf = voc.idf_weights(vocab, _n_current(spark, tables_dir))
    counts = voc.term_counts(doc_terms, vocab, voc.LINEAR_VOCAB_SIZE)
    return voc.tfidf(counts, idf, voc.LINEAR_VOCAB_SIZE)


def featurize_corpus(spark: SparkSession, tables_dir: str, k: int = voc.NEURAL_VOCAB_SIZE) -> DataFrame:
    """Neural-path featurisation end to end; writes vocabulary, IDF and feature tables.

    The vocabulary and IDF are fitted on all current reviews. Output is long
    form: ``(review_id, label, term_id, tf, tfidf)``.
    """
    root = job_dir(spark, "featurize_corpus", tables_dir, k)
    docs = neural_docs(spark, tables_dir)
    doc_terms = stored_table(spark, f"{root}/doc_terms", lambda: voc.document_terms(docs, "filtered", distinct_ids=True))
    vocab = stored_table(spark, f"{root}/vocabulary", lambda: voc.fit_vocabulary(doc_terms, k))
    idf = stored_table(spark, f"{root}/idf", lambda: voc.idf_weights(vocab, docs.select(F.count("*")).scalar()))

    def features():
        counts = voc.term_counts(doc_terms, vocab, k)
        labels = docs.select("review_id", "label")
        joined = voc.tfidf(counts, idf, k).join(labels, "review_id")
        return joined.select("review_id", "label", "term_id", "tf", "tfidf")
    return stored_table(spark, f"{root}/features", features)


# ---------------------------------------------------------------- sequences

def encode_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every current review's filtered tokens as vocabulary indices, written as a table."""
    vocab = vocabulary_top_k(spark, tables_dir)
    return stored_table(spark, job_dir(spark, "encoded_tokens", tables_dir), lambda: voc.encode_tokens(
        neural_docs(spark, tables_dir), "filtered", vocab, voc.NEURAL_VOCAB_SIZE))


def pad_truncate(spark: SparkSession, tables_dir: str, length: int = voc.SEQUENCE_LENGTH) -> DataFrame:
    docs = neural_docs(spark, tables_dir)
    vocab = vocabulary_top_k(spark, tables_dir)
    enc = voc.encode_tokens(docs, "filtered", vocab, voc.NEURAL_VOCAB_SIZE, max_len=length)
    return enc.select("review_id", voc.pad_truncate(F.col("token_ids"), length).alias("seq"))


def build_sequences(spark: SparkSession, tables_dir: str, vocab: DataFrame,
                    labelled_only: bool = True, length: int = voc.SEQUENCE_LENGTH, k: int = voc.NEURAL_VOCAB_SIZE) -> DataFrame:
    """``(review_id, split, label, token_ids)`` with exactly ``length`` ids per review."""
    docs = neural_docs(spark, tables_dir)
    if labelled_only:
        docs = docs.filter(F.col("label").isNotNull())
    enc = voc.encode_tokens(docs, "filtered", vocab, k, keep=["split", "label"], max_len=length)
    return enc.select("review_id", "split", "label", voc.pad_truncate(F.col("token_ids"), length).alias("token_ids"))


def sequence_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write and return the labelled fixed-length sequences the networks train on."""
    vocab = vocabulary_top_k(spark, tables_dir)
    return stored_table(spark, job_dir(spark, "sequence_dataset", tables_dir),
                        lambda: build_sequences(spark, tables_dir, vocab))


# ---------------------------------------------------------------- batches

def assign_batches(spark: SparkSession, tables_dir: str, split: str = "test", shards: int = 1) -> DataFrame:
    """Shards and fixed evaluation batches of 32 for one split's sequences, in review_id order."""
    from opinio.operators.batching import assign_batches as assign
    rows = sequence_dataset(spark, tables_dir).filter(F.col("split") == split).select("review_id")
    return assign(rows, shards).select("review_id", "shard", "batch_id")


def assign_train_batches_epoch(spark: SparkSession, tables_dir: str, seed: int = 42, epochs: int = 10,
                               shards: int = 1) -> DataFrame:
    """Training batches of 32 for every epoch, reshuffled per epoch from the seed."""
    from opinio.operators.batching import assign_train_batches
    rows = sequence_dataset(spark, tables_dir).filter(F.col("split") == "train").select("review_id")
    return assign_train_batches(rows, epochs, seed, shards)


def project_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current reviews reduced to the two columns the classifiers read, keyed by review_id."""
    return current(spark, tables_dir, ["review_id", "reviewText", "overall"])


def five_core_reviews(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Reviews of reviewers and products that each have at least ``k`` of them, also written as gzipped JSON lines.

    With how many reviews of the set the reviewer wrote and the product has.
    """
    root = job_dir(spark, "core_reviews", tables_dir, k)

    def core() -> DataFrame:
        cur = current(spark, tables_dir, ["review_id", "reviewerID", "asin", "reviewText", "overall"])
        kept = k_core(cur.select("review_id", "reviewerID", "asin"), ("reviewerID", "asin"), k,
                      lambda rows, name: write_table(rows, f"{root}/{name}"))
        by_reviewer = kept.groupBy("reviewerID").agg(F.count("*").alias("n_by_reviewer"))
        of_product = kept.groupBy("asin").agg(F.count("*").alias("n_of_product"))
        return (cur.join(kept.select("review_id"), "review_id").join(by_reviewer, "reviewerID").join(of_product, "asin")
                .select("review_id", "reviewerID", "asin", "reviewText", "overall", "n_by_reviewer", "n_of_product"))

    reviews = stored_table(spark, f"{root}/reviews", core)
    if not path_exists(spark, f"{root}/json/_SUCCESS"):
        reviews.drop("n_by_reviewer", "n_of_product").write.mode("overwrite").option("compression", "gzip").json(f"{root}/json")
    return reviews
