"""Profile and sentiment report jobs over the review tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opinio.functions.labels import is_positive, label_keep_null
from opinio.operators import profiles as P
from opinio.operators import sketches as S
from opinio.operators import turning_points as TP
from opinio.operators.current import current_reviews
from opinio.operators.vocabulary import NEURAL_VOCAB_SIZE
from opinio.plans.corpus import current, linear_tokens, neural_docs, vocabulary_fit_on_train, with_split
from opinio.session import job_dir, stored_table
from opinio.sources.tables import read_reviews, read_table


def product_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positive share and mean rating per product, from current rated reviews."""
    cur = current(spark, tables_dir, ["review_id", "asin", "overall"])
    return P.product_sentiment(cur, read_table(spark, tables_dir, "products"))


def brand_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positive share per brand; brand names compared trimmed and lower-cased."""
    cur = current(spark, tables_dir, ["review_id", "asin", "overall"])
    return P.brand_sentiment(cur, read_table(spark, tables_dir, "products"))


def monthly_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positive share per UTC calendar month of the review day."""
    cur = current(spark, tables_dir, ["review_id", "overall", "unixReviewTime"])
    return P.monthly_sentiment(cur)


def text_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of texts and ratings that break tokenisers and labels."""
    return P.text_quality_report(current(spark, tables_dir, ["review_id", "reviewText", "overall"]))


def label_balance_by_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews, labelled reviews and positives per split; no text is read."""
    cur = current(spark, tables_dir, ["review_id", "overall"])
    return P.label_balance_by_split(with_split(cur.withColumn("label", label_keep_null(F.col("overall")))))


def token_length_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.token_length_profile(neural_docs(spark, tables_dir))


def split_leakage_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Texts that several splits share; only their digests are shuffled."""
    reviews = read_reviews(spark, tables_dir).withColumn("digest", P.text_digest(F.col("reviewText")))
    return P.split_leakage_report(with_split(current_reviews(reviews, ["review_id", "digest"])))


def term_sentiment_share(spark: SparkSession, tables_dir: str, min_docs: int = 20) -> DataFrame:
    """Positive share among labelled reviews containing each frequent word-character term."""
    cur = current(spark, tables_dir, ["review_id", "reviewText", "overall"]).filter(F.col("overall").isNotNull())
    docs = cur.select(is_positive(F.col("overall")).cast("double").alias("label"), linear_tokens().alias("tokens"))
    return P.term_sentiment_share(docs, "tokens", min_docs)


def oov_rate_by_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of tokens per split unknown to a vocabulary fitted on the training split, written as a table."""
    vocab = vocabulary_fit_on_train(spark, tables_dir)
    return stored_table(spark, job_dir(spark, "oov_rates", tables_dir),
                        lambda: P.oov_rate_by_split(neural_docs(spark, tables_dir), vocab, NEURAL_VOCAB_SIZE))


def approx_distinct_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.approx_distinct_terms(neural_docs(spark, tables_dir))


def approx_length_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.approx_length_quantiles(neural_docs(spark, tables_dir))


def approx_vocabulary_top_k(spark: SparkSession, tables_dir: str, k: int = NEURAL_VOCAB_SIZE) -> DataFrame:
    return S.approx_top_terms(neural_docs(spark, tables_dir), k)


def reviewer_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positive share, reviews and products per reviewer, from current rated reviews."""
    cur = current(spark, tables_dir, ["review_id", "reviewerID", "asin", "overall"])
    return P.reviewer_sentiment(cur)


def product_turning_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The day on which each product's reviews turned better or worse, and the words that came with the change."""
    def rated() -> DataFrame:
        cur = current(spark, tables_dir, ["review_id", "asin", "reviewText", "overall", "unixReviewTime"])
        return cur.filter(F.col("overall").isNotNull()).select(
            "asin", P.review_day(F.col("unixReviewTime")).alias("day"), is_positive(F.col("overall")).alias("positive"), linear_tokens().alias("tokens"))
    reviews = stored_table(spark, job_dir(spark, "rated_by_day", tables_dir), rated)
    changes = TP.change_days(reviews)
    return changes.join(TP.rising_terms(reviews, changes), "asin", "left").withColumn(
        "terms", F.coalesce("terms", F.array().cast("array<string>")))
