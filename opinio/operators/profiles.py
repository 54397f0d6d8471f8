"""Corpus and sentiment profiles: per product, brand, month, split and term.

Every profile is a grouped aggregation whose aggregates (counts, sums)
combine partially before the shuffle, so a product or term holding a large
share of the rows does not overload one task. Joins to the product catalogue
happen after aggregating reviews per product, never on raw review rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opinio.functions.labels import is_positive
from opinio.functions.text import WHITESPACE_CLASS
from opinio.operators.safety import bounded_broadcast

SEQUENCE_CUT = 128
SPLIT_PAIRS = [("test", "train"), ("test", "val"), ("train", "val")]


def _share(num: str, den: str):
    return F.try_divide(F.col(num).cast("double"), F.col(den).cast("double"))


def rated_by_product(reviews: DataFrame) -> DataFrame:
    """Per asin over rated reviews: ``n_reviews``, ``n_positive``, mean of non-NaN ratings."""
    rated = reviews.filter(F.col("overall").isNotNull())
    return rated.groupBy("asin").agg(
        F.count("*").alias("n_reviews"),
        F.count_if(is_positive(F.col("overall"))).alias("n_positive"),
        F.avg(F.when(~F.isnan("overall"), F.col("overall"))).alias("mean_rating"))


def product_sentiment(reviews: DataFrame, products: DataFrame) -> DataFrame:
    per = rated_by_product(reviews)
    titles = products.select("asin", "title")
    return per.join(titles, "asin", "left").select(
        "asin", "title", "n_reviews", "n_positive", _share("n_positive", "n_reviews").alias("positive_share"),
        "mean_rating")


def brand_key(brand):
    """Brand compared after trimming white space and lower-casing; blank gives null."""
    trimmed = F.regexp_replace(brand, r"(?U)^\s+|\s+$", "")
    return F.when(trimmed == "", F.lit(None)).otherwise(F.lower(trimmed))


def brand_sentiment(reviews: DataFrame, products: DataFrame) -> DataFrame:
    per = rated_by_product(reviews)
    brands = products.select("asin", brand_key(F.col("brand")).alias("brand_key"))
    return per.join(brands, "asin").groupBy("brand_key").agg(
        F.count("*").alias("n_products"),
        F.sum("n_reviews").cast("bigint").alias("n_reviews"),
        F.sum("n_positive").cast("bigint").alias("n_positive"),
    ).withColumn("positive_share", _share("n_positive", "n_reviews"))


def review_day(unix_seconds):
    """UTC calendar day of a Unix time, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(unix_seconds / 86400).cast("int"))


def monthly_sentiment(reviews: DataFrame) -> DataFrame:
    rated = reviews.filter(F.col("overall").isNotNull())
    month = F.trunc(review_day(F.col("unixReviewTime")), "month")
    return rated.groupBy(month.alias("month")).agg(
        F.count("*").alias("n_reviews"),
        F.count_if(is_positive(F.col("overall"))).alias("n_positive"),
    ).withColumn("positive_share", _share("n_positive", "n_reviews"))


def is_blank(text):
    """Non-empty text made only of the six white-space characters."""
    return (text != "") & text.rlike(r"^" + WHITESPACE_CLASS + r"+\z")


def text_quality_report(reviews: DataFrame, long_chars: int = 10_000) -> DataFrame:
    text, rating = F.col("reviewText"), F.col("overall")
    return reviews.agg(
        F.count("*").alias("n_reviews"),
        F.count_if(text.isNull()).alias("n_null_text"),
        F.count_if(text == "").alias("n_empty"),
        F.count_if(is_blank(text)).alias("n_blank"),
        F.count_if(text.rlike(r"[^\x00-\x7F]")).alias("n_non_ascii"),
        F.count_if(F.char_length(text) > long_chars).alias("n_long"),
        F.count_if(rating.isNull()).alias("n_null_rating"),
        F.count_if(F.isnan(rating)).alias("n_nan_rating"))


def label_balance_by_split(docs: DataFrame) -> DataFrame:
    """Per split: reviews, labelled reviews, positives and class shares."""
    return docs.groupBy("split").agg(
        F.count("*").alias("n_reviews"),
        F.count("label").alias("n_labelled"),
        F.count_if(F.col("label") == 1.0).alias("n_positive"),
    ).withColumn("positive_share", _share("n_positive", "n_labelled")).withColumn(
        "majority_share", F.greatest(F.col("positive_share"), 1.0 - F.col("positive_share")))


def token_length_profile(docs: DataFrame, tokens: str = "filtered", cut: int = SEQUENCE_CUT) -> DataFrame:
    n = F.size(tokens)
    return docs.groupBy("split").agg(
        F.count("*").alias("n_reviews"),
        F.count_if(n == 0).alias("n_empty"),
        F.count_if(n > cut).alias("n_truncated"),
        F.avg(n).alias("mean_tokens"),
        F.max(n).cast("bigint").alias("max_tokens"))


def text_digest(text: Column) -> Column:
    """SHA-256 of a text, by which equal texts are found without moving them; null for null, empty and blank ones."""
    return F.when(text.isNotNull() & (text != "") & ~is_blank(text), F.sha2(text, 256))


def split_leakage_report(docs: DataFrame) -> DataFrame:
    """Texts present in two splits, per pair of splits.

    ``docs`` has the columns ``split`` and ``digest`` (see ``text_digest``);
    rows without a digest are skipped. Counts per text and split are aggregated partially, so a text repeated
    across a large share of rows stays cheap.
    """
    per_text = docs.filter(F.col("digest").isNotNull()).groupBy("digest").agg(*[
        F.count_if(F.col("split") == s).alias(f"n_{s}") for s in ("train", "val", "test")])
    pairs = F.array(*[F.struct(F.lit(a).alias("split_a"), F.lit(b).alias("split_b"),
                               ((F.col(f"n_{a}") > 0) & (F.col(f"n_{b}") > 0)).alias("shared"),
                               (F.col(f"n_{a}") + F.col(f"n_{b}")).alias("n"))
                      for a, b in SPLIT_PAIRS])
    found = per_text.select(F.explode(pairs).alias("p")).select("p.*").groupBy("split_a", "split_b").agg(
        F.count_if("shared").alias("n_shared_texts"),
        F.sum(F.when(F.col("shared"), F.col("n")).otherwise(0)).cast("bigint").alias("n_reviews_affected"))
    spark = docs.sparkSession
    all_pairs = spark.createDataFrame(SPLIT_PAIRS, "split_a string, split_b string")
    return all_pairs.join(found, ["split_a", "split_b"], "left").select(
        "split_a", "split_b", F.coalesce("n_shared_texts", F.lit(0)).cast("bigint").alias("n_shared_texts"),
        F.coalesce("n_reviews_affected", F.lit(0)).cast("bigint").alias("n_reviews_affected"))


def term_sentiment_share(docs: DataFrame, tokens: str = "tokens", min_docs: int = 20) -> DataFrame:
    """Per term: labelled reviews containing it and the positive share among them."""
    per_doc = docs.select("label", F.explode(F.array_distinct(tokens)).alias("term"))
    return per_doc.groupBy("term").agg(
        F.count("*").alias("n_docs"),
        F.count_if(F.col("label") == 1.0).alias("n_positive"),
    ).filter(F.col("n_docs") >= min_docs).withColumn("positive_share", _share("n_positive", "n_docs"))


def predicted_vs_rated_by_product(scored: DataFrame) -> DataFrame:
    """Per product: share predicted positive from text beside the share rated positive."""
    return scored.groupBy("asin").agg(
        F.count("*").alias("n_reviews"),
        F.count_if(F.col("prediction") == 1.0).alias("_n_pred"),
        F.count("overall").alias("n_rated"),
        F.count_if(is_positive(F.col("overall"))).alias("_n_rated_pos"),
    ).select("asin", "n_reviews", _share("_n_pred", "n_reviews").alias("predicted_share"),
             "n_rated", _share("_n_rated_pos", "n_rated").alias("rated_share"))


def oov_rate_by_split(docs: DataFrame, vocab: DataFrame, k: int, tokens: str = "filtered") -> DataFrame:
    """Per split: tokens and the share unknown to ``vocab`` (broadcast, capped at ``k`` terms)."""
    exploded = docs.select("split", F.posexplode_outer(tokens).alias("pos", "term"))
    known = bounded_broadcast(vocab.select("term", F.lit(True).alias("_known")), k)
    looked = exploded.join(known, "term", "left")
    return looked.groupBy("split").agg(
        F.count_if(F.col("pos").isNull() | (F.col("pos") == 0)).alias("n_reviews"),
        F.count("pos").alias("n_tokens"),
        F.count_if(F.col("pos").isNotNull() & F.col("_known").isNull()).alias("n_unknown"),
    ).withColumn("oov_rate", _share("n_unknown", "n_tokens"))


def reviewer_sentiment(reviews: DataFrame) -> DataFrame:
    """Per reviewer over current rated reviews: reviews, products, positives and positive share.

    One reviewer may hold a large share of all reviews; counts combine
    partially before the shuffle. ``n_products`` is an exact distinct count.
    """
    rated = reviews.filter(F.col("overall").isNotNull())
    return rated.groupBy("reviewerID").agg(
        F.count("*").alias("n_reviews"),
        F.count_distinct("asin").alias("n_products"),
        F.count_if(is_positive(F.col("overall"))).alias("n_positive"),
    ).withColumn("positive_share", _share("n_positive", "n_reviews"))
