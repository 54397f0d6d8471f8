"""Linear-path jobs: fit, score and evaluate logistic regression on TF-IDF."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opinio.functions.labels import label_null_negative as null_negative_label
from opinio.functions.splits import TRAIN_TEST, split_of, text_hash_bucket
from opinio.models.linear import LinearModel, fit_logistic_regression, misleading_terms, score_documents
from opinio.operators import evaluation as EV
from opinio.operators.vocabulary import LINEAR_VOCAB_SIZE
from opinio.plans.corpus import current, label_and_split, linear_docs, linear_tokens
from opinio.session import job_dir, path_exists, stored_table
from opinio.sources.json_lines import read_reviews_json, with_line_ids


def _model_dir(spark, tables_dir):
    return job_dir(spark, "linear_model", tables_dir)


def stored_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``linear_docs`` with their ratings, written once: fitting and scoring read the tokens several times."""
    return stored_table(spark, job_dir(spark, "linear_documents", tables_dir), lambda: label_and_split(
        current(spark, tables_dir, ["review_id", "reviewText", "overall"]), ["overall"]))


def fit_and_store(spark: SparkSession, tables_dir: str, docs: DataFrame | None = None) -> LinearModel:
    """Fit on the 'train' rows of the 80/20 split and write the model tables."""
    docs = docs if docs is not None else stored_docs(spark, tables_dir)
    train = docs.filter(F.col("split") == "train")
    return fit_logistic_regression(train, LINEAR_VOCAB_SIZE).save(_model_dir(spark, tables_dir))


def stored_or_fitted(spark: SparkSession, tables_dir: str, docs: DataFrame | None = None) -> LinearModel:
    """Reuse the stored model when its write completed; otherwise fit and store one."""
    path = _model_dir(spark, tables_dir)
    if path_exists(spark, f"{path}/coefficients/_SUCCESS"):
        return LinearModel.load(spark, path, LINEAR_VOCAB_SIZE)
    return fit_and_store(spark, tables_dir, docs)


def logreg_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit (or reuse) the stored linear classifier; return its coefficients (intercept as term_id -1)."""
    return stored_or_fitted(spark, tables_dir).coefficients


def linear_score_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every current review with the stored (or newly fitted) model and write the predictions."""
    model = stored_or_fitted(spark, tables_dir)
    scored = score_documents(model, stored_docs(spark, tables_dir), keep=["split"])
    out = scored.select("review_id", "split", "margin", "probability", "prediction")
    return stored_table(spark, job_dir(spark, "linear_predictions", tables_dir), lambda: out)


def linear_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train on 'train', test on 'test': counts, exact AUC, accuracy and majority-class accuracy.

    The labelled, tokenised reviews are persisted for the job's passes (fit,
    scoring, counts); the cached plan keeps its partitioning by review_id.
    The five metrics are model-sized and returned as a one-row table.
    """
    docs = linear_docs(spark, tables_dir).persist()
    try:
        model = stored_or_fitted(spark, tables_dir, docs)
        test = docs.filter(F.col("split") == "test")
        scored = score_documents(model, test, keep=["label"]).persist()
        auc = EV.roc_auc(scored, "margin", "label").first().auc
        acc = EV.accuracy(scored).first().accuracy
        majority = EV.majority_share(test).first().majority_share
        sizes = dict(docs.groupBy("split").count().collect())
        scored.unpersist()
    finally:
        docs.unpersist()
    row = (sizes.get("train", 0), sizes.get("test", 0), auc, acc, majority)
    return spark.createDataFrame([row], "n_train bigint, n_test bigint, auc double, accuracy double, "
                                        "majority_accuracy double")


def misclassified_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test reviews that the linear model gets wrong, with the terms that misled it most; written as a table."""
    def errors():
        docs = stored_docs(spark, tables_dir)
        model = stored_or_fitted(spark, tables_dir, docs)
        test = docs.filter(F.col("split") == "test")
        wrong = stored_table(spark, f"{root}/wrong", lambda: score_documents(
            model, test, keep=["label", "overall", "filtered"]).filter("prediction <> label"))
        return (wrong.join(misleading_terms(model, wrong), "review_id", "left")
                .select("review_id", "overall", "label", "prediction", "margin",
                        F.coalesce("terms", F.array().cast("array<string>")).alias("terms")))
    root = job_dir(spark, "misclassified_reviews", tables_dir)
    return stored_table(spark, f"{root}/errors", errors)


def train_from_json(spark: SparkSession, path: str) -> DataFrame:
    """Train and test the linear sentiment classifier on a JSON-lines file (or folder) of reviews without keys.

    Every line becomes a row with an id of its own, equal lines too; the keyed
    rows are stored, so that later reads find the same ids. Equal texts are
    either all trained on or all tested on. Returns one row: rows, distinct
    ids and positives, rows trained and tested on, and the test results.
    """
    root = job_dir(spark, "json_reviews", path)
    rows = stored_table(spark, f"{root}/reviews", lambda: with_line_ids(read_reviews_json(spark, path)))
    docs = stored_table(spark, f"{root}/documents", lambda: rows.select(
        "review_id", null_negative_label(F.col("overall")).alias("label"), linear_tokens().alias("filtered"),
        split_of(text_hash_bucket(F.col("reviewText")), TRAIN_TEST).alias("split")))
    if not path_exists(spark, f"{root}/model/coefficients/_SUCCESS"):
        fit_logistic_regression(docs.filter("split = 'train'"), LINEAR_VOCAB_SIZE).save(f"{root}/model")
    test = evaluate_model(LinearModel.load(spark, f"{root}/model", LINEAR_VOCAB_SIZE), docs.filter("split = 'test'"))
    counts = docs.agg(F.count("*").alias("n_rows"), F.count_distinct("review_id").alias("n_ids"),
                      F.count_if(F.col("label") == 1.0).alias("n_positive"), F.count_if(F.col("split") == "train").alias("n_train"))
    return counts.join(test).select("n_rows", "n_ids", "n_positive", "n_train", "n_test", "auc", "accuracy", "majority_accuracy")


def evaluate_model(model: LinearModel, test: DataFrame) -> DataFrame:
    """One row: ``n_test``, exact ``auc`` (null if the labels are all equal), ``accuracy`` and ``majority_accuracy``."""
    scored = score_documents(model, test, keep=["label"]).persist()
    try:
        auc = EV.roc_auc(scored, "margin", "label").first().auc
        n, correct = EV.accuracy(scored).first()[:2]
        majority = EV.majority_share(scored).first().majority_share
    finally:
        scored.unpersist()
    return test.sparkSession.createDataFrame([(n, auc, correct / n if n else None, majority)],
                                             "n_test bigint, auc double, accuracy double, majority_accuracy double")


SWEEP_THRESHOLDS = [t / 4.0 for t in range(-8, 9)]


def confusion_by_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """True/false positives and negatives of the stored linear model per split of the 80/20 split."""
    docs = stored_docs(spark, tables_dir)
    scored = score_documents(stored_or_fitted(spark, tables_dir, docs), docs, keep=["split", "label"])
    return EV.confusion_counts(scored, ["split"])


def threshold_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy, precision and recall of the linear margins on 'test' rows over a grid of cut-offs.

    The grid runs from -2 to 2 in steps of 0.25; 0 is the usual probability
    cut of 0.5 and 0.5 is the cut the networks' reported accuracy uses.
    """
    docs = stored_docs(spark, tables_dir)
    test = docs.filter(F.col("split") == "test")
    scored = score_documents(stored_or_fitted(spark, tables_dir, docs), test, keep=["label"])
    return EV.threshold_sweep(scored, SWEEP_THRESHOLDS, "margin")
