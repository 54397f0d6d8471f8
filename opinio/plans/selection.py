"""Choosing the linear sentiment model: its regularisation, and whether a new one replaces the last."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opinio.functions.splits import hash_bucket
from opinio.models.linear import LOGREG_SETTINGS, LinearFeatures, LinearModel, fit_logistic_regression
from opinio.operators import evaluation as EV
from opinio.operators.current import current_reviews
from opinio.operators.profiles import review_day
from opinio.operators.vocabulary import LINEAR_VOCAB_SIZE
from opinio.plans.corpus import label_and_split, linear_docs
from opinio.plans.feed import review_store, upsert_reviews
from opinio.plans.linear import evaluate_model
from opinio.session import job_dir, path_exists, stored_table
from opinio.sources.tables import read_reviews

STRENGTHS = (0.001, 0.01, 0.1, 1.0)
FOLDS = 3
#: Enough to converge at every strength; the fit stops as soon as its loss changes by less than ``tol``.
CONVERGED = dict(maxIter=1000, tol=1e-7)


def _penalised(vectors: DataFrame, strength: float):
    return LogisticRegression(featuresCol="_features", labelCol="label", **LOGREG_SETTINGS | CONVERGED | {"regParam": strength}).fit(vectors)


def _auc(fitted, vectors: DataFrame) -> float | None:
    scored = fitted.transform(vectors).select("label", vector_to_array("rawPrediction")[1].alias("margin"))
    return EV.roc_auc(scored, "margin", "label").first().auc


def cross_validate(train: DataFrame, strengths=STRENGTHS, folds: int = FOLDS, k: int = LINEAR_VOCAB_SIZE) -> dict[float, float | None]:
    """Mean AUC of every penalty strength over the folds (column ``fold``) that have both labels.

    Vocabulary, IDF, scaling and model of a fold come from the other folds alone.
    """
    found: dict[float, list[float]] = {s: [] for s in strengths}
    for fold in range(folds):
        rest, held = train.filter(F.col("fold") != fold), train.filter(F.col("fold") == fold)
        if rest.isEmpty():
            continue
        features = LinearFeatures.fit(rest, k)
        fitted_on, tested_on = features.vectors(rest).persist(), features.vectors(held).persist()
        for strength in strengths:
            auc = _auc(_penalised(fitted_on, strength), tested_on)
            if auc is not None:
                found[strength].append(auc)
        fitted_on.unpersist()
        tested_on.unpersist()
    return {s: sum(a) / len(a) if a else None for s, a in found.items()}


def tune_linear(spark: SparkSession, tables_dir: str, strengths: tuple[float, ...] = STRENGTHS) -> DataFrame:
    """Choose the penalty by cross-validation on the training reviews, then refit, write and test the chosen model.

    One row per strength: ``strength, mean_auc, best, test_auc`` (for the best
    one only). The greater strength wins a tie.
    """
    root = job_dir(spark, "tune_linear", tables_dir, strengths)

    def rows() -> DataFrame:
        docs = stored_table(spark, f"{root}/documents", lambda: linear_docs(spark, tables_dir).withColumn(
            "fold", (hash_bucket(F.col("review_id")) % FOLDS).cast("int")))
        train = docs.filter("split = 'train'")
        means = cross_validate(train, strengths)
        best = max(strengths, key=lambda s: (-1.0 if means[s] is None else means[s], s))
        features = LinearFeatures.fit(train, LINEAR_VOCAB_SIZE)
        fitted = _penalised(features.vectors(train), best)
        features.with_coefficients(fitted).save(f"{root}/model")
        test_auc = _auc(fitted, features.vectors(docs.filter("split = 'test'")))
        return spark.createDataFrame([(s, means[s], s == best, test_auc if s == best else None) for s in strengths],
                                     "strength double, mean_auc double, best boolean, test_auc double")

    return stored_table(spark, f"{root}/strengths", rows)


def refresh_model(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Merge a delivery into the stored reviews, train a candidate on them and promote it if it ranks no worse.

    The current model knows the reviews before the merge. Both are tested on
    the same merged reviews, of which neither has seen any version. One row per
    model: ``model, n_train, n_test, auc, accuracy, promoted``. The rows are
    written once both models are, so ``promoted_model`` changes from one whole
    model to another. ``store`` is that of ``upsert_reviews``.
    """
    table = review_store(spark, tables_dir, store)
    before = table.version()
    merged = upsert_reviews(spark, tables_dir, store)
    # Without a lasting store there is only this one delivery, however often it has been merged.
    old = table.read(version=before) if store and before else current_reviews(read_reviews(spark, tables_dir))
    root = f"{job_dir(spark, 'refresh_model', tables_dir, store)}/version={table.version()}"

    def rows() -> DataFrame:
        docs = {name: stored_table(spark, f"{root}/{name}/documents", lambda r=reviews: label_and_split(r))
                for name, reviews in (("current", old), ("candidate", merged))}
        test = docs["candidate"].filter("split = 'test'")
        found = {}
        for name, rows_of in docs.items():
            train = rows_of.filter("split = 'train'")
            if not path_exists(spark, f"{root}/{name}/model/coefficients/_SUCCESS"):
                fit_logistic_regression(train, LINEAR_VOCAB_SIZE).save(f"{root}/{name}/model")
            model = LinearModel.load(spark, f"{root}/{name}/model", LINEAR_VOCAB_SIZE)
            found[name] = (train.count(), *evaluate_model(model, test).first()[:3])
        auc = {name: result[2] for name, result in found.items()}
        better = auc["candidate"] is None or auc["candidate"] >= auc["current"]
        return spark.createDataFrame([(name, *result, (name == "candidate") == better) for name, result in found.items()],
                                     "model string, n_train bigint, n_test bigint, auc double, accuracy double, promoted boolean")

    return stored_table(spark, f"{root}/results", rows)


def promoted_model(spark: SparkSession, tables_dir: str, store: str | None = None) -> LinearModel | None:
    """The model that the last ``refresh_model`` over these reviews promoted, or None before the first."""
    version = review_store(spark, tables_dir, store).version()
    root = f"{job_dir(spark, 'refresh_model', tables_dir, store)}/version={version}"
    if not path_exists(spark, f"{root}/results/_SUCCESS"):
        return None
    name = spark.read.parquet(f"{root}/results").filter("promoted").first().model
    return LinearModel.load(spark, f"{root}/{name}/model", LINEAR_VOCAB_SIZE)


def backtest_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test each year's reviews with the model that could have been trained before the year began.

    One row per calendar year (UTC) with reviews whose key was not known by
    then: ``year, n_train`` (reviews known), ``n_test, auc, accuracy`` and
    ``stale_auc``, which the model of the year before reaches on the same rows.
    Results without a model, for lack of reviews of both labels, are null.
    """
    root = job_dir(spark, "backtest_by_year", tables_dir)
    reviews = read_reviews(spark, tables_dir)
    docs = stored_table(spark, f"{root}/documents", lambda: label_and_split(
        current_reviews(reviews, ["review_id", "reviewText", "overall", "unixReviewTime"]), ["unixReviewTime"]).select(
        "review_id", "label", "filtered", F.year(review_day(F.col("unixReviewTime"))).alias("year")))
    models: dict[int, LinearModel | None] = {}

    def known_before(year: int) -> DataFrame:
        begin = int(datetime(year, 1, 1, tzinfo=timezone.utc).timestamp())
        return stored_table(spark, f"{root}/known/{year}", lambda: label_and_split(current_reviews(
            reviews.filter(F.col("ingested_at") < F.timestamp_seconds(F.lit(begin))), ["review_id", "reviewText", "overall"])))

    def model_of(year: int) -> LinearModel | None:
        if year not in models:
            known = known_before(year)
            both = known.select("label").distinct().count() == 2
            models[year] = fit_logistic_regression(known, LINEAR_VOCAB_SIZE).save(f"{root}/models/{year}") if both else None
        return models[year]

    def rows() -> DataFrame:
        found = []
        for year in sorted(r.year for r in docs.select("year").distinct().collect()):
            known = known_before(year)
            test = docs.filter(F.col("year") == year).join(known, "review_id", "left_anti")
            n_test = test.count()
            if not n_test:
                continue
            result = lambda model: evaluate_model(model, test).first()[1:3] if model else (None, None)
            found.append((year, known.count(), n_test, *result(model_of(year)), result(model_of(year - 1))[0]))
        return spark.createDataFrame(found, "year int, n_train bigint, n_test bigint, auc double, accuracy double, stale_auc double")

    return stored_table(spark, f"{root}/years", rows)
