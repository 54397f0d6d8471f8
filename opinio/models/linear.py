"""Binary logistic regression on TF-IDF features (the linear path).

Fitting uses MLlib's LogisticRegression with the path's fixed settings: at
most 10 iterations, no regularisation, an intercept, standardised features,
tolerance 1e-6. Features are built from a vocabulary and IDF fitted on the
training rows with a deterministic tie-break, then turned into sparse vectors
with ``CountVectorizerModel.from_vocabulary`` and an element-wise IDF product.
Only model-sized data (vocabulary, IDF, coefficients) reaches the driver.

A fitted model is stored as three tables -- ``vocabulary``, ``idf`` and
``coefficients`` (intercept as ``term_id = -1``) -- and scoring joins the
long-form features to the coefficients, so a stored model scores without
MLlib objects.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opinio.functions.scores import sigmoid
from opinio.operators import vocabulary as voc
from opinio.operators.safety import bounded_broadcast

LOGREG_SETTINGS = dict(maxIter=10, regParam=0.0, elasticNetParam=0.0, fitIntercept=True,
                       standardization=True, tol=1e-6, threshold=0.5)


@dataclass
class LinearModel:
    vocabulary: DataFrame    # term, term_id, term_count, doc_freq
    idf: DataFrame           # term_id, df, idf
    coefficients: DataFrame  # term_id, term, coefficient; term_id -1 holds the intercept
    k: int

    def intercept(self):
        """The intercept as a scalar column (scalar subquery)."""
        return self.coefficients.filter(F.col("term_id") == -1).select(F.first("coefficient")).scalar()

    def save(self, path: str) -> "LinearModel":
        from opinio.session import write_table
        return LinearModel(write_table(self.vocabulary, f"{path}/vocabulary"),
                           write_table(self.idf, f"{path}/idf"),
                           write_table(self.coefficients, f"{path}/coefficients"), self.k)

    @staticmethod
    def load(spark, path: str, k: int) -> "LinearModel":
        return LinearModel(spark.read.parquet(f"{path}/vocabulary"), spark.read.parquet(f"{path}/idf"),
                           spark.read.parquet(f"{path}/coefficients"), k)


@dataclass
class LinearFeatures:
    """A vocabulary and its IDF weights, fitted on some documents, that turn any documents into vectors."""

    vocabulary: DataFrame
    idf: DataFrame
    k: int

    @staticmethod
    def fit(train: DataFrame, k: int, tokens: str = "filtered", id_col: str = "review_id") -> "LinearFeatures":
        vocab = voc.fit_vocabulary(voc.document_terms(train, tokens, id_col, distinct_ids=True), k).cache()
        return LinearFeatures(vocab, voc.idf_weights(vocab, train.select(F.count("*")).scalar()).cache(), k)

    def __post_init__(self) -> None:
        # Model-sized: at most k terms and k weights.
        self.terms = [r.term for r in self.vocabulary.orderBy("term_id").select("term").collect()]
        self.weights = [r.idf for r in self.idf.orderBy("term_id").select("idf").collect()]

    def vectors(self, docs: DataFrame, tokens: str = "filtered", keep: tuple[str, ...] = ("label",)) -> DataFrame:
        """``(*keep, _features)``: sparse TF-IDF vectors of ``docs``."""
        counter = CountVectorizerModel.from_vocabulary(self.terms, inputCol=tokens, outputCol="_tf")
        scale = ElementwiseProduct(scalingVec=Vectors.dense(self.weights), inputCol="_tf", outputCol="_features")
        return scale.transform(counter.transform(docs.select(tokens, *keep))).select(*keep, "_features")

    def with_coefficients(self, fitted: LogisticRegressionModel) -> LinearModel:
        coef = [(i, t, float(c)) for i, (t, c) in enumerate(zip(self.terms, fitted.coefficients.toArray()))]
        coef.append((-1, None, float(fitted.intercept)))
        coefficients = self.vocabulary.sparkSession.createDataFrame(coef, "term_id int, term string, coefficient double")
        return LinearModel(self.vocabulary, self.idf, coefficients, self.k)


def fit_logistic_regression(train: DataFrame, k: int = voc.LINEAR_VOCAB_SIZE, tokens: str = "filtered",
                            label: str = "label", id_col: str = "review_id", **settings) -> LinearModel:
    """Fit vocabulary, IDF and logistic regression on training documents.

    ``settings`` replace single ones of ``LOGREG_SETTINGS``.
    """
    features = LinearFeatures.fit(train, k, tokens, id_col)
    lr = LogisticRegression(featuresCol="_features", labelCol=label, **LOGREG_SETTINGS | settings)
    return features.with_coefficients(lr.fit(features.vectors(train, tokens, (label,))))


def score_long_form(features: DataFrame, coefficients: DataFrame, intercept, ids: DataFrame, k: int,
                    id_col: str = "review_id") -> DataFrame:
    """``margin = intercept + sum(tfidf * coefficient)`` for every row of ``ids``.

    ``features`` is ``(id, term_id, tfidf)``; ``coefficients`` is capped at
    ``k`` terms and broadcast. Rows without features get the intercept.
    """
    coef = bounded_broadcast(coefficients.filter(F.col("term_id") >= 0).select("term_id", "coefficient"), k)
    sums = (features.join(coef, "term_id")
            .groupBy(id_col).agg(F.sum(F.col("tfidf") * F.col("coefficient")).alias("_s")))
    margin = intercept + F.coalesce(F.col("_s"), F.lit(0.0))
    scored = ids.join(sums, id_col, "left").withColumn("margin", margin).drop("_s")
    prob = sigmoid(F.col("margin"))
    return scored.withColumn("probability", prob).withColumn(
        "prediction", F.when(F.col("probability") > 0.5, F.lit(1.0)).otherwise(F.lit(0.0)))


def score_documents(model: LinearModel, docs: DataFrame, tokens: str = "filtered",
                    id_col: str = "review_id", keep: list[str] | None = None) -> DataFrame:
    """Score documents with a fitted model: ``(id, *keep, margin, probability, prediction)``."""
    doc_terms = voc.document_terms(docs, tokens, id_col, distinct_ids=True)
    counts = voc.term_counts(doc_terms, model.vocabulary, model.k, id_col)
    features = voc.tfidf(counts, model.idf, model.k, id_col)
    ids = docs.select(id_col, *(keep or []))
    return score_long_form(features, model.coefficients, model.intercept(), ids, model.k, id_col)


def misleading_terms(model: LinearModel, wrong: DataFrame, n: int = 5, tokens: str = "filtered",
                     id_col: str = "review_id") -> DataFrame:
    """``(id, terms)``: the up to ``n`` terms that pushed each wrongly classified row hardest to its ``prediction``.

    A term's push is its TF-IDF value times its coefficient. The strongest comes
    first, equal ones in order of the term. Rows that no term pushed that way are left out.
    """
    counts = voc.term_counts(voc.document_terms(wrong, tokens, id_col, distinct_ids=True), model.vocabulary, model.k, id_col)
    coef = bounded_broadcast(model.coefficients.filter(F.col("term_id") >= 0), model.k)
    push = F.col("tfidf") * F.col("coefficient") * F.when(F.col("prediction") == 1.0, 1.0).otherwise(-1.0)
    pushed = (voc.tfidf(counts, model.idf, model.k, id_col).join(coef, "term_id")
              .join(wrong.select(id_col, "prediction"), id_col).select(id_col, "term", push.alias("push")).filter("push > 0"))
    strongest = F.array_sort(F.collect_list(F.struct((-F.col("push")).alias("order"), "term")))
    return pushed.groupBy(id_col).agg(F.slice(strongest, 1, n).getField("term").alias("terms"))
