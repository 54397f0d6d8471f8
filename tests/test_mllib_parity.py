"""Native-expression operators agree with MLlib's stages on the sf0.01 reviews."""

import math

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import IDF, CountVectorizerModel, RegexTokenizer, StopWordsRemover, Tokenizer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from opinio.functions.text import remove_stop_words, tokenize_regex, tokenize_whitespace
from opinio.operators import evaluation as EV
from opinio.operators import vocabulary as voc
from opinio.plans.corpus import current


def test_tokenisers_and_stop_words_match_mllib(spark, sf001):
    texts = current(spark, sf001, ["review_id", "reviewText"]).filter(F.col("reviewText").isNotNull())
    ours = texts.select("review_id", tokenize_whitespace(F.col("reviewText")).alias("ws"),
                        tokenize_regex(F.col("reviewText")).alias("rx"),
                        remove_stop_words(tokenize_whitespace(F.col("reviewText"))).alias("f"))
    theirs = Tokenizer(inputCol="reviewText", outputCol="ws2").transform(texts)
    theirs = RegexTokenizer(inputCol="reviewText", outputCol="rx2", pattern="\\W").transform(theirs)
    theirs = StopWordsRemover(inputCol="ws2", outputCol="f2").transform(theirs)
    joined = ours.join(theirs.select("review_id", "ws2", "rx2", "f2"), "review_id")
    mismatches = joined.filter((F.col("ws") != F.col("ws2")) | (F.col("rx") != F.col("rx2")) | (F.col("f") != F.col("f2")))
    assert joined.count() == texts.count() > 0
    assert mismatches.count() == 0


def test_idf_matches_mllib(spark, sf001):
    docs = current(spark, sf001, ["review_id", "reviewText"]).select(
        "review_id", remove_stop_words(tokenize_whitespace(F.col("reviewText"))).alias("filtered"))
    vocab = voc.fit_vocabulary(voc.document_terms(docs, "filtered"), 2000)
    terms = [r.term for r in vocab.orderBy("term_id").collect()]
    counted = CountVectorizerModel.from_vocabulary(terms, inputCol="filtered", outputCol="tf").transform(docs)
    mllib_idf = IDF(inputCol="tf", outputCol="x").fit(counted).idf.toArray()
    ours = {r.term_id: r.idf for r in voc.idf_weights(vocab, docs.select(F.count("*")).scalar()).collect()}
    assert all(math.isclose(ours[i], mllib_idf[i], rel_tol=1e-12, abs_tol=1e-12) for i in range(len(terms)))


def test_exact_auc_matches_unbinned_evaluator(spark):
    rows = [(float((i * 37) % 101) / 10.0, float((i * 7) % 3 == 0)) for i in range(500)]
    df = spark.createDataFrame(rows, "logit double, label double")
    raw = df.select(array_to_vector(F.array(-F.col("logit"), F.col("logit"))).alias("rawPrediction"), "label")
    theirs = BinaryClassificationEvaluator(metricName="areaUnderROC", numBins=0).evaluate(raw)
    assert abs(EV.roc_auc(df).first().auc - theirs) < 1e-12
