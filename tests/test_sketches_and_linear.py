"""Approximate sketches within their error bounds, and the linear classifier."""

import random

from pyspark.sql import functions as F

from opinio.models.linear import fit_logistic_regression, score_documents
from opinio.operators import evaluation as EV
from opinio.operators import sketches as S
from opinio.plans.corpus import neural_docs


def test_distinct_terms_and_length_quantiles_within_bounds(spark, sf001):
    docs = neural_docs(spark, sf001).cache()
    approx = {r.split: r for r in S.approx_distinct_terms(docs).collect()}
    exploded = docs.select("split", F.explode("filtered").alias("t"))
    exact = dict(exploded.groupBy("split").agg(F.countDistinct("t")).collect())
    exact["all"] = exploded.select("t").distinct().count()
    for split, n in exact.items():
        assert abs(approx[split].approx_terms - n) <= 0.05 * n
    assert approx["all"].n_reviews == docs.count()
    lengths = sorted(r.n for r in docs.select(F.size("filtered").alias("n")).collect())
    q = S.approx_length_quantiles(docs).first()
    n = len(lengths)
    for value, target in ((q.q50, 0.5), (q.q90, 0.9), (q.q99, 0.99)):
        ranks = [i + 1 for i, v in enumerate(lengths) if v == value]
        assert ranks and min(abs(r - target * n) for r in ranks) <= 0.01 * n + 1
    assert q.max_tokens == lengths[-1]


def test_frequent_terms_error_bound_with_pruning(spark):
    rnd = random.Random(2)
    words = [f"w{i}" for i in range(400)]
    weights = [1.0 / (i + 1) for i in range(400)]
    rows = [(i, rnd.choices(words, weights, k=30)) for i in range(600)]
    docs = spark.createDataFrame(rows, "review_id long, filtered array<string>").repartition(4)
    counts = {}
    for _, toks in rows:
        for t in toks:
            counts[t] = counts.get(t, 0) + 1
    total = sum(counts.values())
    m = 50
    got = {r.term: r.est_count for r in S.approx_top_terms(docs, 20, counters=m).collect()}
    assert len(got) == 20
    for term, est in got.items():
        assert 0 <= counts[term] - est <= total / (m + 1)
    kth = sorted(counts.values(), reverse=True)[19]
    for term, c in counts.items():
        if c > kth + 2 * total / (m + 1):
            assert term in got


def test_linear_model_learns_and_long_form_scores_match_mllib(spark):
    # Reviews made up for the test: car-part words plus one positive or negative cue word.
    rnd = random.Random(4)
    rows = []
    for i in range(400):
        label = float(i % 2)
        cue = rnd.choice(["superb", "sturdy"] if label else ["flimsy", "leaky"])
        body = [rnd.choice(["wiper", "blade", "hose", "filter", "pump", "belt"]) for _ in range(6)] + [cue]
        rows.append((i, label, body, "train" if i < 300 else "test"))
    docs = spark.createDataFrame(rows, "review_id long, label double, filtered array<string>, split string")
    model = fit_logistic_regression(docs.filter(F.col("split") == "train"), 100)
    scored = score_documents(model, docs.filter(F.col("split") == "test"), keep=["label"])
    assert EV.roc_auc(scored, "margin", "label").first().auc > 0.95
    coef = {r.term_id: r.coefficient for r in model.coefficients.collect()}
    idf = {r.term_id: r.idf for r in model.idf.collect()}
    vocab = {r.term: r.term_id for r in model.vocabulary.collect()}
    for r in scored.collect():
        toks = rows[r.review_id][2]
        want = coef[-1] + sum(coef[vocab[t]] * idf[vocab[t]] for t in toks if t in vocab)
        assert abs(r.margin - want) < 1e-9
        assert r.prediction == (1.0 if r.margin > 0 else 0.0)
