"""Training from files, tuning, replacing and explaining the linear model."""

import gzip
import json
import math
import os
import random
import tempfile
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from opinio.models.linear import fit_logistic_regression, misleading_terms, score_documents
from opinio.plans import linear, selection
from opinio.plans.corpus import linear_docs
from opinio.session import job_dir
from test_bucketed_table import tables

GOOD, BAD, OTHER = ["superb", "sturdy"], ["flimsy", "leaky"], ["wiper", "blade", "hose", "filter", "pump", "belt"]


def made_up_text(draw, label, noise=0.2):
    cue = draw.choice(GOOD if (label == 1.0) != (draw.random() < noise) else BAD)
    return [draw.choice(OTHER) for _ in range(draw.randrange(1, 9))] + [cue]


def made_up_docs(spark, n, seed):
    draw = random.Random(seed)
    rows = [(i, float(i % 2), made_up_text(draw, float(i % 2)), i % 3) for i in range(n)]
    return rows, spark.createDataFrame(rows, "review_id long, label double, filtered array<string>, fold int")


def test_misleading_terms_equal_brute_force(spark):
    rows, docs = made_up_docs(spark, 300, 8)
    model = fit_logistic_regression(docs.filter("review_id < 200"), 100)
    wrong = score_documents(model, docs, keep=["label", "filtered"]).filter("prediction <> label")
    coef = {r.term: r.coefficient for r in model.coefficients.collect()}
    idf = {r.term: i.idf for r, i in zip(model.vocabulary.orderBy("term_id").collect(), model.idf.orderBy("term_id").collect())}
    want = {}
    for row in wrong.collect():
        sign = 1 if row.prediction == 1.0 else -1
        push = {t: sign * n * idf[t] * coef[t] for t, n in Counter(row.filtered).items() if t in idf}
        want[row.review_id] = [t for t in sorted(push, key=lambda t: (-push[t], t)) if push[t] > 0][:2]
    got = {r.review_id: r.terms for r in misleading_terms(model, wrong, n=2).collect()}
    assert got == {i: t for i, t in want.items() if t} and len(got) > 10


def test_errors_are_the_test_reviews_the_model_gets_wrong(spark, sf0001):
    result = linear.linear_sentiment(spark, sf0001).first()
    errors = linear.misclassified_reviews(spark, sf0001).collect()
    assert len(errors) == round(result.n_test * (1 - result.accuracy))
    tokens = {r.review_id: set(r.filtered) for r in linear_docs(spark, sf0001).collect()}
    for r in errors:
        assert r.prediction != r.label and (r.prediction == 1.0) == (r.margin > 0) and set(r.terms) <= tokens[r.review_id]


def test_every_json_line_becomes_a_row_with_a_lasting_id(spark):
    draw = random.Random(3)
    folder = tempfile.mkdtemp(prefix="json-")
    lines = [json.dumps({"reviewText": " ".join(made_up_text(draw, float(i % 2), 0)), "overall": 5.0 if i % 2 else 1.0}) for i in range(400)]
    lines += [lines[0]] * 20 + ['{"reviewText":"wiper","overall":NaN}', '{"overall":2.0}', "not json", ""]
    for part in range(2):
        with gzip.open(os.path.join(folder, f"part-{part}.json.gz"), "wt", encoding="utf-8") as file:
            file.write("".join(line + "\n" for line in lines[part::2]))
    row = linear.train_from_json(spark, folder).first()
    assert row.n_rows == row.n_ids == len(lines) == row.n_train + row.n_test
    assert row.n_positive == 201 and row.auc > 0.95
    assert linear.train_from_json(spark, folder).first() == row
    stored = spark.read.parquet(f"{job_dir(spark, 'json_reviews', folder)}/reviews")
    assert sum(math.isnan(r.overall) for r in stored.filter("overall is not null").collect()) == 1
    sides = spark.read.parquet(f"{job_dir(spark, 'json_reviews', folder)}/documents").groupBy("filtered").agg(F.count_distinct("split").alias("n"))
    assert sides.filter("n > 1").isEmpty()


def test_penalised_fit_is_where_the_loss_is_flat(spark):
    rows, docs = made_up_docs(spark, 240, 5)
    features = selection.LinearFeatures.fit(docs, 100)
    vectors = features.vectors(docs)
    fitted = selection._penalised(vectors, 0.1)
    data = vectors.collect()
    x, y = np.array([r._features.toArray() for r in data]), np.array([r.label for r in data])
    spread = x.std(axis=0, ddof=1)
    w = fitted.coefficients.toArray()
    off = 1 / (1 + np.exp(-(x @ w + fitted.intercept))) - y
    assert abs(off.mean()) < 1e-4
    assert np.abs((x / spread).T @ off / len(y) + 0.1 * w * spread).max() < 1e-4


def test_cross_validation_leaves_out_folds_with_one_label(spark):
    _, docs = made_up_docs(spark, 240, 6)
    both = selection.cross_validate(docs, (0.01, 1.0))
    assert all(0.6 < auc < 1 for auc in both.values())
    one_sided = docs.filter("fold <> 0 or label = 1.0")
    assert selection.cross_validate(one_sided, (0.1,))[0.1] is not None
    assert selection.cross_validate(docs.filter("label = 1.0"), (0.1,)) == {0.1: None}


def test_tuning_tests_only_the_best_strength(spark, sf0001):
    rows = selection.tune_linear(spark, sf0001, (0.1, 1.0)).collect()
    best = [r for r in rows if r.best]
    assert len(rows) == 2 and len(best) == 1 and best[0].test_auc is not None
    assert best[0].mean_auc == max(r.mean_auc for r in rows)
    assert all(r.test_auc is None for r in rows if not r.best)


def test_one_of_two_models_is_promoted(spark):
    draw = random.Random(9)
    reviews = [(i, " ".join(made_up_text(draw, 1.0))) for i in range(120)]
    rated = [json.dumps({"review_id": 1000 + i, "reviewerID": "r", "asin": "a", "unixReviewTime": 0, "overall": 1.0,
                         "reviewText": " ".join(made_up_text(draw, 0.0, 0))}) for i in range(120)]
    folder = tables(spark, reviews, rated, 1)
    for _ in range(2):
        got = {r.model: r for r in selection.refresh_model(spark, folder).collect()}
        assert got["candidate"].promoted and not got["current"].promoted
        assert got["current"].n_test == got["candidate"].n_test and got["current"].n_train < got["candidate"].n_train
        assert got["candidate"].auc > 0.9 > got["current"].auc
    chosen = selection.promoted_model(spark, folder)
    assert {"leaky", "superb"} <= {r.term for r in chosen.coefficients.collect()}


def test_a_delivery_without_valid_lines_gives_two_equal_models(spark):
    draw = random.Random(10)
    folder = tables(spark, [(i, " ".join(made_up_text(draw, 1.0))) for i in range(60)], ["not json", "{}"], 1)
    assert selection.promoted_model(spark, folder) is None
    current, candidate = sorted(selection.refresh_model(spark, folder).collect(), key=lambda r: r.promoted)
    assert candidate.model == "candidate" and current[1:5] == candidate[1:5] and candidate.auc is None


def test_a_year_is_tested_by_what_was_known_before_it(spark, sf0001):
    import datetime

    rows = spark.read.parquet(f"{sf0001}/reviews.parquet").selectExpr("review_id", "unixReviewTime", "cast(ingested_at as double) as at").collect()
    latest = {r.review_id: r for r in sorted(rows, key=lambda r: r["at"])}
    want = {}
    for year in range(2009, 2015):
        begin = datetime.datetime(year, 1, 1, tzinfo=datetime.timezone.utc).timestamp()
        end = datetime.datetime(year + 1, 1, 1, tzinfo=datetime.timezone.utc).timestamp()
        known = {r.review_id for r in rows if r["at"] < begin}
        tested = [i for i, r in latest.items() if begin <= r.unixReviewTime < end and i not in known]
        if tested:
            want[year] = (len(known), len(tested))
    got = {r.year: r for r in selection.backtest_by_year(spark, sf0001).collect()}
    assert {year: (r.n_train, r.n_test) for year, r in got.items()} == want
    assert got[2009].auc is None and got[2009].accuracy is None and got[2014].auc is not None and got[2014].stale_auc is not None
