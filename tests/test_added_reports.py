"""Confusion counts, threshold sweeps and reviewer profiles against brute force."""

from pyspark.sql import functions as F

from opinio.operators import evaluation as EV
from opinio.operators import profiles as P
from opinio.plans.corpus import current


def test_confusion_and_sweep(spark):
    rows = [(0.9, 1.0), (0.2, 1.0), (-0.3, 0.0), (0.6, 0.0), (-1.0, 1.0), (0.0, 0.0)]
    df = spark.createDataFrame(rows, "logit double, label double")
    got = {r.threshold: r for r in EV.threshold_sweep(df, [0.0, 0.5]).collect()}
    for cut, r in got.items():
        pred = [s > cut for s, _ in rows]
        tp = sum(p and y == 1.0 for p, (_, y) in zip(pred, rows))
        fp = sum(p and y == 0.0 for p, (_, y) in zip(pred, rows))
        assert (r.tp, r.fp, r.tp + r.fp + r.tn + r.fn) == (tp, fp, len(rows))
        assert r.precision == (tp / (tp + fp) if tp + fp else None)
    empty = EV.confusion_counts(df.withColumn("prediction", F.lit(0.0)), [])
    assert empty.first().precision is None


def test_reviewer_sentiment_matches_python(spark, sf001):
    cur = current(spark, sf001, ["review_id", "reviewerID", "asin", "overall"])
    rows = [r for r in cur.collect() if r.overall is not None]
    got = {r.reviewerID: r for r in P.reviewer_sentiment(cur).collect()}
    assert len(got) == len({r.reviewerID for r in rows})
    for rid, r in list(got.items())[:200]:
        mine = [x for x in rows if x.reviewerID == rid]
        pos = sum(1 for x in mine if x.overall != x.overall or x.overall >= 4)
        assert (r.n_reviews, r.n_positive, r.n_products) == (len(mine), pos, len({x.asin for x in mine}))
