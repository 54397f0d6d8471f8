"""Distributed ordering helpers, evaluation metrics and run-log operators against brute force."""

import math
import random

from pyspark.sql import functions as F

from opinio.operators import evaluation as EV
from opinio.operators import ordering as O

SCORES = [(1, 2.0, 1.0), (2, 0.3, 1.0), (3, 0.3, 0.0), (4, 0.2, 1.0), (5, -1.0, 0.0)]


def brute_auc(rows):
    pos = [s for _, s, y in rows if y == 1.0]
    neg = [s for _, s, y in rows if y == 0.0]
    if not pos or not neg:
        return None
    return sum((n < p) + 0.5 * (n == p) for p in pos for n in neg) / (len(pos) * len(neg))


def test_fixture_metrics(spark):
    df = spark.createDataFrame(SCORES, "review_id long, logit double, label double")
    assert EV.roc_auc(df).first().auc == 0.75
    cls = df.withColumn("prediction", (F.col("logit") > 0.5).cast("double"))
    assert EV.accuracy(cls).first().accuracy == 0.6
    cls0 = df.withColumn("prediction", (F.col("logit") > 0.0).cast("double"))
    assert EV.accuracy(cls0).first().accuracy == 0.8
    assert round(EV.bce_loss(df).first().loss, 6) == 0.489408


def test_undefined_metrics_are_null(spark):
    empty = spark.createDataFrame([], "review_id long, logit double, label double, prediction double")
    assert EV.accuracy(empty).first().accuracy is None
    one_class = spark.createDataFrame([(1, 0.1, 1.0)], "review_id long, logit double, label double")
    assert EV.roc_auc(one_class).first().auc is None


def test_auc_exact_and_binned_over_chunks(spark, monkeypatch):
    rnd = random.Random(3)
    rows = [(i, round(rnd.gauss(0, 1), 2), float(rnd.random() < 0.4)) for i in range(3000)]
    df = spark.createDataFrame(rows, "review_id long, logit double, label double")
    monkeypatch.setattr(O, "ROWS_PER_CHUNK", 50)
    exact = brute_auc(rows)
    got = EV.roc_auc(df).first()
    assert abs(got.auc - exact) < 1e-12 and got.n_pos + got.n_neg == 3000
    assert abs(EV.roc_auc_binned(df, n_bins=100).first().auc - exact) < 0.01


def test_positions_match_row_number(spark):
    rnd = random.Random(5)
    rows = [(i, rnd.randint(0, 2), rnd.randint(-10_000, 10_000)) for i in range(2000)]
    df = spark.createDataFrame(rows, "id long, g int, key long")
    got = {r.id: r.position for r in O.positions(df, ["g"], "key", ["id"], rows_per_chunk=97).collect()}
    for g in range(3):
        ordered = sorted((k, i) for i, gg, k in rows if gg == g)
        for pos, (_, i) in enumerate(ordered, start=1):
            assert got[i] == pos


def test_top_k_matches_sorted(spark):
    rnd = random.Random(9)
    rows = [(f"w{i}", rnd.randint(0, 30)) for i in range(1500)]
    df = spark.createDataFrame(rows, "term string, c long")
    got = [(r.term, r.c, r.rank) for r in O.top_k(df, 40, [F.desc("c"), F.asc("term")], ["term"], groups=64)
           .orderBy("rank").collect()]
    want = sorted(rows, key=lambda r: (-r[1], r[0]))[:40]
    assert got == [(t, c, i + 1) for i, (t, c) in enumerate(want)]


def _history(spark, losses, run_id=1):
    rows = [(run_id, "m", e + 1, 0.0, 0.0, v, 0.0) for e, v in enumerate(losses)]
    return spark.createDataFrame(rows, "run_id long, model string, epoch int, train_loss double, "
                                       "train_acc double, val_loss double, val_acc double")
