"""The linear jobs share one table of tokenised reviews."""

import datetime
import tempfile

from opinio.plans import corpus, linear
from opinio.sources.tables import REVIEWS_SCHEMA


def test_reviews_are_tokenised_once_for_all_linear_jobs(spark, monkeypatch):
    # Reviews made up for the test; every seventh text contradicts its rating.
    words = ("great sturdy socket", "broken useless bolt")
    rows = [(i, f"R{i}", "A", None, None, words[(i + (i % 7 == 0)) % 2], 1.0 if i % 2 else 5.0, None, 0, "01 1, 2013",
             datetime.datetime(2013, 1, 1)) for i in range(200)]
    tables = tempfile.mkdtemp(prefix="linear-jobs-")
    spark.createDataFrame(rows, REVIEWS_SCHEMA).write.parquet(f"{tables}/reviews.parquet")
    reads, read = [], corpus.read_reviews
    monkeypatch.setattr(corpus, "read_reviews", lambda *args: reads.append(args) or read(*args))
    assert linear.logreg_fit(spark, tables).count() == 7
    assert linear.linear_score_corpus(spark, tables).count() == 200
    assert linear.threshold_sweep(spark, tables).count() == 17
    wrong = linear.misclassified_reviews(spark, tables).collect()
    assert wrong and all(r.review_id % 7 == 0 and r.overall == (1.0 if r.review_id % 2 else 5.0) for r in wrong)
    assert len(reads) == 1
