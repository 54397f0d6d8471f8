"""Feed validation, ingest and merge against a plain-Python brute force."""

import collections
import datetime
import os

import pytest
from pyspark.sql import functions as F

from feed_rules import outcome_before_resend, outcomes, parse
from opinio.operators import feed as FD
from opinio.operators.current import current_reviews, merge_latest
from opinio.sources.json_lines import scan_review_lines
from opinio.sources.tables import FEED_SCHEMA

T0 = datetime.datetime(2012, 1, 1)
GOOD = '{"review_id": 1, "reviewerID": "R1", "asin": "A1", "unixReviewTime": 1325376000, "overall": 5.0}'
# Lines made up for the test, covering each validation outcome.
ODD_LINES = [
    GOOD,
    GOOD,                                                        # resend, same file
    "",                                                          # not JSON
    "{'review_id': 1}",                                          # single quotes
    GOOD + "}",                                                  # trailing brace
    GOOD[:40],                                                   # cut off
    "[1, 2]",                                                    # not an object
    '{"reviewerID": "R1", "asin": "A1", "unixReviewTime": 5}',   # no review_id
    '{"review_id": 2, "reviewerID": "R1", "asin": null, "unixReviewTime": 5}',
    '{"review_id": 3, "reviewerID": "R1", "asin": "A", "unixReviewTime": "5"}',
    '{"review_id": 4.0, "reviewerID": "R1", "asin": "A", "unixReviewTime": 5}',
    '{"review_id": 5, "reviewerID": "R1", "asin": "A", "unixReviewTime": 5, "overall": "5.0"}',
    '{"review_id": 6, "reviewerID": "R1", "asin": "A", "unixReviewTime": 5, "helpful": "2 of 3"}',
    '{"review_id": 7, "reviewerID": "R1", "asin": "A", "unixReviewTime": 5, "helpful": [1, null]}',
    '{"review_id": 8, "reviewerID": "R1", "asin": "A", "unixReviewTime": 5, "overall": 10}',
    '{"review_id": 9, "reviewerID": "R1", "asin": "A", "unixReviewTime": 5, "overall": 0.5}',
    '{"review_id": 10, "reviewerID": 7, "asin": "A", "unixReviewTime": 5}',
    '{"review_id": 11, "reviewerID": "R1", "asin": "A", "unixReviewTime": 5, "helpful": [], "extra": {"x": 1}}',
    '{"review_id": 12, "reviewerID": "R1", "asin": "A", "unixReviewTime": 5, "reviewText": "caf\\u00e9 \\"x\\""}',
    '{"review_id": 13, "reviewerID": "R1", "asin": "A", "unixReviewTime": 5, "overall": 1e0}',
    '{"review_id": true, "reviewerID": "R1", "asin": "A", "unixReviewTime": 5}',
]


@pytest.fixture()
def odd_feed(spark):
    rows = [("f1.jsonl", i + 1, T0, line) for i, line in enumerate(ODD_LINES[:12])]
    rows += [("f2.jsonl", i + 1, T0 + datetime.timedelta(days=1), line) for i, line in enumerate(ODD_LINES[12:] + [GOOD])]
    return spark.createDataFrame(rows, FEED_SCHEMA), rows


def test_outcomes_match_brute_force_on_odd_lines(spark, odd_feed):
    feed, rows = odd_feed
    want = collections.Counter((k[0], v) for k, v in outcomes(rows).items())
    got = {(r.file_name, r.outcome): r.n_lines for r in FD.validation_report(feed).collect()}
    assert got == dict(want)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_outcomes_match_brute_force_on_feed_tables(spark, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    feed = spark.read.parquet(f"{root}/review_feed.parquet")
    rows = [(r.file_name, r.line_no, r.arrived_at, r.line) for r in feed.collect()]
    want = collections.Counter((k[0], v) for k, v in outcomes(rows).items())
    got = {(r.file_name, r.outcome): r.n_lines for r in FD.validation_report(feed).collect()}
    assert got == dict(want)
    kept, _ = FD.ingest(feed)
    kept_rows = {(r.file_name, r.line_no): r for r in kept.collect()}
    assert set(kept_rows) == {k for k, v in outcomes(rows).items() if v == "valid"}
    by_key = {(r[0], r[1]): r[3] for r in rows}
    for key, row in kept_rows.items():
        obj = parse(by_key[key])
        assert row.review_id == obj["review_id"] and row.asin == obj["asin"]
        assert row.reviewText == obj.get("reviewText") and row.helpful == obj.get("helpful")
        assert (row.overall is None and obj.get("overall") is None) or row.overall == float(obj["overall"])


def test_scan_flags_lines_that_do_not_fit(spark, odd_feed):
    feed, rows = odd_feed
    got = {(r.file_name, r.line_no): r for r in scan_review_lines(feed, ["file_name", "line_no"]).collect()}
    for file_name, line_no, _, line in rows:
        reason, obj = outcome_before_resend(line)
        fits = obj is not None and reason not in ("not_json", "wrong_type")
        row = got[(file_name, line_no)]
        assert row.corrupt == (not fits), line
        if fits:
            assert row.review_id == obj.get("review_id") and row.reviewText == obj.get("reviewText")
        else:
            assert row.review_id is None and row.asin is None


def test_merge_keeps_latest_and_is_idempotent(spark):
    cols = ("review_id long, reviewerID string, asin string, reviewerName string, helpful array<int>, "
            "reviewText string, overall double, summary string, unixReviewTime long, reviewTime string, "
            "ingested_at timestamp")
    stored = spark.createDataFrame([
        (1, "r", "a", None, None, "old", 1.0, None, 5, "t", T0),
        (1, "r", "a", None, None, "old", 1.0, None, 5, "t", T0),
        (2, "r", "a", None, None, "keep", 2.0, None, 5, "t", T0)], cols)
    incoming = spark.createDataFrame([
        ("f", 1, 1, "r", "a", None, None, "new", 5.0, None, 5, "t", T0 + datetime.timedelta(days=1)),
        ("f", 2, 2, "r", "a", None, None, "tie-feed", 3.0, None, 5, "t", T0),
        ("g", 1, 2, "r", "a", None, None, "tie-later-file", 4.0, None, 5, "t", T0)],
        "file_name string, line_no long, " + cols)
    once = merge_latest(stored, incoming)
    got = {r.review_id: r.reviewText for r in once.collect()}
    assert got == {1: "new", 2: "tie-later-file"}
    twice = merge_latest(current_reviews(once), incoming)
    assert sorted(once.collect()) == sorted(twice.collect())
