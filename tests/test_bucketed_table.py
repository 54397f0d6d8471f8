"""Reviews stored in buckets: a merge rewrites what it changes and takes effect as a whole."""

import datetime
import json
import os
import tempfile

import pytest

from opinio.plans.feed import review_store, upsert_reviews
from opinio.sources.bucketed_table import BucketedTable
from opinio.sources.tables import FEED_SCHEMA, REVIEWS_SCHEMA

NOON = datetime.datetime(2014, 1, 1, 12)


def tables(spark, reviews, lines, day):
    """A folder with made-up reviews and one delivered file of made-up lines."""
    folder = tempfile.mkdtemp(prefix="tables-")
    spark.createDataFrame([(i, "r", "a", None, [1, 2], text, 5.0, None, 0, "01 1, 1970", NOON) for i, text in reviews],
                          REVIEWS_SCHEMA).write.parquet(f"{folder}/reviews.parquet")
    arrived = NOON + datetime.timedelta(days=day)
    rows = [(f"file-{day}", i + 1, arrived, line if isinstance(line, str) else json.dumps(
        {"review_id": line[0], "reviewerID": "r", "asin": "a", "unixReviewTime": 0, "reviewText": line[1]})) for i, line in enumerate(lines)]
    spark.createDataFrame(rows, FEED_SCHEMA).write.parquet(f"{folder}/review_feed.parquet")
    return folder


def texts(df):
    return {r.review_id: r.reviewText for r in df.collect()}


@pytest.fixture
def store():
    return os.path.join(tempfile.mkdtemp(prefix="store-"), "reviews")


def test_a_merge_rewrites_only_the_buckets_it_changes(spark, store):
    reviews = [(i, f"text {i}") for i in range(300)]
    first = tables(spark, reviews, [(1000, "new")], 1)
    want = dict(reviews) | {1000: "new"}
    assert texts(upsert_reviews(spark, first, store)) == want
    table = review_store(spark, first, store)
    before = table.manifest()
    assert len(before) > 50 and table.version() == 1

    second = tables(spark, reviews, [(7, "seven again"), "not json"], 2)
    assert texts(upsert_reviews(spark, second, store)) == want | {7: "seven again"}
    after = table.manifest()
    assert table.version() == 2 and sum(before[b] != after[b] for b in before) == 1

    for repeated in (second, first, tables(spark, reviews, ["not json", ""], 3)):
        assert texts(upsert_reviews(spark, repeated, store)) == want | {7: "seven again"}
    assert table.version() == 2 and table.manifest() == after
    assert texts(table.read(version=1)) == want


def test_readers_never_see_an_unfinished_change(spark, store):
    table = BucketedTable(spark, store, REVIEWS_SCHEMA, "review_id", buckets=4)
    assert table.version() == 0 and table.read().count() == 0
    rows = spark.read.parquet(tables(spark, [(i, "a") for i in range(20)], [], 1) + "/reviews.parquet")
    assert table.replace(rows) == 1
    # What a writer leaves that stops before its manifest is committed: data files and an empty version folder.
    rows.limit(3).write.parquet(f"{store}/data/unfinished/_bucket=0")
    os.makedirs(f"{store}/versions/000002")
    assert table.version() == 1 and table.read().count() == 20
    assert table.replace(rows.filter("review_id > 9")) == table.version() == 3
    assert table.read().count() == 10 and table.read(version=1).count() == 20


def test_a_bucket_can_become_empty(spark, store):
    table = BucketedTable(spark, store, REVIEWS_SCHEMA, "review_id", buckets=4)
    rows = spark.read.parquet(tables(spark, [(i, "a") for i in range(20)], [], 1) + "/reviews.parquet")
    table.replace(rows)
    in_zero = rows.filter(table.bucket() == 0).count()
    table.replace(rows.limit(0), {0})
    assert in_zero and table.read().count() == 20 - in_zero and 0 not in table.manifest()
