"""The streaming ingest equals the batch ingest, across a stop and restart."""

import datetime
import glob
import hashlib
import os
import shutil
import tempfile

from pyspark.sql import functions as F

from feed_rules import outcomes
from opinio.operators import feed as FD
from opinio.sources.tables import FEED_SCHEMA
from opinio.streaming import feed_stream as FS

T0 = datetime.datetime(2013, 3, 1)


def _line(rid, text, rating=5.0, day=1362096000):
    return ('{"review_id": %d, "reviewerID": "R", "asin": "A", "unixReviewTime": %d, "overall": %s, '
            '"reviewText": "%s"}' % (rid, day, rating, text))


def test_stream_matches_batch_after_restart(spark):
    # Deliveries made up for the test: repeats inside and across files, bad lines and a late line.
    files = [
        [_line(1, "great"), _line(2, "junk", 1.0), _line(1, "great"), "not json"],
        [_line(1, "great"), _line(3, "ok", 4.0), '{"review_id": "x"}'],
        [_line(2, "junk", 1.0), _line(4, "late", 2.0, day=1262304000), _line(5, "great great")],
    ]
    rows = [(f"d{i}", n + 1, T0 + datetime.timedelta(days=i), line)
            for i, lines in enumerate(files) for n, line in enumerate(lines)]
    feed = spark.createDataFrame(rows, FEED_SCHEMA)
    work = tempfile.mkdtemp(prefix="stream-test-")
    landing, out, ckpt = (os.path.join(work, d) for d in ("landing", "out", "ckpt"))
    os.makedirs(landing)

    def land(i):
        part = os.path.join(work, f"part{i}")
        feed.filter(F.col("file_name") == f"d{i}").coalesce(1).write.parquet(part)
        dst = os.path.join(landing, f"{i:03d}.parquet")
        shutil.copyfile(glob.glob(os.path.join(part, "part-*.parquet"))[0], dst)
        stamp = (T0 + datetime.timedelta(days=i)).timestamp()
        os.utime(dst, (stamp, stamp))

    scorer = FS.lexicon_scorer({"great": 1.0, "junk": -1.0}, -0.5)
    land(0)
    FS.run_feed_stream(FS.read_feed_stream(spark, landing), out, ckpt, scorer)
    land(1)
    land(2)
    FS.run_feed_stream(FS.read_feed_stream(spark, landing), out, ckpt, scorer)

    streamed = FS.ingested_reviews(spark, out)
    batch, _ = FD.ingest(feed)
    assert sorted(streamed.select(*batch.columns).collect()) == sorted(batch.collect())
    valid = {k for k, v in outcomes(rows).items() if v == "valid"}
    assert {(r.file_name, r.line_no) for r in streamed.collect()} == valid
    preds = {(r.file_name, r.line_no): (r.logit, r.prediction) for r in FS.stream_predictions(spark, out).collect()}
    assert preds[("d2", 3)] == (1.5, 1.0) and preds[("d0", 2)] == (-1.5, 0.0)
    daily = {r.review_day: (r.n_reviews, r.n_positive) for r in FS.daily_counts(spark, out).collect()}
    assert daily == {datetime.date(2013, 3, 1): (4, 3)}
    # What earlier batches kept is in the state, not in a table that later ones read.
    assert sorted(os.listdir(out)) == ["daily", "lines", "predictions", "quarantine", "reviews"]
    bad = {(r.file_name, r.line_no): r.reason for r in spark.read.parquet(f"{out}/quarantine").collect()}
    assert bad == {("d0", 4): "not_json", ("d1", 3): "missing_field"}


def test_small_deliveries_share_a_batch(spark):
    # Deliveries made up for the test; the last one repeats a line of an earlier delivery with a smaller line number.
    work = tempfile.mkdtemp(prefix="stream-small-")
    landing, out = os.path.join(work, "landing"), os.path.join(work, "out")
    os.makedirs(landing)
    rows = [(f"d{i}", 5 - i, T0 + datetime.timedelta(days=i), _line(i % 4, "great")) for i in range(5)]
    for i, row in enumerate(rows):
        spark.createDataFrame([row], FEED_SCHEMA).coalesce(1).write.parquet(os.path.join(work, f"part{i}"))
        dst = os.path.join(landing, f"{i}.parquet")
        shutil.copyfile(glob.glob(os.path.join(work, f"part{i}", "part-*.parquet"))[0], dst)
        os.utime(dst, (row[2].timestamp(), row[2].timestamp()))
    FS.run_feed_stream(FS.read_feed_stream(spark, landing), out, os.path.join(work, "ckpt"))
    assert os.listdir(os.path.join(out, "reviews")) == ["batch_id=0"]
    assert {(r.file_name, r.line_no) for r in FS.ingested_reviews(spark, out).collect()} == {("d0", 5), ("d1", 4), ("d2", 3), ("d3", 2)}


def test_fresh_stream_refuses_a_folder_with_other_files(spark):
    import pytest

    work = tempfile.mkdtemp(prefix="stream-guard-")
    landing, out = os.path.join(work, "landing"), os.path.join(work, "out")
    os.makedirs(landing)
    os.makedirs(out)
    open(os.path.join(out, "someone_elses.txt"), "w").close()
    with pytest.raises(ValueError):
        FS.run_feed_stream(FS.read_feed_stream(spark, landing), out, os.path.join(work, "ckpt"))
    assert os.path.exists(os.path.join(out, "someone_elses.txt"))


def test_digests_need_no_check_of_the_lines(spark):
    # Lines made up for the test; one of them fails the checks.
    lines = [_line(1, "great"), _line(1, "great"), "not json"]
    feed = spark.createDataFrame([("d", n, T0, line) for n, line in enumerate(lines)], FEED_SCHEMA)
    checked = FS.with_new_digests(feed)
    new = [r.digest for r in checked.filter("new").collect()]
    assert sorted(new) == sorted(hashlib.sha256(line.encode()).hexdigest() for line in set(lines))
    assert [r.line_no for r in FS.first_copies(checked).collect()] == [0]
