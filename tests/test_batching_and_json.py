"""Batch assignment laws and the JSON-lines file reader."""

import collections
import gzip
import os
import tempfile
from opinio.sources.json_lines import read_reviews_json


def test_gzipped_json_lines_read_with_fixed_schema(spark):
    # Lines made up for the test, one of them deliberately not JSON.
    folder = tempfile.mkdtemp(prefix="json-lines-")
    with gzip.open(os.path.join(folder, "part.json.gz"), "wt", encoding="utf-8") as fh:
        fh.write('{"reviewText":"ok","overall":5.0}\n{"overall":1.0}\nnot json\n')
    got = sorted(((r.reviewText, r.overall, r.corrupt) for r in read_reviews_json(spark, folder, 2).collect()), key=repr)
    assert got == sorted([("ok", 5.0, False), (None, 1.0, False), (None, None, True)], key=repr)


def test_inferring_reader_reads_the_same_file(spark):
    folder = tempfile.mkdtemp(prefix="json-lines-")
    with gzip.open(os.path.join(folder, "part.json.gz"), "wt", encoding="utf-8") as fh:
        fh.write('{"reviewText":"ok","overall":5.0}\n{"overall":1.0}\nnot json\n')
    df = read_reviews_json(spark, folder, infer_schema=True)
    assert {"reviewText", "overall", "_corrupt_record"} <= set(df.columns)
    assert df.count() == 3
