"""Derived-table storage: reuse after a committed write, new keys for changed inputs, idempotent merges."""

import os
import shutil
import tempfile

from opinio.plans import feed
from opinio.session import job_dir, stored_table


def test_stored_table_is_built_once(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="stored-"), "t")
    calls = []

    def build():
        calls.append(1)
        return spark.range(5)

    assert stored_table(spark, path, build).count() == 5
    assert stored_table(spark, path, build).count() == 5
    assert len(calls) == 1


def test_changed_inputs_get_a_new_folder(spark, sf0001):
    copy = os.path.join(tempfile.mkdtemp(prefix="tables-"), "tables")
    os.makedirs(copy)
    for name in ("products.parquet", "training_runs.parquet"):
        shutil.copyfile(os.path.join(sf0001, name), os.path.join(copy, name))
    before = job_dir(spark, "any_job", copy)
    assert job_dir(spark, "any_job", copy) == before
    shutil.copyfile(os.path.join(copy, "products.parquet"), os.path.join(copy, "extra.parquet"))
    assert job_dir(spark, "any_job", copy) != before


def test_upsert_twice_gives_the_same_table(spark, sf0001):
    first = sorted(map(tuple, feed.upsert_reviews(spark, sf0001).collect()), key=repr)
    second = sorted(map(tuple, feed.upsert_reviews(spark, sf0001).collect()), key=repr)
    assert first == second and len(first) > 0


def test_a_change_that_keeps_the_size_gets_a_new_folder(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="tables-")
    path = os.path.join(folder, "products.parquet")
    shutil.copyfile(os.path.join(sf0001, "products.parquet"), path)
    before = job_dir(spark, "any_job", folder)
    os.utime(path, (1, 1))
    assert job_dir(spark, "any_job", folder) != before


def test_other_settings_get_a_new_result(spark, sf0001):
    from opinio.plans import corpus
    few = corpus.featurize_corpus(spark, sf0001, k=50).select("term_id").distinct().count()
    assert few <= 50 < corpus.featurize_corpus(spark, sf0001).select("term_id").distinct().count()


def test_a_store_remembers_earlier_deliveries(spark, sf0001):
    store = tempfile.mkdtemp(prefix="store-") + "/reviews"
    first = {r.review_id for r in feed.upsert_reviews(spark, sf0001, store).select("review_id").collect()}
    later = tempfile.mkdtemp(prefix="tables-")
    shutil.copyfile(os.path.join(sf0001, "reviews.parquet"), os.path.join(later, "reviews.parquet"))
    spark.read.parquet(f"{sf0001}/review_feed.parquet").limit(1).write.parquet(f"{later}/review_feed.parquet")
    assert first <= {r.review_id for r in feed.upsert_reviews(spark, later, store).select("review_id").collect()}
