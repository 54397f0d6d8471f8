"""Physical-plan properties the jobs rely on at scale (checked with adaptive execution off)."""

import re
from contextlib import contextmanager

import pytest

from opinio.operators import vocabulary as voc
from opinio.plans import corpus, reports


@contextmanager
def static_plans(spark):
    previous = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        yield
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", previous)


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def shuffles(plan: str) -> list[str]:
    return [line for line in plan.splitlines() if "Exchange hashpartitioning" in line
            or "Exchange rangepartitioning" in line or "Exchange SinglePartition" in line]


@pytest.fixture()
def docs(spark, sf001):
    return corpus.neural_docs(spark, sf001)


def test_per_review_term_counts_reuse_the_review_partitioning(spark, docs):
    with static_plans(spark):
        plan = plan_of(voc.document_terms(docs, "filtered"))
    exchanges = shuffles(plan)
    assert len(exchanges) == 1 and "review_id" in exchanges[0]


def test_term_counts_of_single_rows_need_no_hash_table_of_pairs(spark, docs):
    with static_plans(spark):
        plan = plan_of(voc.document_terms(docs, "filtered", distinct_ids=True))
    assert not re.search(r"Aggregate\(keys=\[[^]]*term", plan)


def test_sequence_encoding_broadcasts_the_capped_vocabulary(spark, sf001, docs):
    vocab = corpus.vocabulary_top_k(spark, sf001)
    with static_plans(spark):
        plan = plan_of(voc.encode_tokens(docs, "filtered", vocab, voc.NEURAL_VOCAB_SIZE, keep=["split", "label"],
                                         max_len=128))
    assert "BroadcastHashJoin" in plan
    assert len(shuffles(plan)) == 1


def test_scans_read_only_the_needed_review_columns(spark, sf001):
    with static_plans(spark):
        plan = plan_of(reports.monthly_sentiment(spark, sf001))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas, plan
    for schema in schemas:
        assert "reviewText" not in schema and "summary" not in schema


def test_reviews_are_aggregated_per_product_before_the_catalogue_join(spark, sf001):
    with static_plans(spark):
        plan = plan_of(reports.brand_sentiment(spark, sf001))
    lines = plan.splitlines()
    join = next(i for i, line in enumerate(lines) if "Join" in line)
    below = "\n".join(lines[join:])
    assert "keys=[asin" in below and "max_by" in below
    assert re.search(r"HashAggregate\(keys=\[asin#\d+\]", below)


def test_copies_combine_before_the_review_shuffle(spark, sf001):
    with static_plans(spark):
        plan = plan_of(corpus.current(spark, sf001, ["review_id", "overall"]))
    assert "partial_max_by" in plan and len(shuffles(plan)) == 1
