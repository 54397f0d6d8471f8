"""The dense core of the reviews against dropping single reviews in plain Python."""

import os
from collections import Counter

import pytest

from opinio.plans.corpus import current, five_core_reviews
from opinio.session import job_dir
from opinio.sources.json_lines import read_reviews_json


@pytest.mark.parametrize("folder,k", [("sf0.01", 5), ("odd", 3), ("sf0.001", 1000)])
def test_core_equals_dropping_reviews_one_by_one(spark, folder, k):
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    left = {r.review_id: (r.reviewerID, r.asin) for r in current(spark, tables_dir, ["review_id", "reviewerID", "asin"]).collect()}
    while True:
        reviewers, products = Counter(r for r, _ in left.values()), Counter(p for _, p in left.values())
        weak = next((i for i, (r, p) in left.items() if reviewers[r] < k or products[p] < k), None)
        if weak is None:
            break
        left = {i: pair for i, pair in left.items() if reviewers[pair[0]] >= k and products[pair[1]] >= k}
    got = five_core_reviews(spark, tables_dir, k).collect()
    assert {r.review_id: (r.reviewerID, r.asin, r.n_by_reviewer, r.n_of_product) for r in got} == {
        i: (r, p, reviewers[r], products[p]) for i, (r, p) in left.items()}
    assert len(got) == len(left)
    if left:
        written = read_reviews_json(spark, f"{job_dir(spark, 'core_reviews', tables_dir, k)}/json")
        assert {(r.review_id, r.reviewText) for r in written.collect()} == {(r.review_id, r.reviewText) for r in got}
