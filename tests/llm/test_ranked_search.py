"""The best documents of every item against scoring every pair, on small texts made up for the tests."""

import math
import random
import re
from collections import Counter

import pytest

from opinio.llm import ranked_search

TERMS = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERMS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def all_pairs(docs, items, k):
    counted = [(key, Counter(terms(text))) for key, text in docs]
    counted = [(key, found) for key, found in counted if found]
    n_docs, n_terms = len(counted), sum(found.total() for _, found in counted)
    held = Counter(term for _, found in counted for term in found)
    asked = {}
    for item, text in items:
        asked.setdefault(item, set()).update(terms(text))
    rows = []
    for item, wanted in asked.items():
        scored = []
        for key, found in counted:
            m = 50 + 50 * found.total() * n_docs // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1))) * (10**9 * found[t] // (1000 * found[t] + 20 * m))
                        for t in wanted & set(found))
            if score > 0 and key is not None:
                scored.append((-score, key))
        rows += [(item, rank + 1, key, -score) for rank, (score, key) in enumerate(sorted(scored)[:k])]
    return sorted(rows, key=repr)


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(5)
    word = lambda: f"w{int(draw.paretovariate(0.5)) % 400}"
    docs = [(i, " ".join(word() for _ in range(draw.randrange(1, 80)))) for i in range(900)]
    docs += [(900 + i, docs[0][1]) for i in range(30)]
    docs += [(None, "w1 w2 w3"), (5, "w1 É W7"), (2000, None), (2001, ""), (2002, "?!"), (2003, "w3 " * 50_000)]
    items = [(i, " ".join(word() for _ in range(draw.randrange(1, 12)))) for i in range(40)]
    return docs, items + [(3, "w9 W9 É"), (None, "w1"), (None, "w2"), (50, None), (51, ""), (52, "absent")]


@pytest.mark.parametrize("block_bytes", [1 << 17, 4000])
def test_best_documents_equal_all_pairs(spark, rows, monkeypatch, block_bytes):
    docs, items = rows
    monkeypatch.setattr(ranked_search, "BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(ranked_search, "DOCS", 300)
    got = ranked_search.best_documents(spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, score int"),
                                       spark.createDataFrame([(*i, 1) for i in items], "item_id long, text string, rank int"), k=10)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted((tuple(r) for r in got.collect()), key=repr) == all_pairs(docs, items, 10)


def test_empty_tables_give_no_ranks(spark, rows):
    docs = spark.createDataFrame(rows[0], "doc_id long, text string")
    items = spark.createDataFrame(rows[1], "item_id long, text string")
    assert ranked_search.best_documents(docs.limit(0), items).collect() == []
    assert ranked_search.best_documents(docs, items.limit(0)).collect() == []


def test_bounds_leave_most_pairs_unscored(monkeypatch):
    """A hundred subjects with words of their own: an item is only compared with blocks of its subject."""
    import numpy as np

    weights = np.full(1000, 5000.0)
    items = ranked_search.Items([np.arange(10 * i, 10 * i + 10) for i in range(100)], weights)
    best, scored = ranked_search.Best(items, 5), []
    add = best.add
    monkeypatch.setattr(best, "add", lambda places, docs, scores: (scored.append(scores.size), add(places, docs, scores)))
    subject = np.random.default_rng(1).integers(0, 100, 10_000)
    terms = (subject[:, None] * 10 + np.arange(10)).ravel()
    best.search(np.arange(10_000), np.arange(10_001) * 10, terms, np.full(len(terms), 1000))
    assert sum(scored) < 0.05 * 100 * 10_000 and (best.scores == 10 * 5000 * 1000).all()
