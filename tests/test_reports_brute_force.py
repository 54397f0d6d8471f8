"""Report jobs against plain-Python versions of the same rules on the sf0.01 reviews."""

import collections
import hashlib
import math
import re

import pytest

from opinio.functions.text import ENGLISH_STOP_WORDS
from opinio.plans import reports
from opinio.plans.corpus import current

WS = re.compile(r"[ \t\n\x0b\x0c\r]")
STOP = set(ENGLISH_STOP_WORDS)


def ws_tokens(text):
    if text is None:
        return []
    low = text.lower()
    if low == "":
        return [""]
    stripped = re.sub(r"[ \t\n\x0b\x0c\r]+\Z", "", low)
    return [] if stripped == "" else WS.split(stripped)


def word_tokens(text):
    return [] if text is None else re.findall(r"[a-z0-9_]+", text.lower())


def split_of(review_id):
    bucket = int(hashlib.md5(f"42:{review_id}".encode()).hexdigest()[:8], 16) % 10000
    return "train" if bucket < 6000 else "val" if bucket < 8000 else "test"


def positive(rating):
    return math.isnan(rating) or rating >= 4


@pytest.fixture(scope="module")
def rows(spark, sf001):
    return current(spark, sf001, ["review_id", "reviewText", "overall"]).collect()


def test_term_sentiment_share(spark, sf001, rows):
    docs, pos = collections.Counter(), collections.Counter()
    for r in rows:
        if r.overall is None:
            continue
        for term in {t for t in word_tokens(r.reviewText) if t.lower() not in STOP}:
            docs[term] += 1
            pos[term] += positive(r.overall)
    want = {t: (n, pos[t]) for t, n in docs.items() if n >= 20}
    got = {r.term: (r.n_docs, r.n_positive) for r in reports.term_sentiment_share(spark, sf001).collect()}
    assert got == want


def test_oov_rate_by_split(spark, sf001, rows):
    filtered = {r.review_id: [t for t in ws_tokens(r.reviewText) if t.lower() not in STOP] for r in rows}
    counts = collections.Counter()
    for rid, toks in filtered.items():
        if split_of(rid) == "train":
            counts.update(toks)
    vocab = {t for t, _ in sorted(counts.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))[:10000]}
    want = collections.defaultdict(lambda: [0, 0, 0])
    for rid, toks in filtered.items():
        entry = want[split_of(rid)]
        entry[0] += 1
        entry[1] += len(toks)
        entry[2] += sum(t not in vocab for t in toks)
    got = {r.split: [r.n_reviews, r.n_tokens, r.n_unknown] for r in reports.oov_rate_by_split(spark, sf001).collect()}
    assert got == dict(want)


def test_sequences_and_encoding_match_python(spark, sf001, rows):
    from opinio.plans import corpus
    filtered = {r.review_id: [t for t in ws_tokens(r.reviewText) if t.lower() not in STOP] for r in rows}
    counts = collections.Counter(t for toks in filtered.values() for t in toks)
    ranked = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:10000]
    index = {t: i + 1 for i, (t, _) in enumerate(ranked)}
    encoded = {rid: [index.get(t, 0) for t in toks] for rid, toks in filtered.items()}
    got_enc = {r.review_id: r.token_ids for r in corpus.encode_tokens(spark, sf001).collect()}
    assert got_enc == encoded
    labels = {r.review_id: r.overall for r in rows}
    want_seq = {rid: (ids[:128] + [0] * 128)[:128] for rid, ids in encoded.items() if labels[rid] is not None}
    got_seq = {r.review_id: (r.token_ids, r.split) for r in corpus.sequence_dataset(spark, sf001).collect()}
    assert {k: v[0] for k, v in got_seq.items()} == want_seq
    assert all(split == split_of(rid) for rid, (_, split) in got_seq.items())
