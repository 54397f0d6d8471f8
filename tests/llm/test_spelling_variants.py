"""Spelling variants against comparing all words, on words made up for the tests."""

import random
from collections import Counter

from opinio.llm import spelling_variants
from opinio.llm.spelling_variants import count_words, group_variants


def near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def all_words(counts, least_length, least_count, ratio):
    known = {w: n for w, n in counts.items() if len(w) >= least_length and n >= least_count}
    neighbours = {w: [v for v in known if near(w, v)] for w in known}
    form = {}
    for word, others in neighbours.items():
        if others:
            best = min(others, key=lambda v: (-known[v], v))
            if known[best] >= ratio * known[word]:
                form[word] = best
    rows = []
    for word in known:
        root = word
        while root in form:
            root = form[root]
        rows.append((word, form.get(word), root, known[word], len(neighbours[word]), known.get(form.get(word))))
    return sorted(rows)


def test_variants_equal_comparing_all_words(spark):
    draw = random.Random(11)
    words = {"".join(draw.choice("abé𝄞") for _ in range(draw.randrange(1, 8))) for _ in range(900)}
    rows = [(w, draw.randrange(1, 40)) for w in sorted(words)]
    rows += [("aab", 5), ("aaab", 3), ("x" * 3000, 9), ("x" * 2999, 4), (None, 7), ("", 50)]
    counts = Counter()
    for word, n in rows:
        if word is not None:
            counts[word] += n
    table = spark.createDataFrame([(*r, "x") for r in rows], "word string, n long, form string")
    for least_length in (1, 3):
        got = group_variants(table, least_length=least_length)
        assert got.columns == ["word", "form", "root", "n", "n_near", "form_n"]
        assert sorted(tuple(r) for r in got.collect()) == all_words(counts, least_length, 3, 2)
    assert group_variants(table.limit(0)).collect() == []


def test_words_of_long_and_odd_texts_are_counted_whole(spark, monkeypatch):
    monkeypatch.setattr(spelling_variants, "PIECE", 16)
    texts = ["Ärger ärger ARGER", None, "", "one-two_three4four", "a" * 5000, "日本語abc日本", "x÷y", "word " * 10_000]
    got = {r.word: r.n for r in count_words(spark.createDataFrame([(t, 1) for t in texts], "text string, n int")).collect()}
    assert got == {"Ärger": 1, "ärger": 1, "arger": 1, "one": 1, "two": 1, "three": 1, "four": 1, "a" * 5000: 1, "abc": 1,
                   "x÷y": 1, "word": 10_000}
