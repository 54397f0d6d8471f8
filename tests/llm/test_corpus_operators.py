"""Corpus operators against brute force, round trips and held-out rows, on small texts made up for the tests."""

import hashlib
import math
import random
import re
import tempfile
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

import corpus_pipeline
from opinio.llm import (contamination, language_model, near_duplicates, outliers, packing, pseudonyms, quality_classifier,
                        quotations, toxicity, warc)
from opinio.llm.scratch import Scratch
from opinio.llm.words import mix

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def documents(spark, texts, **more):
    """Rows with a clashing extra column, to show that operators leave others alone."""
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, score string")


def made_up_texts(count, words, seed):
    draw = random.Random(seed)
    return [" ".join(f"w{draw.randrange(words)}" for _ in range(draw.randrange(1, 60))) for _ in range(count)]


def test_near_duplicates_equal_all_pairs(spark):
    draw = random.Random(3)
    texts = made_up_texts(60, 5000, 1) + [None, "", "  \n", "One two", "one TWO"]
    for base in texts[:20]:
        for _ in range(4):
            words = base.split()
            words[draw.randrange(len(words))] = "changed"
            texts.append(" ".join(words))
    texts += [texts[0]] * 50
    sets = []
    for t in texts:
        w = WORDS.findall((t or "").lower())
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 75 * len(a | b) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    got = near_duplicates.near_duplicates(documents(spark, texts)).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id, r.kept) for r in got) == [
        (i, len(s), g, i == g) for i, (s, g) in enumerate(zip(sets, group))]


def test_near_duplicates_among_pages_of_one_template(spark):
    # 84% of each page is the template, too little for a link; pages 2i and 2i + 1 of the first 120 share 2% more.
    template = [f"t{i}" for i in range(424)]
    texts = []
    for i in range(2400):
        shared = [f"s{i // 2}-{j}" for j in range(14)] if i < 120 else []
        texts.append(" ".join(template + shared + [f"o{i}-{j}" for j in range(80 - len(shared))]))
    got = {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(documents(spark, texts)).collect()}
    assert got == {i: i - i % 2 if i < 120 else i for i in range(2400)}


def test_no_link_by_common_passages_alone_is_lost(spark, monkeypatch):
    # Each set has 8 of 12 passages of 10 shingles, every one in many sets. Two sets are similar only if they share 7.
    monkeypatch.setattr(near_duplicates, "BLOCK", 100)
    chosen = [c for c in combinations(range(12), 8) if sum(c) % 12 in (0, 5)] + [tuple(range(8))] * 2
    crowded = spark.createDataFrame([(i, 80, max(i, 3)) for i in range(len(chosen))], "node long, n long, component long")
    shingles = spark.createDataFrame([(i, 100 * p + k) for i, c in enumerate(chosen) for p in c for k in range(10)], "node long, value long")
    scratch = Scratch(spark, "common-links")
    got = near_duplicates._common_links(crowded, shingles.join(crowded, "node"), scratch, 75).collect()
    expected = {(max(i, 3), j) for i, j in combinations(range(len(chosen)), 2)
                if len(set(chosen[i]) & set(chosen[j])) >= 7 and j > 3}
    assert len(expected) > 50 and sorted(map(tuple, got)) == sorted(expected)


def test_members_of_one_component_are_not_paired_again(spark):
    entries = spark.createDataFrame([(v, i, 10, 0 if i < 20 else i) for v in range(3) for i in range(22)],
                                    "value long, node long, n long, component long")
    got = near_duplicates._met(entries, 75, apart=True).collect()
    assert sorted(map(tuple, got)) == sorted([(i, j) for i in range(20) for j in (20, 21)] + [(20, 21)])


def test_near_duplicates_of_an_empty_table(spark):
    assert near_duplicates.near_duplicates(documents(spark, ["a"]).limit(0)).collect() == []


@pytest.mark.parametrize("compression", ["none", "gzip"])
def test_archives_round_trip(spark, compression):
    record = "WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
    pages = [(1, "u", "x" * 150), (2, None, "x" * 150), (3, "a\r\nb", None), (4, "é", record * 3 + "WARC/1.WARC/1.0\r\n"), (5, "u", "é\r\n\r\n")]
    path = tempfile.mkdtemp(prefix="archives-") + "/pages"
    warc.write_warc(spark.createDataFrame(pages, "page_id long, url string, html string"), path, compression)
    got = {r.record_id: r for r in warc.read_warc(spark, path).collect()}
    assert len(got) == len(pages)
    for page_id, _, html in pages:
        row, payload = got[f"<urn:page:{page_id}>"], (html or "").encode()
        assert (row.payload_bytes, row.payload_digest) == (len(payload), "sha256:" + hashlib.sha256(payload).hexdigest())
        assert row.payload == (b"" if page_id == 2 else payload)
    assert got["<urn:page:2>"].refers_to == "<urn:page:1>"


def test_pseudonyms_keep_formats_and_links(spark):
    # All personal values are made up.
    texts = ["card 4111 1111 1111 1111, born 2000-02-29", "4111111111111111 or 4111111111111112", None, "", "1.2.3.4.5 v4.0 13/13/2000",
             "from 10.20.30.40 call +1 (375) 555-4393 ann@mail.example.com"]
    got = [r.text for r in pseudonyms.pseudonymise(documents(spark, texts), "secret").orderBy("doc_id").collect()]
    card, day = re.fullmatch(r"card (\d{4} \d{4} \d{4} \d{4}), born (\d{4}-\d\d-\d\d)", got[0]).groups()
    assert card != "4111 1111 1111 1111" and day != "2000-02-29"
    assert got[1] == f"{card.replace(' ', '')} or 4111111111111112"
    assert sum(int(d) if i % 2 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(card.replace(" ", ""))) % 10 == 0
    assert got[2:5] == texts[2:5]
    assert re.fullmatch(r"from \d+\.\d+\.\d+\.\d+ call \+1 \(375\) \d{3}-\d{4} u[0-9a-f]{16}@mail\.example\.com", got[5])


def test_pseudonyms_of_numbers_with_digits_around_them(spark):
    # All personal values are made up.
    card, phone = "4111 1111 1111 1111", "212 555 0100"
    texts = [card, f"{card} 12/27", f"{card} 123", "4111111111111111 123", f"2024 {card}", f"{card} {phone}", f"{card} {card}", f"{card} 10.20.30.40",
             phone, "+44 20 7946 0958", "+33 1 23 45 67 89", "6304 1234 5678 9012 347", "1234 5678 9012 3456"]
    got = [r.text for r in pseudonyms.pseudonymise(documents(spark, texts), "secret").orderBy("doc_id").collect()]
    new, call = got[0], got[8]
    assert new != card and call != phone and call.startswith("212 ")
    assert got[1:7] == [f"{new} 12/27", f"{new} 123", new.replace(" ", "") + " 123", f"2024 {new}", f"{new} {call}", f"{new} {new}"]
    assert re.fullmatch(new + r" \d+\.\d+\.\d+\.\d+", got[7]) and "10.20.30.40" not in got[7]
    assert re.fullmatch(r"\+44 20 \d{4} \d{4}", got[9]) and re.fullmatch(r"\+33 1 \d\d \d\d \d\d \d\d", got[10])
    assert got[9] != texts[9] and got[10] != texts[10]
    assert re.fullmatch(r"6\d{3} \d{4} \d{4} \d{4} \d{3}", got[11]) and got[11] != texts[11]
    assert got[12] == texts[12]


def test_quotations_order_a_conversation(spark):
    texts = ["Hello there", "> Hello there\nGeneral answer", "> > Hello there\n> General answer\nLast word", None, "> unknown\nalone"]
    rows = spark.createDataFrame(list(enumerate(texts)), "message_id long, text string")
    got = {r.message_id: (r.parent_id, r.conversation_id, r.depth, r.text) for r in quotations.link_quotations(rows).collect()}
    assert got == {0: (None, 0, 0, "Hello there"), 1: (0, 0, 1, "General answer"), 2: (1, 0, 2, "Last word"), 3: (None, 3, 0, ""), 4: (None, 4, 0, "alone")}


def test_quoted_passages_lead_to_the_message_that_wrote_them(spark, monkeypatch):
    # Messages made up for the test: a text of two paragraphs, two answers to one of them each, and one to both.
    texts = ["First point,\non two lines.\n\nSecond point.", "> Second point.\nNo.", "> First  point,\n> on two lines.\nYes.",
             "> First point,\nAgreed.\n> second point.\nNot so.", ">" * 200_000 + " deep", "> > Second point.\n> No.\nWhy?"]
    rows = spark.createDataFrame(list(enumerate(texts)), "message_id long, text string")
    got = {r.message_id: (r.parent_id, r.conversation_id, r.depth) for r in quotations.link_quotations(rows).collect()}
    assert got == {0: (None, 0, 0), 1: (0, 0, 1), 2: (0, 0, 1), 3: (0, 0, 1), 4: (None, 4, 0), 5: (1, 0, 2)}

    draw = random.Random(4)
    lines = lambda: [f"{'> ' * draw.choice([0, 0, 1, 1, 2])}{draw.choice('abcdefgh')}" if draw.random() < 0.9 else "" for _ in range(draw.randrange(7))]
    messages = [lines() for _ in range(300)]

    def units(message, level):
        split = [(line.count(">"), line.replace("> ", "")) for line in message]
        kept = "\n".join(word if depth == level else "" for depth, word in split)
        return ({" ".join(p.split()) for p in re.split("\n\n+", kept)} | set(kept.split("\n"))) - {""}
    want = {}
    for i, message in enumerate(messages):
        votes = {}
        for depth in (0, 1):
            for unit in units(message, depth + 1):
                original = next((j for j in range(i - 1, -1, -1) if unit in units(messages[j], depth)), None)
                if original is not None:
                    votes.setdefault(original, [0, 0])[depth] += 1
        want[i] = max(votes, key=lambda j: (*votes[j], j)) if votes else None
    rows = spark.createDataFrame([(i, "\n".join(m)) for i, m in enumerate(messages)], "message_id long, text string")
    for size in (1_000_000, 300):
        monkeypatch.setattr(quotations, "RANGE_ROWS", size)
        assert {r.message_id: r.parent_id for r in quotations.link_quotations(rows).collect()} == want


def test_pseudonyms_of_extreme_dates_and_hosts(spark):
    # All personal values are made up.
    days = ["0001-01-01", "0029-12-17", "0029-12-18", "9930-03-01", "9999-12-31", "9999-01-01"]
    texts = days + ["john@müller.de", "a@b" + ".b" * 100_000]
    got = [r.text for r in pseudonyms.pseudonymise(documents(spark, texts), "secret").orderBy("doc_id").collect()]
    assert all(re.fullmatch(r"\d{4}-\d\d-\d\d", day) and day >= "0001-01-01" for day in got[:6]) and len(set(got[:6])) == 6
    assert re.fullmatch(r"u[0-9a-f]{16}@müller\.de", got[6]) and re.match(r"u[0-9a-f]{16}@b\.b", got[7])


def test_pseudonyms_of_all_first_and_last_days_are_a_permutation(spark):
    for first, days in (("0001-01-01", 10_577), ("9930-03-02", 25_507)):
        table = spark.range(days).selectExpr(f"cast(date_add(date'{first}', int(id)) as string) as text")
        new = pseudonyms.pseudonymise(table, "secret")
        assert new.exceptAll(table).isEmpty() and new.distinct().count() == days


def test_tokens_of_very_long_white_space(spark):
    import os

    from tokenizers import Tokenizer

    from opinio.llm.tokens import Encoder, read_vocabulary
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encoder, stated = Encoder(*read_vocabulary(path)), Tokenizer.from_file(path)
    for text in ("a" + " " * 12_000 + "b", "\n" * 20_000 + "x \t" + "\u00a0" * 10_500 + "y" + " " * 11_000, " " * 9_999 + "<", "é 12  z"):
        assert encoder.ids(text, 0).tolist() == [*stated.encode(text, add_special_tokens=False).ids, 0]
    assert encoder.ids(" " * 1_000_000 + "a", 0)[-2:].tolist() == encoder.ids(" a", 0).tolist()


def test_packing_places_every_piece_once(spark):
    draw = random.Random(5)
    lengths = [draw.randrange(1, 65) for _ in range(500)] + [64] * 40
    pieces = spark.createDataFrame([(i, 0, n) for i, n in enumerate(lengths)], "doc_id long, start long, length long")
    got = packing.pack(pieces, 64).collect()
    assert sorted(r.length for r in got) == sorted(lengths)
    ends = Counter()
    for r in sorted(got, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends[r.sequence_id]
        ends[r.sequence_id] += r.length
    room = []
    for length in sorted(lengths, reverse=True):  # first fit, piece by piece
        at = next((i for i, free in enumerate(room) if free >= length), len(room))
        room[at:at + 1] = [(room[at] if at < len(room) else 64) - length]
    assert max(ends.values()) <= 64 and len(ends) <= 1.05 * len(room)
    assert packing.pack(pieces.limit(0), 64).collect() == []


def test_automaton_equals_scanning_for_every_window():
    draw = random.Random(1)
    for _ in range(400):
        window, kinds = draw.choice([2, 3, 4]), draw.choice([2, 3, 5])
        items = {str(i): [draw.randrange(kinds) for _ in range(draw.randrange(1, 9))] for i in range(draw.randrange(1, 6))}
        words, hit, found = [draw.randrange(kinds) for _ in range(25)], set(), set()
        for at, length, names in contamination.SuffixAutomaton(items, window).matches(words):
            hit |= set(range(at + 1 - length, at + 1))
            found |= names
        expected, names = set(), set()
        for name, item in items.items():
            size = min(window, len(item))
            for passage in (item[i:i + size] for i in range(len(item) - size + 1)):
                for i in range(len(words) - size + 1):
                    if words[i:i + size] == passage:
                        expected |= set(range(i, i + size))
                        names.add(name)
        assert (hit, found) == (expected, names)


def test_contamination_of_odd_rows(spark):
    item = " ".join(f"word{i}" for i in range(20))
    benchmark = spark.createDataFrame([(1, item), (1, None), (2, "")], "item_id long, text string")
    docs = documents(spark, ["Before, " + item.upper() + " after", None, "", item[:40]])
    got = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in contamination.mark_contamination(docs, benchmark).collect()}
    assert got == {0: (22, 20, ["1"]), 1: (0, 0, []), 2: (0, 0, []), 3: (len(item[:40].split()), 0, [])}


def test_pipeline_removes_benchmark_passages(spark):
    item, other = (" ".join(f"{kind}{i}" for i in range(60)) for kind in ("word", "é"))
    folder = tempfile.mkdtemp(prefix="benchmark-")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    nested = item[:item.index("word30")] + item + " " + item[item.index("word30"):]
    filler = " ".join(f"é{i}" for i in range(3000))
    rows = [(1, f"{filler} {item}. {other}", 0), (None, item, 0), (2, item, 0), (2, other, 0), (3, None, 0), (4, f"{filler} {nested} end", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long")
    got = {(r.doc_id, r.text, r.n_chars) for r in corpus_pipeline.without_benchmarks(spark, docs, folder).collect()}
    kept = [(1, f"{filler} . {other}"), (2, other), (3, None), (4, f"{filler}  end")]
    assert {(k, t and " ".join(t.split())) for k, t, _ in got} == {(k, t and " ".join(t.split())) for k, t in kept}
    assert all(n == (t and len(t)) for _, t, n in got)


def test_statistics_and_outliers(spark):
    texts = ["plain words of a text " + t for t in made_up_texts(300, 5000, 8)] + ["# % & | " * 40 + " ".join(map(str, range(40))), None, "a\na\nb"]
    docs = spark.createDataFrame([(i, t, None, "s") for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string")
    got = {r.doc_id: r for r in outliers.judge_quality(docs).collect()}
    assert len(got) == len(texts) and (got[302].n_words, got[302].n_dup_lines) == (3, 1) and got[301].n_words == 0
    kept = [got[i].kept for i in range(300) if not got[i].base_failed]
    assert sum(kept) >= 0.97 * len(kept) and not got[300].kept


def test_outliers_in_a_source_with_a_third_of_junk(spark):
    # Junk has symbols in three of ten words.
    texts = [" ".join(f"w{i}x{j}" + "#" * (i % 3 == 0 and j % 10 < 3) for j in range(40 + i % 7)) for i in range(300)]
    docs = spark.createDataFrame([(i, t, "en", "s") for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string")
    assert {r.doc_id for r in outliers.judge_quality(docs).where("kept").collect()} == {i for i in range(300) if i % 3}


def test_classifiers_on_held_out_rows(spark):
    texts = [t + (". You gribble thing." if i % 3 == 0 else ".") for i, t in enumerate(made_up_texts(600, 300, 4))]
    docs = documents(spark, texts + [None, ""])
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(400)] + [(None, 1), (601, None)], "doc_id long, label int")
    for fit, score in ((toxicity.fit_toxicity, toxicity.score_toxicity), (quality_classifier.fit_quality, quality_classifier.score_quality)):
        got = {r.doc_id: r.result for r in score(docs, fit(docs, labels), to="result").collect()}
        assert len(got) == 602 and all(0 <= p <= 1 for p in got.values())
        assert sum((got[i] >= 0.5) == (i % 3 == 0) for i in range(400, 600)) >= 180


def test_base_likelihood_equals_counting(spark):
    texts = made_up_texts(80, 30, 6) + [None, "", "Never seen"]
    held = {i for i in range(len(texts)) if i % 7 == 2} | {82}
    rows = spark.createDataFrame([(i, t, i in held) for i, t in enumerate(texts)], "doc_id long, text string, held_out boolean")
    tokens = [WORDS.findall((t or "").lower()) + [None] for t in texts]
    seen = Counter(w for i, t in enumerate(tokens) if i not in held for w in t)
    total, kinds = sum(seen.values()), len(seen)
    for r in language_model.score_likelihood(rows).collect():
        own = tokens[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(seen[w] > 0 for w in own), total)
        assert math.isclose(r.base_score, sum(math.log10((seen[w] + 1) / (total + kinds + 1)) for w in own), abs_tol=1e-6)
        assert r.score < 0


def test_network_learns_from_every_document(spark):
    # Both tables have the same word counts; only the order of words in some of 8,000 documents differs.
    scores = []
    for step in (1, -1):
        texts = [" ".join(f"w{(i + j) % 50}" for j in range(8)) for i in range(8000)]
        late = mix(np.arange(8000, dtype=np.uint64)) > np.uint64(3 << 62)
        texts = [" ".join(t.split()[::step]) if last else t for t, last in zip(texts, late)]
        rows = spark.createDataFrame([(i, t, False) for i, t in enumerate(texts)] + [(8000, "w1 w2 w3", True)], "doc_id long, text string, held_out boolean")
        scores.append(language_model.score_likelihood(rows).where("held_out").first())
    assert scores[0].base_score == scores[1].base_score and scores[0].score != scores[1].score
