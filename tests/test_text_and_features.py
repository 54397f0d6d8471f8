"""Tokenisers, stop words, labels, splits and vocabulary features on small hand-made tables."""

import math

import pytest
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import functions as F

from opinio.functions.labels import label_keep_null, label_null_negative
from opinio.functions.splits import TRAIN_VAL_TEST, hash_bucket, split_of
from opinio.functions.text import ENGLISH_STOP_WORDS, remove_stop_words, tokenize_regex, tokenize_whitespace
from opinio.operators import vocabulary as voc

# Review texts made up for the test, one per tokeniser edge case.
TOKEN_CASES = [
    ("Great  fit!", ["great", "", "fit!"], ["great", "fit"]),
    (" lead", ["", "lead"], ["lead"]),
    ("trail  ", ["trail"], ["trail"]),
    ("", [""], []),
    (" ", [], []),
    ("a\tb\nc", ["a", "b", "c"], ["a", "b", "c"]),
    ("It isn't good", ["it", "isn't", "good"], ["it", "isn", "t", "good"]),
    ("Café 5W-30 a_b", ["café", "5w-30", "a_b"], ["caf", "5w", "30", "a_b"]),
    ("x\r\n\x0b\x0cy", ["x", "", "", "", "y"], ["x", "y"]),
    (None, [], []),
]


def test_tokenisers_edge_cases(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _, _) in enumerate(TOKEN_CASES)], "i int, text string")
    got = {r.i: (r.ws, r.rx) for r in df.select(
        "i", tokenize_whitespace(F.col("text")).alias("ws"), tokenize_regex(F.col("text")).alias("rx")).collect()}
    for i, (_, ws, rx) in enumerate(TOKEN_CASES):
        assert got[i] == (ws, rx), TOKEN_CASES[i]


def test_stop_words_match_spark_default(spark):
    assert len(ENGLISH_STOP_WORDS) == 181
    assert list(ENGLISH_STOP_WORDS) == StopWordsRemover.loadDefaultStopWords("english")


def test_stop_word_removal_keeps_order_repeats_and_punctuation(spark):
    df = spark.createDataFrame([(["not", "a", "good", "fit", "good", "the,", "", "The"],), ([],)], "t array<string>")
    got = [r.f for r in df.select(remove_stop_words(F.col("t")).alias("f")).collect()]
    assert got == [["good", "fit", "good", "the,", ""], []]


def test_labels_both_null_policies(spark):
    df = spark.createDataFrame([(3.9,), (4.0,), (None,), (float("nan"),), (1.0,)], "overall double")
    rows = df.select(label_keep_null(F.col("overall")).alias("a"), label_null_negative(F.col("overall")).alias("b")).collect()
    assert [(r.a, r.b) for r in rows] == [(0.0, 0.0), (1.0, 1.0), (None, 0.0), (1.0, 1.0), (0.0, 0.0)]


def test_split_is_partition_independent_and_complete(spark):
    ids = spark.range(0, 5000).withColumnRenamed("id", "review_id")
    one = ids.repartition(1).select("review_id", split_of(hash_bucket(F.col("review_id")), TRAIN_VAL_TEST).alias("s"))
    many = ids.repartition(7).select("review_id", split_of(hash_bucket(F.col("review_id")), TRAIN_VAL_TEST).alias("s"))
    assert sorted(one.collect()) == sorted(many.collect())
    counts = dict(one.groupBy("s").count().collect())
    assert set(counts) == {"train", "val", "test"} and sum(counts.values()) == 5000
    assert 0.55 < counts["train"] / 5000 < 0.65


# A tiny corpus of review texts made up for the test.
MINI = [(1, "Great wipers, great fit"), (2, "Great  price"), (3, "Not a good fit"),
        (4, "It isn't good"), (5, ""), (6, "Café 5W-30 oil")]


@pytest.fixture()
def mini_docs(spark):
    df = spark.createDataFrame(MINI, "review_id long, text string")
    return df.select("review_id", remove_stop_words(tokenize_regex(F.col("text"))).alias("filtered"))


def test_mini_corpus_vocabulary_tfidf_and_sequences(spark, mini_docs):
    doc_terms = voc.document_terms(mini_docs, "filtered")
    vocab = voc.fit_vocabulary(doc_terms, 3)
    assert [(r.term, r.term_id, r.term_count, r.doc_freq) for r in vocab.orderBy("term_id").collect()] == [
        ("great", 0, 3, 2), ("fit", 1, 2, 2), ("good", 2, 2, 2)]
    idf = voc.idf_weights(vocab, mini_docs.select(F.count("*")).scalar())
    assert all(abs(r.idf - math.log(7 / 3)) < 1e-12 for r in idf.collect())
    tfidf = voc.tfidf(voc.term_counts(doc_terms, vocab, 3), idf, 3)
    got = {(r.review_id, r.term_id): round(r.tfidf, 6) for r in tfidf.collect()}
    assert got == {(1, 0): 1.694596, (1, 1): 0.847298, (2, 0): 0.847298, (3, 1): 0.847298,
                   (3, 2): 0.847298, (4, 2): 0.847298}
    enc = voc.encode_tokens(mini_docs, "filtered", vocab, 3)
    padded = enc.select("review_id", "token_ids", voc.pad_truncate(F.col("token_ids"), 3).alias("seq"))
    got = {r.review_id: (r.token_ids, r.seq) for r in padded.collect()}
    assert got == {1: ([1, 0, 1, 2], [1, 0, 1]), 2: ([1, 0], [1, 0, 0]), 3: ([3, 2], [3, 2, 0]),
                   4: ([0, 3], [0, 3, 0]), 5: ([], [0, 0, 0]), 6: ([0, 0, 0, 0], [0, 0, 0])}


def test_vocabulary_tie_break_does_not_depend_on_partitioning(spark):
    rows = [(i, [f"t{(i * 7 + j) % 50}" for j in range(5)]) for i in range(400)]
    df = spark.createDataFrame(rows, "review_id long, filtered array<string>")
    a = voc.fit_vocabulary(voc.document_terms(df.repartition(1), "filtered"), 17).orderBy("term_id").collect()
    b = voc.fit_vocabulary(voc.document_terms(df.repartition(9), "filtered"), 17).orderBy("term_id").collect()
    assert a == b and len(a) == 17
    counts = {}
    for _, toks in rows:
        for t in toks:
            counts[t] = counts.get(t, 0) + 1
    want = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:17]
    assert [(r.term, r.term_count) for r in a] == want


def test_terms_are_counted_per_row_or_per_id(spark):
    # Made up for the test: an id that comes twice, an empty text and a null term.
    rows = [(1, ["b", "a", "b", None]), (1, ["a"]), (2, []), (None, ["c", "c"])]
    docs = spark.createDataFrame(rows, "review_id long, filtered array<string>")
    per_row = sorted(map(tuple, voc.document_terms(docs, "filtered", distinct_ids=True).collect()), key=str)
    assert per_row == sorted([(1, None, 1), (1, "a", 1), (1, "b", 2), (1, "a", 1), (None, "c", 2)], key=str)
    per_id = sorted(map(tuple, voc.document_terms(docs, "filtered").collect()), key=str)
    assert per_id == sorted([(1, None, 1), (1, "a", 2), (1, "b", 2), (None, "c", 2)], key=str)
