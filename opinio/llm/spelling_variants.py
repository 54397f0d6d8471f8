"""Spelling variants in a corpus, found by a dictionary of trie-node pairs.

All words form one trie, all reversed words another, and every node has a
number. A word cut at any place is then a pair of numbers: the node of what
stands before the cut and the node of what stands behind it, reversed. Leaving
out one character gives a pair as well. Two words that leave out different
characters of the same pair differ by one replaced character; a word that
leaves one out and a word merely cut, with the same pair, differ by an inserted
one. So equal pairs of integers are exactly the neighbours.

A pair has at most one cut word and one word for each character of the
alphabet. No list of neighbours is ever made: every member of a pair learns how
many others there are and which of them is the most frequent.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opinio.llm.scratch import Scratch, free_memory, lists
from opinio.session import ship_package

#: Runs of a-z and U+00C0 to U+00FF in lower-cased UTF-8.
RUNS = re.compile(rb"[a-z]+(?:\xc3[\x80-\xbf][a-z]*)*|(?:\xc3[\x80-\xbf][a-z]*)+")
#: Bytes of one text that are searched at once.
PIECE = 1 << 22
#: Distinct words that a task counts before it hands the counts on.
HELD = 200_000
#: What ends a piece: a character that is part of no run.
BREAK = re.compile(rb"[\x00-\x60\x7b-\x7f]")
#: Nodes up to this depth are numbered by their characters, deeper ones by counting.
SHALLOW = 2


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter[bytes] = Counter()

    def handed_on() -> pa.RecordBatch:
        words = pa.array(list(counts), pa.binary()).cast(pa.string())
        batch = pa.RecordBatch.from_arrays([words, pa.array(list(counts.values()), pa.int64())], ["word", "n"])
        counts.clear()
        return batch

    for batch in batches:
        for text in batch.column(0):
            data = (text.as_py() or "").encode().lower()
            at = 0
            while at < len(data):
                stop = BREAK.search(data, at + PIECE)
                end = stop.end() if stop else len(data)
                counts.update(RUNS.findall(data, at, end))
                at = end
            if len(counts) > HELD:
                yield handed_on()
    yield handed_on()
    free_memory()


def count_words(docs: DataFrame, text: str = "text") -> DataFrame:
    """``word, n``: every run of the letters A-Z, a-z and U+00C0 to U+00FF with its occurrences in all texts.

    Only A-Z are lower-cased. Null and empty texts have no words.
    """
    ship_package(docs.sparkSession)
    return docs.select(F.col(text).alias("text")).mapInArrow(_count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the trie nodes on the path of every word; words come sorted, so a node's words are neighbours."""
    made, before, path = TaskContext.get().partitionId() << 40, "", []
    for batch in batches:
        paths = []
        for word in batch.column(1).to_pylist():
            path = path[:len(commonprefix([before, word])) + 1] or [0]
            for depth in range(len(path), len(word) + 1):
                if depth <= SHALLOW:
                    path.append(path[-1] << 21 | ord(word[depth - 1]) + 1)
                else:
                    made += 1
                    path.append(-made)
            before = word
            paths.append(np.array(path, np.int64))
        yield pa.RecordBatch.from_arrays([batch.column(0), lists(paths)], ["id", "nodes"])
    free_memory()


def _paths(words: DataFrame, spelling, name: str) -> DataFrame:
    """``id`` and the trie nodes of each word's beginnings, from the empty one to the whole word.

    Words that share a deeper node share their first characters, and so their task.
    """
    spelt = words.select("id", spelling.alias("spelling"))
    return (spelt.repartition(F.substring("spelling", 1, SHALLOW + 1)).sortWithinPartitions("spelling")
            .mapInArrow(_number, "id long, nodes array<long>").withColumnRenamed("nodes", name))


def group_variants(words: DataFrame, least_length: int = 5, least_count: int = 3, ratio: int = 2) -> DataFrame:
    """Attach rare spellings to the frequent words that they differ from by one character.

    ``words`` has the columns ``word`` and ``n`` (occurrences); rows that
    repeat a word count together, null words and those of fewer than
    ``least_length`` characters or ``least_count`` occurrences are left out.
    Two words are near if one inserted, deleted or replaced character turns one
    into the other. Returns one row per word: ``word``, ``form`` (its most
    frequent near word, on a tie the first in code-point order, if that occurs
    at least ``ratio`` times as often; else null), ``root`` (the last word that
    forms lead to, or the word itself), ``n``, ``n_near`` and ``form_n``.
    """
    spark = words.sparkSession
    ship_package(spark)
    scratch = Scratch(spark, "spelling-variants")
    # Ids rise in code-point order, so that ties between words are ties between numbers.
    known = scratch.keep(
        words.where(F.length("word") >= least_length).groupBy("word").agg(F.sum("n").cast("long").alias("n"))
        .where(F.col("n") >= least_count).orderBy("word").withColumn("id", F.monotonically_increasing_id()), "words")
    paths = known.join(_paths(known, F.col("word"), "ahead"), "id").join(_paths(known, F.reverse("word"), "behind"), "id")
    # "single" marks the first of equal characters in a row: leaving out any of them gives the same word.
    pairs = F.expr("""concat(
        transform(sequence(0, size(letters)), i -> named_struct(
            'ahead', ahead[i], 'behind', behind[size(letters) - i], 'cut', true, 'single', true)),
        transform(sequence(0, size(letters) - 1), i -> named_struct(
            'ahead', ahead[i], 'behind', behind[size(letters) - 1 - i], 'cut', false,
            'single', i = 0 or letters[i] <> get(letters, i - 1))))""")
    entries = paths.where("word <> ''").withColumn("letters", F.regexp_extract_all("word", F.lit("(?s)."), F.lit(0))).select(
        F.struct((-F.col("n")).alias("rank"), "id").alias("member"), F.explode(pairs).alias("p")).select("member", "p.*")
    skipped = ~F.col("cut")
    met = entries.groupBy("ahead", "behind").agg(
        F.array_sort(F.collect_list(F.when(skipped, F.struct("member", "single")))).alias("others"),
        F.max(F.when(F.col("cut"), F.col("member"))).alias("whole")).where("size(others) > 1 or (size(others) = 1 and whole is not null)")
    near = met.select(F.explode(F.expr("""concat(
        transform(others, o -> named_struct('id', o.member.id,
            'n_near', size(others) - 1 + int(o.single and whole is not null),
            'best', least(if(o.member.id = others[0].member.id, get(others, 1).member, others[0].member), if(o.single, whole, null)))),
        if(whole is null, array(), array(named_struct('id', whole.id,
            'n_near', size(filter(others, o -> o.single)),
            'best', get(filter(others, o -> o.single), 0).member))))""")).alias("m")).select("m.*")
    best = near.where("n_near > 0").groupBy("id").agg(F.sum("n_near").alias("n_near"), F.min("best").alias("best"))
    judged = scratch.keep(known.join(best, "id", "left").select(
        "id", "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(-F.col("best.rank") >= ratio * F.col("n"), F.col("best.id")).alias("form_id")), "judged")

    # Every step doubles the way that a row has gone along its forms.
    roots = scratch.keep(judged.where("form_id is not null").select("id", F.col("form_id").alias("root_id")), "roots-0")
    turn = 0
    while True:
        further = roots.select(F.col("id").alias("root_id"), F.col("root_id").alias("next"))
        turn += 1
        moved = scratch.keep(roots.join(further, "root_id", "left").select(
            "id", F.coalesce("next", "root_id").alias("root_id"), F.col("next").isNotNull().alias("moved")), f"roots-{turn}")
        scratch.drop(f"roots-{turn - 1}")
        roots = moved.drop("moved")
        if moved.where("moved").isEmpty():
            break
    form = known.select(F.col("id").alias("form_id"), F.col("word").alias("form"), F.col("n").alias("form_n"))
    root = known.select(F.col("id").alias("root_id"), F.col("word").alias("root"))
    return judged.join(roots, "id", "left").join(form, "form_id", "left").join(root, "root_id", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
