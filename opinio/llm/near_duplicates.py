"""Near-duplicate documents through bottom-k sketches of their word shingles.

One hash function orders all shingles; a document's sketch is its ``SKETCH``
smallest hashes. Documents that retain the same value meet in its inverted
list, the union of two sketches estimates their similarity, and the full
shingle sets confirm every link exactly.

Values that more than ``SHORT`` documents retain come from passages that many
documents share. Lists are kept for each document's ``LISTED`` smallest other
values, so no list is long. Of the values that two similar documents have
besides common passages they share at least about 45%, unless both are made
largely of such passages, so the chance to meet in no list is below 1e-6.

"Crowded" documents, made largely of such passages or belonging to a large
group of near copies, also meet in lists of two neighbouring values, of which
each keeps the ``PAIRED`` smallest by hash. A long list does not produce all its
pairs: each member meets leaders of its size, which joins most of a large group.

Two exact steps find what is still apart among crowded documents. Those that
share any shingle, sketched or not, that at most ``SHORT`` of them hold are
compared. Similar documents without such a shingle in common consist mostly of
common ones; all that can be similar by these alone are compared block by block.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opinio.llm.components import connected_components
from opinio.llm.scratch import Scratch, lists, map_batches
from opinio.llm.words import mix, shingle_sets, text_slices
from opinio.operators.safety import bounded_broadcast

SKETCH = 64
LISTED = 24
SHORT = 30
#: A document is crowded if less than this share of its sketch is its own text.
OWN_TEXT = 0.625
#: Pairs of neighbouring sketch values by which a crowded document is listed.
PAIRED = 16
#: Documents, and shingles of theirs, that one task compares with as many others.
BLOCK = 1000
BLOCK_SHINGLES = 4_000_000
#: Shingles whose holders are compared in one matrix product.
COLUMNS = 2048
#: Accepted chance that the estimate rejects a pair at the required similarity.
MISS = 1e-6


def least_shared(similarity: float, size: int = SKETCH, miss: float = MISS) -> int:
    """Fewest common values in a union sketch that a pair at ``similarity`` has but for a chance of ``miss``."""
    below = 0.0
    for shared in range(size + 1):
        below += comb(size, shared) * similarity**shared * (1 - similarity)**(size - shared)
        if below > miss:
            return shared
    return size


def _sketch_batch(shingle_words: int):
    def sketch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for a, b in text_slices(batch.column(1)):
            sets = shingle_sets(batch.column(1)[a:b], shingle_words)
            spread = [mix(s) for s in sets]
            yield pa.RecordBatch.from_arrays([
                batch.column(0)[a:b],
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array(np.array([np.bitwise_xor.reduce(s) for s in spread], np.uint64).view(np.int64)),
                pa.array(np.array([s.sum(dtype=np.uint64) for s in spread], np.uint64).view(np.int64)),
                lists([np.sort(s.view(np.int64))[:SKETCH] for s in spread]),
            ], ["doc_id", "n_shingles", "set_a", "set_b", "sketch"])
    return sketch


def _set_batch(shingle_words: int):
    def full(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for a, b in text_slices(batch.column(1)):
            yield pa.RecordBatch.from_arrays(
                [batch.column(0)[a:b], lists(shingle_sets(batch.column(1)[a:b], shingle_words))], ["node", "shingles"])
    return full


def _met(entries: DataFrame, percent: int, apart: bool = False) -> DataFrame:
    """Pairs of documents in the lists of ``entries`` (value, node, n), each of at most ``SHORT`` documents.

    With ``apart``, only pairs of different components (column ``component``): a large group of near copies, already
    joined, would otherwise give nearly all pairs of its members again.
    """
    members = entries.groupBy("value").agg(F.array_sort(F.collect_list(
        F.struct("node", "n", *["component"] * apart))).alias("members")).where("size(members) > 1")
    similar = f"100 * least(a.n, b.n) >= {percent} * greatest(a.n, b.n)"
    if apart:
        members = members.where("exists(members, b -> b.component <> members[0].component)")
        similar = f"a.component <> b.component and {similar}"
    return (members.select("members", F.posexplode("members").alias("at", "a"))
            .select("a", F.explode(F.expr(f"filter(slice(members, at + 2, {SHORT}), b -> {similar})")).alias("b"))
            .select(F.col("a.node").alias("left"), F.col("b.node").alias("right")).distinct())


def _neighbour_lists(crowded: DataFrame) -> DataFrame:
    """Lists (value, node, n, common, size) of crowded documents that retain the same two neighbouring values."""
    entries = crowded.select("node", "n", "common", F.explode(F.expr(
        "slice(array_sort(if(size(sketch) < 2, sketch, transform(sequence(1, size(sketch) - 1), "
        f"i -> xxhash64(sketch[i - 1], sketch[i])))), 1, {PAIRED})")).alias("value"))
    return entries.join(entries.groupBy("value").agg(F.count("*").alias("size")).where("size > 1"), "value")


def _leader_pairs(lists: DataFrame, percent: int, leaders: list[Column]) -> DataFrame:
    """Pairs of different components in ``lists``: each member meets only those that come first by one of ``leaders``."""
    # Sets of sizes in one class or in neighbouring classes cover every pair that can be similar enough.
    lists = lists.withColumn("class", F.floor(F.log(F.col("n")) / float(np.log(100 / percent))))
    first = lists.groupBy("value", "class").agg(F.array_distinct(F.array(*(
        F.min_by(F.struct("n", "node", "component"), F.struct(by, "node")) for by in leaders))).alias("leaders"))
    near = first.select("value", "leaders", F.explode(F.array(F.col("class") - 1, F.col("class"), F.col("class") + 1)).alias("class"))
    near = near.groupBy("value", "class").agg(F.flatten(F.collect_list("leaders")).alias("leaders"))
    # A member meets the same leaders in many of its lists: they are gathered per member, and each pair is made once.
    met = lists.join(near, ["value", "class"]).select("node", F.expr(
        f"transform(filter(leaders, a -> a.component <> component and 100 * least(a.n, n) >= {percent} * greatest(a.n, n)), a -> a.node)").alias("met"))
    return (met.where("size(met) > 0").groupBy("node").agg(F.array_distinct(F.flatten(F.collect_set("met"))).alias("met"))
            .select("node", F.explode("met").alias("other"))
            .select(F.least("other", "node").alias("left"), F.greatest("other", "node").alias("right")).distinct())


def _rare_pairs(holders: DataFrame, percent: int) -> DataFrame:
    """Pairs of different components that share a shingle of at most ``SHORT`` documents of ``holders``."""
    rare = holders.groupBy("value").agg(F.count("*").alias("held")).where(F.col("held") <= SHORT).select("value")
    return _met(holders.join(rare, "value"), percent, apart=True)


def _block_links(percent: int):
    def links(rows: pa.Table) -> pa.Table:
        """Different components with similar documents, one in the first block of ``rows`` and one in the last."""
        block, n, component = (rows[c].to_numpy() for c in ("block", "n", "component"))
        sizes = pc.list_value_length(rows["common"]).to_numpy()
        _, column = np.unique(pc.list_flatten(rows["common"]).to_numpy(), return_inverse=True)
        order = np.argsort(column, kind="stable")
        row, column = np.repeat(np.arange(len(n)), sizes)[order], column[order]
        a, b = np.flatnonzero(block == block.min()), np.flatnonzero(block == block.max())
        shared = np.zeros((len(a), len(b)), np.int64)
        for start in range(0, int(column[-1]) + 1, COLUMNS):
            low, high = np.searchsorted(column, [start, start + COLUMNS])
            holds = np.zeros((len(n), COLUMNS), np.float32)
            holds[row[low:high], column[low:high] - start] = 1
            shared += (holds[a] @ holds[b].T).astype(np.int64)
        similar = (100 + percent) * shared >= percent * (n[a][:, None] + n[b])
        i, j = np.nonzero(similar & (component[a][:, None] != component[b]))
        found = np.unique(np.sort(np.stack([component[a[i]], component[b[j]]], 1), 1), axis=0)
        return pa.table({"left": found[:, 0], "right": found[:, 1]})
    return links


def _common_links(crowded: DataFrame, holders: DataFrame, scratch: Scratch, percent: int) -> DataFrame:
    """Pairs of components with documents that are similar by shingles of more than ``SHORT`` documents alone.

    Such shingles then make up at least ``percent`` of both sets. With each set in the order from the least common
    shingle on, two similar sets share one of the first, as too few are left behind these. Documents tied by such
    first shingles are a family, and all of a family are compared.
    """
    often = holders.groupBy("value").agg(F.count("*").alias("held")).where(F.col("held") > SHORT)
    common = holders.join(often, "value").groupBy("node").agg(F.sort_array(F.collect_list(F.struct("held", "value"))).alias("common"))
    common = scratch.keep(crowded.select("node", "n", "component").join(common, "node").where(
        f"100 * size(common) >= {percent} * n").select("node", "n", "component", F.col("common.value").alias("common")), "common")
    first = common.select("node", F.explode(F.expr(
        f"slice(common, 1, size(common) - cast(({percent} * n + 99) div 100 as int) + 1)")).alias("value"))
    ties = first.join(first.groupBy("value").agg(F.min("node").alias("right")), "value").select(F.col("node").alias("left"), "right")
    families = connected_components(ties, scratch, "families").withColumnRenamed("component", "family")
    members = common.join(families, "node")
    mixed = members.groupBy("family").agg(
        F.min("component").alias("low"), F.max("component").alias("high"),
        F.ceil(F.greatest(F.count("*") / BLOCK, F.sum(F.size("common")) / BLOCK_SHINGLES)).alias("blocks")).where("low < high")
    dealt = members.join(mixed.select("family", "blocks"), "family").withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))
    return (dealt.withColumn("other", F.explode(F.expr("sequence(0L, blocks - 1)")))
            .select("family", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                    "block", "n", "component", "common")
            .groupBy("family", "low", "high").applyInArrow(_block_links(percent), "left long, right long").distinct())


def _likely(pairs: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """Pairs whose union sketch does not rule out the required similarity.

    The union sketch holds the ``SKETCH`` smallest values of both. It has at
    least ``needed`` common values if the last of these is among its values,
    which the positions in both sketches tell. Sketches with a smaller union
    are whole sets. The lower half of each value tells it from the others, so
    only that half travels.
    """
    needed = least_shared(percent / 100)
    halves = F.transform("sketch", lambda value: F.shiftright(F.shiftleft(value, 32), 32).cast("int"))
    a = sketches.select(F.col("node").alias("left"), halves.alias("a"))
    b = sketches.select(F.col("node").alias("right"), halves.alias("b"))
    common, total = F.array_intersect("a", "b"), F.size("a") + F.size("b")
    last = F.get(common, F.lit(needed - 1))
    enough = F.array_position("a", last) + F.array_position("b", last) <= SKETCH + needed
    whole = (total < 2 * SKETCH) & (total - F.size(common) < SKETCH)
    return (pairs.join(a, "left").join(b, "right")
            .where(F.when(whole, (100 + percent) * F.size(common) >= percent * total).otherwise(enough))
            .select("left", "right"))


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs whose full shingle sets reach the required similarity."""
    a = sets.select(F.col("node").alias("left"), F.col("shingles").alias("a"))
    b = sets.select(F.col("node").alias("right"), F.col("shingles").alias("b"))
    # common / (total - common) >= percent / 100, with the intersection computed once
    return (pairs.join(a, "left").join(b, "right")
            .where((100 + percent) * F.size(F.array_intersect("a", "b")) >= percent * (F.size("a") + F.size("b")))
            .select("left", "right"))


def _apart(pairs: DataFrame, labels: DataFrame) -> DataFrame:
    """Pairs whose ends have different components in ``labels``; nodes without a label are components of their own."""
    for side in ("left", "right"):
        pairs = pairs.join(labels.select(F.col("node").alias(side), F.col("component").alias(f"of_{side}")), side, "left")
    return pairs.where(F.coalesce("of_left", "left") != F.coalesce("of_right", "right"))


def near_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id", shingle_words: int = 5,
                    percent: int = 75) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of at least ``percent`` / 100.

    Returns one row per input row: ``doc_id``, ``n_shingles`` (size of its set
    of distinct shingles), ``component_id`` (smallest key reachable over links,
    its own included) and ``kept`` (whether that is its own key). Words are
    separated by ASCII white space, with A-Z lower-cased. A document with
    fewer words than a shingle has its whole sequence as one shingle. Null,
    empty and blank texts have no shingles and are linked with nothing. Rows
    that repeat a key give equal rows. A row without a key joins the group of
    its text; its ``kept`` is false, or true if no row of that group has a key.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "near-duplicates")
    source = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))
    sketched = scratch.keep(map_batches(
        source, _sketch_batch(shingle_words),
        "doc_id long, n_shingles long, set_a long, set_b long, sketch array<long>"), "sketches")
    same = ["n_shingles", "set_a", "set_b"]
    # Equal sets are linked with certainty: from here on, one document stands for all of them.
    classes = scratch.keep(sketched.where("n_shingles > 0").groupBy(*same).agg(
        F.min("doc_id").alias("node"), F.any_value("sketch").alias("sketch")), "classes")
    rows = scratch.keep(sketched.drop("sketch"), "rows")
    groups = scratch.keep(classes.drop("sketch"), "groups")
    scratch.drop("sketches")
    sketches = classes.where("node is not null").select("node", F.col("n_shingles").alias("n"), "sketch")

    values = sketches.select("node", F.explode("sketch").alias("value"))
    frequent = scratch.keep(values.groupBy("value").count().where(F.col("count") > SHORT).select("value"), "frequent")
    common = values.join(frequent, "value").groupBy("node").agg(F.collect_list("value").alias("common"))
    own = F.when(F.col("common").isNull(), F.col("sketch")).otherwise(F.array_except("sketch", "common"))
    listed = scratch.keep(sketches.join(common, "node", "left").select(
        "node", "n", F.slice(own, 1, LISTED).alias("own"), F.coalesce(F.size("common"), F.lit(0)).alias("common"),
        F.when(F.size(own) < OWN_TEXT * F.size("sketch"), F.col("sketch")).alias("sketch")), "listed")
    crowded = scratch.keep(listed.where("sketch is not null").select("node", "n", "common", "sketch"), "crowded")
    met = scratch.keep(_neighbour_lists(crowded), "neighbours")

    most_common = [-F.col("common"), F.xxhash64("node")]
    long_lists = met.where(F.col("size") > SHORT).select("value", "node", "n", "common")
    pairs = scratch.keep(
        _met(listed.select("node", "n", F.explode("own").alias("value")), percent)
        .union(_met(met.where(F.col("size") <= SHORT), percent))
        .union(_leader_pairs(long_lists.withColumn("component", F.col("node")), percent, most_common)).distinct(), "pairs")
    scratch.drop("listed")
    likely = scratch.keep(_likely(pairs, sketches, percent), "likely")
    scratch.drop("pairs", "classes")
    needed = scratch.keep(likely.select(F.col("left").alias("node")).union(likely.select("right")).union(crowded.select("node")).distinct(), "needed")
    # Few documents are compared in full: up to a fixed number of keys travel to the texts, not all texts to the keys.
    wanted = bounded_broadcast(needed, needed.count())
    sets = scratch.keep(map_batches(
        source.join(wanted, F.col("doc_id") == F.col("node"), "left_semi").dropDuplicates(["doc_id"]),
        _set_batch(shingle_words), "node long, shingles array<long>"), "sets")
    # Most links of a group hang on its first members: those come first, and then only pairs still apart.
    nearest = likely.groupBy("right").agg(F.min("left").alias("left")).select("left", "right")
    links = scratch.keep(_confirmed(nearest, sets, percent), "links-to-nearest")
    labels = connected_components(links, scratch, "nearest")
    apart = _apart(likely.join(nearest, ["left", "right"], "left_anti"), labels).select("left", "right")
    links = links.union(scratch.keep(_confirmed(apart, sets, percent), "links-to-others"))
    labels = connected_components(links, scratch, "components")

    # From here on only crowded documents matter, and links between components.
    component = F.coalesce("component", "node").alias("component")
    dense = scratch.keep(crowded.join(labels, "node", "left").select("node", "n", "sketch", component), "dense")
    dense_sets = scratch.keep(sets.join(crowded, "node", "left_semi"), "dense-sets")
    scratch.drop("sets", "likely", "crowded", "needed")
    merged = None
    if not dense.isEmpty():
        holders = dense_sets.join(dense.select("node", "n", "component"), "node").select(
            "node", "n", "component", F.explode("shingles").alias("value"))
        found = _confirmed(_likely(_rare_pairs(holders, percent), dense, percent), dense_sets, percent)
        ends = [dense.select(F.col("node").alias(side), F.col("component").alias(f"of_{side}")) for side in ("left", "right")]
        by_rare = scratch.keep(found.join(ends[0], "left").join(ends[1], "right").select(
            F.col("of_left").alias("left"), F.col("of_right").alias("right")).distinct(), "bridges")
        bridges = by_rare.union(scratch.keep(_common_links(dense, holders, scratch, percent), "common-bridges"))
        merged = connected_components(bridges, scratch, "merged").select(
            F.col("node").alias("component"), F.col("component").alias("merged"))

    groups = groups.join(labels, "node", "left").select(*same, component)
    if merged is not None:
        groups = groups.join(merged, "component", "left").select(*same, F.coalesce("merged", "component").alias("component"))
    named = F.coalesce("component", "doc_id")
    return rows.join(groups, same, "left").select(
        "doc_id", "n_shingles", named.alias("component_id"), F.col("doc_id").eqNullSafe(named).alias("kept"))
