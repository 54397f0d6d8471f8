"""Connected components of an undirected graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opinio.llm.scratch import Scratch


def connected_components(links: DataFrame, scratch: Scratch, name: str) -> DataFrame:
    """Return ``node, component`` for every node of ``links`` (columns ``left``, ``right``).

    A component is named by its smallest node. Every round takes the smallest
    label among a node and its neighbours and then the label of that label, so
    the number of rounds grows with the logarithm of the longest shortest path.
    """
    both = scratch.keep(links.select("left", "right").union(links.select("right", "left")).distinct(), f"{name}-links")
    labels = scratch.keep(
        both.groupBy(F.col("left").alias("node")).agg(F.min("right").alias("low"))
        .select("node", F.least("node", "low").alias("component")), f"{name}-0")
    turn = 0
    while True:
        near = (both.join(labels, both.right == labels.node)
                .groupBy("left").agg(F.min("component").alias("near")))
        lower = labels.join(near, labels.node == near.left).select(
            "node", F.least("component", "near").alias("step"), F.col("component").alias("before"))
        upper = labels.select(F.col("node").alias("step"), F.col("component").alias("jump"))
        turn += 1
        moved = scratch.keep(lower.join(upper, "step").select(
            "node", F.least("step", "jump").alias("component"), "before"), f"{name}-{turn}")
        scratch.drop(f"{name}-{turn - 1}")
        labels = moved.select("node", "component")
        if moved.where("component < before").isEmpty():
            scratch.drop(f"{name}-links")
            return labels
