"""Dense parts of a table that links two kinds of keys, such as reviewers and products."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def k_core(links: DataFrame, sides: tuple[str, str], k: int, keep: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """The largest set of rows in which every value of both ``sides`` has at least ``k`` rows.

    Keys with fewer rows are dropped from both sides in turn until none is
    left. ``keep(df, name)`` writes each turn's rows and returns them read back,
    so that no turn repeats the work of earlier ones.
    """
    turn, rows, size = 0, links, -1
    while True:
        for side in sides:
            enough = rows.groupBy(side).count().filter(F.col("count") >= k).select(side)
            rows = rows.join(enough, side, "left_semi")
        turn += 1
        rows = keep(rows, f"turn-{turn}")
        left = rows.count()
        if left == size:
            return rows
        size = left
