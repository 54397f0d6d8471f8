"""The day on which the positive share of a group's reviews changed most, and the words that came with the change."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

N_TERMS = 5


def change_days(rated: DataFrame, group: str = "asin") -> DataFrame:
    """One row per ``group``: the day that divides its reviews most unevenly.

    ``rated`` has the columns ``day`` and ``positive`` (boolean). With k of the
    m reviews before a day positive, and K of all n, the day's deviation is
    ``|k n - K m|``. The greatest counts, on a tie the earliest day; groups
    without a deviation are left out. Reviews are first counted per day, so a
    group holds at most one row for each day.
    """
    days = rated.groupBy(group, "day").agg(F.count("*").alias("_n"), F.count_if("positive").alias("_k"))
    whole = Window.partitionBy(group)
    before = whole.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    running = days.select(
        group, "day", F.sum("_n").over(whole).alias("n"), F.sum("_k").over(whole).alias("positives"),
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("n_before"), F.coalesce(F.sum("_k").over(before), F.lit(0)).alias("_k"))
    deviation = F.abs(F.col("_k") * F.col("n") - F.col("positives") * F.col("n_before"))
    best = running.withColumn("deviation", deviation).filter("deviation > 0").groupBy(group).agg(
        F.min_by(F.struct("day", "n", "positives", "n_before", "_k", "deviation"), F.struct(-F.col("deviation"), "day")).alias("b")).select(group, "b.*")
    n_after = F.col("n") - F.col("n_before")
    spread = F.sqrt(F.col("n").cast("double") * F.col("positives") * (F.col("n") - F.col("positives")))
    return best.select(group, F.col("day").alias("changed_on"), "n_before", n_after.alias("n_after"),
                       (F.col("_k") / F.col("n_before")).alias("share_before"),
                       ((F.col("positives") - F.col("_k")) / n_after).alias("share_after"), (F.col("deviation") / spread).alias("strength"))


def rising_terms(rated: DataFrame, changes: DataFrame, group: str = "asin", n_terms: int = N_TERMS) -> DataFrame:
    """``(group, terms)``: the terms whose share of reviews rose most with the change, the largest rise first.

    ``rated`` has the columns ``day`` and ``tokens``. Rises of a group are
    compared as whole numbers; equal ones are in order of the term.
    """
    sides = changes.select(group, "changed_on", "n_before", "n_after")
    seen = rated.select(group, "day", F.explode(F.array_distinct("tokens")).alias("term")).groupBy(group, "day", "term").count()
    after = F.col("day") >= F.col("changed_on")
    held = seen.join(sides, group).groupBy(group, "n_before", "n_after", "term").agg(
        F.sum(F.when(after, F.col("count")).otherwise(0)).alias("after"), F.sum(F.when(after, 0).otherwise(F.col("count"))).alias("before"))
    rise = F.col("after") * F.col("n_before") - F.col("before") * F.col("n_after")
    order = Window.partitionBy(group).orderBy(F.desc("rise"), "term")
    best = held.withColumn("rise", rise).filter("rise > 0").withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= n_terms)
    return best.groupBy(group).agg(F.array_sort(F.collect_list(F.struct("rank", "term"))).getField("term").alias("terms"))
