"""Binary sentiment labels from star ratings.

A rating of 4 or more is positive. Spark orders NaN above every number, so a
NaN rating is positive. The two paths differ only for a missing rating.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

POSITIVE_FROM = 4.0


def is_positive(rating: Column, threshold: float = POSITIVE_FROM) -> Column:
    """True when the rating is at least ``threshold`` (NaN included); null stays null."""
    return rating.cast("double") >= F.lit(threshold)


def label_keep_null(rating: Column, threshold: float = POSITIVE_FROM) -> Column:
    """Neural-path label as float: 1.0, 0.0, or null for a missing rating."""
    return is_positive(rating, threshold).cast("float")


def label_null_negative(rating: Column, threshold: float = POSITIVE_FROM) -> Column:
    """Linear-path label as double: a missing rating counts as negative."""
    return F.when(is_positive(rating, threshold), F.lit(1.0)).otherwise(F.lit(0.0))
