"""Broadcast only what has a proven size bound."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest row count we broadcast when the bound is known from the plan itself
# (a vocabulary capped at k terms, an offsets table of groups x chunks, ...).
MAX_BROADCAST_ROWS = 2_000_000


def bounded_broadcast(df: DataFrame, n_rows_bound: int | None) -> DataFrame:
    """Hint a broadcast when ``n_rows_bound`` proves the side small; otherwise leave it to AQE.

    With no known bound the side is joined by shuffle, and adaptive execution
    may still turn it into a broadcast once it has measured the real size.
    """
    if n_rows_bound is not None and n_rows_bound <= MAX_BROADCAST_ROWS:
        return F.broadcast(df)
    return df
