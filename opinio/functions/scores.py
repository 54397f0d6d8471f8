"""Row-level scoring expressions: classes from logits and cross-entropy."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def logit_to_class(logit: Column, threshold: float = 0.5) -> Column:
    """1.0 when the logit is above ``threshold``; a logit equal to it gives 0.0.

    The default compares the logit itself with 0.5, as the networks' reported
    accuracy does (a probability cut-off near 0.6225).
    """
    return F.when(logit > F.lit(threshold), F.lit(1.0)).otherwise(F.lit(0.0))


def bce_with_logits(logit: Column, label: Column) -> Column:
    """Numerically stable binary cross-entropy of a label against a logit."""
    return F.greatest(logit, F.lit(0.0)) - logit * label + F.log1p(F.exp(-F.abs(logit)))


def sigmoid(margin: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))
