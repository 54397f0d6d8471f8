"""Classifier evaluation on scored rows: AUC, accuracy, cross-entropy.

Scored rows carry a numeric score (logit or margin) and a 0/1 label. Every
metric is one aggregation; undefined metrics are null, never an error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from opinio.functions.scores import bce_with_logits
from opinio.operators.ordering import exclusive_running_sums, with_chunk
from opinio.session import written_once

DEFAULT_BINS = 1000


def _auc_from_groups(groups: DataFrame) -> DataFrame:
    """AUC from rows ``(pos, neg, neg_before)``: ties inside a group count one half."""
    return groups.agg(
        F.coalesce(F.sum("pos"), F.lit(0)).cast("bigint").alias("n_pos"),
        F.coalesce(F.sum("neg"), F.lit(0)).cast("bigint").alias("n_neg"),
        F.sum(F.col("pos") * (F.col("neg_before") + F.col("neg") / 2.0)).alias("_num"),
    ).select("n_pos", "n_neg", F.try_divide(
        F.col("_num"), F.col("n_pos").cast("double") * F.col("n_neg").cast("double")).alias("auc"))


def _counts_by(scored: DataFrame, key, label: str) -> DataFrame:
    return scored.groupBy(key.alias("_key")).agg(
        F.sum(F.when(F.col(label) == 1.0, 1).otherwise(0)).cast("bigint").alias("pos"),
        F.sum(F.when(F.col(label) == 1.0, 0).otherwise(1)).cast("bigint").alias("neg"))


def roc_auc(scored: DataFrame, score: str = "logit", label: str = "label") -> DataFrame:
    """Exact area under the ROC curve: ``(n_pos, n_neg, auc)``.

    Rows are first aggregated per distinct score (partial aggregation before
    the shuffle) and written, so that the steps that follow never score again.
    Negatives below each score come from range-chunked running sums, so no
    single task sorts all scores.
    """
    by_score = written_once(_counts_by(scored, F.col(score), label), "scores")
    ranked = exclusive_running_sums(by_score, "_key", ["neg"])
    return _auc_from_groups(ranked)


def roc_auc_binned(scored: DataFrame, score: str = "logit", label: str = "label",
                   n_bins: int = DEFAULT_BINS) -> DataFrame:
    """AUC from at most ``n_bins`` score bins cut at approximate quantiles.

    Pairs inside one bin count one half, so the result is within about
    ``1 / n_bins`` of the exact AUC. The bin table has at most ``n_bins`` rows.
    """
    cuts = scored.select(F.col(score).cast("double").alias("_s")).approxQuantile(
        "_s", [i / n_bins for i in range(1, n_bins)], 1.0 / (10 * n_bins))
    cuts = sorted(set(c for c in cuts if c is not None))
    binned = with_chunk(scored, F.col(score), cuts, "_bin")
    by_bin = _counts_by(binned, F.col("_bin"), label)
    w = Window.orderBy("_key").rowsBetween(Window.unboundedPreceding, -1)
    ranked = by_bin.withColumn("neg_before", F.coalesce(F.sum("neg").over(w), F.lit(0)))
    return _auc_from_groups(ranked)


def accuracy(scored: DataFrame, prediction: str = "prediction", label: str = "label") -> DataFrame:
    """``(n_rows, n_correct, accuracy)``; accuracy is null on empty input."""
    return scored.agg(
        F.count("*").alias("n_rows"),
        F.count_if(F.col(prediction) == F.col(label)).alias("n_correct"),
    ).withColumn("accuracy", F.try_divide(F.col("n_correct").cast("double"), F.col("n_rows").cast("double")))


def bce_loss(scored: DataFrame, logit: str = "logit", label: str = "label") -> DataFrame:
    """Row-weighted binary cross-entropy from logits: ``(n_rows, loss)``."""
    return scored.agg(F.count("*").alias("n_rows"),
                      F.avg(bce_with_logits(F.col(logit), F.col(label).cast("double"))).alias("loss"))


def correct_predictions(scored: DataFrame, prediction: str = "prediction", label: str = "label") -> DataFrame:
    """Scored rows whose predicted class equals the label."""
    return scored.filter(F.col(prediction) == F.col(label))


def majority_share(labels: DataFrame, label: str = "label") -> DataFrame:
    """Share of the more frequent class among non-null labels: one row ``(majority_share)``."""
    return labels.agg(F.avg(F.col(label).cast("double")).alias("_p")).select(
        F.greatest(F.col("_p"), 1.0 - F.col("_p")).alias("majority_share"))


def confusion_counts(scored: DataFrame, group: list[str], prediction: str = "prediction",
                     label: str = "label") -> DataFrame:
    """Per group: true/false positives/negatives, accuracy, precision and recall (null when undefined)."""
    pred, truth = F.col(prediction) == 1.0, F.col(label) == 1.0
    return _with_rates(scored.groupBy(*group).agg(
        F.count_if(pred & truth).alias("tp"), F.count_if(pred & ~truth).alias("fp"),
        F.count_if(~pred & ~truth).alias("tn"), F.count_if(~pred & truth).alias("fn")), group)


def _with_rates(counts: DataFrame, group: list[str]) -> DataFrame:
    total = F.col("tp") + F.col("fp") + F.col("tn") + F.col("fn")
    return counts.select(
        *group, "tp", "fp", "tn", "fn",
        F.try_divide((F.col("tp") + F.col("tn")).cast("double"), total.cast("double")).alias("accuracy"),
        F.try_divide(F.col("tp").cast("double"), (F.col("tp") + F.col("fp")).cast("double")).alias("precision"),
        F.try_divide(F.col("tp").cast("double"), (F.col("tp") + F.col("fn")).cast("double")).alias("recall"))


def threshold_sweep(scored: DataFrame, thresholds: list[float], score: str = "logit",
                    label: str = "label") -> DataFrame:
    """Confusion counts and rates when rows score positive above each threshold.

    Rows are counted once, by how many thresholds they lie above; only these
    few counts are then combined for every threshold.
    """
    cuts = sorted(float(t) for t in thresholds)
    above = F.size(F.filter(F.array(*map(F.lit, cuts)), lambda t: F.col(score) > t))
    truth = F.col(label) == 1.0
    counts = scored.groupBy(above.alias("_above")).agg(F.count_if(truth).alias("_pos"), F.count_if(~truth).alias("_neg"))
    grid = F.explode(F.array(*(F.struct(F.lit(t).alias("threshold"), F.lit(i).alias("_i")) for i, t in enumerate(cuts)))).alias("g")
    over = F.col("_above") > F.col("g._i")
    part = lambda column, side: F.sum(F.when(side, F.col(column)).otherwise(0))
    return _with_rates(counts.select("*", grid).groupBy(F.col("g.threshold").alias("threshold")).agg(
        part("_pos", over).alias("tp"), part("_neg", over).alias("fp"), part("_neg", ~over).alias("tn"), part("_pos", ~over).alias("fn")), ["threshold"])
