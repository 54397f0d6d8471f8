"""Jobs over the training-run logs (``training_runs`` and ``train_batches``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from opinio.operators import runs as R
from opinio.session import job_dir, stored_table
from opinio.sources.tables import read_table


def _batches(spark, tables_dir):
    return read_table(spark, tables_dir, "train_batches")


def batch_mean_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run, epoch and split: mean of batch means beside row-weighted loss and accuracy."""
    m = R.batch_metrics(_batches(spark, tables_dir))
    return m.select("run_id", "epoch", "split", "n_batches", "n_rows", "loss", "acc",
                    "loss_weighted", "acc_weighted")


def history_from_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.training_history(R.batch_metrics(_batches(spark, tables_dir)))


def training_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write and return the per-epoch history behind the training plots."""
    return stored_table(spark, job_dir(spark, "training_history", tables_dir),
                        lambda: history_from_logs(spark, tables_dir))


def early_stopping(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stop and best epochs per run under patience 3 on validation loss."""
    return R.early_stopping(history_from_logs(spark, tables_dir)).select(
        "run_id", "model", "best_epoch", "best_val_loss", "stop_epoch")


def final_epoch_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    hist = history_from_logs(spark, tables_dir)
    return R.final_epoch_summary(hist, R.early_stopping(hist))


def diverged_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.diverged_runs(_batches(spark, tables_dir))


def model_comparison_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank each sweep's runs by best validation loss under early stopping."""
    stopping = R.early_stopping(history_from_logs(spark, tables_dir))
    return R.rank_runs_in_sweep(read_table(spark, tables_dir, "training_runs"), stopping)
