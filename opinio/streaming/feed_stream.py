"""Streaming ingest of review feed deliveries, with scoring and daily counts.

Deliveries land as files in a folder; each row is ``(file_name, line_no,
arrived_at, line)``. A file-source stream reads them with an explicit schema
in arrival order and checks every line. The digests of all lines are
kept in Spark's state store, so a resent line is recognised however long ago it
first came, at a cost that does not grow with the history. ``foreachBatch``
then writes each micro-batch:

1. failing lines go to ``quarantine`` with their reason;
2. the earliest copies of new lines are appended as reviews, with their predictions;
3. day totals are those of the batch before plus this batch's counts.

Every write goes to a ``batch_id=N`` folder and overwrites it. Spark replays
an unfinished batch with the same id, rows and state after a restart, so a
replay rewrites identical output: nothing is lost or written twice.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opinio.functions.labels import is_positive
from opinio.functions.scores import logit_to_class
from opinio.functions.text import lexicon_logit, tokenize_regex
from opinio.operators import feed as FD
from opinio.operators.profiles import review_day
from opinio.session import hadoop_fs, path_exists
from opinio.sources.tables import FEED_SCHEMA

LATE_DAYS = 30
BATCH_BYTES = 256 << 20
#: Keeps the state on the executors' disks instead of in their memory.
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def read_feed_stream(spark: SparkSession, landing_dir: str, bytes_per_trigger: int = BATCH_BYTES) -> DataFrame:
    """Stream the delivery files in ``landing_dir`` (Parquet) in arrival order.

    A micro-batch takes files up to ``bytes_per_trigger``, at least one, so the
    number of batches follows the volume and not the number of deliveries.
    """
    return (spark.readStream.schema(FEED_SCHEMA).option("maxBytesPerTrigger", bytes_per_trigger)
            .option("maxFileAge", "36500d")
            .parquet(landing_dir))


def with_new_digests(stream: DataFrame) -> DataFrame:
    """Every line of a feed stream, checked, and one more row for each digest of a line that no earlier batch had.

    Lines have ``new`` false, and a ``digest`` if they pass; the added rows have ``new`` true and only a ``digest``.
    Equal lines pass or fail alike, so that the added rows need no check of their own.
    """
    checked = FD.check_lines(stream).withColumn("digest", F.when(F.col("reason").isNull(), F.sha2("line", 256)))
    new = stream.select(F.sha2("line", 256).alias("digest")).filter(F.col("digest").isNotNull()).dropDuplicates(["digest"])
    return checked.withColumn("new", F.lit(False)).unionByName(new.withColumn("new", F.lit(True)), allowMissingColumns=True)


def first_copies(lines: DataFrame) -> DataFrame:
    """The earliest copy of each passing line of a batch that is new to the stream."""
    new = lines.filter("new").select("digest")
    return FD.first_copies(lines.filter("not new").join(new, "digest", "left_semi"))


def lexicon_scorer(weights: dict[str, float], bias: float) -> Callable[[DataFrame], DataFrame]:
    """A scorer adding ``logit`` from a word-weight lexicon over word-character tokens."""
    def score(rows: DataFrame) -> DataFrame:
        return rows.withColumn("logit", lexicon_logit(tokenize_regex(F.col("reviewText")), weights, bias))
    return score


def daily_counts_of(kept: DataFrame, late_days: int = LATE_DAYS) -> DataFrame:
    """Rated kept rows per review day that arrived at most ``late_days`` after the day began."""
    day = review_day(F.col("unixReviewTime"))
    # Counted in seconds: calendar days would shift by an hour where the session's time zone changes its clocks.
    last = (F.floor(F.col("unixReviewTime") / 86400) + late_days) * 86400
    on_time = F.unix_micros("ingested_at") <= last * 1_000_000
    rated = kept.filter(F.col("overall").isNotNull() & F.col("unixReviewTime").isNotNull() & on_time)
    return rated.groupBy(day.alias("review_day")).agg(
        F.count("*").alias("n_reviews"), F.count_if(is_positive(F.col("overall"))).alias("n_positive"))


class FeedBatchWriter:
    """The ``foreachBatch`` function of the ingest stream."""

    def __init__(self, out_dir: str, scorer: Callable[[DataFrame], DataFrame] | None = None,
                 late_days: int = LATE_DAYS):
        self.out_dir = out_dir.rstrip("/")
        self.scorer = scorer
        self.late_days = late_days

    def _write(self, df: DataFrame, name: str, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.out_dir}/{name}/batch_id={batch_id}")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # Written once from the stream's state; everything else starts from the written rows.
        self._write(batch, "lines", batch_id)
        lines = spark.read.parquet(f"{self.out_dir}/lines/batch_id={batch_id}")
        self._write(lines.filter(F.col("reason").isNotNull()).drop("digest", "new"), "quarantine", batch_id)
        self._write(FD.kept_rows(first_copies(lines)), "reviews", batch_id)
        kept = spark.read.parquet(f"{self.out_dir}/reviews/batch_id={batch_id}")
        if self.scorer is not None:
            scored = self.scorer(kept).select(
                "file_name", "line_no", "review_id", "logit", logit_to_class(F.col("logit"), 0.0).alias("prediction"))
            self._write(scored, "predictions", batch_id)
        days = daily_counts_of(kept, self.late_days)
        if batch_id:
            days = days.unionByName(spark.read.parquet(f"{self.out_dir}/daily/batch_id={batch_id - 1}").select(days.columns))
        self._write(sum_daily_parts(days), "daily", batch_id)


def run_feed_stream(stream: DataFrame, out_dir: str, checkpoint_dir: str,
                    scorer: Callable[[DataFrame], DataFrame] | None = None, available_now: bool = True):
    """Start (or resume) the ingest stream; with ``available_now`` it stops once caught up.

    Replayed micro-batches rewrite their own ``batch_id`` folders, so a stream
    that starts fresh (nothing committed in ``checkpoint_dir``) requires an
    empty or missing ``out_dir``: every folder it ever rewrites is its own.
    """
    spark = stream.sparkSession
    fresh = not path_exists(spark, f"{checkpoint_dir.rstrip('/')}/commits/0")
    fs, out_path = hadoop_fs(spark, out_dir)
    if fresh and fs.exists(out_path) and len(fs.listStatus(out_path)) > 0:
        raise ValueError(f"{out_dir} must be empty or missing when a stream starts from a new checkpoint")
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    writer = (with_new_digests(stream).writeStream.foreachBatch(FeedBatchWriter(out_dir, scorer))
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def _read_output(spark: SparkSession, out_dir: str, name: str) -> DataFrame | None:
    path = f"{out_dir.rstrip('/')}/{name}"
    return spark.read.parquet(path) if path_exists(spark, path) else None


def ingested_reviews(spark: SparkSession, out_dir: str) -> DataFrame:
    df = _read_output(spark, out_dir, "reviews")
    return df.drop("batch_id") if df is not None else None


def stream_predictions(spark: SparkSession, out_dir: str) -> DataFrame:
    df = _read_output(spark, out_dir, "predictions")
    return df.drop("batch_id") if df is not None else None


def daily_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Day totals as of the latest batch that has written them."""
    fs, path = hadoop_fs(spark, f"{out_dir.rstrip('/')}/daily")
    batches = sorted((int(s.getPath().getName().split("=")[1]) for s in fs.listStatus(path)), reverse=True)
    latest = next(b for b in batches if path_exists(spark, f"{out_dir.rstrip('/')}/daily/batch_id={b}/_SUCCESS"))
    return spark.read.parquet(f"{out_dir.rstrip('/')}/daily/batch_id={latest}")


def sum_daily_parts(parts: DataFrame) -> DataFrame:
    """Day totals from several counts per day."""
    return parts.groupBy("review_day").agg(
        F.sum("n_reviews").cast("bigint").alias("n_reviews"), F.sum("n_positive").cast("bigint").alias("n_positive"),
    ).select("review_day", "n_reviews", "n_positive",
             (F.col("n_reviews") - F.col("n_positive")).alias("n_negative"),
             F.try_divide(F.col("n_positive").cast("double"), F.col("n_reviews").cast("double")).alias("positive_share"))
