"""Review monitors fed by Structured Streaming.

Each micro-batch is reduced to a partial result: counts and sums per key (day, or
restaurant and day), or the few reviews that a monitor is about.  A partial is
written to its own folder and then named, with its batch id, in a commit log.  The
monitor's result merges the latest partial of every batch id, so

* a late review simply adds to its own day's partials, whatever its lateness
  (no watermark drops it);
* a batch that is re-run after a stop (same batch id, same input files, as the
  stream checkpoint guarantees) replaces its earlier partial instead of adding
  to it, so nothing is counted twice;
* no state store grows with the stream: state is the partial files, which a
  later compaction can merge.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from winback.functions.sentiment import is_negative_phrase
from winback.sources.schemas import RATINGS
from winback.sources.store import read_if_there

LOG_SCHEMA = "batch_id long, committed_ns long, path string"


def _partial_aggs() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("n_reviews"),
        F.sum(F.col("rating").cast("decimal(18,6)")).alias("rating_sum"),
        F.count("rating").alias("rating_n"),
        F.sum(F.col("sentiment_score").cast("decimal(18,6)")).alias("score_sum"),
        F.count("sentiment_score").alias("score_n"),
        F.count_if(is_negative_phrase("review_text")).alias("n_negative"),
    ]


class PartialResults:
    """A stream of reviews, each micro-batch of which is kept as what `partial` makes of it."""

    def __init__(self, spark: SparkSession, root: str, name: str):
        self.spark = spark
        self.root = f"{root.rstrip('/')}/{name}"
        self._log = f"{self.root}/_partials_log"

    def partial(self, reviews: DataFrame) -> DataFrame:
        raise NotImplementedError

    def _write_partial(self, batch: DataFrame, batch_id: int) -> None:
        path = f"{self.root}/partials/batch-{batch_id}-{time.time_ns()}-{uuid.uuid4().hex[:8]}"
        self.partial(batch).write.mode("errorifexists").parquet(path)
        entry = self.spark.createDataFrame([(batch_id, time.time_ns(), path)], LOG_SCHEMA)
        entry.coalesce(1).write.mode("append").parquet(self._log)

    def run(self, source_dir: str, max_files_per_trigger: int | None = None,
            available_now: bool = True):
        """Start the stream over the Parquet review files in `source_dir`, a folder or a pattern.

        With `available_now` the query processes every file present and stops;
        call again later to pick up new files from the checkpoint.  Files count
        however old they are.  A file that is replaced under its old name is not
        read again: new reviews must come in new files.
        """
        reader = self.spark.readStream.schema(RATINGS.schema).option("maxFileAge", "36500d")
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        writer = (reader.parquet(source_dir).writeStream.foreachBatch(self._write_partial)
                  .option("checkpointLocation", f"{self.root}/_checkpoint"))
        if available_now:
            writer = writer.trigger(availableNow=True)
        return writer.start()

    def partials(self) -> DataFrame:
        """The latest partial of every micro-batch, together."""
        none = self.partial(self.spark.createDataFrame([], RATINGS.schema))
        log = read_if_there(self.spark, self._log, LOG_SCHEMA)
        if log is None:
            return none
        latest = Window.partitionBy("batch_id").orderBy(F.col("committed_ns").desc())
        # One row per micro-batch: a small, bounded read.
        paths = [r.path for r in log.withColumn("_r", F.row_number().over(latest))
                 .where("_r = 1").collect()]
        return self.spark.read.schema(none.schema).parquet(*paths)


class ReviewMonitor(PartialResults):
    """Per-day (optionally per restaurant and day) review monitor over a stream."""

    def __init__(self, spark: SparkSession, root: str, name: str, by_restaurant: bool = False):
        super().__init__(spark, root, name)
        self.keys = (["restaurant_id"] if by_restaurant else []) + ["day"]

    def partial(self, reviews: DataFrame) -> DataFrame:
        dated = reviews.dropna(subset=["review_timestamp", *self.keys[:-1]])
        return dated.withColumn("day", F.to_date("review_timestamp")).groupBy(*self.keys).agg(*_partial_aggs())

    def result(self) -> DataFrame:
        return merge_partials(self.partials(), self.keys)


def merge_partials(parts: DataFrame, keys: list[str]) -> DataFrame:
    merged = parts.groupBy(*keys).agg(
        F.sum("n_reviews").alias("n_reviews"),
        F.sum("rating_sum").alias("rating_sum"), F.sum("rating_n").alias("rating_n"),
        F.sum("score_sum").alias("score_sum"), F.sum("score_n").alias("score_n"),
        F.sum("n_negative").alias("n_negative"))
    mean_rating = F.col("rating_sum").cast("double") / F.nullif(F.col("rating_n"), F.lit(0))
    mean_score = F.col("score_sum").cast("double") / F.nullif(F.col("score_n"), F.lit(0))
    out = [*keys, "n_reviews", mean_rating.alias("mean_rating")]
    if "restaurant_id" not in keys:
        out.append(mean_score.alias("mean_sentiment_score"))
    return merged.select(*out, "n_negative")


def batch_monitor(reviews: DataFrame, by_restaurant: bool = False) -> DataFrame:
    """The same result computed in one batch pass, for comparison."""
    keys = (["restaurant_id"] if by_restaurant else []) + ["day"]
    cond = F.col("review_timestamp").isNotNull()
    if by_restaurant:
        cond = cond & F.col("restaurant_id").isNotNull()
    rows = reviews.where(cond).withColumn("day", F.to_date("review_timestamp"))
    return merge_partials(rows.groupBy(*keys).agg(*_partial_aggs()), keys)
