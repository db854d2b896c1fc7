"""Runs of food-safety complaints against a restaurant, kept up to date from the stream of reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from winback.operators.prepare import distinct_rows
from winback.streaming.monitors import PartialResults

# Reviews that report a danger to health, in these very words.
SAFETY_COMPLAINTS = ("Food safety issue", "Terrible hygiene")


def safety_complaints(reviews: DataFrame) -> DataFrame:
    """The distinct reviews that complain about food safety, with a restaurant and a time."""
    found = reviews.where(F.col("review_text").isin(*SAFETY_COMPLAINTS))
    return distinct_rows(found.dropna(subset=["restaurant_id", "review_timestamp"]))


def complaint_episodes(complaints: DataFrame, gap_days: int = 7) -> DataFrame:
    """(restaurant_id, started_at, last_at, n_complaints, n_customers) for every run of `complaints`.

    A complaint less than `gap_days` days after the one before belongs to the same episode.  Those of
    one day always do, so each restaurant's days are put in order, not its complaints: a restaurant
    with very many of them has no more rows to sort than days.  A complaint without a customer_id
    counts for no customer.
    """
    dated = complaints.withColumn("day", F.to_date("review_timestamp"))
    customers = dated.groupBy("restaurant_id", "day", "customer_id").agg(
        F.count(F.lit(1)).alias("n"), F.min("review_timestamp").alias("first"), F.max("review_timestamp").alias("last"))
    days = customers.groupBy("restaurant_id", "day").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    in_order = Window.partitionBy("restaurant_id").orderBy("day")
    before = F.lag("last").over(in_order)
    starts = before.isNull() | (F.col("first") >= before + F.make_dt_interval(F.lit(gap_days)))
    episodes = (days.withColumn("starts", starts).withColumn("episode", F.count_if("starts").over(in_order))
                .select("restaurant_id", "day", "episode"))
    per_customer = (customers.join(episodes, ["restaurant_id", "day"]).groupBy("restaurant_id", "episode", "customer_id")
                    .agg(F.sum("n").alias("n"), F.min("first").alias("first"), F.max("last").alias("last")))
    return per_customer.groupBy("restaurant_id", "episode").agg(
        F.min("first").alias("started_at"), F.max("last").alias("last_at"), F.sum("n").alias("n_complaints"),
        F.count("customer_id").alias("n_customers")).drop("episode")


class SafetyMonitor(PartialResults):
    """Complaint episodes over a stream of reviews.

    Every complaint that was ever read is kept, so one that comes late joins its episode, or makes
    one of two, and one that comes again in a later file counts once.  Complaints are few among reviews.
    """

    def partial(self, reviews: DataFrame) -> DataFrame:
        return safety_complaints(reviews)

    def result(self) -> DataFrame:
        return complaint_episodes(distinct_rows(self.partials()))
