"""How customers, cities and dishes fared over time: cohorts, segments, delivery outages, food complaints."""

from __future__ import annotations

from dataclasses import replace
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from winback.config import DEFAULT_CONFIG, RecoveryConfig
from winback.functions import food_sentiment
from winback.functions.exact import pct
from winback.functions.flags import is_live
from winback.functions.phases import is_pre
from winback.operators import segments
from winback.operators.details import REVIEW_KEYS, reviews_with_keys
from winback.operators.features import customer_rfm
from winback.operators.prepare import distinct_orders
from winback.sources.readers import Tables

BASELINE_DAYS = 28
OUTAGE_Z = -3.0
CUTOFFS = tuple(date(2025, month, 1) for month in (7, 8, 9, 10))


def _live_orders(orders: DataFrame) -> DataFrame:
    return distinct_orders(orders).where(is_live("is_cancelled"))


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Customers by the month of their first live order, and what they ordered in every month since.

    Orders are added up per customer and month before anything else, so a customer's
    group holds a row per month at most.
    """
    amount = F.col("total_amount").cast("decimal(18,2)")
    months = (_live_orders(orders).where(F.col("order_timestamp").isNotNull())
              .groupBy("customer_id", F.trunc("order_timestamp", "month").alias("month"))
              .agg(F.sum(amount).alias("revenue")))
    first = F.min("month").over(Window.partitionBy("customer_id"))
    active = (months.withColumn("cohort_month", first).groupBy("cohort_month", "month")
              .agg(F.count(F.lit(1)).alias("n_active"), F.sum("revenue").alias("revenue")))
    # A few rows from here on: a cohort per month.
    last = active.agg(F.max("month").alias("last"))
    grid = (active.where(F.col("month") == F.col("cohort_month"))
            .select("cohort_month", F.col("n_active").alias("n_customers")).join(F.broadcast(last))
            .select("cohort_month", "n_customers",
                    F.explode(F.expr("sequence(cohort_month, last, interval 1 month)")).alias("month")))
    n_active = F.coalesce("n_active", F.lit(0))
    return grid.join(active, ["cohort_month", "month"], "left").select(
        "cohort_month", "month", "n_customers", n_active.alias("n_active"),
        pct(n_active, F.col("n_customers")).alias("retained_pct"),
        F.coalesce(F.col("revenue").cast("double"), F.lit(0.0)).alias("revenue"))


def delivery_outage_days(orders: DataFrame, deliveries: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Per city and day, the on-time share against the four weeks before; far below it is an outage.

    A live order without a delivery record was not on time.
    """
    on_time = deliveries.select("order_id", (F.col("expected_delivery_time_mins")
                                             >= F.col("actual_delivery_time_mins")).alias("on_time"))
    days = (_live_orders(orders).where(F.col("order_timestamp").isNotNull())
            .join(on_time, "order_id", "left")
            .join(restaurants.select("restaurant_id", "city"), "restaurant_id", "left")
            .groupBy("city", F.to_date("order_timestamp").alias("day"))
            .agg(F.count(F.lit(1)).alias("n_orders"), F.count_if("on_time").alias("n_on_time")))
    before = Window.partitionBy("city").orderBy(F.unix_date("day")).rangeBetween(-BASELINE_DAYS, -1)
    share = F.col("n_on_time") / F.col("n_orders")
    base = F.sum("n_on_time").over(before) / F.sum("n_orders").over(before)
    spread = F.sqrt(F.col("base") * (1 - F.col("base")) / F.col("n_orders"))
    z = F.when((F.col("base") > 0) & (F.col("base") < 1), (share - F.col("base")) / spread)
    return days.withColumn("base", base).withColumn("z", z).select(
        "city", "day", "n_orders", (100 * share).alias("on_time_pct"), (100 * F.col("base")).alias("baseline_pct"),
        "z", F.coalesce(F.col("z") < OUTAGE_Z, F.lit(False)).alias("is_outage"))


def dish_complaints(orders: DataFrame, order_items: DataFrame, ratings: DataFrame, menu_items: DataFrame,
                    cfg: RecoveryConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per dish, its reviewed live orders and the share with a food complaint, before and since the crisis.

    An order counts once for a dish, however many lines and reviews it has.
    """
    reviews = (reviews_with_keys(ratings).where(F.col("review_text").isNotNull()).groupBy(*REVIEW_KEYS)
               .agg(F.bool_or(food_sentiment("review_text") == -1).alias("complaint")))
    reviewed = _live_orders(orders).join(reviews, list(REVIEW_KEYS), "inner")
    dishes = order_items.select("order_id", "restaurant_id", "menu_item_id").distinct()
    pre = is_pre("order_timestamp", cfg)

    def figures(period: Column, name: str) -> list[Column]:
        n = F.count_if(period)
        return [n.alias(f"n_reviewed_{name}"), pct(F.count_if(period & F.col("complaint")), n).alias(f"complaint_pct_{name}")]

    return (reviewed.join(dishes, ["order_id", "restaurant_id"], "inner")
            .join(menu_items.select("menu_item_id", "restaurant_id", "item_name"), ["menu_item_id", "restaurant_id"], "inner")
            .groupBy("menu_item_id", "restaurant_id", "item_name").agg(*figures(pre, "pre"), *figures(~pre, "post"))
            .select("menu_item_id", "restaurant_id", "item_name", "n_reviewed_pre", "n_reviewed_post",
                    "complaint_pct_pre", "complaint_pct_post"))


def segment_history(t: Tables, cutoffs: tuple[date, ...] = CUTOFFS, cfg: RecoveryConfig = DEFAULT_CONFIG) -> DataFrame:
    """The segmentation as it would have been at each cutoff, with each customer's segment at the one before.

    A cutoff sees the orders and reviews dated before it, and reviews without a date.
    """
    runs = []
    for i, cutoff in enumerate(cutoffs):
        before = lambda column: F.col(column) < F.lit(cutoff).cast("timestamp_ntz")
        seen = replace(t, orders=t.orders.where(before("order_timestamp")),
                       ratings=t.ratings.where(before("review_timestamp") | F.col("review_timestamp").isNull()))
        features = customer_rfm(seen, replace(cfg, as_of=cutoff)).checkpoint()
        runs.append(segments.add_segments(segments.customer_rfm_scores(features)).select(
            F.lit(cutoff).alias("cutoff"), F.lit(i).alias("run"), "customer_id", "segmentation_level_1",
            "segmentation_level_2", "frequency_post", "monetary_post"))
    by_run = Window.partitionBy("customer_id").orderBy("run")
    previous = F.when(F.lag("run").over(by_run) == F.col("run") - 1, F.lag("segmentation_level_2").over(by_run))
    return reduce(DataFrame.unionByName, runs).withColumn("previous_level_2", previous).select(
        "cutoff", "customer_id", "segmentation_level_1", "segmentation_level_2", "previous_level_2",
        "frequency_post", "monetary_post")
