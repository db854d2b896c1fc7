"""Per-customer recency, frequency, monetary and experience features.

The features are defined over the rows of the wide order table (one per
matched order line and matching review), so an order with three lines counts
three times.  None of them reads a line-level column, though: every input is
an order, review, delivery, restaurant or courier attribute.  So the rows are
never materialized.  Instead

* order lines are reduced to (order_id, restaurant_id, n_lines) and reviews
  to their distinct rows with a copy count, after one shuffle by order_id;
* the reduced tables are joined at order grain, and reuse that partitioning;
* each joined row carries a weight, n_lines x n_copies, the number of wide-table
  rows it stands for, and every count, sum and mean below is weighted by it.

All features then come out of one `groupBy('customer_id').agg(...)`.  The rows are
brought together by customer first: a customer's few orders lie in as many partitions,
and a row is far smaller than the sums and counts that a partial aggregate would send for it.

`live` means is_cancelled = 0; `pre` means pre_crisis = 1 and `post` means
pre_crisis = 0 (Crisis and Recovery).  Money, ratings and scores are rounded
to six decimals and summed as decimals, so results are exact and reruns rank
customers identically (see `winback.functions.exact`).
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from winback.config import DEFAULT_CONFIG, RecoveryConfig
from winback.functions.prep import PREP_BANDS
from winback.operators.details import REVIEW_KEYS, reviews_with_keys
from winback.operators.prepare import (
    prepare_deliveries,
    prepare_delivery_partners,
    prepare_orders,
    prepare_ratings,
    prepare_restaurants,
)
from winback.sources.readers import Tables

WEIGHT = "_w"

# Columns (besides the weight) the features read.
FEATURE_INPUTS = (
    "customer_id", "order_timestamp", "pre_crisis", "is_cancelled", "total_amount",
    "discount_amount", "rating", "sentiment_score", "review_sentiment", "food_sentiment",
    "service_sentiment", "delivery_sentiment", "prep_time_level", "avg_rating",
    "delayed_delivery_mins",
)

CUSTOMER_RFM_COLUMNS = (
    "customer_id", "recency_days", "frequency", "monetary", "recency_days_pre",
    "recency_days_post", "frequency_pre", "frequency_post", "monetary_pre", "monetary_post",
    "discount_used_pre", "discount_used_post", "rating_pre", "rating_post",
    "sentiment_score_pre", "sentiment_score_post", "cummulative_review_sentiment_pre",
    "cummulative_review_sentiment_post", "cummulative_food_sentiment_pre",
    "cummulative_food_sentiment_post", "cummulative_service_sentiment_pre",
    "cummulative_service_sentiment_post", "prep_time_mode", "delivery_rating_pre",
    "delivery_rating_post", "cummulative_delivery_sentiment", "expected_delivery_delayed",
    "sla_compliance_rate",
)

# Which feature columns each partial feature query returns.
FEATURE_GROUPS = {
    "rfm_overall": ("recency_days", "frequency", "monetary"),
    "recency_by_period": ("recency_days_pre", "recency_days_post"),
    "frequency_by_period": ("frequency_pre", "frequency_post"),
    "monetary_by_period": ("monetary_pre", "monetary_post"),
    "discount_by_period": ("discount_used_pre", "discount_used_post"),
    "rating_by_period": ("rating_pre", "rating_post"),
    "sentiment_score_by_period": ("sentiment_score_pre", "sentiment_score_post"),
    "sentiment_totals_by_period": (
        "cummulative_review_sentiment_pre", "cummulative_review_sentiment_post",
        "cummulative_food_sentiment_pre", "cummulative_food_sentiment_post",
        "cummulative_service_sentiment_pre", "cummulative_service_sentiment_post"),
    "prep_time_mode": ("prep_time_mode",),
    "delivery_rating_by_period": ("delivery_rating_pre", "delivery_rating_post"),
    "delivery_sentiment_total": ("cummulative_delivery_sentiment",),
    "mean_delivery_slack": ("expected_delivery_delayed",),
    "sla_compliance_rate": ("sla_compliance_rate",),
}

# prep_time_level only takes these values (0 for an unknown band).
PREP_LEVELS = tuple(range(0, len(PREP_BANDS) + 1))


def _w() -> Column:
    return F.col(WEIGHT)


def weighted_count(cond: Column) -> Column:
    """Rows meeting `cond`, counting each row `weight` times."""
    return F.coalesce(F.sum(F.when(cond, _w())), F.lit(0).cast("bigint"))


def weighted_sum(c: str, cond: Column, scale: int = 6) -> Column:
    """Exact weighted sum of `c` (rounded to `scale` decimals) over rows meeting `cond`;
    NULL when no such row has a value."""
    x = F.col(c).cast(f"decimal(18,{scale})")
    return F.sum(F.when(cond, x * _w())).cast("double")


def weighted_mean(c: str, cond: Column, scale: int = 6) -> Column:
    """Weighted mean of the non-NULL values of `c` over rows meeting `cond`."""
    has = cond & F.col(c).isNotNull()
    return weighted_sum(c, has, scale) / F.sum(F.when(has, _w()))


def level_mode(c: str = "prep_time_level", levels: tuple[int, ...] = PREP_LEVELS) -> Column:
    """Most frequent value of a column with a small closed domain; lowest on ties,
    NULL when every value is NULL.

    One weighted count per level keeps the aggregate a plain (codegen'd) hash
    aggregate with a fixed-size buffer; `mode()` would need a map per group.
    """
    ranked = [F.struct(weighted_count(F.col(c) == lv).alias("n"), F.lit(-lv).alias("neg"))
              for lv in levels]
    best = F.greatest(*ranked)
    return F.when(best["n"] > 0, -best["neg"]).cast("int")


def _feature_exprs(cfg: RecoveryConfig) -> dict[str, Column]:
    live = F.col("is_cancelled") == 0
    pre = F.col("pre_crisis") == 1
    post = F.col("pre_crisis") == 0
    day = F.to_date("order_timestamp")
    as_of = F.lit(cfg.as_of)
    start = F.lit(cfg.crisis_start.date())
    zero = F.lit(0)
    every = F.lit(True)

    def mean0(c: str, cond: Column) -> Column:
        return F.coalesce(weighted_mean(c, cond), F.lit(0.0))

    def sum0(c: str, cond: Column) -> Column:
        return F.coalesce(weighted_sum(c, cond), F.lit(0.0))

    def total0(c: str, cond: Column) -> Column:
        return F.coalesce(F.sum(F.when(cond, F.col(c) * _w())), zero.cast("bigint"))

    slack = F.col("delayed_delivery_mins")
    return {
        "recency_days": F.coalesce(F.datediff(as_of, F.max(day)), zero),
        "frequency": weighted_count(live),
        "monetary": sum0("total_amount", live),
        "recency_days_pre": F.coalesce(F.datediff(start, F.max(F.when(pre, day))), zero),
        "recency_days_post": F.coalesce(F.datediff(as_of, F.max(F.when(post, day))), zero),
        "frequency_pre": weighted_count(live & pre),
        "frequency_post": weighted_count(live & post),
        "monetary_pre": sum0("total_amount", live & pre),
        "monetary_post": sum0("total_amount", live & post),
        "discount_used_pre": mean0("discount_amount", live & pre),
        "discount_used_post": mean0("discount_amount", live & post),
        "rating_pre": mean0("rating", live & pre),
        "rating_post": mean0("rating", live & post),
        "sentiment_score_pre": mean0("sentiment_score", live & pre),
        "sentiment_score_post": mean0("sentiment_score", live & post),
        "cummulative_review_sentiment_pre": total0("review_sentiment", live & pre),
        "cummulative_review_sentiment_post": total0("review_sentiment", live & post),
        "cummulative_food_sentiment_pre": total0("food_sentiment", live & pre),
        "cummulative_food_sentiment_post": total0("food_sentiment", live & post),
        "cummulative_service_sentiment_pre": total0("service_sentiment", live & pre),
        "cummulative_service_sentiment_post": total0("service_sentiment", live & post),
        "prep_time_mode": level_mode(),
        "delivery_rating_pre": mean0("avg_rating", live & pre),
        "delivery_rating_post": mean0("avg_rating", live & post),
        "cummulative_delivery_sentiment": total0("delivery_sentiment", every),
        "expected_delivery_delayed": F.coalesce(
            F.sum(slack * _w()) / F.sum(F.when(slack.isNotNull(), _w())), F.lit(0.0)),
        "sla_compliance_rate": F.floor(
            weighted_count(slack >= 0) * 100 / F.sum(_w())).cast("double"),
    }


def aggregate_features(rows: DataFrame, cfg: RecoveryConfig = DEFAULT_CONFIG,
                       columns: tuple[str, ...] = CUSTOMER_RFM_COLUMNS[1:]) -> DataFrame:
    """Group weighted feature rows (FEATURE_INPUTS plus `_w`) by customer.

    Rows without a `_w` column count once each.
    """
    if WEIGHT not in rows.columns:
        rows = rows.withColumn(WEIGHT, F.lit(1).cast("bigint"))
    exprs = _feature_exprs(cfg)
    return rows.repartition("customer_id").groupBy("customer_id").agg(*(exprs[c].alias(c) for c in columns))


def _dimension_attributes(rows: DataFrame, t: Tables, cfg: RecoveryConfig) -> DataFrame:
    """Adds prep_time_level (order's restaurant) and avg_rating (order's courier).

    Both dimensions are fixed-size; they are broadcast after a row-count check."""
    rest = prepare_restaurants(t.restaurants).select("restaurant_id", "prep_time_level")
    couriers = prepare_delivery_partners(t.delivery_partners).select("delivery_partner_id", "avg_rating")
    return (rows.join(rest, "restaurant_id", "left")
            .join(couriers, "delivery_partner_id", "left"))


def line_grain_rows(t: Tables, cfg: RecoveryConfig = DEFAULT_CONFIG) -> DataFrame:
    """Weighted rows standing for the wide-table rows, one per (order, distinct review).

    Weight = matching lines x copies of the review (1 when the order has no
    review).  Lines match an order on (order_id, restaurant_id), reviews on
    (order_id, customer_id, restaurant_id); a NULL key never matches.
    """
    orders = prepare_orders(t.orders, cfg).select(
        "order_id", "customer_id", "restaurant_id", "delivery_partner_id", "order_timestamp",
        "pre_crisis", "is_cancelled", "total_amount", "discount_amount")
    lines = (t.order_items.select("order_id", "restaurant_id").repartition("order_id").groupBy("order_id", "restaurant_id")
             .agg(F.count(F.lit(1)).alias("_lines")))
    reviews = prepare_ratings(
        reviews_with_keys(t.ratings).drop("review_timestamp").repartition("order_id")
        .groupBy(*REVIEW_KEYS, "rating", "review_text", "sentiment_score")
        .agg(F.count(F.lit(1)).alias("_copies")))
    deliveries = prepare_deliveries(t.deliveries).select("order_id", "delayed_delivery_mins")
    # All four are hash-partitioned on order_id, which every join key includes.
    rows = (orders.join(deliveries, "order_id", "left")
            .join(lines, ["order_id", "restaurant_id"], "inner")
            .join(reviews, list(REVIEW_KEYS), "left")
            .withColumn(WEIGHT, F.col("_lines") * F.coalesce(F.col("_copies"), F.lit(1))))
    return _dimension_attributes(rows, t, cfg).select(*FEATURE_INPUTS, WEIGHT)


def order_grain_rows(t: Tables, cfg: RecoveryConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per distinct order that has at least one matched line.

    The order carries its latest review (NULL review times last; ties broken by
    the remaining review columns ascending, NULLs last), its delivery record and
    its own restaurant's prep level.  The latest review is picked with a
    grouped `min_by`, a partial aggregate, so an order with very many review
    copies is reduced map-side.
    """
    orders = prepare_orders(t.orders, cfg)
    lines = t.order_items.select("order_id", "restaurant_id").distinct()
    matched = orders.join(lines, ["order_id", "restaurant_id"], "left_semi")

    r = reviews_with_keys(t.ratings)
    micros = F.unix_micros(F.col("review_timestamp").cast("timestamp"))
    order_key = F.struct(
        F.col("review_timestamp").isNull().alias("a"), (F.lit(0) - micros).alias("b"),
        F.col("rating").isNull().alias("c"), F.col("rating").alias("d"),
        F.col("review_text").isNull().alias("e"), F.col("review_text").alias("f"),
        F.col("sentiment_score").isNull().alias("g"), F.col("sentiment_score").alias("h"))
    latest = (r.groupBy(*REVIEW_KEYS)
              .agg(F.min_by(F.struct("rating", "review_text", "sentiment_score"), order_key)
                   .alias("_r"))
              .select(*REVIEW_KEYS, "_r.rating", "_r.review_text", "_r.sentiment_score"))
    deliveries = prepare_deliveries(t.deliveries).select("order_id", "delayed_delivery_mins")
    rows = (matched.join(deliveries, "order_id", "left")
            .join(prepare_ratings(latest), list(REVIEW_KEYS), "left"))
    return _dimension_attributes(rows, t, cfg).select(*FEATURE_INPUTS)


def feature_rows(t: Tables, cfg: RecoveryConfig = DEFAULT_CONFIG) -> DataFrame:
    """Rows the customer features aggregate, at the configured grain."""
    if cfg.grain == "order":
        return order_grain_rows(t, cfg)
    return line_grain_rows(t, cfg)


def customer_rfm(t: Tables, cfg: RecoveryConfig = DEFAULT_CONFIG) -> DataFrame:
    """The 28 feature columns, one row per customer with at least one feature row."""
    return aggregate_features(feature_rows(t, cfg), cfg).select(*CUSTOMER_RFM_COLUMNS)


def feature_group(t: Tables, name: str, cfg: RecoveryConfig = DEFAULT_CONFIG) -> DataFrame:
    """One named subset of the features, e.g. 'monetary_by_period'."""
    cols = FEATURE_GROUPS[name]
    return aggregate_features(feature_rows(t, cfg), cfg, cols).select("customer_id", *cols)


def customer_rfm_order_grain(t: Tables, cfg: RecoveryConfig = DEFAULT_CONFIG) -> DataFrame:
    """customer_rfm counted once per order instead of once per line."""
    return customer_rfm(t, replace(cfg, grain="order"))
