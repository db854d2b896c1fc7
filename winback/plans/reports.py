"""Trend, delivery, rating and complaint reports at order or review grain.

Reports read the prepared fact tables, never the wide line table, so an order
with many lines counts once.  Every grouped report is a partial + final
aggregate; windows appear only over the aggregated result (months, phases,
hours, segments, restaurants), whose size does not grow with the orders.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from winback.config import DEFAULT_CONFIG, RecoveryConfig
from winback.functions.exact import exact_mean, exact_sum, pct
from winback.functions.flags import is_live, yes_no
from winback.functions.phases import crisis_phase, is_pre
from winback.functions.sentiment import is_negative_phrase
from winback.operators import ranks
from winback.operators.details import COPIES, REVIEW_KEYS, reviews_with_keys
from winback.operators.prepare import distinct_orders, prepare_ratings, with_copy_counts


def _orders(orders: DataFrame, cfg: RecoveryConfig) -> DataFrame:
    """Distinct orders with their phase and a `live` flag."""
    return distinct_orders(orders).withColumns({
        "crisis_phase": crisis_phase("order_timestamp", cfg),
        "live": is_live("is_cancelled"),
    })


def _with_delivery(orders: DataFrame, deliveries: DataFrame) -> DataFrame:
    d = deliveries.select("order_id", "actual_delivery_time_mins", "expected_delivery_time_mins",
                          (F.col("expected_delivery_time_mins")
                           - F.col("actual_delivery_time_mins")).alias("slack"),
                          F.lit(True).alias("delivered"))
    return orders.join(d, "order_id", "left")


def _order_kpis() -> list[Column]:
    live = F.col("live")
    delivered = live & F.coalesce(F.col("delivered"), F.lit(False))
    return [
        F.count(F.lit(1)).alias("n_orders"),
        F.count_distinct("customer_id").alias("n_customers"),
        exact_sum(F.when(live, F.col("total_amount")), 2).alias("revenue"),
        pct(F.count_if(~live), F.count(F.lit(1))).alias("cancel_pct"),
        pct(F.count_if(delivered & (F.col("slack") >= 0)), F.count_if(delivered)).alias("sla_pct"),
    ]


def phase_order_counts(orders: DataFrame, cfg: RecoveryConfig = DEFAULT_CONFIG) -> DataFrame:
    """Distinct orders per crisis phase, cancelled ones included."""
    return (_orders(orders, cfg).groupBy("crisis_phase")
            .agg(F.count(F.lit(1)).alias("n_orders")))


def monthly_kpis(orders: DataFrame, deliveries: DataFrame,
                 cfg: RecoveryConfig = DEFAULT_CONFIG) -> DataFrame:
    """Orders, customers, live revenue, cancellation and on-time share per month."""
    rows = _with_delivery(_orders(orders, cfg), deliveries)
    return (rows.groupBy(F.trunc(F.to_date("order_timestamp"), "month").alias("month"))
            .agg(*_order_kpis()))


def phase_kpis(orders: DataFrame, deliveries: DataFrame,
               cfg: RecoveryConfig = DEFAULT_CONFIG) -> DataFrame:
    """The monthly KPIs per crisis phase."""
    rows = _with_delivery(_orders(orders, cfg), deliveries)
    return rows.groupBy("crisis_phase").agg(*_order_kpis())


def baseline_gap(monthly: DataFrame, cfg: RecoveryConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each month's orders, revenue and on-time share minus the pre-crisis monthly mean.

    The monthly table has one row per month, so the baseline is a window over
    all of it rather than a join.
    """
    before = F.col("month") < F.lit(cfg.crisis_start.date())
    every = Window.partitionBy()

    def base(c: str) -> Column:
        return F.avg(F.when(before, F.col(c))).over(every)

    return monthly.select(
        "month", "n_orders",
        (F.col("n_orders") - base("n_orders")).alias("orders_gap"),
        (F.col("revenue") - base("revenue")).alias("revenue_gap"),
        (F.col("sla_pct") - base("sla_pct")).alias("sla_gap"),
    )


def delivery_performance(orders: DataFrame, deliveries: DataFrame,
                         cfg: RecoveryConfig = DEFAULT_CONFIG) -> DataFrame:
    """Mean actual, promised and slack minutes of live delivered orders per phase."""
    rows = _with_delivery(_orders(orders, cfg), deliveries).where(
        F.col("live") & F.col("delivered"))
    return rows.groupBy("crisis_phase").agg(
        F.count(F.lit(1)).alias("n_deliveries"),
        F.avg("actual_delivery_time_mins").alias("mean_actual_mins"),
        F.avg("expected_delivery_time_mins").alias("mean_expected_mins"),
        F.avg("slack").alias("mean_slack_mins"),
    )


def cancellation_by_payment_phase(orders: DataFrame,
                                  cfg: RecoveryConfig = DEFAULT_CONFIG) -> DataFrame:
    rows = _orders(orders, cfg).withColumn("is_cod", yes_no("is_cod"))
    return (rows.groupBy("crisis_phase", "is_cod")
            .agg(F.count(F.lit(1)).alias("n_orders"), F.count_if(~F.col("live")).alias("n_cancelled"))
            .withColumn("cancel_pct", pct(F.col("n_cancelled"), F.col("n_orders"))))


def order_hour_profile(orders: DataFrame, cfg: RecoveryConfig = DEFAULT_CONFIG) -> DataFrame:
    """Orders per phase and hour of day, the hour's share of its phase and its cancel rate."""
    per_hour = (_orders(orders, cfg)
                .groupBy("crisis_phase", F.hour("order_timestamp").alias("order_hour"))
                .agg(F.count(F.lit(1)).alias("n_orders"),
                     F.count_if(~F.col("live")).alias("_cancelled")))
    # At most 3 x 24 rows.
    phase_total = F.sum("n_orders").over(Window.partitionBy("crisis_phase"))
    return per_hour.select(
        "crisis_phase", "order_hour", "n_orders",
        pct(F.col("n_orders"), phase_total).alias("pct_of_phase"),
        pct(F.col("_cancelled"), F.col("n_orders")).alias("cancel_pct"))


def delivery_time_percentiles(orders: DataFrame, deliveries: DataFrame,
                              cfg: RecoveryConfig = DEFAULT_CONFIG,
                              accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of actual minutes per phase.

    `percentile_approx` keeps a bounded sketch per group and merges them, so a
    phase holding most deliveries costs the same memory as a small one.  With
    accuracy 10 000 the rank error is at most n / 10 000.
    """
    rows = _with_delivery(_orders(orders, cfg), deliveries).where(
        F.col("live") & F.col("delivered"))
    return rows.groupBy("crisis_phase").agg(
        F.count(F.lit(1)).alias("n_deliveries"),
        F.percentile_approx("actual_delivery_time_mins", 0.5, accuracy).cast("int").alias("p50_mins"),
        F.percentile_approx("actual_delivery_time_mins", 0.9, accuracy).cast("int").alias("p90_mins"),
    )


def approx_monthly_active_customers(orders: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact distinct orders and HyperLogLog++ distinct customers per month.

    Each is counted on its own: in one aggregate, every order would carry a sketch of the customers.
    """
    dated = orders.withColumn("month", F.trunc(F.to_date("order_timestamp"), "month"))
    exact = dated.groupBy("month").agg(F.count_distinct("order_id").alias("n_orders"))
    sketched = dated.groupBy("month").agg(F.approx_count_distinct("customer_id", rsd).alias("approx_customers"))
    same_month = exact["month"].eqNullSafe(sketched["month"])
    return exact.join(sketched, same_month).select(exact["month"], "n_orders", "approx_customers")


def courier_sla_by_phase(orders: DataFrame, deliveries: DataFrame, partners: DataFrame,
                         cfg: RecoveryConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per courier and phase: live deliveries, mean slack and on-time share."""
    rows = (_with_delivery(_orders(orders, cfg), deliveries)
            .where(F.col("live") & F.col("delivered") & F.col("delivery_partner_id").isNotNull()))
    per = rows.groupBy("delivery_partner_id", "crisis_phase").agg(
        F.count(F.lit(1)).alias("n_deliveries"),
        F.avg("slack").alias("mean_slack_mins"),
        F.count_if(F.col("slack") >= 0).alias("_on_time"))
    vehicles = partners.select("delivery_partner_id", "vehicle_type")
    return per.join(vehicles, "delivery_partner_id", "left").select(
        "delivery_partner_id", "crisis_phase", "vehicle_type", "n_deliveries", "mean_slack_mins",
        pct(F.col("_on_time"), F.col("n_deliveries")).alias("sla_pct"))



def courier_vehicle_sla(orders: DataFrame, deliveries: DataFrame, partners: DataFrame,
                        cfg: RecoveryConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per courier vehicle type and phase: live deliveries, mean slack and on-time share.

    Deliveries are first reduced per (courier, phase) by a partial + final
    aggregate, so the courier dimension joins that small table rather than
    the orders.  A courier id listed with several vehicle types counts once
    under each; deliveries whose courier is not listed fall under a NULL type.
    """
    rows = (_with_delivery(_orders(orders, cfg), deliveries)
            .where(F.col("live") & F.col("delivered") & F.col("delivery_partner_id").isNotNull()))
    per = rows.groupBy("delivery_partner_id", "crisis_phase").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("slack").alias("_slack"),
        F.count("slack").alias("_timed"),
        F.count_if(F.col("slack") >= 0).alias("_on_time"))
    vehicles = partners.select("delivery_partner_id", "vehicle_type").distinct()
    by_type = (per.join(vehicles, "delivery_partner_id", "left")
               .groupBy("vehicle_type", "crisis_phase")
               .agg(F.sum("_n").alias("n_deliveries"), F.sum("_slack").alias("_slack"),
                    F.sum("_timed").alias("_timed"), F.sum("_on_time").alias("_on_time")))
    return by_type.select(
        "vehicle_type", "crisis_phase", "n_deliveries",
        F.try_divide(F.col("_slack").cast("double"), F.col("_timed").cast("double"))
        .alias("mean_slack_mins"),
        pct(F.col("_on_time"), F.col("n_deliveries")).alias("sla_pct"))


# --- reviews ----------------------------------------------------------------------------------

def reviews_of_orders(orders: DataFrame, ratings: DataFrame,
                      cfg: RecoveryConfig = DEFAULT_CONFIG) -> DataFrame:
    """Distinct reviews matched to a distinct order on order, customer and restaurant,
    with `_copies` (how often the review row occurs), the order's phase, `pre`
    flag and live flag.  Unmatched reviews are dropped.

    Copies are collapsed by a partial aggregate before the join, so a review
    copied very many times is one row in the shuffle; counts and means below
    weight each row by `_copies`.
    """
    o = _orders(orders, cfg).select(*REVIEW_KEYS, "order_timestamp", "crisis_phase", "live",
                                    is_pre("order_timestamp", cfg).alias("pre"))
    r = prepare_ratings(with_copy_counts(reviews_with_keys(ratings)))
    return r.join(o, list(REVIEW_KEYS), "inner")


def copies_where(cond: Column) -> Column:
    return F.coalesce(F.sum(F.when(cond, F.col(COPIES))), F.lit(0).cast("bigint"))


def copies_mean(c: str, cond: Column) -> Column:
    has = cond & F.col(c).isNotNull()
    total = F.sum(F.when(has, F.col(c).cast("decimal(18,6)") * F.col(COPIES))).cast("double")
    return total / F.sum(F.when(has, F.col(COPIES)))


def _rating_change(rows: DataFrame, key: str) -> DataFrame:
    rated = rows.where(F.col("rating").isNotNull())
    return rated.groupBy(key).agg(
        copies_where(F.lit(True)).alias("n_ratings"),
        copies_mean("rating", F.col("pre")).alias("rating_pre"),
        copies_mean("rating", ~F.col("pre")).alias("rating_post"),
    ).withColumn("change", F.col("rating_post") - F.col("rating_pre"))


def restaurant_rating_change(orders: DataFrame, ratings: DataFrame,
                             cfg: RecoveryConfig = DEFAULT_CONFIG) -> DataFrame:
    """Mean rating before and after the crisis start per restaurant, ranked by the post mean
    (highest first, NULLs last, ties sharing a rank).

    Restaurants grow with the business, so the rank is the distributed
    `dense_rank`, not a window that would hold every restaurant in one task.
    """
    # The rank reads its input twice; the joins and aggregates before it run once.
    per = _rating_change(reviews_of_orders(orders, ratings, cfg), "restaurant_id").checkpoint()
    return ranks.dense_rank(per, "rating_post", True, "rank").select(
        "restaurant_id", "rating_pre", "rating_post", "change", "rank")


def cuisine_rating_change(orders: DataFrame, ratings: DataFrame, restaurants: DataFrame,
                          cfg: RecoveryConfig = DEFAULT_CONFIG) -> DataFrame:
    cuisines = restaurants.select("restaurant_id", "cuisine_type")
    rows = reviews_of_orders(orders, ratings, cfg).join(cuisines, "restaurant_id", "left")
    return _rating_change(rows, "cuisine_type").select(
        "cuisine_type", "n_ratings", "rating_pre", "rating_post", "change")


def complaint_mix_by_phase(orders: DataFrame, ratings: DataFrame,
                           cfg: RecoveryConfig = DEFAULT_CONFIG) -> DataFrame:
    """Reviews per phase complaining about food, delivery and service, and their shares."""
    rows = reviews_of_orders(orders, ratings, cfg)
    per = rows.groupBy("crisis_phase").agg(
        copies_where(F.lit(True)).alias("n_reviews"),
        copies_where(F.col("food_sentiment") == -1).alias("n_food"),
        copies_where(F.col("delivery_sentiment") == -1).alias("n_delivery"),
        copies_where(F.col("service_sentiment") == -1).alias("n_service"))
    return per.select("crisis_phase", "n_reviews", "n_food", "n_delivery", "n_service",
                      *[pct(F.col(f"n_{a}"), F.col("n_reviews")).alias(f"{a}_pct")
                        for a in ("food", "delivery", "service")])


def rating_by_delivery_punctuality(orders: DataFrame, ratings: DataFrame, deliveries: DataFrame,
                                   cfg: RecoveryConfig = DEFAULT_CONFIG) -> DataFrame:
    """Reviews of live delivered orders, on time versus late, per phase."""
    # Distinct review rows, each counted once.
    rows = reviews_of_orders(orders, ratings, cfg).where(F.col("live"))
    d = deliveries.select(
        "order_id", ((F.col("expected_delivery_time_mins")
                      - F.col("actual_delivery_time_mins")) >= 0).alias("on_time"))
    return rows.join(d, "order_id", "inner").groupBy("crisis_phase", "on_time").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        exact_mean("rating").alias("mean_rating"),
        exact_mean("sentiment_score").alias("mean_sentiment_score"))


def _monitor_aggs() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("n_reviews"),
        exact_mean("rating").alias("mean_rating"),
        exact_mean("sentiment_score").alias("mean_sentiment_score"),
        F.count_if(is_negative_phrase("review_text")).alias("n_negative"),
    ]


def sentiment_monitor(ratings: DataFrame) -> DataFrame:
    """Per day of review time: reviews, mean rating and score, negative phrases."""
    return (ratings.where(F.col("review_timestamp").isNotNull())
            .groupBy(F.to_date("review_timestamp").alias("day")).agg(*_monitor_aggs()))


def top_complaints(ratings: DataFrame, k: int = 10) -> DataFrame:
    """The k negative phrases with the most reviews; ties by text ascending."""
    return (ratings.where(is_negative_phrase("review_text"))
            .groupBy("review_text").agg(F.count(F.lit(1)).alias("n_rows"))
            .orderBy(F.col("n_rows").desc(), F.col("review_text").asc())
            .limit(k))


def restaurant_value_ranking(orders: DataFrame, k: int = 20,
                             cfg: RecoveryConfig = DEFAULT_CONFIG) -> DataFrame:
    """The k restaurants with the highest live post-crisis revenue, with pre-crisis
    revenue and the share retained; ties by restaurant_id.  Restaurants whose orders
    were all cancelled count with no revenue."""
    pre = is_pre("order_timestamp", cfg)
    revenue = lambda period: F.coalesce(
        exact_sum(F.when(period & F.col("live"), F.col("total_amount")), 2), F.lit(0.0))
    per = _orders(orders, cfg).groupBy("restaurant_id").agg(
        revenue(pre).alias("revenue_pre"), revenue(~pre).alias("revenue_post"))
    return (per.withColumn("retained_pct", F.when(F.col("revenue_pre") != 0,
                                                  pct(F.col("revenue_post"), F.col("revenue_pre"))))
            .orderBy(F.col("revenue_post").desc(), F.col("restaurant_id").asc())
            .limit(k))
