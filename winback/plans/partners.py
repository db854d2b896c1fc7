"""Restaurant partnerships: which partners keep their customers, and which to
promote to the customers who left during the crisis.

Both jobs start from `restaurant_performance`, one row per restaurant with its
pre-crisis and Recovery figures.  The fact tables reach that grain through
partial + final aggregates (orders first to (restaurant, customer) pairs, then
to restaurants), so a restaurant or a customer holding a large share of the
orders is combined map-side before any shuffle.  Every later step (the model
fit, the per-city medians and ranks) runs over rows that grow with the number
of restaurants, not with the orders.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import Imputer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from winback.config import DEFAULT_CONFIG, RecoveryConfig
from winback.functions.exact import exact_sum, pct
from winback.functions.flags import is_live, yes_no
from winback.functions.phases import RECOVERY, crisis_phase, is_pre
from winback.functions.prep import prep_time_level
from winback.operators import ranks
from winback.operators import segments as seg
from winback.operators.prepare import distinct_orders
from winback.plans.reports import copies_mean, copies_where, reviews_of_orders

PERIODS = ("pre", "recovery")


def city_key(c: str = "city") -> Column:
    """Cities compared trimmed and case-blind."""
    return F.lower(F.trim(F.col(c)))


# --- restaurant performance -------------------------------------------------------------------

def restaurant_customer_pairs(orders: DataFrame, deliveries: DataFrame,
                              cfg: RecoveryConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per (restaurant, customer): orders, live orders, live revenue and
    delivery figures, pre-crisis and in Recovery.

    Distinct orders meet their delivery record on order_id (the one join at
    order grain), then a partial + final aggregate collapses each pair.
    """
    o = distinct_orders(orders).select(
        "order_id", "restaurant_id", "customer_id", "total_amount",
        is_pre("order_timestamp", cfg).alias("pre"),
        (crisis_phase("order_timestamp", cfg) == F.lit(RECOVERY)).alias("recovery"),
        is_live("is_cancelled").alias("live"))
    d = deliveries.select("order_id", (F.col("expected_delivery_time_mins")
                                       - F.col("actual_delivery_time_mins")).alias("slack"))
    rows = o.join(d, "order_id", "left")
    aggs = []
    for p in PERIODS:
        inp, live = F.col(p), F.col(p) & F.col("live")
        delivered = live & F.col("slack").isNotNull()
        aggs += [
            F.count_if(inp).alias(f"orders_{p}"),
            F.count_if(live).alias(f"live_{p}"),
            exact_sum(F.when(live, F.col("total_amount")), 2).alias(f"revenue_{p}"),
            F.count_if(delivered).alias(f"delivered_{p}"),
            F.count_if(delivered & (F.col("slack") >= 0)).alias(f"on_time_{p}"),
            F.sum(F.when(delivered, F.col("slack").cast("bigint"))).alias(f"slack_{p}"),
        ]
    return rows.groupBy("restaurant_id", "customer_id").agg(*aggs)


def _order_figures(pairs: DataFrame) -> DataFrame:
    aggs = []
    for p in PERIODS:
        aggs += [
            F.sum(f"orders_{p}").alias(f"n_orders_{p}"),
            F.sum(f"live_{p}").alias(f"n_live_orders_{p}"),
            F.count_if(F.col(f"live_{p}") > 0).alias(f"n_customers_{p}"),
            exact_sum(f"revenue_{p}", 2).alias(f"revenue_{p}"),
            F.sum(f"delivered_{p}").alias(f"_delivered_{p}"),
            F.sum(f"on_time_{p}").alias(f"_on_time_{p}"),
            F.sum(f"slack_{p}").alias(f"_slack_{p}"),
        ]
    aggs += [
        F.count_if(F.col("live_pre") >= 2).alias("n_repeat_customers_pre"),
        F.count_if((F.col("live_pre") > 0) & (F.col("live_recovery") > 0)).alias("n_retained"),
    ]
    return pairs.groupBy("restaurant_id").agg(*aggs)


def _review_figures(orders: DataFrame, ratings: DataFrame, cfg: RecoveryConfig) -> DataFrame:
    rows = reviews_of_orders(orders, ratings, cfg).withColumn(
        "recovery", F.col("crisis_phase") == F.lit(RECOVERY))
    aggs = []
    for p in PERIODS:
        inp = F.col(p)
        aggs += [
            copies_where(inp).alias(f"n_reviews_{p}"),
            copies_mean("rating", inp).alias(f"rating_{p}"),
            copies_mean("sentiment_score", inp).alias(f"sentiment_score_{p}"),
            copies_where(inp & (F.col("review_sentiment") == -1)).alias(f"_negative_{p}"),
        ]
    return rows.groupBy("restaurant_id").agg(*aggs)


PERFORMANCE_COLUMNS = (
    "restaurant_id", "restaurant_name", "city", "cuisine_type", "partner_type",
    "prep_time_level", "is_active",
    "n_orders_pre", "n_live_orders_pre", "n_customers_pre", "n_repeat_customers_pre",
    "revenue_pre", "cancel_pct_pre", "sla_pct_pre", "mean_slack_pre",
    "n_reviews_pre", "rating_pre", "sentiment_score_pre", "negative_review_pct_pre",
    "n_orders_recovery", "n_live_orders_recovery", "n_customers_recovery", "revenue_recovery",
    "cancel_pct_recovery", "sla_pct_recovery", "mean_slack_recovery",
    "n_reviews_recovery", "rating_recovery", "sentiment_score_recovery",
    "negative_review_pct_recovery",
    "n_retained", "retention_rate",
)


def restaurant_performance(orders: DataFrame, ratings: DataFrame, deliveries: DataFrame,
                           restaurants: DataFrame, cfg: RecoveryConfig = DEFAULT_CONFIG,
                           pairs: DataFrame | None = None) -> DataFrame:
    """Per restaurant, pre-crisis and Recovery figures and customer retention.

    `pairs`, the result of `restaurant_customer_pairs`, spares computing it again.

    n_customers_*: customers with a live order in the period.  revenue_*: live
    order value.  cancel_pct_*: cancelled share of the period's orders.
    sla_pct_* and mean_slack_*: over live orders with a delivery record.
    rating_*, sentiment_score_*, negative_review_pct_*: over the reviews that
    match an order of the period, each distinct review row weighted by its
    copies.  n_retained: pre-crisis customers who ordered from the restaurant
    again in Recovery; retention_rate is their share of n_customers_pre.

    Every restaurant of dim_restaurant appears, and so does any restaurant that
    has orders but no dimension row (its attributes are NULL).
    """
    per_orders = _order_figures(pairs or restaurant_customer_pairs(orders, deliveries, cfg))
    per_reviews = _review_figures(orders, ratings, cfg)
    dims = restaurants.select(
        "restaurant_id", "restaurant_name", F.trim("city").alias("city"), "cuisine_type",
        "partner_type", prep_time_level("avg_prep_time_min").alias("prep_time_level"),
        yes_no("is_active").alias("is_active"))
    # Both sides are one row per restaurant; adaptive execution broadcasts them when small.
    rows = dims.join(per_orders, "restaurant_id", "full").join(per_reviews, "restaurant_id", "left")
    counts = [c for c in rows.columns
              if c.startswith(("n_", "_delivered_", "_on_time_", "_negative_"))]
    rows = rows.fillna(0, subset=counts).fillna(0.0, subset=["revenue_pre", "revenue_recovery"])
    derived = {}
    for p in PERIODS:
        derived[f"cancel_pct_{p}"] = pct(F.col(f"n_orders_{p}") - F.col(f"n_live_orders_{p}"),
                                         F.col(f"n_orders_{p}"))
        derived[f"sla_pct_{p}"] = pct(F.col(f"_on_time_{p}"), F.col(f"_delivered_{p}"))
        derived[f"mean_slack_{p}"] = F.try_divide(F.col(f"_slack_{p}").cast("double"),
                                                  F.col(f"_delivered_{p}").cast("double"))
        derived[f"negative_review_pct_{p}"] = pct(F.col(f"_negative_{p}"),
                                                  F.col(f"n_reviews_{p}"))
    derived["retention_rate"] = F.try_divide(F.col("n_retained").cast("double"),
                                             F.col("n_customers_pre").cast("double"))
    return rows.withColumns(derived).select(*PERFORMANCE_COLUMNS)


# --- retention model ----------------------------------------------------------------------------

LABEL = "retention_rate"
WEIGHT = "n_customers_pre"
# Pre-crisis figures only: nothing the label is measured on leaks into a feature.
RETENTION_FEATURES = (
    "log_customers_pre", "log_orders_pre", "revenue_per_customer_pre", "repeat_customer_pct_pre",
    "cancel_pct_pre", "sla_pct_pre", "mean_slack_pre", "rating_pre", "sentiment_score_pre",
    "negative_review_pct_pre", "prep_level", "cloud_kitchen", "active",
)


def retention_feature_rows(performance: DataFrame) -> DataFrame:
    """`performance` with the model's derived feature columns added; every
    feature is a double."""
    return performance.withColumns({
        "prep_level": F.col("prep_time_level").cast("double"),
        "active": F.col("is_active").cast("double"),
        "log_customers_pre": F.log1p(F.col("n_customers_pre").cast("double")),
        "log_orders_pre": F.log1p(F.col("n_orders_pre").cast("double")),
        "revenue_per_customer_pre": F.try_divide(F.col("revenue_pre"),
                                                 F.col("n_customers_pre").cast("double")),
        "repeat_customer_pct_pre": pct(F.col("n_repeat_customers_pre"), F.col("n_customers_pre")),
        "cloud_kitchen": (F.lower(F.trim("partner_type")) == F.lit("cloud kitchen")).cast("double"),
    })


def fit_retention_model(rows: DataFrame, features: tuple[str, ...] = RETENTION_FEATURES,
                        reg_param: float = 0.002) -> PipelineModel | None:
    """Fit retention_rate on the features, weighted by pre-crisis customers.

    A ridge regression solved from the normal equations: one distributed pass
    builds the small X'X summary, so the fit costs the same few passes
    whatever the number of restaurants.  Missing feature values take the
    training mean (Imputer); a feature with no value at all in the training
    rows is left out.  Restaurants without pre-crisis customers carry no label
    and do not train the model.  Returns None when no row has a label.

    `rows` is read several times (the presence check, the imputer, the
    solver); pass a materialized table.
    """
    labeled = rows.where(F.col(LABEL).isNotNull() & (F.col(WEIGHT) > 0))
    present = labeled.agg(F.count(F.lit(1)).alias("_rows"),
                          *[F.count(c).alias(c) for c in features]).first()
    if not present["_rows"]:
        return None
    usable = [c for c in features if present[c] > 0]
    filled = [f"_filled_{c}" for c in usable]
    stages = [
        Imputer(inputCols=usable, outputCols=filled, strategy="mean"),
        VectorAssembler(inputCols=filled, outputCol="_features"),
        LinearRegression(featuresCol="_features", labelCol=LABEL, weightCol=WEIGHT,
                         predictionCol="_prediction", solver="normal", regParam=reg_param,
                         elasticNetParam=0.0, standardization=True),
    ]
    return Pipeline(stages=stages).fit(labeled.select(LABEL, WEIGHT, *usable))


def score_retention(model: PipelineModel | None, rows: DataFrame) -> DataFrame:
    """`rows` with predicted_retention_rate, clipped to [0, 1]; NULL for a
    restaurant without pre-crisis customers or when there is no model."""
    if model is None:
        return rows.withColumn("predicted_retention_rate", F.lit(None).cast("double"))
    clipped = F.least(F.greatest(F.col("_prediction"), F.lit(0.0)), F.lit(1.0))
    out = model.transform(rows).withColumn("predicted_retention_rate",
                                           F.when(F.col(WEIGHT) > 0, clipped))
    return out.select(*rows.columns, "predicted_retention_rate")


MODEL_COLUMNS = (
    "value_rank", "restaurant_id", "restaurant_name", "city", "cuisine_type", "partner_type",
    "is_active", "n_customers_pre", "revenue_pre", "revenue_per_customer_pre", "sla_pct_pre",
    "rating_pre", "n_retained", "retention_rate", "predicted_retention_rate",
    "predicted_retained_customers", "predicted_retained_revenue",
)


def partnership_retention_model(performance: DataFrame,
                                reg_param: float = 0.002) -> DataFrame:
    """Every restaurant with its predicted retention and the value it keeps.

    The model turns a restaurant's pre-crisis figures into the share of its
    pre-crisis customers expected to come back in Recovery.  Small partners'
    observed rates are noisy (two customers give 0, 50 or 100 percent); the
    weighted, regularized fit pools what all restaurants show.  The value of a
    partnership is predicted retained customers times their pre-crisis spend
    per customer, and value_rank orders restaurants by it (1 = most valuable,
    ties by restaurant_id, restaurants without a prediction last).

    `performance` is the output of `restaurant_performance`; cut its lineage
    first (a checkpoint or a stored table), since the fit reads it several
    times.  The rank is the distributed `row_number`, so no task holds every
    restaurant.
    """
    rows = retention_feature_rows(performance)
    model = fit_retention_model(rows, RETENTION_FEATURES, reg_param)
    scored = score_retention(model, rows).withColumns({
        "predicted_retained_customers":
            F.col("predicted_retention_rate") * F.col("n_customers_pre"),
    })
    scored = scored.withColumn(
        "predicted_retained_revenue",
        F.col("predicted_retained_customers") * F.col("revenue_per_customer_pre"))
    order = [F.col("predicted_retained_revenue").desc_nulls_last(), F.col("restaurant_id").asc()]
    return ranks.row_number(scored, order, "value_rank").select(*MODEL_COLUMNS)


# --- win-back shortlist -------------------------------------------------------------------------

SHORTLIST_COLUMNS = (
    "city", "rank", "restaurant_id", "restaurant_name", "cuisine_type", "partner_type",
    "n_churners", "churner_orders_pre", "churner_revenue_pre", "rating_pre", "rating_recovery",
    "city_median_rating_recovery", "sla_pct_recovery", "city_median_sla_pct_recovery",
)


def churner_reach(segments: DataFrame, pairs: DataFrame,
                  segment: str = seg.MID_CHURN) -> DataFrame:
    """Per restaurant, how many customers of `segment` had a live pre-crisis
    order there, with those customers' pre-crisis orders and revenue there.

    The pairs are already one row per (restaurant, customer), so the semi join
    on customer_id moves pair rows, never raw orders.
    """
    churners = segments.where(F.col("segmentation_level_2") == F.lit(segment)).select("customer_id")
    reached = pairs.where(F.col("live_pre") > 0).join(churners, "customer_id", "left_semi")
    return reached.groupBy("restaurant_id").agg(
        F.count(F.lit(1)).alias("n_churners"),
        F.sum("live_pre").alias("churner_orders_pre"),
        exact_sum("revenue_pre", 2).alias("churner_revenue_pre"))


def winback_restaurant_shortlist(segments: DataFrame, performance: DataFrame,
                                 pairs: DataFrame, k: int = 5,
                                 segment: str = seg.MID_CHURN) -> DataFrame:
    """Up to k restaurants per city to promote to the customers of `segment`.

    A restaurant qualifies when it is active, at least one such customer had
    a live pre-crisis order there, and since the crisis ended it rates and
    delivers at least as well as the median restaurant of its city (medians
    over the city's restaurants with Recovery reviews and deliveries).
    Qualifying restaurants are ranked per city by the customers they reach,
    then by Recovery rating, then by restaurant_id.

    `performance` is `restaurant_performance`; `pairs` is
    `restaurant_customer_pairs` of the same orders.
    """
    perf = performance.withColumn("_city", city_key())
    medians = perf.where(F.col("_city").isNotNull()).groupBy("_city").agg(
        F.median("rating_recovery").alias("city_median_rating_recovery"),
        F.median("sla_pct_recovery").alias("city_median_sla_pct_recovery"))
    rows = (perf.join(churner_reach(segments, pairs, segment), "restaurant_id", "inner")
            .join(medians, "_city", "inner"))
    ok = ((F.col("is_active") == 1)
          & (F.col("rating_recovery") >= F.col("city_median_rating_recovery"))
          & (F.col("sla_pct_recovery") >= F.col("city_median_sla_pct_recovery")))
    order = Window.partitionBy("_city").orderBy(
        F.col("n_churners").desc(), F.col("rating_recovery").desc(), F.col("restaurant_id").asc())
    ranked = rows.where(ok).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select(*SHORTLIST_COLUMNS)
