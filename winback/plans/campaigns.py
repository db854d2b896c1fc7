"""Segment reports and campaign lists built on customer_segmentation."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from winback.config import DEFAULT_CONFIG, RecoveryConfig
from winback.functions.exact import exact_mean, exact_sum, pct
from winback.functions.flags import is_live
from winback.functions.phases import is_pre
from winback.functions.sentiment import is_negative_phrase
from winback.operators import segments as seg
from winback.operators.prepare import distinct_orders, distinct_rows

# Recovery priority of each level-1 group; 'Others' gets none.
PRIORITY = {seg.RECOVERABLE: 1, seg.STRATEGY: 2, seg.LOW_PRIORITY: 3}
# One campaign action per level-2 segment; 'Others' gets none.
PLAYBOOK = {
    seg.HIGH_CHURN: "personal win-back",
    seg.MID_CHURN: "reactivation offer",
    seg.LOYAL_UNHAPPY: "service recovery",
    seg.LOYAL: "loyalty reward",
    seg.NEW: "welcome pack",
    seg.NEW_UNHAPPY: "complaint follow-up",
    seg.LOW_CHURN: "generic coupon",
}


def _lookup(mapping: dict, key: str, dtype: str):
    m = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    return m[F.col(key)].cast(dtype)


def campaign_targets(segments: DataFrame) -> DataFrame:
    """Every segmented customer with a priority by group and an action by segment.

    The playbook is a literal map looked up per row: no join, no shuffle.
    """
    return segments.select(
        "customer_id", "segmentation_level_1", "segmentation_level_2",
        _lookup(PRIORITY, "segmentation_level_1", "int").alias("priority"),
        _lookup(PLAYBOOK, "segmentation_level_2", "string").alias("action"))


def control_groups(targets: DataFrame, campaign: str = "recovery", share: float = 0.1) -> DataFrame:
    """Customers of a campaign, `share` of them set aside without an offer to measure its effect against.

    The draw depends on the customer and the campaign's name alone, so nobody ever changes groups,
    and another campaign draws anew.
    """
    draw = F.pmod(F.xxhash64("customer_id", F.lit(campaign)), F.lit(1_000_000)) / 1_000_000
    return targets.where(F.col("action").isNotNull()).select(
        "customer_id", "segmentation_level_2", "action",
        F.when(draw < share, "control").otherwise("treated").alias("campaign_group"))


def segment_share(counts: DataFrame) -> DataFrame:
    """Each segment pair's share of all customers and of its level-1 group.

    `counts` has at most eight rows, so global windows over it are free.
    """
    n = F.col("n_customers")
    return counts.select(
        "segmentation_level_1", "segmentation_level_2", "n_customers",
        pct(n, F.sum(n).over(Window.partitionBy())).alias("pct_of_all"),
        pct(n, F.sum(n).over(Window.partitionBy("segmentation_level_1"))).alias("pct_of_level_1"))


def segment_transition_matrix(segments: DataFrame) -> DataFrame:
    """Customers per pair of pre-crisis and post-crisis spend quintile, and each pair's
    share of its pre-crisis band: how far each value band fell or rose after the crisis.

    The grouped result has at most 25 rows, so the window over it is free.
    """
    n = F.col("n_customers")
    per_pair = segments.groupBy("monetary_score_pre", "monetary_score_post").agg(
        F.count(F.lit(1)).alias("n_customers"))
    return per_pair.select(
        "monetary_score_pre", "monetary_score_post", "n_customers",
        pct(n, F.sum(n).over(Window.partitionBy("monetary_score_pre"))).alias("pct_of_pre_band"))


PROFILE_FEATURES = ("frequency_pre", "frequency_post", "monetary_pre", "monetary_post",
                    "sentiment_score_pre", "sentiment_score_post", "sla_compliance_rate")


def segment_profiles(segments: DataFrame) -> DataFrame:
    """Customer count and mean key features per segment pair."""
    return segments.groupBy("segmentation_level_1", "segmentation_level_2").agg(
        F.count(F.lit(1)).alias("n_customers"),
        *[exact_mean(c).alias(f"mean_{c}") for c in PROFILE_FEATURES])


def segment_by_acquisition_channel(segments: DataFrame, customers: DataFrame) -> DataFrame:
    """Customers per acquisition channel (as stored) and level-2 segment."""
    rows = segments.select("customer_id", "segmentation_level_2").join(
        customers.select("customer_id", "acquisition_channel"), "customer_id", "left")
    per = rows.groupBy("acquisition_channel", "segmentation_level_2").agg(
        F.count(F.lit(1)).alias("n_customers"))
    # One row per channel and segment: small.
    total = F.sum("n_customers").over(Window.partitionBy("acquisition_channel"))
    return per.withColumn("pct_of_channel", pct(F.col("n_customers"), total))


def canonical_cities(customers: DataFrame) -> DataFrame:
    """(city key, display form): cities compared trimmed and case-blind, shown in the
    most frequent trimmed stored form, ties to the lowest in binary order."""
    forms = (customers.where(F.col("city").isNotNull())
             .groupBy(F.trim("city").alias("_form")).agg(F.count(F.lit(1)).alias("_n")))
    return (forms.groupBy(F.lower("_form").alias("_city_key"))
            .agg(F.min_by("_form", F.struct(-F.col("_n"), F.col("_form"))).alias("city")))


def segment_by_city(segments: DataFrame, customers: DataFrame) -> DataFrame:
    """Customers per home city and level-1 group."""
    cust = customers.select("customer_id", F.lower(F.trim("city")).alias("_city_key"))
    rows = (segments.select("customer_id", "segmentation_level_1")
            .join(cust, "customer_id", "left")
            .join(canonical_cities(customers), "_city_key", "left"))
    per = rows.groupBy("city", "segmentation_level_1").agg(F.count(F.lit(1)).alias("n_customers"))
    total = F.sum("n_customers").over(Window.partitionBy("city"))
    return per.withColumn("pct_of_city", pct(F.col("n_customers"), total))


def complaint_followup_queue(segments: DataFrame, ratings: DataFrame) -> DataFrame:
    """Distinct negative-phrase reviews by customers of the two dissatisfied segments."""
    unhappy = segments.where(F.col("segmentation_level_2").isin(seg.LOYAL_UNHAPPY, seg.NEW_UNHAPPY)
                             ).select("customer_id", "segmentation_level_2")
    complaints = ratings.where(F.col("customer_id").isNotNull()
                               & is_negative_phrase("review_text"))
    complaints = distinct_rows(complaints)
    return complaints.join(unhappy, "customer_id", "inner").select(
        "customer_id", "segmentation_level_2", "order_id", "restaurant_id", "review_text",
        "rating", "review_timestamp")


def last_pre_crisis_restaurant(orders: DataFrame, cfg: RecoveryConfig = DEFAULT_CONFIG) -> DataFrame:
    """(customer_id, restaurant_id) of each customer's latest live pre-crisis order;
    ties on time go to the lowest order_id.  A grouped min_by, so a customer with
    very many orders is combined map-side."""
    o = distinct_orders(orders).where(is_live("is_cancelled") & is_pre("order_timestamp", cfg))
    micros = F.unix_micros(F.col("order_timestamp").cast("timestamp"))
    return o.groupBy("customer_id").agg(
        F.min_by("restaurant_id", F.struct((F.lit(0) - micros).alias("t"), F.col("order_id")))
        .alias("restaurant_id"))


def restaurant_churn_exposure(segments: DataFrame, orders: DataFrame,
                              cfg: RecoveryConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per restaurant, the crisis churners whose last live pre-crisis order it took."""
    churners = segments.where(F.col("segmentation_level_2").endswith("Crisis Churners")).select(
        "customer_id", "segmentation_level_2", "monetary_pre")
    rows = churners.join(last_pre_crisis_restaurant(orders, cfg), "customer_id", "inner")
    return rows.groupBy("restaurant_id").agg(
        F.count(F.lit(1)).alias("n_churners"),
        F.count_if(F.col("segmentation_level_2") == seg.HIGH_CHURN).alias("n_high_value"),
        exact_sum("monetary_pre").alias("churn_revenue_pre"))
