"""Derived columns of the eight tables.

Inputs stay immutable: each function returns a new DataFrame with the derived
columns added or the flags replaced by 1/0 under the same name.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from winback.config import DEFAULT_CONFIG, RecoveryConfig
from winback.functions import (
    crisis_phase,
    delivery_sentiment,
    food_sentiment,
    pre_crisis,
    prep_time_level,
    review_sentiment,
    service_sentiment,
    yes_no,
)
from winback.sources.readers import Tables


def with_copy_counts(df: DataFrame, name: str = "_copies") -> DataFrame:
    """Distinct rows of `df` with the number of times each occurs, in column `name`.

    A partial + final aggregate: exact copies collapse map-side, so even a copy
    group holding a large share of the table is one row before any shuffle.
    Spark normalizes -0.0 to 0.0 in grouping keys; to return values exactly as
    stored, a double column is grouped on its (exact) text form and carried
    through unchanged.
    """
    floats = [c for c, t in df.dtypes if t in ("double", "float")]
    keys = [F.col(c) for c in df.columns if c not in floats]
    keys += [F.col(c).cast("string").alias(f"_exact_{c}") for c in floats]
    counted = df.groupBy(*keys).agg(*[F.first(c).alias(c) for c in floats],
                                    F.count(F.lit(1)).alias(name))
    return counted.select(*df.columns, name)


def distinct_rows(df: DataFrame) -> DataFrame:
    """`df.distinct()` that returns every value exactly as stored (see with_copy_counts)."""
    return with_copy_counts(df).select(*df.columns)


def distinct_orders(orders: DataFrame) -> DataFrame:
    """One row per distinct order row: exact repeats of a row count once.

    Rows that share an order_id but differ elsewhere are both kept; the key
    audit reports them.  Repeats are few, so the orders are first brought together by
    order_id: no task gathers all orders of its input, and joins on order_id reuse the partitioning.
    """
    return distinct_rows(orders.repartition("order_id"))


def with_phase(orders: DataFrame, cfg: RecoveryConfig = DEFAULT_CONFIG) -> DataFrame:
    return orders.withColumns({
        "crisis_phase": crisis_phase("order_timestamp", cfg),
        "pre_crisis": pre_crisis("order_timestamp", cfg),
    })


def with_order_labels(orders: DataFrame, cfg: RecoveryConfig = DEFAULT_CONFIG) -> DataFrame:
    """Adds crisis_phase and pre_crisis; is_cod and is_cancelled become 1/0."""
    return with_phase(orders, cfg).withColumns({
        "is_cod": yes_no("is_cod"),
        "is_cancelled": yes_no("is_cancelled"),
    })


def prepare_orders(orders: DataFrame, cfg: RecoveryConfig = DEFAULT_CONFIG) -> DataFrame:
    """Distinct orders with crisis_phase, pre_crisis, and is_cod / is_cancelled as 1/0."""
    return with_order_labels(distinct_orders(orders), cfg)


def prepare_deliveries(deliveries: DataFrame) -> DataFrame:
    """Adds delayed_delivery_mins = expected - actual minutes; positive means early."""
    return deliveries.withColumn(
        "delayed_delivery_mins",
        F.col("expected_delivery_time_mins") - F.col("actual_delivery_time_mins"))


def prepare_restaurants(restaurants: DataFrame) -> DataFrame:
    return restaurants.withColumns({
        "prep_time_level": prep_time_level("avg_prep_time_min"),
        "is_active": yes_no("is_active"),
    })


def prepare_menu_items(menu_items: DataFrame) -> DataFrame:
    return menu_items.withColumn("is_veg", yes_no("is_veg"))


def prepare_delivery_partners(partners: DataFrame) -> DataFrame:
    return partners.withColumn("is_active", yes_no("is_active"))


def prepare_ratings(ratings: DataFrame) -> DataFrame:
    """Adds the four phrase scores of review_text."""
    return ratings.withColumns({
        "review_sentiment": review_sentiment("review_text"),
        "food_sentiment": food_sentiment("review_text"),
        "delivery_sentiment": delivery_sentiment("review_text"),
        "service_sentiment": service_sentiment("review_text"),
    })


@dataclass(frozen=True)
class PreparedTables:
    """The eight tables with their derived columns; orders are deduplicated."""

    orders: DataFrame
    order_items: DataFrame
    ratings: DataFrame
    deliveries: DataFrame
    customers: DataFrame
    restaurants: DataFrame
    delivery_partners: DataFrame
    menu_items: DataFrame

    def by_name(self) -> dict[str, DataFrame]:
        return {
            "fact_orders": self.orders, "fact_order_items": self.order_items,
            "fact_ratings": self.ratings, "fact_delivery_performance": self.deliveries,
            "dim_customer": self.customers, "dim_restaurant": self.restaurants,
            "dim_delivery_partner": self.delivery_partners, "dim_menu_item": self.menu_items,
        }


def prepare_tables(t: Tables, cfg: RecoveryConfig = DEFAULT_CONFIG) -> PreparedTables:
    return PreparedTables(
        orders=prepare_orders(t.orders, cfg),
        order_items=t.order_items,
        ratings=prepare_ratings(t.ratings),
        deliveries=prepare_deliveries(t.deliveries),
        customers=t.customers,
        restaurants=prepare_restaurants(t.restaurants),
        delivery_partners=prepare_delivery_partners(t.delivery_partners),
        menu_items=prepare_menu_items(t.menu_items),
    )
