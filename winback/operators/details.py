"""The wide order-line table and the joins that build it.

Join plan.  Wide rows are never shuffled.  Deliveries, customers and couriers are joined while there
is one row per order.  Orders, reviews, lines, restaurants and dishes then meet by restaurant_id: with
`spark.sql.requireAllClusterKeysForCoPartition=false` all joins whose keys include it reuse that
partitioning, so each line and each review moves once.  A busy restaurant's orders are dealt into parts, each
with its own copy of the restaurant and its dishes, so no task has to hold all of them.  What can be worked
out from an order or a review is added after its last move.  Deliveries, restaurants and dishes are looked up
in hash tables, so only narrow lines are sorted.  Lines and reviews are joined as they are, so repeated rows
stay repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from winback.config import DEFAULT_CONFIG, RecoveryConfig
from winback.operators.prepare import (
    distinct_orders,
    with_copy_counts,
    prepare_deliveries,
    prepare_delivery_partners,
    prepare_menu_items,
    prepare_ratings,
    prepare_restaurants,
    with_order_labels,
)
from winback.session import shuffle_partitions
from winback.sources.readers import Tables

REVIEW_KEYS = ("order_id", "customer_id", "restaurant_id")

ORDER_DETAILS_COLUMNS = (
    "customer_id", "order_id", "order_timestamp", "crisis_phase", "pre_crisis", "item_id",
    "menu_item_id", "restaurant_id", "delivery_partner_id",
    "signup_date", "customer_city", "acquisition_channel",
    "quantity", "unit_price", "item_discount", "line_total", "subtotal_amount",
    "discount_amount", "delivery_fee", "total_amount", "is_cod", "is_cancelled",
    "restaurant_name", "restaurant_city", "cuisine_type", "partner_type", "avg_prep_time_min",
    "prep_time_level", "is_restaurant_active",
    "item_name", "category", "is_veg", "menu_price",
    "rating", "review_text", "review_timestamp", "sentiment_score", "review_sentiment",
    "food_sentiment", "delivery_sentiment", "service_sentiment",
    "partner_name", "delivery_partner_city", "vehicle_type", "employment_type", "avg_rating",
    "is_delivery_partner_active",
    "actual_delivery_time_mins", "expected_delivery_time_mins", "distance_km",
    "delayed_delivery_mins",
)


def reviews_with_keys(ratings: DataFrame) -> DataFrame:
    """Reviews that can match an order: a NULL key never matches, so those rows
    are dropped before any shuffle instead of piling up in one partition."""
    return ratings.where(F.col("order_id").isNotNull() & F.col("customer_id").isNotNull()
                         & F.col("restaurant_id").isNotNull())


# --- copies ------------------------------------------------------------------------------------

COPIES = "_copies"
EXPAND_CHUNK = 1_000


def expand_copies(df: DataFrame, copies: str = COPIES, chunk: int = EXPAND_CHUNK) -> DataFrame:
    """Turn each row back into `copies` identical rows and drop the count.

    Counts are first cut into pieces of at most `chunk` copies.  The pieces are
    dealt out evenly, so no task generates a large group of copies alone.
    """
    cols = [c for c in df.columns if c != copies]
    rest = F.col(copies) - F.col("_piece") * chunk
    pieces = df.select("*", F.explode(F.expr(f"sequence(0L, ({copies} - 1) div {chunk})")).alias("_piece"))
    dealt = pieces.select(*cols, F.least(rest, F.lit(chunk)).cast("int").alias("_size")).hint("rebalance")
    return dealt.select(*cols, F.explode(F.array_repeat(F.lit(0), F.col("_size"))).alias("_copy")).drop("_copy")


# --- the three fact joins, on their own -------------------------------------------------------

LINE_COLUMNS = ("order_id", "item_id", "menu_item_id", "restaurant_id", "quantity", "unit_price",
                "item_discount", "line_total")
ORDER_COLUMNS = ("customer_id", "delivery_partner_id", "order_timestamp", "subtotal_amount",
                 "discount_amount", "delivery_fee", "total_amount", "is_cod", "is_cancelled")


def _matched_lines(order_items: DataFrame, orders: DataFrame) -> DataFrame:
    """Every line that matches a distinct order, repeats included, with the order's raw columns."""
    return order_items.select(*LINE_COLUMNS).join(distinct_orders(orders), ["order_id", "restaurant_id"], "inner")


def join_orders(order_items: DataFrame, orders: DataFrame) -> DataFrame:
    """Order lines whose (order_id, restaurant_id) matches a distinct order, with the
    order's columns (flags as raw text).  Unmatched lines are dropped; repeated
    lines are kept."""
    return _matched_lines(order_items, orders).select(*LINE_COLUMNS, *ORDER_COLUMNS)


def join_ratings(order_items: DataFrame, orders: DataFrame, ratings: DataFrame) -> DataFrame:
    """Each matched line once per review equal on order, customer and restaurant;
    once with NULL review columns when it has none."""
    review_cols = ("rating", "review_text", "review_timestamp", "sentiment_score")
    reviews = reviews_with_keys(ratings).select(*REVIEW_KEYS, *review_cols)
    return (_matched_lines(order_items, orders).join(reviews, list(REVIEW_KEYS), "left")
            .select("order_id", "item_id", "customer_id", "restaurant_id", *review_cols))


def join_menu_items(order_items: DataFrame, orders: DataFrame, menu_items: DataFrame) -> DataFrame:
    """Each matched line with its dish, only when the dish belongs to the line's restaurant."""
    menu = (menu_items.select("menu_item_id", "restaurant_id", "item_name", "category", "is_veg",
                          "price"))
    return (_matched_lines(order_items, orders).join(menu, ["menu_item_id", "restaurant_id"], "left")
            .select("order_id", "item_id", "menu_item_id", "restaurant_id",
                    "item_name", "category", "is_veg", "price"))


def _lines_with(order_items: DataFrame, orders: DataFrame, other: DataFrame, keys: list[str],
                columns: tuple[str, ...]) -> DataFrame:
    """Each matched line, repeats included, with `columns` of `other` joined on `keys` (left)."""
    key_cols = [k for k in keys if k != "order_id"]
    return (_matched_lines(order_items, orders).join(other, keys, "left")
            .select("order_id", "item_id", *key_cols, *columns))


def join_customers(order_items: DataFrame, orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Each matched line with its customer's signup date, city and channel.

    Customers grow with the orders, so this is a shuffle join on customer_id.
    """
    cust = customers.select("customer_id", "signup_date", F.col("city").alias("customer_city"),
                            "acquisition_channel")
    return _lines_with(order_items, orders, cust, ["customer_id"],
                       ("signup_date", "customer_city", "acquisition_channel"))


def join_restaurants(order_items: DataFrame, orders: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Each matched line with its restaurant's attributes, prep level and 1/0 active flag."""
    cols = ("restaurant_name", "restaurant_city", "cuisine_type", "partner_type",
            "avg_prep_time_min", "prep_time_level", "is_restaurant_active")
    rest = (prepare_restaurants(restaurants).select(
        "restaurant_id", "restaurant_name", F.col("city").alias("restaurant_city"),
        "cuisine_type", "partner_type", "avg_prep_time_min", "prep_time_level",
        F.col("is_active").alias("is_restaurant_active")))
    return _lines_with(order_items, orders, rest, ["restaurant_id"], cols)


def join_delivery_partners(order_items: DataFrame, orders: DataFrame, partners: DataFrame) -> DataFrame:
    """Each matched line with its courier, through the order's nullable courier key."""
    cols = ("partner_name", "delivery_partner_city", "vehicle_type", "employment_type",
            "avg_rating", "is_delivery_partner_active")
    couriers = (prepare_delivery_partners(partners).select(
        "delivery_partner_id", "partner_name", F.col("city").alias("delivery_partner_city"),
        "vehicle_type", "employment_type", "avg_rating",
        F.col("is_active").alias("is_delivery_partner_active")))
    return _lines_with(order_items, orders, couriers, ["delivery_partner_id"], cols)


def join_delivery_performance(order_items: DataFrame, orders: DataFrame,
                              deliveries: DataFrame) -> DataFrame:
    """Each matched line with its order's delivery times, distance and slack.

    Delivery records grow with the orders: a shuffle join on order_id.
    """
    cols = ("actual_delivery_time_mins", "expected_delivery_time_mins", "distance_km",
            "delayed_delivery_mins")
    d = prepare_deliveries(deliveries).select("order_id", *cols)
    return _lines_with(order_items, orders, d, ["order_id"], cols)


# --- busy restaurants -------------------------------------------------------------------------

PART = "_part"
PARTS_PER_PARTITION = 4


def busy_restaurants(orders: DataFrame) -> DataFrame:
    """The restaurants whose orders are dealt into several parts, with the number of parts in `_parts`.

    A part has at most a quarter of an average shuffle partition, so parts fill the partitions evenly.
    However many restaurants there are, fewer than four per partition can be busy.
    """
    n_parts = PARTS_PER_PARTITION * shuffle_partitions(orders.sparkSession)
    part_size = orders.agg(F.count(F.lit(1)) / n_parts).scalar()
    return (orders.groupBy("restaurant_id").agg(F.count(F.lit(1)).alias("_orders"))
            .select("restaurant_id", F.ceil(F.col("_orders") / part_size).alias("_parts"))
            .where(F.col("_parts") > 1))


def with_part(df: DataFrame, busy: DataFrame) -> DataFrame:
    """Adds the part of its restaurant that a row belongs to: the same for all rows of an order."""
    part = F.pmod(F.xxhash64("order_id"), F.col("_parts"))
    return (df.join(F.broadcast(busy), "restaurant_id", "left")
            .withColumn(PART, F.coalesce(part, F.lit(0))).drop("_parts"))


def in_every_part(df: DataFrame, busy: DataFrame) -> DataFrame:
    """Repeats what belongs to a restaurant for each of the restaurant's parts."""
    parts = F.sequence(F.lit(0).cast("bigint"), F.coalesce("_parts", F.lit(1)) - 1)
    return (df.join(F.broadcast(busy), "restaurant_id", "left")
            .withColumn(PART, F.explode(parts)).drop("_parts"))


# --- the wide table ---------------------------------------------------------------------------

def order_details(t: Tables, cfg: RecoveryConfig = DEFAULT_CONFIG) -> DataFrame:
    """The 51-column wide table: one row per matched order line and matching review.

    A line whose (order_id, restaurant_id) matches no order is dropped; a line
    with several reviews appears once per review; exact repeated order rows
    count once and nothing else is deduplicated.
    """
    cust = t.customers.select(
        "customer_id", "signup_date", F.col("city").alias("customer_city"), "acquisition_channel")
    couriers = (prepare_delivery_partners(t.delivery_partners).select(
        "delivery_partner_id", "partner_name", F.col("city").alias("delivery_partner_city"),
        "vehicle_type", "employment_type", "avg_rating",
        F.col("is_active").alias("is_delivery_partner_active")))
    busy = busy_restaurants(t.orders)
    restaurant = ["restaurant_id", PART]
    orders = (distinct_orders(t.orders)
              .join(t.deliveries.hint("shuffle_hash"), "order_id", "left")
              .join(cust, "customer_id", "left")
              .join(couriers, "delivery_partner_id", "left"))
    orders = with_part(orders, busy).repartition(*restaurant)
    reviews = prepare_ratings(with_part(reviews_with_keys(t.ratings), busy).repartition(*restaurant))
    # restaurant_id comes first in the keys: rows of one restaurant stand together and are stored in less space.
    order_side = (with_order_labels(prepare_deliveries(orders), cfg)
                  .join(reviews, [*restaurant, "order_id", "customer_id"], "left"))

    rest = (prepare_restaurants(t.restaurants).select(
        "restaurant_id", "restaurant_name", F.col("city").alias("restaurant_city"),
        "cuisine_type", "partner_type", "avg_prep_time_min", "prep_time_level",
        F.col("is_active").alias("is_restaurant_active")))
    dishes = (prepare_menu_items(t.menu_items).select(
        "menu_item_id", "restaurant_id", "item_name", "category", "is_veg",
        F.col("price").alias("menu_price")))
    return (with_part(t.order_items, busy).repartition(*restaurant)
            .join(order_side, [*restaurant, "order_id"], "inner")
            .join(in_every_part(rest, busy).hint("shuffle_hash"), restaurant, "left")
            .join(in_every_part(dishes, busy).hint("shuffle_hash"), ["menu_item_id", *restaurant], "left")
            .select(*ORDER_DETAILS_COLUMNS))


# --- diagnostics of the joins -----------------------------------------------------------------

def missing_key_rows(details: DataFrame) -> DataFrame:
    """Wide-table rows lacking any of the six id columns (repeats kept)."""
    ids = ("order_id", "customer_id", "restaurant_id", "delivery_partner_id", "item_id",
           "menu_item_id")
    cond = F.lit(False)
    for c in ids:
        cond = cond | F.col(c).isNull()
    return details.where(cond).select(*ids)


def unmatched_order_lines(order_items: DataFrame, orders: DataFrame) -> DataFrame:
    """Lines the wide table drops: 'no_order' when no order has their order_id,
    else 'restaurant_mismatch'.  Line copies are collapsed before the anti-join
    and expanded after it."""
    keys = orders.select("order_id", "restaurant_id").distinct()
    known = orders.select("order_id").distinct().withColumn("_known", F.lit(True))
    lines = with_copy_counts(order_items.select("order_id", "item_id", "restaurant_id"))
    dropped = lines.join(keys, ["order_id", "restaurant_id"], "left_anti")
    out = dropped.join(known, "order_id", "left").select(
        "order_id", "item_id", "restaurant_id",
        F.when(F.col("_known"), F.lit("restaurant_mismatch")).otherwise(F.lit("no_order"))
        .alias("reason"), COPIES)
    return expand_copies(out)


def multi_review_orders(orders: DataFrame, ratings: DataFrame) -> DataFrame:
    """Distinct orders matched by two or more reviews on all three keys."""
    per_order = (reviews_with_keys(ratings)
                 .groupBy(*REVIEW_KEYS)
                 .agg(F.count(F.lit(1)).alias("n_reviews"),
                      F.count_distinct(F.struct("rating", "review_text", "review_timestamp",
                                                "sentiment_score")).alias("n_distinct_reviews"))
                 .where(F.col("n_reviews") >= 2))
    o = distinct_orders(orders).select(*REVIEW_KEYS)
    return o.join(per_order, list(REVIEW_KEYS), "inner").select(
        "order_id", "n_reviews", "n_distinct_reviews")
