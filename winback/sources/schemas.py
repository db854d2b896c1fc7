"""Declared schemas of the eight input tables.

Money, ratings and distances are 8-byte doubles, minutes and quantities
integers, order and review times timestamps without a zone.  Each entry also
names the columns declared NOT NULL and the primary key, if any.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

S = T.StringType()
D = T.DoubleType()
I = T.IntegerType()
TS = T.TimestampNTZType()
DT = T.DateType()


@dataclass(frozen=True)
class TableSpec:
    name: str
    schema: T.StructType
    primary_key: str | None
    required: tuple[str, ...]


def _struct(cols: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


ORDERS = TableSpec(
    "fact_orders",
    _struct([
        ("order_id", S), ("customer_id", S), ("restaurant_id", S), ("delivery_partner_id", S),
        ("order_timestamp", TS), ("subtotal_amount", D), ("discount_amount", D),
        ("delivery_fee", D), ("total_amount", D), ("is_cod", S), ("is_cancelled", S),
    ]),
    "order_id",
    ("order_id", "customer_id", "restaurant_id", "order_timestamp", "subtotal_amount",
     "discount_amount", "delivery_fee", "total_amount", "is_cod", "is_cancelled"),
)

ORDER_ITEMS = TableSpec(
    "fact_order_items",
    _struct([
        ("order_id", S), ("item_id", S), ("menu_item_id", S), ("restaurant_id", S),
        ("quantity", I), ("unit_price", D), ("item_discount", D), ("line_total", D),
    ]),
    None,
    ("order_id", "item_id", "menu_item_id", "restaurant_id", "quantity", "unit_price",
     "item_discount", "line_total"),
)

RATINGS = TableSpec(
    "fact_ratings",
    _struct([
        ("order_id", S), ("customer_id", S), ("restaurant_id", S), ("rating", D),
        ("review_text", S), ("review_timestamp", TS), ("sentiment_score", D),
    ]),
    None,
    (),
)

DELIVERIES = TableSpec(
    "fact_delivery_performance",
    _struct([
        ("order_id", S), ("actual_delivery_time_mins", I), ("expected_delivery_time_mins", I),
        ("distance_km", D),
    ]),
    "order_id",
    ("order_id", "actual_delivery_time_mins", "expected_delivery_time_mins", "distance_km"),
)

CUSTOMERS = TableSpec(
    "dim_customer",
    _struct([("customer_id", S), ("signup_date", DT), ("city", S), ("acquisition_channel", S)]),
    "customer_id",
    ("customer_id", "signup_date", "city", "acquisition_channel"),
)

RESTAURANTS = TableSpec(
    "dim_restaurant",
    _struct([
        ("restaurant_id", S), ("restaurant_name", S), ("city", S), ("cuisine_type", S),
        ("partner_type", S), ("avg_prep_time_min", S), ("is_active", S),
    ]),
    "restaurant_id",
    ("restaurant_id", "restaurant_name", "city", "cuisine_type", "partner_type",
     "avg_prep_time_min", "is_active"),
)

DELIVERY_PARTNERS = TableSpec(
    "dim_delivery_partner",
    _struct([
        ("delivery_partner_id", S), ("partner_name", S), ("city", S), ("vehicle_type", S),
        ("employment_type", S), ("avg_rating", D), ("is_active", S),
    ]),
    "delivery_partner_id",
    ("delivery_partner_id", "partner_name", "city", "vehicle_type", "employment_type",
     "avg_rating", "is_active"),
)

MENU_ITEMS = TableSpec(
    "dim_menu_item",
    _struct([
        ("menu_item_id", S), ("restaurant_id", S), ("item_name", S), ("category", S),
        ("is_veg", S), ("price", D),
    ]),
    "menu_item_id",
    ("menu_item_id", "restaurant_id", "item_name", "category", "is_veg", "price"),
)

# In the order the tables are declared.
ALL_TABLES: tuple[TableSpec, ...] = (
    ORDERS, ORDER_ITEMS, RATINGS, DELIVERIES, CUSTOMERS, RESTAURANTS, DELIVERY_PARTNERS, MENU_ITEMS,
)
BY_NAME = {t.name: t for t in ALL_TABLES}
