"""Y/N text flags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The flag columns of the input tables: (table, key column, flag column).
FLAG_COLUMNS = (
    ("fact_orders", "order_id", "is_cod"),
    ("fact_orders", "order_id", "is_cancelled"),
    ("dim_restaurant", "restaurant_id", "is_active"),
    ("dim_menu_item", "menu_item_id", "is_veg"),
    ("dim_delivery_partner", "delivery_partner_id", "is_active"),
)
FLAG_DOMAIN = ("Y", "N")


def yes_no(c: Column | str) -> Column:
    """1 for exactly 'Y'; 0 for anything else, 'y', 'Yes', ' Y', empty text and NULL included."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c == F.lit("Y"), F.lit(1)).otherwise(F.lit(0))


def is_live(cancelled_text: Column | str) -> Column:
    """An order is cancelled only when its flag is exactly 'Y'."""
    c = F.col(cancelled_text) if isinstance(cancelled_text, str) else cancelled_text
    return ~F.coalesce(c == F.lit("Y"), F.lit(False))
