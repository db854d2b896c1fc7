"""Dishes that customers order together, as candidates for bundle offers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from winback.functions.exact import pct
from winback.functions.flags import is_live
from winback.operators.prepare import distinct_orders

LEAST_ORDERS = 10
ORDERS_PER_SET = 1000       # a set must stand in at least one of so many orders


def _often(n: str) -> Column:
    return (F.col(n) >= LEAST_ORDERS) & (F.col(n) * ORDERS_PER_SET >= F.col("total"))


def dishes_ordered_together(orders: DataFrame, order_items: DataFrame, menu_items: DataFrame) -> DataFrame:
    """Per restaurant, every set of two or more dishes that enough of its live orders contain, with its lift.

    Sets grow by one dish at a time, and only those ordered often enough grow further: a larger set
    can't be more frequent than the sets within it.  Orders of the same dishes are one row with a count.
    """
    live = distinct_orders(orders).where(is_live("is_cancelled")).select("order_id", "restaurant_id")
    baskets = (order_items.join(live, ["order_id", "restaurant_id"], "left_semi")
               .join(menu_items, ["menu_item_id", "restaurant_id"], "left_semi")
               .groupBy("restaurant_id", "order_id").agg(F.array_sort(F.collect_set("menu_item_id")).alias("basket"))
               .groupBy("restaurant_id", "basket").agg(F.count(F.lit(1)).alias("n")).checkpoint())
    totals = baskets.groupBy("restaurant_id").agg(F.sum("n").alias("total"))
    dishes = (baskets.select("restaurant_id", F.explode("basket").alias("dish"), "n")
              .groupBy("restaurant_id", "dish").agg(F.sum("n").alias("of_dish"))
              .join(totals, "restaurant_id").where(_often("of_dish"))
              .select("restaurant_id", "dish", "total", (F.col("of_dish") / F.col("total")).alias("share")))
    # `more` holds the dishes that a set can still grow by, so that each set is made once per basket.
    sets = (baskets.select("*", F.explode("basket").alias("dish")).join(dishes, ["restaurant_id", "dish"])
            .groupBy("restaurant_id", "total", "basket", "n").agg(F.array_sort(F.collect_list(F.struct("dish", "share"))).alias("more"))
            .groupBy("restaurant_id", "total", "more").agg(F.sum("n").alias("n"))
            .withColumns({"dishes": F.array().cast("array<string>"), "chance": F.lit(1.0)}))
    found, size = [], 0
    while True:
        size += 1
        grown = sets.select("*", F.posexplode("more").alias("i", "next")).select(
            "restaurant_id", "total", "n", F.concat("dishes", F.array("next.dish")).alias("dishes"),
            (F.col("chance") * F.col("next.share")).alias("chance"),
            F.slice("more", F.col("i") + 2, F.size("more")).alias("more"))
        if size == 1:       # single dishes are known to be frequent
            sets = grown
            continue
        grown = grown.checkpoint()
        frequent = (grown.groupBy("restaurant_id", "dishes")
                    .agg(F.sum("n").alias("n_orders"), F.first("total").alias("total"), F.first("chance").alias("chance"))
                    .where(_often("n_orders")).checkpoint())
        found.append(frequent)
        if frequent.isEmpty():
            break
        sets = grown.where(F.size("more") > 0).join(frequent, ["restaurant_id", "dishes"], "left_semi")
    share = F.col("n_orders") / F.col("total")
    return reduce(DataFrame.union, found).select(
        "restaurant_id", F.array_join("dishes", "+").alias("dishes"), F.size("dishes").alias("n_dishes"), "n_orders",
        pct(F.col("n_orders"), F.col("total")).alias("order_pct"), (share / F.col("chance")).alias("lift"))
