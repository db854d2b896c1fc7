"""Small hand-built input tables.  All rows here are made up for the tests."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import SparkSession

from winback.sources import schemas
from winback.sources.readers import Tables


def ts(text: str) -> datetime:
    return datetime.fromisoformat(text)


def tables(spark: SparkSession, *, orders=(), items=(), ratings=(), deliveries=(), customers=(),
           restaurants=(), partners=(), menu=()) -> Tables:
    """Tables from row tuples in declared column order."""
    def df(spec, rows):
        return spark.createDataFrame(list(rows), spec.schema)
    return Tables(
        orders=df(schemas.ORDERS, orders),
        order_items=df(schemas.ORDER_ITEMS, items),
        ratings=df(schemas.RATINGS, ratings),
        deliveries=df(schemas.DELIVERIES, deliveries),
        customers=df(schemas.CUSTOMERS, customers),
        restaurants=df(schemas.RESTAURANTS, restaurants),
        delivery_partners=df(schemas.DELIVERY_PARTNERS, partners),
        menu_items=df(schemas.MENU_ITEMS, menu),
    )


def order(oid, cust, rest, when, total, cancelled="N", courier="D1"):
    return (oid, cust, rest, courier, ts(when), total, 0.0, 0.0, total, "N", cancelled)


def line(oid, item, rest, menu="M1"):
    return (oid, item, menu, rest, 1, 10.0, 0.0, 10.0)


def review(oid, cust, rest, score, text="Loved it!", rating=4.0, when="2025-01-01 00:00:00"):
    return (oid, cust, rest, rating, text, ts(when), score)


def delivery(oid, expected, actual):
    return (oid, actual, expected, 1.0)


def customer(cid):
    return (cid, date(2024, 1, 1), "City", "Organic")


def restaurant(rid, band):
    return (rid, f"Restaurant {rid}", "City", "Cuisine", "Restaurant", band, "Y")


COURIER = ("D1", "Courier", "City", "Bike", "Full-time", 4.0, "Y")
