"""The wide table when one restaurant has most orders.  All rows here are made up for the tests."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.builders import COURIER, customer, delivery, line, order, restaurant, review, tables
from winback.operators import details
from winback.session import apply_job_settings


@pytest.fixture()
def one_busy_restaurant(spark):
    orders = [order(f"O{i}", "C1", "R1", "2025-05-20 12:00:00", 10.0) for i in range(200)]
    return tables(
        spark,
        orders=[*orders, orders[0], order("Q", "C1", "R2", "2025-05-20 12:00:00", 10.0)],
        items=[*(line(f"O{i}", f"I{i}", "R1") for i in range(200)), line("O0", "I0", "R1"),
               line("Q", "IQ", "R2", menu="M2"), line("O1", "wrong", "R2"), line("none", "lost", "R1")],
        ratings=[review("O1", "C1", "R1", 0.5), review("O1", "C1", "R1", 0.5), review("O2", None, "R1", 0.5),
                 review(None, "C1", "R1", 0.5), review("O3", "C1", None, 0.5)],
        deliveries=[delivery("O1", 30, 25)], customers=[customer("C1")], partners=[COURIER],
        restaurants=[restaurant("R1", "<=15"), restaurant("R2", "16-25")],
        menu=[("M1", "R1", "Soup", "Starter", "Y", 10.0), ("M2", "R2", "Rice", "Main", "N", 10.0)])


@pytest.fixture()
def small_partitions_kept(spark):
    apply_job_settings(spark)
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(setting, "false")
    yield
    spark.conf.set(setting, "true")


def test_no_task_holds_all_lines_of_a_busy_restaurant(one_busy_restaurant, small_partitions_kept):
    wide = details.order_details(one_busy_restaurant).where("restaurant_id = 'R1'")
    tasks = [r["count"] for r in wide.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(tasks) == 202 and max(tasks) < 101


def test_every_part_of_a_busy_restaurant_has_its_dishes_and_reviews(spark, one_busy_restaurant):
    apply_job_settings(spark)
    rows = details.order_details(one_busy_restaurant).collect()
    assert Counter(r.item_id for r in rows) == {**{f"I{i}": 1 for i in range(200)}, "I0": 2, "I1": 2, "IQ": 1}
    assert {(r.restaurant_name, r.item_name, r.customer_city, r.partner_name) for r in rows} == {
        ("Restaurant R1", "Soup", "City", "Courier"), ("Restaurant R2", "Rice", "City", "Courier")}
    assert [r.item_id for r in rows if r.rating is not None] == ["I1", "I1"]


def test_an_empty_feed_gives_no_rows(spark):
    apply_job_settings(spark)
    assert details.order_details(tables(spark)).count() == 0
