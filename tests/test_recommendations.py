"""Recommendations follow tastes, not only crowds, and leave out what a customer knows."""

from __future__ import annotations

import random

import pytest

import numpy as np
from tests.builders import order, restaurant, tables
from winback.plans import jobs, recommendations
from winback.plans.recommendations import recommend

ASKED = "customer_id string"


def made_up_tastes(n_customers: int = 300) -> tuple[list, dict]:
    """Orders of customers who each like one of three kinds of restaurant, and one more that each would like.

    R00 is where everybody goes.
    """
    draw = random.Random(4)
    rows, next_one = [], {}
    for c in range(n_customers):
        kind = draw.randrange(3)
        liked = draw.sample([f"R{kind}{i}" for i in range(1, 10)], 6)
        next_one[f"C{c:03}"] = liked.pop()
        rows += [order(f"O{c}-{r}", f"C{c:03}", r, "2025-05-01 00:00:00", 10.0) for r in [*liked, "R00"]]
    return rows, next_one


@pytest.mark.parametrize("block", [1 << 16, 10])
def test_held_out_orders_are_found_better_than_by_popularity(spark, block, monkeypatch):
    monkeypatch.setattr(recommendations, "BLOCK", block)
    monkeypatch.setattr(recommendations, "TILE", 100)
    rows, next_one = made_up_tastes()
    t = tables(spark, orders=rows, restaurants=[restaurant(f"R{k}{i}", "<=15") for k in range(3) for i in range(10)])
    found = recommend(t.orders, spark.createDataFrame([(c,) for c in next_one], ASKED), t.restaurants, 4).collect()
    known = {(r[1], r[2]) for r in rows}
    assert len(found) == 4 * len(next_one) and not known & {(r.customer_id, r.restaurant_id) for r in found}
    hits = sum(next_one[r.customer_id] == r.restaurant_id for r in found)
    crowd = {}
    for _, r in known:
        crowd[r] = crowd.get(r, 0) + 1
    popular = sum(next_one[c] in sorted({r for r in crowd if (c, r) not in known}, key=lambda r: -crowd[r])[:4]
                  for c in next_one)
    assert hits > 0.9 * len(next_one) > 2 * popular


def test_inactive_restaurants_and_customers_without_orders(spark):
    closed = (*restaurant("R3", "<=15")[:-1], "N")
    rows = [order(f"O{i}", f"C{i % 4}", f"R{i % 3 + 1}", "2025-05-01 00:00:00", 10.0) for i in range(24)]
    rows += [order("X1", "C9", "R1", "2025-05-01 00:00:00", 10.0, "Y"), order("X2", "C8", "R1", "2025-05-01 00:00:00", 10.0)]
    t = tables(spark, orders=rows, restaurants=[restaurant("R1", "<=15"), restaurant("R2", "<=15"), closed])
    asked = spark.createDataFrame([("C0",), ("C8",), ("C8",), ("C9",), ("C7",)], ASKED)
    found = sorted((r.customer_id, r.rank, r.restaurant_id) for r in recommend(t.orders, asked, t.restaurants).collect())
    # C0 knows both, C8 one; C7 and C9 have no live order, so they get what most customers have.
    assert found == [("C7", 1, "R1"), ("C7", 2, "R2"), ("C8", 1, "R2"), ("C9", 1, "R1"), ("C9", 2, "R2")]
    empty = tables(spark)
    assert recommend(empty.orders, asked, t.restaurants).count() == 0
    assert recommend(t.orders, asked, empty.restaurants).count() == 0


def test_every_recoverable_customer_gets_recommendations(spark, small_dir):
    found = jobs.personal_restaurant_recommendations(spark, small_dir).toPandas()
    chosen = jobs.customer_segmentation(spark, small_dir).where("segmentation_level_1 = 'Recoverable'")
    assert set(found.customer_id) == {r.customer_id for r in chosen.collect()}
    assert found.groupby("customer_id")["rank"].max().eq(5).all() and not found.duplicated(["customer_id", "restaurant_id"]).any()


def test_highest_scores_come_first_and_equal_ones_in_order():
    never = recommendations.NEVER
    scores = np.array([[1, 3, 3, 2, 3], [never, 5, never, never, never], [0, 0, 0, 0, 0]], np.float32)
    line, column = recommendations._highest(scores, 2)
    assert list(zip(line.tolist(), column.tolist())) == [(0, 1), (0, 2), (1, 1), (2, 0), (2, 1)]
