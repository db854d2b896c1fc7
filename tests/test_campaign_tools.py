"""Bundles against brute force, and the laws of control groups, on made-up rows."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations
from math import prod

from tests.builders import line, order, tables
from winback.plans import bundles, campaigns


def test_bundles_equal_brute_force(spark):
    draw = random.Random(5)
    orders, items, baskets = [], [], {}
    for i in range(400):
        rest = "R1" if i < 330 else "R2"
        dishes = {f"M{min(int(draw.expovariate(0.4)), 9)}" for _ in range(draw.randint(1, 6))}
        cancelled = "Y" if i % 11 == 0 else "N"
        orders.append(order(f"O{i}", "C1", rest, "2025-03-02 10:00:00", 1.0, cancelled))
        items += [line(f"O{i}", f"I{i}", rest, dish) for dish in [*dishes, *dishes, "gone"]]     # "gone" is on no menu
        if cancelled == "N":
            baskets.setdefault(rest, []).append(dishes)
    menu = [(f"M{i}", rest, "Dish", "Main", "Y", 5.0) for i in range(10) for rest in ("R1", "R2")]
    expected = {}
    for rest, found in baskets.items():
        n = Counter(c for b in found for size in range(1, len(b) + 1) for c in combinations(sorted(b), size))
        for dishes, k in n.items():
            if len(dishes) > 1 and k >= 10 and 1000 * k >= len(found):
                lift = k / len(found) / prod(n[d,] / len(found) for d in dishes)
                expected[rest, "+".join(dishes)] = (len(dishes), k, round(100 * k / len(found), 6), round(lift, 6))
    t = tables(spark, orders=[*orders, *orders[:50]], items=items, menu=menu)
    rows = bundles.dishes_ordered_together(t.orders, t.order_items, t.menu_items).collect()
    assert len(rows) == len(expected) > 20 and max(r.n_dishes for r in rows) > 2
    assert {(r.restaurant_id, r.dishes): (r.n_dishes, r.n_orders, round(r.order_pct, 6), round(r.lift, 6)) for r in rows} == expected


def test_no_orders_give_no_bundles(spark):
    t = tables(spark)
    assert bundles.dishes_ordered_together(t.orders, t.order_items, t.menu_items).count() == 0


def test_control_groups_are_lasting_and_of_the_right_size(spark):
    targets = spark.range(20_000).selectExpr("concat('C', id) as customer_id", "'Loyal' as segmentation_level_2",
                                             "if(id % 10 = 0, null, 'Call') as action")
    control = lambda rows, **kw: {r.customer_id for r in campaigns.control_groups(rows, **kw).where("campaign_group = 'control'").collect()}
    first = control(targets)
    assert campaigns.control_groups(targets).count() == 18_000 and abs(len(first) - 1800) <= 4 * (0.09 * 18_000) ** 0.5 + 1
    assert control(targets.where("customer_id < 'C5'")) == {c for c in first if c < "C5"}
    other = control(targets, campaign="autumn")
    assert abs(len(first & other) - 180) < 60 and len(control(targets, share=0.5)) > 8_500
