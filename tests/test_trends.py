"""Cohorts, outages, dish complaints and repaired categories on made-up rows with worked-out results."""

from __future__ import annotations

from datetime import date, timedelta

from tests.builders import COURIER, delivery, line, order, restaurant, review, tables
from winback.operators import quality
from winback.plans import trends


def test_cohorts_show_months_without_orders(spark):
    t = tables(spark, orders=[
        order("O1", "C1", "R1", "2025-01-05 10:00:00", 10.0), order("O1", "C1", "R1", "2025-01-05 10:00:00", 10.0),
        order("O2", "C2", "R1", "2025-01-09 10:00:00", 1.5), order("O3", "C1", "R1", "2025-03-01 00:00:00", 4.0),
        order("O4", "C3", "R1", "2025-03-02 10:00:00", 7.0), order("O5", "C2", "R1", "2025-04-02 10:00:00", 7.0, "Y")])
    jan, feb, mar = (date(2025, m, 1) for m in (1, 2, 3))
    assert sorted(map(tuple, trends.cohort_retention(t.orders).collect())) == [
        (jan, jan, 2, 2, 100.0, 11.5), (jan, feb, 2, 0, 0.0, 0.0), (jan, mar, 2, 1, 50.0, 4.0), (mar, mar, 1, 1, 100.0, 7.0)]


def test_a_day_far_below_its_four_weeks_is_an_outage(spark):
    orders, deliveries = [], []
    for day in range(30):
        for i in range(20):
            late = i < (18 if day == 29 else 2)
            orders.append(order(f"O{day}-{i}", "C1", "R1", f"{date(2025, 5, 1) + timedelta(day)} 10:00:00", 1.0))
            if i != 1:      # an order without a delivery record is a miss
                deliveries.append(delivery(f"O{day}-{i}", 30, 31 if late else 30))
    t = tables(spark, orders=orders, deliveries=deliveries, restaurants=[restaurant("R1", "<=15")], partners=[COURIER])
    rows = {r.day: r for r in trends.delivery_outage_days(t.orders, t.deliveries, t.restaurants).collect()}
    first, last = rows[date(2025, 5, 1)], rows[date(2025, 5, 30)]
    assert len(rows) == 30 and [d for d, r in rows.items() if r.is_outage] == [date(2025, 5, 30)]
    assert (first.n_orders, first.on_time_pct, first.baseline_pct, first.z) == (20, 90.0, None, None)
    assert abs(last.on_time_pct - 10) < 1e-9 and abs(last.baseline_pct - 90) < 1e-9
    assert abs(last.z - (0.1 - 0.9) / (0.9 * 0.1 / 20) ** 0.5) < 1e-9


def test_a_reviewed_order_counts_once_for_a_dish(spark):
    t = tables(
        spark,
        orders=[order("O1", "C1", "R1", "2025-05-01 10:00:00", 1.0), order("O2", "C1", "R1", "2025-07-01 10:00:00", 1.0),
                order("O3", "C1", "R1", "2025-07-01 10:00:00", 1.0), order("O4", "C1", "R1", "2025-07-01 10:00:00", 1.0, "Y")],
        items=[line("O1", "I1", "R1"), line("O1", "I2", "R1"), *(line(f"O{i}", f"I{i}", "R1") for i in (2, 3, 4))],
        ratings=[review("O1", "C1", "R1", -0.5, "Bad taste"), review("O1", "C1", "R1", 0.5), review("O2", "C1", "R1", 0.5),
                 review("O3", "C1", "R1", 0.0, None), review("O4", "C1", "R1", -0.5, "Bad taste")],
        menu=[("M1", "R1", "Soup", "Starter", "Y", 5.0), ("M2", "R1", "Cake", "Dessert", "Y", 5.0)])
    found = trends.dish_complaints(t.orders, t.order_items, t.ratings, t.menu_items)
    assert list(map(tuple, found.collect())) == [("M1", "R1", "Soup", 1, 1, 100.0, 0.0)]


def test_variants_of_allowed_values_are_repaired(spark):
    t = tables(
        spark, orders=[order(f"O{i}", "C1", "R1", "2025-05-01 10:00:00", 1.0, c) for i, c in enumerate((" N", "yes", "Y", "maybe", None))],
        restaurants=[restaurant("R1", "16 - 25")], partners=[COURIER],
        ratings=[review("O1", "C1", "R1", 0.5, "loved it! 😋"), review("O1", "C1", "R1", 0.5, "Other text")])
    repairs = {(r.column_name, r.value): (r.repaired_value, r.n_rows) for r in quality.category_repairs(t).collect()}
    assert repairs["fact_orders.is_cancelled", " N"] == ("N", 1) and repairs["fact_orders.is_cancelled", "yes"] == ("Y", 1)
    assert repairs["fact_orders.is_cancelled", "maybe"] == (None, 1)
    assert repairs["dim_restaurant.avg_prep_time_min", "16 - 25"] == ("16-25", 1)
    assert repairs["fact_ratings.review_text", "loved it! 😋"] == ("Loved it!", 1)
    fixed = quality.standardized(t)["fact_orders"]
    assert sorted((r.order_id, r.is_cancelled) for r in fixed.collect()) == [("O0", "N"), ("O1", "Y"), ("O2", "Y"), ("O3", "maybe"), ("O4", None)]


def test_segments_at_a_cutoff_ignore_what_came_later(spark):
    t = tables(
        spark, orders=[order("O1", "C1", "R1", "2025-05-01 10:00:00", 1.0), order("O2", "C1", "R1", "2025-07-15 10:00:00", 5.0),
                       order("O3", "C2", "R1", "2025-08-01 00:00:00", 5.0)],
        items=[line(f"O{i}", f"I{i}", "R1") for i in (1, 2, 3)], restaurants=[restaurant("R1", "<=15")], partners=[COURIER])
    july, august, september = (date(2025, m, 1) for m in (7, 8, 9))
    rows = {(r.cutoff, r.customer_id): r for r in trends.segment_history(t, (july, august, september)).collect()}
    assert set(rows) == {(july, "C1"), (august, "C1"), (september, "C1"), (september, "C2")}
    assert rows[july, "C1"].segmentation_level_2.endswith("Churners") and rows[july, "C1"].previous_level_2 is None
    assert rows[august, "C1"].previous_level_2 == rows[july, "C1"].segmentation_level_2
    assert (rows[august, "C1"].segmentation_level_2, rows[august, "C1"].monetary_post) == ("Loyal Retained", 5.0)
    assert rows[september, "C2"].previous_level_2 is None
