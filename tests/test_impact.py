"""Return times, lateness and the forecast without a crisis on made-up orders with worked-out results."""

from __future__ import annotations

from datetime import date, timedelta

from tests.builders import delivery, order, restaurant, tables
from winback.plans import impact


def test_open_waits_count_until_they_leave(spark):
    t = tables(spark, orders=[
        order("O1", "C1", "R1", "2025-09-01 00:00:00", 1.0), order("O2", "C1", "R1", "2025-09-11 00:00:00", 1.0),
        order("O3", "C2", "R1", "2025-09-16 00:00:00", 1.0), order("O4", "C3", "R1", "2025-09-02 00:00:00", 1.0),
        order("O5", "C3", "R1", "2025-09-05 23:59:59", 1.0), order("O6", "C2", "R1", "2025-09-20 00:00:00", 1.0, "Y"),
        order("O4", "C3", "R1", "2025-09-02 00:00:00", 1.0)])
    # Waits of 10 and 3 days ended; waits of 20, 15 and 25 days are open.
    assert sorted(map(tuple, impact.return_time_curves(t.orders, t.deliveries).collect())) == [
        ("Recovery", "unknown", 3, 5, 1, 0.8), ("Recovery", "unknown", 10, 4, 1, 0.8 * 0.75)]


def test_late_orders_are_compared_with_like_ones(spark):
    orders, deliveries = [], []
    for i in range(20):         # the customers of orders 0 to 9 got theirs late; 3 of them and 8 of the others return
        orders.append(order(f"O{i}", f"C{i}", "R1", "2025-03-02 10:00:00", 1.0))
        deliveries.append(delivery(f"O{i}", 30, 31 if i < 10 else 30))
        if i < 3 or i >= 12:
            orders.append(order(f"P{i}", f"C{i}", "R1", "2025-04-01 10:00:00", 1.0))
    orders.append(order("Q", "C99", "R2", "2025-03-02 10:00:00", 1.0))      # no like order in its city
    t = tables(spark, orders=orders, deliveries=[*deliveries, delivery("Q", 30, 40)], restaurants=[restaurant("R1", "<=15")])
    assert [(r.n_late, r.n_matched, r.n_on_time, round(r.effect, 9)) for r in impact.late_delivery_effect(
        t.orders, t.deliveries, t.restaurants).collect()] == [(11, 10, 10, -50.0)]


def test_the_forecast_knows_weekdays_and_nothing_of_the_crisis(spark):
    orders = []
    for i in range(273):
        day = date(2025, 1, 1) + timedelta(i)
        n = 0 if day >= date(2025, 6, 1) else 40 if day.weekday() == 5 else 10
        orders += [order(f"O{i}-{j}", "C1", "R1", f"{day} 10:00:00", 1.0) for j in range(n)]
    orders.append(order("late", "C1", "R2", "2025-05-02 10:00:00", 1.0))    # of a city that opened in May
    t = tables(spark, orders=orders, restaurants=[restaurant("R1", "<=15")])
    found = impact.orders_without_crisis(t.orders, t.restaurants)
    rows = {r.day: r for r in found.collect()}
    assert len(rows) == 153 and {r.city for r in rows.values()} == {"City"}
    assert all(0 <= r.low <= r.expected_orders <= r.high for r in rows.values())
    saturday, monday = rows[date(2025, 8, 2)], rows[date(2025, 8, 4)]
    assert saturday.n_orders == 0 and saturday.lost_orders == saturday.expected_orders > 1.8 * monday.expected_orders
    quality = impact.forecast_quality(found).first()
    plain = (5 * (40 - 100 / 7) + 26 * (100 / 7 - 10)) / 31
    assert quality.n_days == 31 and quality.mean_error < 0.7 * plain
