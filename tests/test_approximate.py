"""Approximate reports against brute force on hand-built rows.

The sketches may differ from exact answers, but only within their stated
error: a percentile's rank is off by at most n / accuracy, and a distinct count
by a few relative standard deviations.
"""

from __future__ import annotations

import math

from tests.builders import delivery, order, tables
from winback.config import DEFAULT_CONFIG
from winback.plans import reports


def _rank_ok(values: list[int], got: int, q: float, accuracy: int) -> bool:
    n = len(values)
    tol = n / accuracy + 1
    below = sum(v < got for v in values)
    at_or_below = sum(v <= got for v in values)
    return got in values and below <= q * n + tol and at_or_below >= q * n - tol


def test_delivery_time_percentiles_within_rank_error(spark):
    # Made-up orders: three phases, skewed minutes, a cancelled order, an order
    # with no delivery record and an exact repeated order row.
    orders, deliveries, expected = [], [], {"Pre-Crisis": [], "Crisis": [], "Recovery": []}
    phases = (("Pre-Crisis", "2025-03-{:02d} 12:00:00", 3000),
              ("Crisis", "2025-06-{:02d} 12:00:00", 400),
              ("Recovery", "2025-08-{:02d} 12:00:00", 1200))
    k = 0
    for phase, stamp, n in phases:
        for i in range(n):
            oid = f"O{k}"
            k += 1
            minutes = 10 + (i * 37) % 50 + (60 if i % 11 == 0 else 0)
            orders.append(order(oid, f"C{i % 90}", "R1", stamp.format(1 + i % 28), 20.0))
            deliveries.append(delivery(oid, 45, minutes))
            expected[phase].append(minutes)
    orders.append(orders[0])
    orders.append(order("CANCELLED", "C1", "R1", "2025-03-02 12:00:00", 20.0, cancelled="Y"))
    deliveries.append(delivery("CANCELLED", 45, 999))
    orders.append(order("UNDELIVERED", "C1", "R1", "2025-03-02 12:00:00", 20.0))

    t = tables(spark, orders=orders, deliveries=deliveries)
    rows = reports.delivery_time_percentiles(t.orders, t.deliveries, DEFAULT_CONFIG).collect()
    got = {r["crisis_phase"]: r for r in rows}
    assert set(got) == set(expected)
    for phase, values in expected.items():
        r = got[phase]
        assert r["n_deliveries"] == len(values), phase
        assert _rank_ok(values, r["p50_mins"], 0.5, 10_000), phase
        assert _rank_ok(values, r["p90_mins"], 0.9, 10_000), phase


def test_approx_monthly_active_customers_close_to_exact(spark):
    # Made-up orders: three months with different numbers of customers, each
    # ordering several times, plus exact repeated order rows.
    orders, exact = [], {}
    k = 0
    for month, customers in ((3, 500), (4, 1500), (5, 3000)):
        for i in range(customers * 2):
            oid = f"O{k}"
            k += 1
            orders.append(order(oid, f"C{month}-{i % customers}", "R1",
                                f"2025-{month:02d}-{1 + i % 28:02d} 09:30:00", 15.0))
        exact[month] = (customers * 2, customers)
    orders.extend(orders[:50])

    t = tables(spark, orders=orders)
    rows = reports.approx_monthly_active_customers(t.orders, rsd=0.01).collect()
    got = {r["month"].month: r for r in rows}
    assert set(got) == set(exact)
    for month, (n_orders, n_customers) in exact.items():
        assert got[month]["n_orders"] == n_orders, month
        assert math.isclose(got[month]["approx_customers"], n_customers, rel_tol=0.05), month
