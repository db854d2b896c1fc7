"""The return model learns from the past only, and its chances are good ones."""

from __future__ import annotations

from datetime import datetime
from itertools import product

import pytest
from pyspark.sql import functions as F

from tests.builders import customer, delivery, order, review, tables
from winback.plans import returns
from winback.sources.readers import Tables, load_tables
from winback.sources.store import StoredTable

TODAY = datetime(2025, 9, 1)


def test_months_before():
    assert returns.month_before(datetime(2025, 1, 1)) == datetime(2024, 12, 1)
    assert returns.month_before(TODAY) == datetime(2025, 8, 1)


def test_later_rows_change_no_chance(spark, data_root, scratch_dir):
    t = load_tables(spark, f"{data_root}/sf0.01")
    late = t.orders.where(F.col("order_timestamp") >= F.lit(TODAY))
    changed = Tables(**(t.__dict__ | {
        # What comes later is gone, or says something else; reviews without a time say something else too.
        "orders": t.orders.where(F.col("order_timestamp") < F.lit(TODAY)).unionByName(
            late.where("is_cancelled <> 'Y'").limit(50).withColumn("total_amount", F.lit(9999.0))),
        "deliveries": t.deliveries.join(late, "order_id", "left_anti"),
        "ratings": t.ratings.withColumn("rating", F.when(F.col("review_timestamp") < F.lit(TODAY), F.col("rating")))}))
    first, second = (
        {r.customer_id: r for r in returns.next_month_returns(x, StoredTable(spark, scratch_dir, f"m{i}"), TODAY).collect()}
        for i, x in enumerate((t, changed)))
    assert {c: r.return_probability for c, r in first.items()} == {c: r.return_probability for c, r in second.items()}
    assert sum(r.returned for r in second.values()) < sum(r.returned for r in first.values())
    quality = returns.return_quality(spark.createDataFrame(list(first.values()))).first()
    assert quality.auc >= 0.75 and quality.brier < quality.brier_of_share and quality.n_customers > 1000
    # The stored model applies to a day that it wasn't fitted for.
    model = returns.load_return_model(StoredTable(spark, scratch_dir, "m0"))
    again = returns.return_probabilities(model, returns.customer_history(t, [datetime(2025, 8, 20)]))
    assert returns.return_quality(again).first().auc > 0.7


def test_history_of_a_customer(spark):
    rows = [order("O1", "C1", "R1", "2025-08-01 00:00:00", 10.0), order("O1", "C1", "R1", "2025-08-01 00:00:00", 10.0),
            order("O2", "C1", "R1", "2025-08-22 00:00:00", 20.0), order("O3", "C1", "R1", "2025-08-30 00:00:00", 5.0, "Y"),
            order("O4", "C1", "R1", "2025-09-30 23:59:59", 5.0, "y"), order("O5", "C2", "R1", "2025-09-01 00:00:00", 5.0),
            order("O6", "C3", "R1", "2025-08-31 23:59:59", 5.0), order("O7", "C3", "R1", "2025-10-01 00:00:00", 5.0)]
    t = tables(spark, orders=rows, deliveries=[delivery("O1", 30, 20), delivery("O2", 30, 45)], customers=[customer("C1")],
               ratings=[review("O1", "C1", "R1", 0.5, rating=2.0, when="2025-08-02 00:00:00"),
                        review("O2", "C1", "R1", 0.5, rating=5.0, when="2025-09-02 00:00:00")])
    found = {r.customer_id: r for r in returns.customer_history(t, [TODAY]).collect()}
    one = found["C1"]
    assert set(found) == {"C1", "C3"} and one.returned and not found["C3"].returned
    assert (one.orders, one.cancelled, one.orders_14, one.orders_90, one.last, one.first) == (2, 1, 1, 2, 10.0, 31.0)
    assert (one.spent, one.late, one.last_late_by, one.rating) == (30.0, 1, 15, 2.0)


def test_where_all_did_the_same_everyone_has_one_chance(spark, scratch_dir):
    t = tables(spark, orders=[order(f"O{i}", f"C{i}", "R1", "2025-07-01 00:00:00", 10.0) for i in range(4)])
    found = returns.next_month_returns(t, StoredTable(spark, scratch_dir, "model"), TODAY).collect()
    assert [r.return_probability for r in found] == [pytest.approx(0.1)] * 4
    assert returns.next_month_returns(tables(spark), StoredTable(spark, scratch_dir, "none"), TODAY).count() == 0


def test_quality_equals_all_pairs(spark):
    rows = [("a", 0.9, True), ("b", 0.4, True), ("c", 0.4, False), ("d", 0.1, False), ("e", 0.6, False)]
    quality = returns.return_quality(spark.createDataFrame(rows, "customer_id string, return_probability double, returned boolean")).first()
    pairs = [(p > q) + (p == q) / 2 for (_, p, y), (_, q, z) in product(rows, rows) if y and not z]
    assert quality.auc == pytest.approx(sum(pairs) / len(pairs))
    assert quality.brier == pytest.approx(sum((p - y) ** 2 for _, p, y in rows) / 5) and quality.brier_of_share == pytest.approx(0.24)
