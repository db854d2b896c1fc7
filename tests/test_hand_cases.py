"""Hand cases pinning the decisions a misreading could share between the Spark
jobs and their SQL: phase bounds, line weighting, recency of an empty period,
integer SLA truncation, tie-breaks of the mode and of the quintiles, and the
order of the segment rules."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.builders import (
    COURIER, customer, delivery, line, order, restaurant, review, tables,
)
from winback.config import DEFAULT_CONFIG
from winback.functions import delivery_sentiment, food_sentiment, review_sentiment, service_sentiment
from winback.operators import details, features, segments
from winback.plans import reports


@pytest.fixture(scope="module")
def seven_orders(spark):
    # Made-up orders: two restaurants, five customers, phase-boundary timestamps.
    return tables(
        spark,
        orders=[
            order("O1", "C1", "R2", "2025-05-20 12:00:00", 100.0),
            order("O2", "C1", "R1", "2025-06-30 00:00:01", 50.0),
            order("O3", "C2", "R2", "2025-05-31 23:59:59", 80.0, cancelled="Y"),
            order("O4", "C2", "R1", "2025-06-01 00:00:00", 60.0, cancelled="Y"),
            order("O5", "C3", "R1", "2025-06-30 00:00:00", 40.0),
            order("O6", "C4", "R1", "2025-03-01 09:00:00", 70.0),
            order("O7", "C5", "R2", "2025-01-10 10:00:00", 30.0),
        ],
        items=[line("O1", "I1", "R2"), line("O1", "I2", "R2"), line("O2", "I3", "R1"),
               line("O3", "I4", "R2"), line("O4", "I5", "R1"), line("O5", "I6", "R1"),
               line("O7", "I7", "R2")],
        ratings=[review("O1", "C1", "R2", 0.8), review("O2", "C1", "R1", -0.6),
                 review("O7", "C5", "R2", 0.1), review("O7", "C5", "R2", 0.1)],
        deliveries=[delivery("O1", 30, 25), delivery("O2", 30, 40), delivery("O5", 30, 30),
                    delivery("O6", 30, 20), delivery("O7", 30, 31)],
        customers=[customer(c) for c in ("C1", "C2", "C3", "C4", "C5")],
        restaurants=[restaurant("R1", "<=15"), restaurant("R2", "16-25")],
        partners=[COURIER],
    )


EXPECTED = {
    # column: (C1, C2, C3, C5)
    "recency_days": (93, 122, 93, 264),
    "recency_days_pre": (12, 1, 0, 142),
    "recency_days_post": (93, 122, 93, 0),
    "frequency_pre": (2, 0, 0, 2),
    "frequency_post": (1, 0, 1, 0),
    "monetary_pre": (200.0, 0.0, 0.0, 60.0),
    "monetary_post": (50.0, 0.0, 40.0, 0.0),
    "sentiment_score_post": (-0.6, 0.0, 0.0, 0.0),
    "prep_time_mode": (2, 1, 1, 2),
    "expected_delivery_delayed": (0.0, 0.0, 0.0, -1.0),
    "sla_compliance_rate": (66.0, 0.0, 100.0, 0.0),
    "recency_score_pre": (2, 3, 4, 1),
    "frequency_score_pre": (3, 1, 2, 4),
    "monetary_score_pre": (4, 1, 2, 3),
    "segmentation_level_2": ("Loyal Retained but Dissatisfied", "Others",
                             "Post-Crisis New Joiners", "High-Value Crisis Churners"),
}


def test_phases_and_wide_rows(seven_orders):
    wide = details.order_details(seven_orders).toPandas()
    assert len(wide) == 8
    phases = dict(wide[["order_id", "crisis_phase"]].drop_duplicates().values)
    assert phases == {"O1": "Pre-Crisis", "O2": "Recovery", "O3": "Pre-Crisis",
                      "O4": "Crisis", "O5": "Crisis", "O7": "Pre-Crisis"}
    assert "C4" not in set(wide["customer_id"])


@pytest.mark.parametrize("distributed", [True, False])
def test_seven_order_features_scores_and_segments(seven_orders, distributed):
    rfm = features.customer_rfm(seven_orders)
    out = segments.add_segments(segments.customer_rfm_scores(rfm, distributed=distributed))
    rows = {r.customer_id: r for r in out.collect()}
    assert sorted(rows) == ["C1", "C2", "C3", "C5"]
    for col, values in EXPECTED.items():
        got = tuple(getattr(rows[c], col) for c in ("C1", "C2", "C3", "C5"))
        assert got == pytest.approx(values) if isinstance(values[0], float) else got == values, col


def test_order_grain_counts_each_order_once(seven_orders):
    rows = {r.customer_id: r for r in features.customer_rfm_order_grain(seven_orders).collect()}
    assert rows["C1"].frequency_pre == 1 and rows["C1"].monetary_pre == 100.0
    assert rows["C5"].frequency_pre == 1 and rows["C5"].monetary_pre == 30.0


def test_mean_of_scores_is_exactly_zero(spark):
    # Made-up customer whose post-crisis scores -0.1, -0.2 and 0.3 average to exactly 0.
    t = tables(
        spark,
        orders=[order("P1", "C9", "R1", "2025-02-01 10:00:00", 10.0),
                order("Q1", "C9", "R1", "2025-07-01 10:00:00", 10.0),
                order("Q2", "C9", "R1", "2025-07-02 10:00:00", 10.0),
                order("Q3", "C9", "R1", "2025-07-03 10:00:00", 10.0)],
        items=[line(o, f"I{o}", "R1") for o in ("P1", "Q1", "Q2", "Q3")],
        ratings=[review("Q1", "C9", "R1", -0.1), review("Q2", "C9", "R1", -0.2),
                 review("Q3", "C9", "R1", 0.3)],
        customers=[customer("C9")], restaurants=[restaurant("R1", "<=15")], partners=[COURIER],
    )
    row = segments.add_segments(segments.customer_rfm_scores(features.customer_rfm(t))).first()
    assert row.sentiment_score_post == 0.0
    assert row.segmentation_level_2 == "Loyal Retained"


RULES = [
    # frequency_pre, frequency_post, sentiment_pre, sentiment_post, R, F, M, expected level 2
    (1, 1, -1, 0, 1, 1, 1, "Loyal Retained"),
    (1, 1, 1, -0.01, 5, 5, 5, "Loyal Retained but Dissatisfied"),
    (0, 1, 0, 0, 5, 1, 1, "Post-Crisis New Joiners"),
    (0, 1, 0, -0.01, 5, 1, 1, "Post-Crisis New Joiners but Dissatisfied"),
    (1, 0, -1, 0, 1, 4, 1, "High-Value Crisis Churners"),
    (1, 0, 0, 0, 1, 1, 4, "High-Value Crisis Churners"),
    (1, 0, 0, 0, 5, 3, 3, "Mid-Value Crisis Churners"),
    (1, 0, 0, 0, 1, 3, 3, "Mid-Value Crisis Churners"),
    (1, 0, 0, 0, 2, 2, 2, "Low-Value Crisis Churners"),
    (1, 0, -0.01, 0, 5, 3, 3, "Low-Value Crisis Churners"),
    (0, 0, 0, 0, 5, 1, 1, "Others"),
]


def test_segment_rules_in_order(spark):
    df = spark.createDataFrame(
        [(i, r[0], r[1], float(r[2]), float(r[3]), *r[4:7]) for i, r in enumerate(RULES)],
        "i int, frequency_pre long, frequency_post long, sentiment_score_pre double, "
        "sentiment_score_post double, recency_score_pre int, frequency_score_pre int, "
        "monetary_score_pre int")
    got = {r.i: (r.segmentation_level_2, r.segmentation_level_1)
           for r in segments.add_segments(df).collect()}
    for i, rule in enumerate(RULES):
        assert got[i][0] == rule[7]
        assert got[i][1] == segments.LEVEL_1_OF[rule[7]]


def test_partitioning_does_not_change_features(spark, small_dir):
    from winback.sources.readers import load_tables
    t = load_tables(spark, small_dir)
    base = features.customer_rfm(t).orderBy("customer_id").collect()
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        again = features.customer_rfm(t).orderBy("customer_id").collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert base == again


def test_frequency_adds_up_and_others_means_no_live_row(spark, small_dir):
    from winback.sources.readers import load_tables
    t = load_tables(spark, small_dir)
    segs = segments.add_segments(segments.customer_rfm_scores(features.customer_rfm(t)))
    bad = segs.where((F.col("frequency") != F.col("frequency_pre") + F.col("frequency_post"))
                     | ((F.col("segmentation_level_2") == "Others") != (F.col("frequency") == 0)))
    assert bad.count() == 0


def test_config_rejects_unknown_grain():
    from dataclasses import replace
    with pytest.raises(ValueError):
        replace(DEFAULT_CONFIG, grain="week")


def test_courier_vehicle_sla_edge_rows(spark):
    from winback.plans import reports
    # Made-up deliveries: a courier listed under two vehicle types, a courier missing
    # from the dimension, a delivery without an actual time and a cancelled order.
    t = tables(
        spark,
        orders=[order("O1", "C1", "R1", "2025-05-01 10:00:00", 10.0, courier="D1"),
                order("O2", "C1", "R1", "2025-05-02 10:00:00", 10.0, courier="D1"),
                order("O3", "C2", "R1", "2025-05-03 10:00:00", 10.0, courier="D2"),
                order("O4", "C2", "R1", "2025-05-04 10:00:00", 10.0, courier="D9"),
                order("O5", "C2", "R1", "2025-05-05 10:00:00", 10.0, cancelled="Y",
                      courier="D2")],
        deliveries=[delivery("O1", 30, 20), delivery("O2", 30, None), delivery("O3", 30, 40),
                    delivery("O4", 30, 30), delivery("O5", 30, 10)],
        partners=[COURIER, ("D1", "Courier", "City", "Scooter", "Full-time", 4.0, "Y"),
                  ("D2", "Courier", "City", "Bike", "Part-time", 3.0, "Y")],
    )
    got = {(r.vehicle_type, r.crisis_phase): (r.n_deliveries, r.mean_slack_mins, r.sla_pct)
           for r in reports.courier_vehicle_sla(t.orders, t.deliveries,
                                                t.delivery_partners).collect()}
    # D1 (two timed deliveries counted under Bike and Scooter, one untimed) and D2 on Bike.
    assert got[("Bike", "Pre-Crisis")] == (3, 0.0, pytest.approx(100.0 / 3))
    assert got[("Scooter", "Pre-Crisis")] == (2, 10.0, 50.0)
    assert got[(None, "Pre-Crisis")] == (1, 0.0, 100.0)
    assert len(got) == 3


# Review texts and their scores: whole review, food, delivery, service.
PHRASES = {
    "Bad taste": (-1, -1, 0, 0), "Food quality is not good": (-1, -1, 0, 0),
    "Food quality not great": (-1, -1, 0, 0), "Food safety issue": (-1, -1, 0, 0),
    "Not recommended": (-1, -1, 0, 0), "Not worth the price": (-1, -1, 0, 0),
    "Portion size smaller than expected": (-1, -1, 0, 0),
    "Cold food": (-1, 0, -1, 0), "Could be hotter": (-1, 0, -1, 0), "Packaging issue": (-1, 0, -1, 0),
    "Packaging was poor": (-1, 0, -1, 0), "Stale food served": (-1, 0, -1, 0), "Very late": (-1, 0, -1, 0),
    "Horrible service": (-1, 0, 0, -1), "Terrible hygiene": (-1, 0, 0, -1),
    "Never again": (-1, 0, 0, 0), "Worst order": (-1, 0, 0, 0),
    "Average experience": (0, 0, 0, 0), "Tasty but a bit late": (0, 0, 0, 0),
    "Good but can improve": (1, 0, 0, 0), "Okay experience": (1, 0, 0, 0),
    "Fresh and delicious": (1, 1, 0, 0), "Great taste!": (1, 1, 0, 0), "Satisfied overall": (1, 1, 0, 0),
    "Loved it!": (1, 1, 0, 1), "Super fast delivery": (1, 0, 1, 0), "Excellent service": (1, 0, 0, 1),
    "loved it!": (None, 0, 0, 0), "Loved it! ": (None, 0, 0, 0), "": (None, 0, 0, 0),
    None: (None, None, None, None),
}


def test_every_review_phrase_has_its_scores(spark):
    rows = spark.createDataFrame([(p,) for p in PHRASES], "review_text string").select(
        "review_text", *(score("review_text") for score in
                         (review_sentiment, food_sentiment, delivery_sentiment, service_sentiment)))
    assert {r[0]: tuple(r[1:]) for r in rows.collect()} == PHRASES


def test_restaurants_with_cancelled_orders_only_are_ranked(spark):
    orders = tables(spark, orders=[
        order("O1", "C1", "R1", "2025-05-01 10:00:00", 10.0), order("O2", "C1", "R1", "2025-07-01 10:00:00", 5.0),
        order("O3", "C1", "R2", "2025-07-01 10:00:00", 9.0, cancelled="Y"),
        order("O4", "C1", "R3", "2025-07-01 10:00:00", 7.0)]).orders
    assert list(map(tuple, reports.restaurant_value_ranking(orders).collect())) == [
        ("R3", 0.0, 7.0, None), ("R1", 10.0, 5.0, 50.0), ("R2", 0.0, 0.0, None)]


def test_monthly_and_phase_figures_of_seven_orders(seven_orders):
    counts = {r[0]: r[1] for r in reports.phase_order_counts(seven_orders.orders).collect()}
    assert counts == {"Pre-Crisis": 4, "Crisis": 2, "Recovery": 1}
