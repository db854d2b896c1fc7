"""Plan checks: the jobs stay in the JVM and read only the columns they need."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from winback.operators import details, features
from winback.plans import lasting_views, reports
from winback.session import apply_job_settings
from winback.sources.readers import load_tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_evaluation(spark, small_dir):
    t = load_tables(spark, small_dir)
    for df in (features.customer_rfm(t), details.order_details(t)):
        plan = _plan(df)
        assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_feature_scan_prunes_line_columns(spark, small_dir):
    t = load_tables(spark, small_dir)
    plan = _plan(features.customer_rfm(t))
    line_scan = [ln for ln in plan.splitlines() if "fact_order_items" in ln]
    assert line_scan and all("quantity" not in ln and "unit_price" not in ln for ln in line_scan)


@pytest.fixture()
def moved(spark, capsys):
    """The columns that each shuffle of a query moves, when no table is small enough for a broadcast."""
    apply_job_settings(spark)
    setting = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "-1")

    def columns(df) -> list[list[str]]:
        capsys.readouterr()
        df.explain("formatted")
        found = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", capsys.readouterr().out)
        return [re.findall(r"(\w+)#", columns) for columns in found]

    yield columns
    spark.conf.set(setting, before)


def test_the_wide_table_moves_each_line_once(spark, small_dir, moved):
    shuffles = moved(details.order_details(load_tables(spark, small_dir)))
    assert sum("item_id" in columns for columns in shuffles) == 1


def test_the_wide_table_moves_each_review_once_and_nothing_worked_out(spark, small_dir, moved):
    shuffles = moved(details.order_details(load_tables(spark, small_dir)))
    assert sum("review_text" in columns for columns in shuffles) == 1
    worked_out = {"crisis_phase", "pre_crisis", "delayed_delivery_mins", "review_sentiment", "food_sentiment"}
    assert not any(worked_out & set(columns) for columns in shuffles)


def test_the_wide_table_sorts_no_wide_lines(spark, small_dir):
    plan = _plan(details.order_details(load_tables(spark, small_dir)))
    joins = [ln for ln in plan.splitlines() if "menu_item_id" in ln and "Join" in ln]
    assert joins and all("ShuffledHashJoin" in ln for ln in joins)


def test_matched_lines_are_moved_once_and_not_grouped(spark, small_dir, moved):
    t = load_tables(spark, small_dir)
    assert sum("item_id" in columns for columns in moved(details.join_orders(t.order_items, t.orders))) == 1


def test_no_partial_features_are_moved(spark, small_dir, moved):
    shuffles = moved(features.customer_rfm(load_tables(spark, small_dir)))
    assert shuffles and not any({"sum", "count", "max"} & set(columns) for columns in shuffles)


def test_the_lasting_scores_move_only_customers_near_a_border(spark, moved):
    # Made-up customers, all alike.
    customers = spark.range(9).select(F.col("id").cast("string").alias("customer_id"), *(
        F.lit(0).alias(c) for c in features.CUSTOMER_RFM_COLUMNS[1:]))
    customers.createOrReplaceTempView("made_up_alike")
    shuffles = moved(spark.sql(lasting_views.scores_sql("made_up_alike")))
    customers_moved = [columns for columns in shuffles if {"customer_id", "key"} & set(columns)]
    assert len(customers_moved) == 1 and "border_places" in customers_moved[0]


def test_orders_carry_no_sketch_of_customers(spark, small_dir):
    plan = _plan(reports.approx_monthly_active_customers(load_tables(spark, small_dir).orders))
    sketches = [ln for ln in plan.splitlines() if "approx_count_distinct" in ln]
    assert sketches and all("order_id" not in ln for ln in sketches)
