"""Typed reads fail loudly on bad input instead of coercing it."""

from __future__ import annotations

import os

import pytest

from winback.sources.readers import SchemaMismatch, check_part_files, load_tables, load_typed_table


def test_tables_load_under_declared_schemas(spark, small_dir):
    t = load_tables(spark, small_dir)
    assert [f.dataType.simpleString() for f in t.orders.schema.fields][4] == "timestamp_ntz"
    assert t.order_items.count() > 0


def test_csv_with_text_in_an_integer_column_fails(spark, scratch_dir):
    path = os.path.join(scratch_dir, "items.csv")
    with open(path, "w") as f:
        # A made-up line whose quantity is not a number.
        f.write("order_id,item_id,menu_item_id,restaurant_id,quantity,unit_price,item_discount,"
                "line_total\nO1,I1,M1,R1,abc,1.0,0.0,1.0\n")
    with pytest.raises(Exception):
        load_typed_table(spark, path, "fact_order_items", "csv").collect()


def test_csv_with_reordered_header_fails(spark, scratch_dir):
    path = os.path.join(scratch_dir, "deliveries.csv")
    with open(path, "w") as f:
        f.write("actual_delivery_time_mins,order_id,expected_delivery_time_mins,distance_km\n"
                "20,O1,30,1.0\n")
    with pytest.raises(Exception):
        load_typed_table(spark, path, "fact_delivery_performance", "csv").collect()


def test_parquet_with_a_wrong_type_fails(spark, scratch_dir):
    path = os.path.join(scratch_dir, "deliveries.parquet")
    spark.createDataFrame([("O1", "20", 30, 1.0)],
                          "order_id string, actual_delivery_time_mins string, "
                          "expected_delivery_time_mins int, distance_km double").write.parquet(path)
    with pytest.raises(SchemaMismatch):
        load_typed_table(spark, path, "fact_delivery_performance")


def test_every_part_file_must_have_the_declared_columns(spark, small_dir, scratch_dir):
    path = f"{scratch_dir}/dim_customer.parquet"
    good = spark.read.parquet(f"{small_dir}/dim_customer.parquet")
    good.write.parquet(path)
    check_part_files(spark, path, "dim_customer")
    good.drop("city").write.mode("append").parquet(path)
    with pytest.raises(SchemaMismatch):
        check_part_files(spark, path, "dim_customer")
