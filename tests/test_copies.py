"""Collapsing exact copies and expanding them again is an exact round trip."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from winback.operators.details import expand_copies
from winback.operators.prepare import distinct_rows, with_copy_counts


def test_round_trip_including_large_copy_groups(spark):
    # Made-up rows: one group far above the expansion chunk, some NULLs, a -0.0.
    rows = [("a", 1.0)] * 2500 + [("b", None)] * 3 + [(None, -0.0)] * 2 + [("c", 2.5)]
    df = spark.createDataFrame(rows, "k string, v double")
    counted = with_copy_counts(df)
    assert counted.count() == 4
    back = expand_copies(counted, chunk=1000)
    assert Counter(map(tuple, back.collect())) == Counter(rows)


def test_distinct_rows_keep_negative_zero(spark):
    df = spark.createDataFrame([("x", -0.0), ("x", -0.0)], "k string, v double")
    (row,) = distinct_rows(df).collect()
    assert str(row.v) == "-0.0"


def test_a_large_group_is_spread_and_its_source_read_once(spark):
    # Made-up rows: one group of many copies beside a single row.
    counted = spark.range(2).selectExpr("id", "if(id = 0, 400000L, 1L) as _copies")
    wide = counted.join(spark.range(2).withColumnRenamed("id", "other"), F.col("id") == F.col("other"))
    back = expand_copies(wide, chunk=10)
    assert back._jdf.queryExecution().optimizedPlan().toString().count("Join") == 1
    assert back.count() == 400_001
    assert "RebalancePartitions" in back._jdf.queryExecution().optimizedPlan().toString()
