"""The distributed ROW_NUMBER and DENSE_RANK equal the single-partition windows."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from winback.operators import ranks


@pytest.fixture(scope="module")
def scores(spark):
    # Made-up rows: few distinct values so ties are common, NULLs, a -0.0 and a 0.0.
    rnd = random.Random(7)
    rows = [(f"k{i:04d}", rnd.choice([None, 1.5, 2.0, 3.25, 4.0, 4.0, 5.0]))
            for i in range(600)]
    rows += [("z1", -0.0), ("z2", 0.0)]
    return spark.createDataFrame(rows, "key string, v double").repartition(5)


@pytest.mark.parametrize("parts", [1, 3, 16])
def test_row_number_matches_window(scores, parts):
    order = [F.col("v").desc_nulls_last(), F.col("key").asc()]
    got = ranks.row_number(scores, order, "rn", parts).select("key", "rn")
    want = scores.select("key", F.row_number().over(Window.orderBy(*order)).alias("rn"))
    assert sorted(got.collect()) == sorted(want.collect())


@pytest.mark.parametrize("descending", [True, False])
def test_dense_rank_matches_window(scores, descending):
    c = F.col("v").desc_nulls_last() if descending else F.col("v").asc_nulls_last()
    got = ranks.dense_rank(scores, "v", descending, "dr", 4).select("key", "dr")
    want = scores.select("key", F.dense_rank().over(Window.orderBy(c)).alias("dr"))
    assert sorted(got.collect()) == sorted(want.collect())
    assert got.count() == scores.count()
