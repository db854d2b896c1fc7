"""The lasting views give what the jobs of their names give, in other sessions and after a refresh."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows
from winback.operators.segments import POST_SCORES, PRE_SCORES
from winback.operators.quintiles import window_scores
from winback.plans import jobs, lasting_views
from winback.plans.lasting_views import VIEWS
from winback.operators.features import CUSTOMER_RFM_COLUMNS


@pytest.fixture(scope="module")
def published(spark, small_dir):
    return jobs.publish_lasting_views(spark, small_dir).toPandas()


@pytest.mark.parametrize("view", VIEWS)
def test_views_equal_the_jobs_in_another_session(spark, small_dir, published, view):
    expected = getattr(jobs, view)(spark, small_dir)
    assert_same_rows(spark.newSession().table(view).toPandas(), expected.toPandas())
    row = published[published.view_name == view].iloc[0]
    assert (row.n_columns, row.n_rows) == (len(expected.columns), expected.count())


def test_views_follow_a_refresh_and_can_be_published_again(spark, small_dir, scratch_dir):
    for name in os.listdir(small_dir):
        if name.startswith(("fact_", "dim_")):
            rows = spark.read.parquet(f"{small_dir}/{name}")
            if name == "fact_orders.parquet":
                rows = rows.where(F.col("customer_id") < "CUST000000100")
            rows.write.parquet(f"{scratch_dir}/{name}")
    before = {r.view_name: r.n_rows for r in jobs.publish_lasting_views(spark, scratch_dir).collect()}
    assert {r.view_name: r.n_rows for r in jobs.publish_lasting_views(spark, scratch_dir).collect()} == before
    spark.read.parquet(f"{small_dir}/fact_orders.parquet").write.mode("overwrite").parquet(f"{scratch_dir}/fact_orders.parquet")
    jobs.order_details(spark, scratch_dir)
    after = spark.newSession().table("customer_segmentation").count()
    assert after == jobs.customer_rfm(spark, small_dir).count() > before["customer_segmentation"]
    # Another folder's wide table doesn't take the views over.
    jobs.order_details(spark, small_dir)
    assert scratch_dir.rsplit("/", 1)[-1] in spark.catalog.getTable("order_details").description


@pytest.mark.parametrize("parts", [2, 7, 200])
def test_scores_equal_global_windows_whatever_the_parts(spark, parts, monkeypatch):
    monkeypatch.setattr(lasting_views, "PARTS", parts)
    monkeypatch.setattr(lasting_views, "SAMPLE", 50)
    # Made-up customers: many equal values, and ids of different lengths.
    ids = F.concat(F.lit("C"), F.conv(F.abs(F.xxhash64("id")), 10, 36))
    metrics = {**PRE_SCORES, **POST_SCORES}
    rows = spark.range(1003).select(ids.alias("customer_id"), *(
        F.lit(0).alias(c) if c not in {m for m, _ in metrics.values()} else
        F.greatest(F.pmod(F.xxhash64("id", F.lit(c)), F.lit(40)) - 15, F.lit(0)).alias(c)
        for c in CUSTOMER_RFM_COLUMNS[1:]))
    rows.createOrReplaceTempView("made_up_customers")
    found = spark.sql(lasting_views.scores_sql("made_up_customers")).select("customer_id", *metrics)
    assert_same_rows(found.toPandas(), window_scores(rows, "customer_id", metrics).toPandas())
