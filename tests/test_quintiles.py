"""The distributed quintiles equal the single-partition NTILE window."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from winback.operators.quintiles import exact_scores, window_scores

METRICS = {"score_a": ("a", True), "score_b": ("b", False)}


def _frame(spark, values):
    rows = [(f"K{i:05d}", float(a), int(b)) for i, (a, b) in enumerate(values)]
    return spark.createDataFrame(rows, "key string, a double, b long")


@settings(max_examples=12, deadline=None)
@given(st.lists(st.tuples(st.integers(-3, 3), st.integers(0, 2)), min_size=1, max_size=60))
def test_exact_scores_equal_window_scores(spark, values):
    df = _frame(spark, values)
    exact = sorted(exact_scores(df, "key", METRICS, num_partitions=4).collect())
    window = sorted(window_scores(df, "key", METRICS).collect())
    assert exact == window


def test_group_sizes_differ_by_at_most_one(spark):
    # Mostly tied values, the hard case for an exact split.
    df = _frame(spark, [(0, 0)] * 997 + [(1, 1)] * 6)
    scores = exact_scores(df, "key", METRICS, num_partitions=7)
    sizes = [r["count"] for r in scores.groupBy("score_b").count().collect()]
    assert len(sizes) == 5 and max(sizes) - min(sizes) <= 1


def test_plan_has_no_single_partition_window(spark):
    df = _frame(spark, [(i % 5, i % 3) for i in range(100)])
    plan = exact_scores(df, "key", METRICS)._jdf.queryExecution().executedPlan().toString()
    assert "SinglePartition" not in plan
