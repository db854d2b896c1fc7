"""The stream monitors equal their batch form, also across restarts."""

from __future__ import annotations

import os
import time
from datetime import timedelta

import pytest

from tests.builders import review, ts
from tests.conftest import assert_same_rows, canonical, duck_query
from winback.plans import jobs
from winback.sources.readers import load_tables
from winback.sources.schemas import RATINGS
from winback.streaming.monitors import ReviewMonitor, batch_monitor
from winback.streaming.safety import SafetyMonitor
from winback.streaming.safety_sql import SAFETY_COMPLAINT_EPISODES_SQL


def _split(spark, ratings, folder, parts):
    chunks = ratings.randomSplit([1.0] * parts, seed=7)
    for i, chunk in enumerate(chunks):
        chunk.write.parquet(os.path.join(folder, f"part{i}"))
    return [os.path.join(folder, f"part{i}") for i in range(parts)]


def test_stream_equals_batch_across_restarts(spark, small_dir, scratch_dir):
    ratings = load_tables(spark, small_dir).ratings
    staged = _split(spark, ratings, os.path.join(scratch_dir, "staged"), 3)
    source = os.path.join(scratch_dir, "source")
    os.makedirs(source)
    for by_restaurant in (False, True):
        monitor = ReviewMonitor(spark, scratch_dir, f"m{by_restaurant}", by_restaurant)
        # First two parts arrive, the stream runs and stops; then the last part arrives.
        for i, part in enumerate(staged):
            for name in os.listdir(part):
                if name.endswith(".parquet"):
                    os.link(os.path.join(part, name), os.path.join(source, f"{i}-{name}"))
            if i == 0:
                continue
            monitor.run(source, max_files_per_trigger=1).awaitTermination()
        # Running again with nothing new changes nothing.
        monitor.run(source).awaitTermination()
        expected = batch_monitor(ratings, by_restaurant).toPandas()
        assert canonical(monitor.result().toPandas()) == canonical(expected)
        for name in os.listdir(source):
            os.unlink(os.path.join(source, name))


def test_a_folder_of_part_files_is_read_whole_whatever_their_age(spark, small_dir, scratch_dir):
    ratings = load_tables(spark, small_dir).ratings
    early, late = ratings.randomSplit([1.0, 1.0], seed=3)
    table = os.path.join(scratch_dir, "fact_ratings.parquet")
    early.write.parquet(table)
    jobs.sentiment_monitor_stream(spark, scratch_dir)
    known = set(os.listdir(table))
    late.write.mode("append").parquet(table)
    for name in set(os.listdir(table)) - known:     # these come later but are ten days older
        os.utime(os.path.join(table, name), (time.time() - 864_000,) * 2)
    for job, by_restaurant in ((jobs.sentiment_monitor_stream, False), (jobs.restaurant_rating_monitor_stream, True)):
        expected = batch_monitor(ratings, by_restaurant).toPandas()
        assert canonical(job(spark, scratch_dir).toPandas()) == canonical(expected)


@pytest.mark.parametrize("order", [(0, 1, 2, 3), (3, 1, 0, 2), (1, 3, 2, 0)])
def test_a_late_complaint_joins_two_episodes(spark, scratch_dir, order):
    # Made-up complaints: the first and the last are twelve days apart, the one between joins them.
    one = review("O1", "C1", "R1", -1.0, "Food safety issue", 1.0, "2025-06-01 10:00:00")
    last = review("O2", "C2", "R1", -1.0, "Terrible hygiene", 1.0, "2025-06-13 09:00:00")
    between = review("O3", "C1", "R1", -1.0, "Food safety issue", 1.0, "2025-06-07 00:00:00")
    others = [one, review("O4", None, "R1", -1.0, "Food safety issue", 1.0, "2025-06-20 09:00:00"),
              review("O5", "C5", "R1", -1.0, "food safety issue", 1.0, "2025-06-18 09:00:00"),
              review("O6", "C6", None, -1.0, "Terrible hygiene", 1.0, "2025-06-18 09:00:00")]
    files = [[one], [last], [between, between], others]
    monitor, source = SafetyMonitor(spark, scratch_dir, "safety"), f"{scratch_dir}/reviews"
    for i in order:
        spark.createDataFrame(files[i], RATINGS.schema).coalesce(1).write.mode("append").parquet(source)
        monitor.run(source).awaitTermination()
    found = sorted(tuple(r) for r in monitor.result().collect())
    assert found == [("R1", ts("2025-06-01 10:00:00"), ts("2025-06-13 09:00:00"), 3, 2),
                     ("R1", ts("2025-06-20 09:00:00"), ts("2025-06-20 09:00:00"), 1, 0)]
    assert found[1][1] - found[0][2] == timedelta(days=7)


def test_complaint_episodes_equal_sql_and_count_once(spark, data_root):
    tables_dir = os.path.join(data_root, "sf0.01")
    for _ in range(2):      # the second run reads nothing again
        found = jobs.safety_complaint_episodes_stream(spark, tables_dir).toPandas()
        assert_same_rows(found, duck_query(tables_dir, SAFETY_COMPLAINT_EPISODES_SQL))
