"""Stored tables commit atomically; order and review merges are idempotent."""

from __future__ import annotations

import pytest

from pyspark.sql.types import LongType, StructField, StructType, TimestampNTZType

from tests.builders import order, review, tables, ts
from winback.operators.upserts import (
    merge_order_updates, merge_review_versions, orders_upsert, reviews_upsert,
)
from winback.sources.store import StoredTable, materialize_table


def test_replace_append_and_keep(spark, scratch_dir):
    table = StoredTable(spark, scratch_dir, "t")
    assert not table.exists()
    table.replace(spark.range(3))
    table.append(spark.range(3, 5))
    assert sorted(r.id for r in table.read().collect()) == [0, 1, 2, 3, 4]
    kept = materialize_table(spark.range(10), scratch_dir, "t")
    assert kept.count() == 5
    fresh = materialize_table(spark.range(10), scratch_dir, "t", refresh=True)
    assert fresh.count() == 10


def test_unfinished_write_is_invisible(spark, scratch_dir):
    table = StoredTable(spark, scratch_dir, "t")
    table.replace(spark.range(2))
    # A data folder written without its commit entry, as a stopped run leaves it.
    spark.range(100).write.parquet(f"{table.root}/data-unfinished")
    assert table.read().count() == 2


def test_orders_upsert(spark, scratch_dir):
    # Made-up feed: an exact repeat, a late row, and an order_id whose rows disagree.
    feed = tables(spark, orders=[
        order("O1", "C1", "R1", "2025-01-01 10:00:00", 10.0),
        order("O1", "C1", "R1", "2025-01-01 10:00:00", 10.0),
        order("O3", "C3", "R1", "2025-01-03 10:00:00", 30.0),
        order("O2", "C2", "R1", "2025-01-02 10:00:00", 20.0),
        order("O4", "C4", "R1", "2025-01-04 10:00:00", 40.0),
        order("O4", "C4", "R1", "2025-01-04 10:00:00", 41.0),
    ]).orders
    first = sorted(map(tuple, orders_upsert(feed, scratch_dir).collect()))
    assert [r[0] for r in first] == ["O1", "O2", "O3"]
    again = sorted(map(tuple, orders_upsert(feed, scratch_dir).collect()))
    assert again == first
    quarantine = StoredTable(spark, scratch_dir, "orders_quarantine").read()
    assert sorted(r.total_amount for r in quarantine.collect()) == [40.0, 41.0]
    later = tables(spark, orders=[order("O2", "C2", "R1", "2025-01-02 10:00:00", 99.0)]).orders
    merged = {r.order_id: r.total_amount for r in orders_upsert(later, scratch_dir).collect()}
    assert merged == {"O1": 10.0, "O2": 99.0, "O3": 30.0}


def test_reviews_upsert(spark, scratch_dir):
    # Made-up reviews: an exact repeat, a row of NULLs, two reviews of one order.
    rows = [review("O1", "C1", "R1", 0.5), review("O1", "C1", "R1", 0.5),
            review("O1", "C1", "R1", -0.5, text="Very late"), (None,) * 7]
    feed = tables(spark, ratings=rows).ratings
    assert reviews_upsert(feed, scratch_dir).count() == 3
    assert reviews_upsert(feed, scratch_dir).count() == 3
    part = tables(spark, ratings=rows[:1] + [review("O2", "C2", "R1", 0.1)]).ratings
    assert reviews_upsert(part, scratch_dir).count() == 4


def test_part_of_a_conflicting_feed_changes_nothing(spark, scratch_dir):
    # Made-up feed: three rows disagree about one order.
    rows = [order("O4", "C4", "R1", "2025-01-04 10:00:00", 40.0 + i) for i in range(3)]
    orders_upsert(tables(spark, orders=[*rows, order("O1", "C1", "R1", "2025-01-01 10:00:00", 1.0)]).orders, scratch_dir)
    for part in (rows[:1], rows[:2], rows):
        stored = orders_upsert(tables(spark, orders=part).orders, scratch_dir)
        assert [r.order_id for r in stored.collect()] == ["O1"]
        aside = StoredTable(spark, scratch_dir, "orders_quarantine").read()
        assert sorted(r.total_amount for r in aside.collect()) == [40.0, 41.0, 42.0]


def test_a_small_feed_rewrites_only_its_part(spark, scratch_dir):
    many = [order(f"O{i}", "C1", "R1", "2025-01-01 10:00:00", float(i)) for i in range(500)]
    assert orders_upsert(tables(spark, orders=many).orders, scratch_dir).count() == 500
    store = StoredTable(spark, scratch_dir, "orders")
    before = set(store.live_paths())
    assert len(before) == 64
    changed = tables(spark, orders=[order("O7", "C1", "R1", "2025-01-01 10:00:00", -7.0)]).orders
    merged = {r.order_id: r.total_amount for r in orders_upsert(changed, scratch_dir).collect()}
    assert merged == {f"O{i}": float(i) if i != 7 else -7.0 for i in range(500)}
    after = set(store.live_paths())
    assert len(after) == 64 and len(after - before) == 1
    orders_upsert(changed.limit(0), scratch_dir)
    assert set(store.live_paths()) == after


def test_a_table_stored_whole_is_split_by_its_next_merge(spark, scratch_dir):
    numbers = lambda *ids: spark.createDataFrame([(i,) for i in ids], "id bigint")
    store = StoredTable(spark, scratch_dir, "t")
    add = lambda new: lambda stored: new if stored is None else stored.union(new).distinct()
    assert store.merge_parts(numbers().select("id"), add(numbers())).count() == 0
    store.replace(numbers(*range(50)))
    for parts in (4, 4, 8):
        new = numbers(3, 100 + parts)
        found = sorted(r.id for r in store.merge_parts(new, add(new), parts).collect())
        assert found == [*range(50), 104, *([108] if parts == 8 else [])]
        assert len(store.live_paths()) == parts


def test_an_unreadable_log_is_an_error_and_no_empty_table(spark, scratch_dir):
    table = StoredTable(spark, scratch_dir, "t")
    table.replace(spark.range(2))
    with open(f"{table.root}/_commits/part-broken.parquet", "w") as f:
        f.write("made-up bytes that are no Parquet file")
    with pytest.raises(Exception):
        table.exists()


def test_the_latest_version_of_an_order_stays(spark, scratch_dir):
    # Made-up orders and updates: a tie with the order, a tie between updates, a late older one, an unknown order.
    orders = tables(spark, orders=[order("O1", "C1", "R1", "2025-01-01 10:00:00", 1.0),
                                   order("O2", "C1", "R1", "2025-01-05 10:00:00", 2.0)] * 2).orders
    changes = [(7, ts("2025-01-01 10:00:00"), *order("O1", "C1", "R1", "2025-01-01 10:00:00", 7.0)),
               (8, ts("2025-01-02 10:00:00"), *order("O1", "C1", "R1", "2025-01-01 10:00:00", 8.0)),
               (9, ts("2025-01-02 10:00:00"), *order("O1", "C1", "R1", "2025-01-01 10:00:00", 9.0)),
               (5, ts("2025-01-04 10:00:00"), *order("O2", "C1", "R1", "2025-01-05 10:00:00", 5.0)),
               (6, ts("2025-01-04 10:00:00"), *order("O3", None, "R1", "2025-01-03 10:00:00", 6.0))]
    schema = StructType([StructField("update_id", LongType()), StructField("updated_at", TimestampNTZType()), *orders.schema])
    for part in (changes[2:], changes[:2], changes):
        current = merge_order_updates(orders, spark.createDataFrame(part, schema), scratch_dir)
        assert {r.order_id: (r.total_amount, r.version_at.day) for r in current.collect()} == {
            "O1": (9.0, 2), "O2": (2.0, 5), "O3": (6.0, 4)}


def test_a_removed_review_comes_back_only_when_written_anew(spark, scratch_dir):
    schema = ("version_id bigint, review_id bigint, version_timestamp timestamp_ntz, action string, order_id string, "
              "customer_id string, restaurant_id string, rating double, review_text string, sentiment_score double")
    version = lambda i, review_id, day, action, text: (
        i, review_id, ts(f"2025-07-0{day} 10:00:00"), action, "O1", "C1", "R1", 4.0, text, 0.5)    # made-up reviews

    def merge(*rows):
        merged = merge_review_versions(spark.createDataFrame(list(rows), schema), scratch_dir)
        return {r.review_id: r.review_text for r in merged.collect()}

    assert merge(version(1, 1, 1, "written", "old"), version(3, 1, 2, "edited", None), version(2, 1, 2, "edited", "x"),
                 version(4, 2, 3, "removed", "gone")) == {1: None}
    assert merge(version(5, 2, 2, "written", "late")) == {1: None}
    assert "gone" not in {r.review_text for r in StoredTable(spark, scratch_dir, "current_reviews").read().collect()}
    assert merge(version(6, 2, 4, "written", "new")) == {1: None, 2: "new"}
