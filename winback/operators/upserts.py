"""Idempotent merges of the order and review feeds into stored tables.

Both merges compute the new table state from the stored state and the feed
with joins, then commit it atomically (see `winback.sources.store`), so
rerunning a merge, or running it again after a stop, gives the same table.
Tables merged by key are split by its hash; a feed rewrites only the parts it touches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from winback.operators.prepare import distinct_rows
from winback.sources.store import StoredTable


def split_order_feed(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean, conflicting): one row per order_id whose feed rows are all identical,
    and the distinct rows of order_ids whose rows differ in some column.

    The window is partitioned by order_id, which holds a handful of rows at
    most, so no task ever holds a large group.
    """
    distinct = distinct_rows(feed)
    versions = distinct.withColumn("_versions",
                                   F.count(F.lit(1)).over(Window.partitionBy("order_id")))
    clean = versions.where(F.col("_versions") == 1).drop("_versions")
    conflicting = versions.where(F.col("_versions") > 1).drop("_versions")
    return clean, conflicting


def _replace_by_key(stored: DataFrame | None, incoming: DataFrame, key: str) -> DataFrame:
    if stored is None:
        return incoming
    kept = stored.join(incoming.select(key).distinct(), key, "left_anti")
    return kept.unionByName(incoming)


def orders_upsert(feed: DataFrame, root: str, table: str = "orders",
                  quarantine: str = "orders_quarantine") -> DataFrame:
    """Merge an order feed into the stored orders table keyed by order_id.

    Exact repeats and late copies collapse to one row; an order_id whose rows
    disagree is not applied and its distinct rows go to the quarantine table,
    from where no later feed brings them back.
    An incoming row replaces the stored row of its order_id; stored orders
    absent from the feed stay.  Returns the stored table.
    """
    clean, conflicting = (rows.select(*feed.columns) for rows in split_order_feed(feed))
    store = StoredTable(feed.sparkSession, root, table)
    aside = StoredTable(feed.sparkSession, root, quarantine)
    if aside.exists():
        # Part of a feed may come again without the rows that it disagreed with.
        clean = _new_rows(clean, aside.read())
        conflicting = _new_rows(conflicting, aside.read())
    aside.append(conflicting)
    return store.merge_parts(feed.select("order_id"), lambda stored: _replace_by_key(stored, clean, "order_id"))


def _new_rows(rows: DataFrame, known: DataFrame) -> DataFrame:
    """The rows that `known` lacks; NULL equals NULL."""
    return rows.join(known, [rows[c].eqNullSafe(known[c]) for c in rows.columns], "left_anti")


def reviews_upsert(feed: DataFrame, root: str, table: str = "reviews") -> DataFrame:
    """Append the feed's distinct rows that the stored review table lacks.

    Rows compare on every column with NULL equal to NULL, so rows with NULLs
    are stored once too.  Returns the stored table.
    """
    spark = feed.sparkSession
    store = StoredTable(spark, root, table)
    distinct = distinct_rows(feed)
    if not store.exists():
        return store.replace(distinct)
    return store.append(_new_rows(distinct, store.read()))


def _merge_latest(versions: DataFrame, key: str, rank: tuple[str, ...], store: StoredTable) -> DataFrame:
    """Keep the highest-ranked version per key among `versions` and the stored table.

    Versions equal in rank are told apart by their other columns, so the order of arrival never
    counts.  One partial + final aggregate: a key with very many versions is one row per task.
    """
    others = [c for c in versions.columns if c != key and c not in rank]

    def newest(stored: DataFrame | None) -> DataFrame:
        known = versions if stored is None else versions.unionByName(stored)
        return known.groupBy(key).agg(F.max(F.struct(*rank, *others)).alias("newest")).select(key, "newest.*")

    return store.merge_parts(versions.select(key), newest)


def merge_order_updates(orders: DataFrame, updates: DataFrame, root: str, table: str = "current_orders") -> DataFrame:
    """Merge orders and their later updates into a stored table of every order's latest version.

    An order is dated order_timestamp and an update updated_at.  On equal dates an update beats the
    order, and a higher update_id a lower one.  Late, repeated and partial input changes nothing that
    is newer.  Returns the order columns and version_at.
    """
    first = orders.withColumns({"version_at": F.col("order_timestamp"), "update_id": F.lit(None).cast("bigint")})
    later = updates.withColumnRenamed("updated_at", "version_at")
    store = StoredTable(orders.sparkSession, root, table)
    # NULL, the update_id of an order itself, ranks lowest.
    merged = _merge_latest(first.unionByName(later), "order_id", ("version_at", "update_id"), store)
    return merged.select(*orders.columns, "version_at")


REVIEW_CONTENT = ("rating", "review_text", "sentiment_score")


def merge_review_versions(versions: DataFrame, root: str, table: str = "current_reviews") -> DataFrame:
    """Merge versions of reviews into a stored table of the latest ones; returns those not removed.

    The latest version_timestamp counts, then the highest version_id.  A removed review stays in the
    stored table without its content, so that an older version arriving late can't bring it back.
    """
    removed = F.col("action").eqNullSafe("removed")
    emptied = versions.withColumns({c: F.when(~removed, F.col(c)) for c in REVIEW_CONTENT})
    store = StoredTable(versions.sparkSession, root, table)
    merged = _merge_latest(emptied, "review_id", ("version_timestamp", "version_id"), store)
    return merged.where(~removed).select(
        "review_id", "version_id", "version_timestamp", "order_id", "customer_id", "restaurant_id", *REVIEW_CONTENT)
