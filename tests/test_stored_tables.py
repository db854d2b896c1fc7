"""Stored typed and prepared tables: exact copies of their input, safe to rerun."""

from __future__ import annotations

from winback.plans import jobs
from winback.sources.readers import load_tables
from winback.sources.store import StoredTable
from winback.session import store_dir_for


def _same_rows(a, b) -> bool:
    cols = sorted(a.columns)
    a, b = a.select(*cols), b.select(*cols)
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_load_raw_tables_stores_exact_copies(spark, small_dir):
    typed = load_tables(spark, small_dir).by_name()
    expected = {name: df.count() for name, df in typed.items()}
    for _ in range(2):  # a rerun replaces the stored tables instead of adding to them
        got = {r["table_name"]: r["n_rows"] for r in jobs.load_raw_tables(spark, small_dir).collect()}
        assert got == expected
    root = store_dir_for(spark, small_dir) + "/raw"
    for name in ("fact_orders", "fact_ratings"):
        assert _same_rows(StoredTable(spark, root, name).read(), typed[name]), name


def test_prepare_tables_keeps_every_row_and_adds_columns(spark, small_dir):
    """Every row is kept, except that repeated copies of an order are stored once."""
    typed = load_tables(spark, small_dir).by_name()
    rows = {r["table_name"]: r for r in jobs.prepare_tables(spark, small_dir).collect()}
    assert set(rows) == set(typed)
    widened = 0
    for name, df in typed.items():
        want = df.select("order_id").distinct().count() if name == "fact_orders" else df.count()
        assert rows[name]["n_rows"] == want, name
        assert rows[name]["n_columns"] >= len(df.columns), name
        widened += rows[name]["n_columns"] > len(df.columns)
    assert widened >= 4
