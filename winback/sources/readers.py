"""Typed reads of the eight input tables."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from winback.sources import schemas
from winback.sources.schemas import TableSpec


class SchemaMismatch(ValueError):
    """A table's columns or types differ from its declared schema."""


def _check_columns(spec: TableSpec, df: DataFrame) -> None:
    declared = {f.name: f.dataType for f in spec.schema.fields}
    found = {f.name: f.dataType for f in df.schema.fields}
    missing = sorted(set(declared) - set(found))
    extra = sorted(set(found) - set(declared))
    wrong = sorted(c for c in declared.keys() & found.keys() if declared[c] != found[c])
    if missing or extra or wrong:
        detail = [f"missing {missing}" if missing else "", f"extra {extra}" if extra else "",
                  "wrong type " + ", ".join(f"{c}: {found[c].simpleString()} instead of "
                                            f"{declared[c].simpleString()}" for c in wrong)
                  if wrong else ""]
        raise SchemaMismatch(f"{spec.name}: " + "; ".join(d for d in detail if d))


def check_part_files(spark: SparkSession, path: str, table: str) -> None:
    """Raise `SchemaMismatch` if any part file of a Parquet table departs from the declared columns.

    Spark takes a folder's schema from one file and reads missing columns of the others as NULL.
    Only footers are read here.
    """
    spec = schemas.BY_NAME[table]
    with ThreadPoolExecutor(16) as pool:
        for part in pool.map(spark.read.parquet, spark.read.parquet(path).inputFiles()):
            _check_columns(spec, part)


def load_typed_table(spark: SparkSession, path: str, table: str, fmt: str = "parquet") -> DataFrame:
    """Read one table under its declared schema, columns in declared order.

    Parquet carries its own types, so they are compared with the declaration and
    any missing, extra or differently typed column raises `SchemaMismatch`.
    CSV is parsed with the declared schema in FAILFAST mode and the header is
    checked against it, so a value that does not fit its type fails the read
    instead of becoming NULL.
    """
    spec = schemas.BY_NAME[table]
    if fmt == "parquet":
        df = spark.read.parquet(path)
        _check_columns(spec, df)
    elif fmt == "csv":
        df = (spark.read.schema(spec.schema)
              .option("header", True).option("enforceSchema", False).option("mode", "FAILFAST")
              .csv(path))
    else:
        raise ValueError(f"unsupported format {fmt!r}")
    return df.select(*spec.schema.fieldNames())


@dataclass(frozen=True)
class Tables:
    """The eight raw input tables, as read."""

    orders: DataFrame
    order_items: DataFrame
    ratings: DataFrame
    deliveries: DataFrame
    customers: DataFrame
    restaurants: DataFrame
    delivery_partners: DataFrame
    menu_items: DataFrame

    def by_name(self) -> dict[str, DataFrame]:
        return dict(zip((s.name for s in schemas.ALL_TABLES),
                        (self.orders, self.order_items, self.ratings, self.deliveries,
                         self.customers, self.restaurants, self.delivery_partners,
                         self.menu_items)))


def table_path(tables_dir: str, table: str, fmt: str = "parquet") -> str:
    return f"{tables_dir.rstrip('/')}/{table}.{fmt}"


def load_tables(spark: SparkSession, tables_dir: str, fmt: str = "parquet") -> Tables:
    """Read all eight tables from `tables_dir/<table>.<fmt>`."""
    read = {s.name: load_typed_table(spark, table_path(tables_dir, s.name, fmt), s.name, fmt)
            for s in schemas.ALL_TABLES}
    return Tables(
        orders=read["fact_orders"],
        order_items=read["fact_order_items"],
        ratings=read["fact_ratings"],
        deliveries=read["fact_delivery_performance"],
        customers=read["dim_customer"],
        restaurants=read["dim_restaurant"],
        delivery_partners=read["dim_delivery_partner"],
        menu_items=read["dim_menu_item"],
    )
