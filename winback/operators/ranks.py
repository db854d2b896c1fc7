"""Exact global ROW_NUMBER and DENSE_RANK without a single-partition window.

A window with an ORDER BY and no PARTITION BY moves every row to one task.
Restaurant and customer tables grow with the business, so rankings over them
are computed the same way as the quintiles (`winback.operators.quintiles`):
rows are range-partitioned on the sort key (Spark samples the bounds), sorted
within partitions and numbered locally by `monotonically_increasing_id()`,
whose low 33 bits count rows in the partition.  One count per partition gives
each partition the number of rows before it, and the global position follows.
The numbered rows are checkpointed, so both reads see one partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from winback.session import shared_dir, shuffle_partitions


def row_number(df: DataFrame, order: list[Column], name: str,
               num_partitions: int | None = None) -> DataFrame:
    """`df` plus int column `name`: each row's 1-based position in `order`."""
    placed = position(df, order, name, num_partitions)
    return placed.withColumn(name, (F.col(name) + 1).cast("int"))


def position(df: DataFrame, order: list[Column], name: str,
             num_partitions: int | None = None) -> DataFrame:
    """`df` plus bigint column `name`: how many rows come before each row in `order`.

    `order` must be a total order (end it with a unique key), so that the
    numbers do not depend on how the rows are partitioned.
    """
    n_parts = num_partitions or shuffle_partitions(df.sparkSession)
    shared_dir(df.sparkSession)
    # Checkpointed so that partition ids and positions are stored values: the
    # counts and the numbering below then read the same rows, whatever
    # partition layout adaptive execution picks for each of them.
    ranged = (df.repartitionByRange(n_parts, *order)
              .sortWithinPartitions(*order)
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_pos", F.monotonically_increasing_id()
                          - F.shiftleft(F.col("_part").cast("bigint"), 33))
              .checkpoint(eager=True))
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_cnt"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("_part", F.coalesce(F.sum("_cnt").over(earlier), F.lit(0))
                           .alias("_before"))
    # One row per partition: always small enough to broadcast.
    return (ranged.join(F.broadcast(before), "_part")
            .withColumn(name, F.col("_pos") + F.col("_before"))
            .drop("_part", "_pos", "_before"))


def dense_rank(df: DataFrame, column: str, descending: bool, name: str,
               num_partitions: int | None = None) -> DataFrame:
    """`df` plus column `name`: the DENSE_RANK of `column`, NULLs last.

    The distinct values are numbered with `row_number` and joined back on the
    value, NULL matching NULL.  Adaptive execution broadcasts the value table
    when its measured size is small and otherwise keeps a shuffle join, in
    which it splits a value shared by very many rows.
    """
    c = F.col(column)
    order = [c.desc_nulls_last() if descending else c.asc_nulls_last()]
    values = (row_number(df.select(column).distinct(), order, name, num_partitions)
              .withColumnRenamed(column, "_value"))
    return (df.join(values, df[column].eqNullSafe(values["_value"]), "inner")
            .drop("_value"))
