"""Exact NTILE(5) scores without a single-partition window.

`ntile(5).over(Window.orderBy(...))` sends every customer to one task.  The
distributed form here gives the same scores:

1. Unpivot the metrics to (metric, sort value, customer_id), negating the
   value when the metric sorts descending.
2. Range-partition on (metric, value, customer_id) and sort within partitions.
   Spark samples the range bounds itself; customer_id makes every sort key
   unique, so even a value shared by most customers (frequency 0) is split
   across partitions instead of landing in one.
3. A row's position within its partition comes from
   `monotonically_increasing_id()`, whose low 33 bits count rows in the
   partition.  Counts per (partition, metric) form a table of at most
   partitions x metrics rows; two small windows over it give each
   (partition, metric) the number of rows of that metric in earlier partitions
   and of earlier metrics in the same partition.  The global rank follows.
4. With n rows per metric, q, m = divmod(n, 5) and c = m * (q + 1), the score
   is (r - 1) div (q + 1) + 1 when r <= c, else m + (r - c - 1) div q + 1:
   5 groups as equal as possible, the first n mod 5 one larger.
5. Scores are pivoted back to one row per customer by a grouped aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from winback.session import shared_dir, shuffle_partitions

BUCKETS = 5


def ntile_score(rank: Column, n: Column, buckets: int = BUCKETS) -> Column:
    """The NTILE(buckets) group of 1-based rank `rank` among `n` rows."""
    q = F.floor(n / buckets)
    m = n - q * buckets
    c = m * (q + 1)
    big = F.floor((rank - 1) / (q + 1)) + 1
    small = m + F.floor((rank - c - 1) / F.greatest(q, F.lit(1))) + 1
    return F.when(rank <= c, big).otherwise(small).cast("int")


def window_scores(df: DataFrame, key: str, metrics: dict[str, tuple[str, bool]]) -> DataFrame:
    """Reference form: one global window per metric (single partition).

    metrics maps an output column to (input column, descending).  Ties are
    broken by `key` ascending.
    """
    out = df.select(key, *{c for c, _ in metrics.values()})
    for name, (col, desc) in metrics.items():
        order = F.col(col).desc() if desc else F.col(col).asc()
        out = out.withColumn(name, F.ntile(BUCKETS).over(Window.orderBy(order, F.col(key))))
    return out.select(key, *metrics)


def exact_scores(df: DataFrame, key: str, metrics: dict[str, tuple[str, bool]],
                 num_partitions: int | None = None) -> DataFrame:
    """Same result as `window_scores`, computed across `num_partitions` range partitions.

    `df` must have one row per `key` with non-NULL metric values.  It is read
    once, by the checkpoint of its range-partitioned, numbered rows.
    """
    n_parts = num_partitions or shuffle_partitions(df.sparkSession)
    names = list(metrics)
    long = df.select(
        F.col(key).alias("_key"),
        F.explode(F.array(*[
            F.struct(F.lit(i).alias("_metric"),
                     # 0.0 - x keeps a zero positive, so all zeros sort together.
                     ((F.lit(0.0) - F.col(col)) if desc else F.col(col).cast("double"))
                     .alias("_value"))
            for i, (col, desc) in enumerate(metrics.values())
        ])).alias("_m"),
    ).select("_key", "_m._metric", "_m._value")

    shared_dir(df.sparkSession)
    # Checkpointed so that partition ids and positions are stored values: the
    # counts and the ranks below then read the same rows, whatever partition
    # layout adaptive execution picks for each of them.
    ranged = (long.repartitionByRange(n_parts, "_metric", "_value", "_key")
              .sortWithinPartitions("_metric", "_value", "_key")
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_pos", F.monotonically_increasing_id()
                          - F.shiftleft(F.col("_part").cast("bigint"), 33))
              .checkpoint(eager=True))

    counts = ranged.groupBy("_part", "_metric").agg(F.count(F.lit(1)).alias("_cnt"))
    earlier_parts = Window.partitionBy("_metric").orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1)
    earlier_metrics = Window.partitionBy("_part").orderBy("_metric").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_part", "_metric",
        F.coalesce(F.sum("_cnt").over(earlier_parts), F.lit(0)).alias("_before"),
        F.coalesce(F.sum("_cnt").over(earlier_metrics), F.lit(0)).alias("_skip"),
        F.sum("_cnt").over(Window.partitionBy("_metric")).alias("_n"),
    )
    # partitions x metrics rows: always small enough to broadcast.
    ranked = ranged.join(F.broadcast(offsets), ["_part", "_metric"])
    rank = F.col("_pos") - F.col("_skip") + F.col("_before") + 1
    scored = ranked.select("_key", "_metric", ntile_score(rank, F.col("_n")).alias("_score"))
    return (scored.groupBy("_key")
            .agg(*[F.max(F.when(F.col("_metric") == i, F.col("_score"))).alias(name)
                   for i, name in enumerate(names)])
            .withColumnRenamed("_key", key))
