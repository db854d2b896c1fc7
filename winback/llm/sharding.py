"""Reproducible shuffle of a corpus into shards by a keyed permutation of row numbers.

Rows are numbered in doc_id order.  A Feistel network permutes the numbers of a
square that holds them all; a number that lands outside their range goes through
the network again until it is back (cycle walking).  The new number gives the
row's shard and its slot there, so both can be computed for any row number
without sorting the corpus into its new order.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from winback.llm import tables
from winback.llm.words import mix
from winback.session import shuffle_partitions

ROUNDS = 4


def permute(numbers: np.ndarray, total: int, seed: int = 0) -> np.ndarray:
    """The new numbers of `numbers`, a permutation of 0 to total - 1 that the seed fixes."""
    bits = np.uint64(max((total - 1).bit_length() + 1, 2) // 2)
    mask = (np.uint64(1) << bits) - np.uint64(1)
    out = numbers.astype(np.uint64)
    walking = np.arange(len(out))
    while len(walking):
        left, right = out[walking] >> bits, out[walking] & mask
        for step in range(ROUNDS):
            key = mix(np.array([seed * ROUNDS + step + 1], np.uint64))
            left, right = right, left ^ (mix(right ^ key) & mask)
        out[walking] = left << bits | right
        walking = walking[out[walking] >= total]
    return out.astype(np.int64)


def assign_shards(docs: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """`docs` plus shard (0 to shards - 1) and slot (0, 1, ... in each shard).

    Shards differ by one row at most.  Rows that share a doc_id are told apart by
    a hash of all their columns; rows that are equal throughout can swap places.
    A NULL doc_id comes first.  An empty table gives no rows.  Columns named shard
    or slot are replaced.
    """
    return tables.aside(docs, ("doc_id",), lambda rows: _numbered(rows, shards, seed), ("shard", "slot"))


def _numbered(docs: DataFrame, shards: int, seed: int) -> DataFrame:
    order = [F.col("doc_id").asc_nulls_first(), F.xxhash64(*(F.col(f"`{c}`") for c in docs.columns)),
             F.rand(seed)]     # equal rows spread over partitions, however many there are
    # Stored, so that the count and the numbering read the same partitions.
    ranged = tables.store(docs.repartitionByRange(shuffle_partitions(docs.sparkSession), *order)
                          .sortWithinPartitions(*order[:2])
                          .withColumn("_part", F.spark_partition_id())
                          .withColumn("_place", F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)))
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("_part", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"))
    total = ranged.count()

    @F.pandas_udf("bigint")
    def shuffled(rows: pd.Series) -> pd.Series:
        return pd.Series(permute(rows.to_numpy(), total, seed))

    # One row per partition is small enough to broadcast.
    return (ranged.join(F.broadcast(before), "_part")
            .withColumn("_new", shuffled(F.col("_place") + F.col("_before")))
            .withColumn("shard", (F.col("_new") % shards).cast("int"))
            .withColumn("slot", F.expr(f"_new div {shards}")))


def shard_plan(spark: SparkSession, tables_dir: str, shards: int = 40) -> DataFrame:
    """Per document, its shard and slot in a corpus shuffled into 40 shards of equal row counts.

    size is the text's UTF-8 bytes plus 16; grown_shard is for laws that can add a shard, which
    this one can't without moving rows.
    """
    text = F.coalesce("text", F.lit("")).cast("binary")
    rows = tables.read(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32"))
    return assign_shards(rows, shards).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
