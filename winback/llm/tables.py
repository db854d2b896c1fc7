"""Reading, storing and joining tables of documents."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from winback.session import apply_job_settings, shared_dir

# A table is broadcast only when a count shows that it takes at most so many bytes in memory.
BROADCAST_BYTES = 32 << 20


def read(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    """One table of the folder; also sets the session up for the jobs."""
    apply_job_settings(spark)
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{table}.parquet")


def store(df: DataFrame) -> DataFrame:
    """Write `df` below the cluster's shared folder and read it back.

    This cuts the lineage: a lost executor costs the tasks it ran, not the stages before.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/llm-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def aside(docs: DataFrame, used: tuple[str, ...], change: Callable[[DataFrame], DataFrame],
          new: tuple[str, ...] = ()) -> DataFrame:
    """What `change` makes of `docs`, with the columns of `docs` and then `new`.

    While it works, all columns but `used` have names that can't clash with any of its own.
    Columns of `docs` that are named like one of `new` are replaced.
    """
    docs = docs.drop(*new)
    names = [c if c in used else f"_other{i}" for i, c in enumerate(docs.columns)]
    out = change(docs.toDF(*names))
    return out.select(*(F.col(n).alias(c) for n, c in zip(names, docs.columns)), *new)


def held_out(doc_id: Column, folds: int = 5) -> Column:
    """Is the document one of the fifth that models are not trained on?  It depends on its id alone."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == 0, F.lit(False))


def join_measured(large: DataFrame, small: DataFrame, on: str | list[str] | Column, how: str,
                  lists: str | None = None) -> DataFrame:
    """Join; `small`, a stored table, is broadcast if counts of its rows and list entries prove that it is small.

    `lists` names its column of bigint lists, if it has one.  Beyond that size the planner
    shuffles both sides and splits skewed keys.
    """
    n_bytes = small.agg(F.sum(F.lit(64) + (8 * F.size(lists) if lists else 0))).first()[0]
    if (n_bytes or 0) <= BROADCAST_BYTES:
        small = F.broadcast(small)
    return large.join(small, on, how)
