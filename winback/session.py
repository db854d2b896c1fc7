"""Session settings the jobs rely on, and the shared folder they store tables in."""

from __future__ import annotations

import hashlib
import re
import tempfile

from pyspark.sql import SparkSession

# Runtime SQL settings for the jobs.  Adaptive execution re-plans joins and
# splits skewed partitions from shuffle statistics; the co-partition setting
# lets joins on (order_id, x) reuse a partitioning on order_id alone, so each
# fact table is shuffled once for the whole wide-table build.  Small
# partitions are joined to 16 MB at most, which bounds a task's memory.  A task
# that writes to a few folders, as for the crisis phases, keeps their files open
# together instead of sorting its rows by folder first.
JOB_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.maxConcurrentOutputFileWriters": "4",
}


def apply_job_settings(spark: SparkSession) -> None:
    """Set the runtime SQL settings and make sure checkpoints have a shared folder."""
    for key, value in JOB_SETTINGS.items():
        spark.conf.set(key, value)
    shared_dir(spark)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, as named by `spark.checkpoint.dir`.

    Falls back to a checkpoint folder set on the SparkContext.  Stored tables,
    stream checkpoints and lineage cuts all live below it, so that every
    executor sees them and they outlive a lost executor.
    """
    conf = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if conf:
        return conf.rstrip("/")
    sc = spark.sparkContext
    set_dir = sc.getCheckpointDir()
    if set_dir:
        return set_dir.rstrip("/")
    if sc.master.startswith("local"):
        # A single-machine session (tests, a laptop): a fresh scratch folder is shared
        # by every task.  A cluster must name its shared folder.
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for stored tables")


def store_dir_for(spark: SparkSession, tables_dir: str) -> str:
    """A folder below the shared folder for tables derived from `tables_dir`.

    Derived tables of different inputs never meet, so a table kept from an
    earlier run always belongs to the same input.
    """
    tag = re.sub(r"[^A-Za-z0-9_.-]+", "_", tables_dir.rstrip("/").rsplit("/", 1)[-1])
    digest = hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:10]
    return f"{shared_dir(spark)}/winback-store/{tag}-{digest}"
