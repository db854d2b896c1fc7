"""Stored tables that are replaced or appended to atomically.

A stored table is a folder holding Parquet data folders and a commit log.
Each write goes to a fresh data folder; only when that write has finished is
one row appended to the log naming it.  Readers take the data folders named
since the last replace.  A table split by the hash of a key has one folder per
part, so a merge need only write the parts that it touches.  A job that stops midway therefore leaves the table as
it was (its unfinished folder is named by no commit), and rerunning it writes
the whole table again.  Nothing is deleted, so a reader never sees a half-gone
table; old data folders can be vacuumed separately.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LOG_SCHEMA = "committed_ns long, op string, path string"


def read_if_there(spark: SparkSession, path: str, schema: str) -> DataFrame | None:
    """The Parquet table at `path`; None if there is none.  Any other failure is raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def _folder(path: str) -> str:
    return path.rsplit("/", 1)[-1]


class StoredTable:
    def __init__(self, spark: SparkSession, root: str, name: str):
        self.spark = spark
        self.root = f"{root.rstrip('/')}/{name}"
        self.name = name
        self._log_path = f"{self.root}/_commits"

    def _commits(self) -> list[tuple[int, str, str]]:
        log = read_if_there(self.spark, self._log_path, LOG_SCHEMA)
        if log is None:
            return []
        rows = log.orderBy("committed_ns").collect()    # one per commit
        return [(r.committed_ns, r.op, r.path) for r in rows]

    def live_paths(self) -> list[str]:
        paths: list[str] = []
        for _, op, path in self._commits():
            if op == "replace":
                paths = [path]
            elif op == "part":
                paths = [p for p in paths if _folder(p) != _folder(path)] + [path]
            else:
                paths.append(path)
        return paths

    def exists(self) -> bool:
        return bool(self.live_paths())

    def read(self) -> DataFrame:
        paths = self.live_paths()
        if not paths:
            raise FileNotFoundError(f"stored table {self.name} has no commit under {self.root}")
        return self.spark.read.parquet(*paths)

    def _new_path(self) -> str:
        return f"{self.root}/data-{time.time_ns()}-{uuid.uuid4().hex[:8]}"

    def _log(self, *entries: tuple[str, str]) -> None:
        """Commit all (op, path) `entries` at once: they are one file."""
        now = time.time_ns()
        rows = [(now + i, op, path) for i, (op, path) in enumerate(entries)]
        self.spark.createDataFrame(rows, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(self._log_path)

    def _commit(self, df: DataFrame, op: str, partition_by: tuple[str, ...] = ()) -> None:
        path = self._new_path()
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        self._log((op, path))

    def replace(self, df: DataFrame, partition_by: tuple[str, ...] = ()) -> DataFrame:
        self._commit(df, "replace", partition_by)
        return self.read()

    def append(self, df: DataFrame) -> DataFrame:
        self._commit(df, "append")
        return self.read()

    def merge_parts(self, keys: DataFrame, merge: Callable[[DataFrame | None], DataFrame],
                    parts: int = 64) -> DataFrame:
        """Rewrite only the parts that `keys`, a single column, fall into; the table is split by that column's hash.

        `merge` gets the stored rows of these parts (None if there are none) and returns their new
        rows.  It must keep the stored keys.  A table that isn't split into so many parts yet is
        rewritten whole.  The larger the table, the more parts it needs for small feeds to stay cheap.
        """
        column = f"part_of_{parts}"
        part = F.pmod(F.xxhash64(keys.columns[0]), F.lit(parts)).cast("int").alias(column)
        live = self.live_paths()
        split = bool(live) and all(_folder(p).startswith(f"{column}=") for p in live)
        touched = {f"{column}={row[0]}" for row in keys.select(part).distinct().collect()}     # at most `parts`
        if live and not touched:
            return self.read()
        old = [p for p in live if not split or _folder(p) in touched]
        merged = merge(self.spark.read.parquet(*old) if old else None)
        path = self._new_path()
        # The hint brings the rows of a part together, in files of an even size.
        merged.select("*", part).hint("rebalance", column).write.partitionBy(column).parquet(path)
        written = self.spark.read.schema(f"{column} int").parquet(path).distinct().collect()
        if written:
            ops = ["part" if split else "replace"] + ["part"] * (len(written) - 1)
            self._log(*((op, f"{path}/{column}={row[0]}") for op, row in zip(ops, written)))
        elif not live:
            return self.replace(merged)
        return self.read()


def materialize_table(df: DataFrame, root: str, name: str, refresh: bool = False) -> DataFrame:
    """Store `df` as table `name` unless it already exists; `refresh` rewrites it.

    Returns the stored table read back.
    """
    table = StoredTable(df.sparkSession, root, name)
    if table.exists() and not refresh:
        return table.read()
    return table.replace(df)
