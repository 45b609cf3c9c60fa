"""Writes that leave Spark: per-partition connections and keyed (bucketed) tables."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable
from typing import Protocol

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F


class PartitionWriter(Protocol):
    def send(self, row: Row) -> None: ...

    def close(self) -> None: ...

    def abort(self) -> None: ...


def write_partitions(df: DataFrame, open_writer: Callable[[int], PartitionWriter]) -> None:
    """Send every row to an external store, opening one connection per partition.

    ``open_writer(partition_id)`` runs on the executor that owns the partition, so a
    connection is never shipped from the driver and each task reuses one connection
    for all its rows.  A writer publishes on ``close``; after a failure it is aborted instead.
    """
    def run(rows: Iterable[Row]) -> None:
        from pyspark import TaskContext

        writer = open_writer(TaskContext.get().partitionId())
        try:
            for row in rows:
                writer.send(row)
        except BaseException:
            writer.abort()
            raise
        writer.close()

    df.foreachPartition(run)


class JsonLinesWriter:
    """A simple store connection: JSON lines into one file per partition of a shared folder.

    The folder may be a local or mounted path or a URI of a file system Arrow can open
    (``s3://``, ``hdfs://``), so executors on any node can reach it.
    """

    def __init__(self, folder: str, partition_id: int, attempt: int = 0):
        from pyarrow import fs

        if folder.startswith("file:") and not folder.startswith("file://"):
            folder = folder[len("file:"):]
        self._fs, root = fs.FileSystem.from_uri(folder) if "://" in folder else (fs.LocalFileSystem(), folder)
        self._fs.create_dir(root, recursive=True)
        # Each attempt writes its own file and moves it into place on close, so a
        # retried task replaces the half-written file of the failed attempt.
        self._final = f"{root.rstrip('/')}/part-{partition_id:05d}.jsonl"
        self._tmp = f"{root.rstrip('/')}/.part-{partition_id:05d}-{attempt}.tmp"
        self._out = self._fs.open_output_stream(self._tmp)

    def send(self, row: Row) -> None:
        self._out.write((json.dumps(row.asDict(), default=str, ensure_ascii=False) + "\n").encode("utf-8"))

    def close(self) -> None:
        self._out.close()
        self._fs.move(self._tmp, self._final)

    def abort(self) -> None:
        """Drop what this attempt has written."""
        self._out.close()
        self._fs.delete_file(self._tmp)


def json_lines_writer(folder: str) -> Callable[[int], PartitionWriter]:
    """Factory for :class:`JsonLinesWriter` connections under ``folder``."""
    def open_writer(partition_id: int) -> PartitionWriter:
        from pyspark import TaskContext

        ctx = TaskContext.get()
        return JsonLinesWriter(folder, partition_id, ctx.attemptNumber() if ctx else 0)

    return open_writer


def check_unique_key(df: DataFrame, key: str) -> None:
    """Fail unless ``key`` is non-null and unique; one aggregation, nothing collected but a flag."""
    bad = (df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
           .where(F.col(key).isNull() | (F.col("_n") > 1))
           .limit(1).collect())
    if bad:
        raise ValueError(f"key {key!r} must be non-null and unique; offending value: {bad[0][key]!r}")


def write_hashed_table(df: DataFrame, name: str, key: str, path: str, buckets: int = 16) -> DataFrame:
    """Write a table with a unique non-null key, hash-partitioned into ``buckets`` by key.

    The key is checked first and nothing is written if it fails.  Buckets are sorted by
    key, so later joins and aggregations on the key read the table without a shuffle
    and point lookups prune to one bucket.  Rows are dealt by bucket before the write, so
    each bucket is one task's work and one file; choose ``buckets`` by the table's size.
    """
    check_unique_key(df, key)
    (df.repartition(buckets, key).write.mode("overwrite").format("parquet")
       .bucketBy(buckets, key).sortBy(key)
       .option("path", path)
       .saveAsTable(name))
    return df.sparkSession.table(name)
