"""Session helpers: building a session and locating the shared work folder.

Jobs that write (sinks, keyed-table states, stream checkpoints) put their output
under the folder the cluster names in ``spark.checkpoint.dir``.  That folder must be
visible to every executor (HDFS, S3, a shared mount), so a job never falls back to a
machine-local temporary folder unless the session runs in local mode.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
ARROW_ROWS_CONF = "spark.sql.execution.arrow.maxRecordsPerBatch"
#: Spark looks up more files than this with a task for each of them.
LOOKUP_CONF = "spark.sql.sources.parallelPartitionDiscovery.threshold"
#: Whole texts are handed to Python in batches of so many.
TEXTS_PER_BATCH = 1000


def build_session(app_name: str = "tessera", master: str | None = None,
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Return a session with the settings the jobs rely on.

    Adaptive execution re-plans joins and coalesces shuffle partitions at run time and
    splits skewed join partitions; the session time zone is pinned to UTC so that
    day boundaries do not depend on the machine.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(extra or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for job output, read from ``spark.checkpoint.dir``.

    When the setting is absent, a local-mode session (tests, a laptop) gets a fresh
    folder under the system temporary directory; any other session must name one.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise ValueError(f"set {CHECKPOINT_CONF} to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="run-", dir=os.environ.get("TMPDIR", "/tmp"))
        spark.conf.set(CHECKPOINT_CONF, root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/tessera/{name}-{uuid.uuid4().hex[:12]}"


def session_like(spark: SparkSession) -> SparkSession:
    """A new session with the settings of ``spark`` and none of its views."""
    session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if session.conf.isModifiable(key):
            session.conf.set(key, value)
    return session


@contextmanager
def setting(spark: SparkSession, key: str, value: object) -> Iterator[None]:
    """Hold a setting of the session in jobs that run within this block."""
    before = spark.conf.get(key)
    spark.conf.set(key, str(value))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def small_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Hand rows to Python ``TEXTS_PER_BATCH`` at a time in jobs that run within this block.

    Each task holds a batch in Spark and in Python, outside the heap; with whole texts, Spark's default
    of 10,000 rows takes much of an executor's memory.
    """
    return setting(spark, ARROW_ROWS_CONF, TEXTS_PER_BATCH)


def keep_settings(table: DataFrame) -> DataFrame:
    """The same rows; jobs that start from this table run with the settings that hold now, also later on.

    Settings belong to a session, so the table moves to a new one, through a view that both can see.
    """
    spark, name = table.sparkSession, f"kept_{uuid.uuid4().hex}"
    table.createGlobalTempView(name)
    try:
        return session_like(spark).table(f"global_temp.{name}")
    finally:
        spark.catalog.dropGlobalTempView(name)
