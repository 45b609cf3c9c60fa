"""Database tables over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc(spark: SparkSession, url: str, table: str, props: dict | None = None,
              partitioning: dict | None = None) -> DataFrame:
    """Scan a database table, optionally split into parallel range reads.

    ``partitioning`` holds ``column``, ``lowerBound``, ``upperBound`` and
    ``numPartitions``; each task reads one range of ``column``, so the scan does not
    funnel through one connection.  Filters on the result are pushed to the database.
    """
    props = dict(props or {})
    if partitioning:
        return spark.read.jdbc(url, table, column=partitioning["column"],
                               lowerBound=int(partitioning["lowerBound"]),
                               upperBound=int(partitioning["upperBound"]),
                               numPartitions=int(partitioning["numPartitions"]),
                               properties=props)
    return spark.read.jdbc(url, table, properties=props)


def write_jdbc(df: DataFrame, url: str, table: str, props: dict | None = None,
               column_types: str | None = None, batch_size: int = 10_000) -> None:
    """Replace a database table with ``df``; one connection per partition writes in batches."""
    writer = df.write.mode("overwrite").option("batchsize", str(batch_size))
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    writer.jdbc(url, table, properties=dict(props or {}))
