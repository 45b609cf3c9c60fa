"""Loading the platform's tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.sources import read_parquet_table


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of the folder; scans are lazy, so only used columns are read."""
    return read_parquet_table(spark, folder, name)
