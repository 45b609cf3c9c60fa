"""Views, SQL and the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import fresh_dir


def sql_over_views(spark: SparkSession, sql: str, **frames: DataFrame) -> DataFrame:
    """Name DataFrames as session views and run SQL over them."""
    for name, df in frames.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql)


def sql_over_global_views(spark: SparkSession, sql: str, **frames: DataFrame) -> DataFrame:
    """Name DataFrames as views visible to every session (``global_temp.<name>``)."""
    for name, df in frames.items():
        df.createOrReplaceGlobalTempView(name)
    return spark.sql(sql)


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """Scan of a catalog table or view (``db.table``)."""
    return spark.table(name)


def list_catalog(spark: SparkSession, db: str | None = None) -> DataFrame:
    """Databases, or the tables of one database, as a DataFrame."""
    if db is None:
        return spark.sql("SHOW DATABASES")
    return spark.sql(f"SHOW TABLES IN {db}")


def publish_table(df: DataFrame, database: str, name: str) -> None:
    """Store a DataFrame whole as ``database.name``, replacing an earlier table of that name.

    The rows are written to a new folder first, and the name then moves there, so that a failed
    write leaves the earlier table as it was.  Earlier folders are not removed.
    """
    spark, folder = df.sparkSession, fresh_dir(df.sparkSession, f"{database}-{name}")
    df.write.parquet(folder)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    spark.sql(f"DROP TABLE IF EXISTS `{database}`.`{name}`")
    spark.catalog.createTable(f"`{database}`.`{name}`", path=folder, source="parquet")


def describe_table(spark: SparkSession, name: str) -> DataFrame:
    """Ordered column names and short type names of a table or view.

    Columns: ``table_name, position, column_name, data_type``.  Read from the
    analyzed schema, so it is exact for nested and parameterised types too.
    """
    if not spark.catalog.tableExists(name):
        raise ValueError(f"table or view not found: {name}")
    fields = spark.table(name).schema.fields
    rows = [(name, i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(fields)]
    return spark.createDataFrame(rows, "table_name string, position int, column_name string, data_type string")


def insert_select(df: DataFrame, table: str, overwrite: bool = False) -> None:
    """Append (or overwrite with) a query result into a table, matching columns by name.

    Every target column must be resolvable from ``df`` (ignoring case); a missing
    one is an error instead of a silent null.
    """
    spark = df.sparkSession
    target = spark.table(table).schema
    by_lower = {c.lower(): c for c in df.columns}
    missing = [f.name for f in target.fields if f.name.lower() not in by_lower]
    if missing:
        raise ValueError(f"columns not produced for {table}: {missing}")
    ordered = df.select([F.col(by_lower[f.name.lower()]).cast(f.dataType).alias(f.name) for f in target.fields])
    ordered.write.insertInto(table, overwrite=overwrite)


def truncate_table(spark: SparkSession, table: str) -> None:
    """Empty a table.  External tables (``LOCATION``), which reject ``TRUNCATE``, are
    overwritten with no rows instead."""
    if spark.catalog.getTable(table).tableType == "MANAGED":
        spark.sql(f"TRUNCATE TABLE {table}")
    else:
        spark.createDataFrame([], spark.table(table).schema).write.insertInto(table, overwrite=True)


def refresh_table(spark: SparkSession, table: str, df: DataFrame | None = None) -> None:
    """Empty a table, then optionally reload it from ``df`` by column name."""
    truncate_table(spark, table)
    if df is not None:
        insert_select(df, table)
