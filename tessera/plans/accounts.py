"""Account-table jobs: SQL over views, catalog description, pushed scans and sinks."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.relational import scan_where
from tessera.operators.sinks import json_lines_writer, write_hashed_table, write_partitions
from tessera.plans.inputs import table
from tessera.session import fresh_dir
from tessera.sources import describe_table, export_delimited, read_delimited, sql_over_views

ACCOUNTS_OVER_AGE_SQL = "SELECT id, name, age FROM account_snapshot WHERE age > 30"

CROSS_SESSION_VIEW_QUERY_SQL = """
SELECT s.session, id, age FROM account_snapshot, (VALUES (1), (2)) s(session) WHERE age > 20
"""

SCAN_WHERE_PUSHED_SQL = "SELECT name FROM account_snapshot WHERE age >= 20"

DESCRIBED_TABLES = ("account_snapshot", "service_requests", "network_resources", "crm_cells")

DESCRIBE_TABLES_SQL = """
SELECT table_name, ordinal_position::INTEGER AS position, column_name,
       CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string'
                      WHEN 'DOUBLE' THEN 'double' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
                      ELSE lower(data_type) END AS data_type
FROM information_schema.columns
WHERE table_name IN ('account_snapshot', 'service_requests', 'network_resources', 'crm_cells')
"""

RULE_EXPORT_SCHEMA = ("rule_id bigint, rule_name string, specialty string, chk_sql string, "
                      "region_name string, district_name string")

EXPORT_RULES_CTRL_A_SQL = "SELECT rule_id, rule_name, specialty, chk_sql, region_name, district_name FROM detail_rules"

WRITE_KEYED_ACCOUNTS_SQL = "SELECT * FROM account_snapshot"


def accounts_over_age_sql(spark: SparkSession, folder: str) -> DataFrame:
    """Names and ages of accounts older than 30, through SQL over a session view."""
    accounts = table(spark, folder, "account_snapshot")
    return sql_over_views(spark, ACCOUNTS_OVER_AGE_SQL, account_snapshot=accounts)


def cross_session_view_query(spark: SparkSession, folder: str) -> DataFrame:
    """The same filter over a global view, run from two sessions; rows tagged by session.

    Global temporary views live in ``global_temp`` and are visible to every session of
    the application; a fresh session (own temp views and settings) reads the same data.
    """
    view = f"accounts_{uuid.uuid4().hex[:8]}"
    table(spark, folder, "account_snapshot").createOrReplaceGlobalTempView(view)
    query = f"SELECT id, age FROM global_temp.{view} WHERE age > 20"
    first = spark.sql(query).select(F.lit(1).alias("session"), "id", "age")
    second = spark.newSession().sql(query).select(F.lit(2).alias("session"), "id", "age")
    return first.unionByName(second)


def describe_tables(spark: SparkSession, folder: str, names=DESCRIBED_TABLES) -> DataFrame:
    """Register tables under their own names and list their ordered columns and types."""
    frames = []
    for name in names:
        table(spark, folder, name).createOrReplaceTempView(name)
        if spark.catalog.tableExists(name):
            frames.append(describe_table(spark, name))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def scan_where_pushed(spark: SparkSession, folder: str) -> DataFrame:
    """Names of accounts aged at least 20; the predicate is evaluated in the Parquet scan."""
    return scan_where(table(spark, folder, "account_snapshot"), F.col("age") >= 20, ["name"])


def write_keyed_accounts(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Write the account table bucketed by ``id`` into 16 buckets after checking the key.

    Returns the table read back.
    """
    path = path or fresh_dir(spark, "keyed_accounts")
    name = f"keyed_accounts_{uuid.uuid4().hex[:8]}"
    return write_hashed_table(table(spark, folder, "account_snapshot"), name, "id", path, buckets=16)


def export_rules_ctrl_a(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Export the detail rules as Ctrl-A separated text (overwriting) and read them back by position."""
    path = path or fresh_dir(spark, "rules_export")
    rules = table(spark, folder, "detail_rules").select(
        "rule_id", "rule_name", "specialty", "chk_sql", "region_name", "district_name")
    export_delimited(rules, path)
    return read_delimited(spark, path, RULE_EXPORT_SCHEMA)


def per_partition_sink_write(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Send every service request to a store through one connection per partition.

    The store here is a folder of JSON-lines files on the shared file system; the
    result is what the store holds afterwards.
    """
    path = path or fresh_dir(spark, "request_sink")
    requests = table(spark, folder, "service_requests").select(
        "sr_id", "cust_id", "sr_type", "status", "region_name", "channel")
    write_partitions(requests, json_lines_writer(path))
    return spark.read.schema(
        "sr_id bigint, cust_id bigint, sr_type string, status string, region_name string, channel string"
    ).json(path)
