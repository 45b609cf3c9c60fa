"""Tables that follow from the change feed itself, and the platform's catalog databases."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import cdc, inference
from tessera.plans.changes import CHANGE_MESSAGES_SQL, change_records
from tessera.plans.inputs import table
from tessera.session import fresh_dir
from tessera.sources import list_catalog, publish_table

DATABASES = {"crm": ["account_snapshot", "service_requests", "crm_cells"], "audit": ["network_resources", "detail_rules", "count_rules"]}


def infer_change_feed_tables(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Store the new row images of every source table as typed tables and list their columns."""
    parsed = cdc.parse_changes(change_records(spark, folder), fields=("after",), marked_images=True, typed=True)
    routed = cdc.route_changes(parsed, ())
    images = routed.where(F.col("target").isNotNull() & F.col("after").isNotNull()).select("target", F.col("after").alias("image"))
    return inference.write_typed_tables(images, root or fresh_dir(spark, "feed_tables"))


def publish_catalog_databases(spark: SparkSession, folder: str) -> DataFrame:
    """Store the platform's tables in two databases and list what these then hold, with row counts."""
    for database, names in DATABASES.items():
        for name in names:
            publish_table(table(spark, folder, name), database, name)
    counts = []
    for row in list_catalog(spark).where(F.col("namespace").isin(*DATABASES)).collect():
        database = row.namespace
        for name in list_catalog(spark, database).where(~F.col("isTemporary") & F.col("tableName").isin(*DATABASES[database])).collect():
            counts.append(spark.table(f"{database}.{name.tableName}").agg(F.count(F.lit(1)).alias("rows"))
                          .select(F.lit(database).alias("database_name"), F.lit(name.tableName).alias("table_name"), "rows"))
    return reduce(DataFrame.union, counts)


# ------------------------------------------------------------------ SQL statements

INFER_CHANGE_FEED_TABLES_SQL = CHANGE_MESSAGES_SQL + """,
images AS (SELECT target, j->'after' AS img FROM env WHERE status = 'change' AND target IS NOT NULL AND json_type(j->'after') = 'OBJECT'),
names AS (SELECT target, img, unnest(json_keys(img)) AS k, json_keys(img) AS ks FROM images),
fields AS (SELECT target, upper(k) AS column_name, json_type(json_extract(img, '$."' || k || '"')) AS t FROM names
           WHERE k = upper(k) OR NOT list_contains(ks, upper(k)))
SELECT target, column_name,
       CASE WHEN count(*) FILTER (WHERE t <> 'NULL') = 0 THEN 'string'
            WHEN bool_and(t IN ('BIGINT', 'UBIGINT', 'NULL')) THEN 'bigint'
            WHEN bool_and(t IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL')) THEN 'double'
            WHEN bool_and(t IN ('BOOLEAN', 'NULL')) THEN 'boolean' ELSE 'string' END AS data_type,
       count(*) FILTER (WHERE t <> 'NULL')::BIGINT AS filled
FROM fields GROUP BY target, column_name
"""

PUBLISH_CATALOG_DATABASES_SQL = " UNION ALL ".join(
    f"SELECT '{database}' AS database_name, '{name}' AS table_name, count(*)::BIGINT AS \"rows\" FROM {name}"
    for database, names in DATABASES.items() for name in names)
