"""Service-request analytics: customer bags, regional counts, resolution times."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.times import seconds_between
from tessera.functions import strip_space
from tessera.operators.relational import intersection, subtract, union_all, where_in
from tessera.plans.inputs import table

STATUS_BAGS_SQL = """
WITH a AS (SELECT cust_id FROM service_requests WHERE lower(trim(status)) = 'open'),
     b AS (SELECT cust_id FROM service_requests WHERE lower(trim(status)) = 'closed')
"""

CUSTOMER_UNION_ALL_SQL = STATUS_BAGS_SQL + "SELECT cust_id FROM a UNION ALL SELECT cust_id FROM b"

CUSTOMER_INTERSECTION_SQL = STATUS_BAGS_SQL + "SELECT cust_id FROM a INTERSECT SELECT cust_id FROM b"

CUSTOMER_SUBTRACT_SQL = STATUS_BAGS_SQL + """
SELECT cust_id FROM a
WHERE NOT EXISTS (SELECT 1 FROM b WHERE b.cust_id IS NOT DISTINCT FROM a.cust_id)
"""

ACCOUNTS_WITH_FAULT_REQUESTS_SQL = """
SELECT id, name, age FROM account_snapshot
WHERE id IN (SELECT cust_id FROM service_requests WHERE sr_type = 'fault')
"""

OPEN_REQUESTS_BY_REGION_SQL = """
SELECT region_name, lower(trim(status)) AS status, count(*)::BIGINT AS n
FROM service_requests
WHERE lower(trim(status)) IN ('open', 'pending')
GROUP BY ALL
"""

REQUEST_RESOLUTION_HOURS_SQL = """
SELECT region_name, nullif(lower(trim(sr_type)), '') AS sr_type, count(*)::BIGINT AS requests,
       avg(date_diff('microsecond', created_at, closed_at) / 3600000000.0)::DOUBLE AS mean_hours
FROM service_requests
WHERE closed_at IS NOT NULL
GROUP BY ALL
"""


def normalized_status():
    """Request status with white space trimmed and lower-cased."""
    return F.lower(strip_space("status"))


def _status_bag(spark: SparkSession, folder: str, status: str) -> DataFrame:
    return (table(spark, folder, "service_requests")
            .where(normalized_status() == status)
            .select("cust_id"))


def customer_union_all(spark: SparkSession, folder: str) -> DataFrame:
    """Customer ids of open requests followed by those of closed ones, duplicates and nulls kept."""
    return union_all(_status_bag(spark, folder, "open"), _status_bag(spark, folder, "closed"))


def customer_intersection(spark: SparkSession, folder: str) -> DataFrame:
    """Customer ids having both open and closed requests, once each (null equals null).

    Both bags are reduced to distinct ids first (partial aggregation absorbs a hot
    customer map-side), then semi-joined.
    """
    return intersection(_status_bag(spark, folder, "open").distinct(),
                        _status_bag(spark, folder, "closed").distinct())


def customer_subtract(spark: SparkSession, folder: str) -> DataFrame:
    """Customer ids of open requests with no closed request, every copy kept."""
    return subtract(_status_bag(spark, folder, "open"), _status_bag(spark, folder, "closed"))


def accounts_with_fault_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts whose id is among the customers of ``fault`` requests (case-sensitive)."""
    fault_customers = (table(spark, folder, "service_requests")
                       .where(F.col("sr_type") == "fault").select("cust_id"))
    accounts = table(spark, folder, "account_snapshot").select("id", "name", "age")
    return where_in(accounts, "id", fault_customers)


def open_requests_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Open and pending requests per region (null region is its own group)."""
    return (table(spark, folder, "service_requests")
            .select("region_name", normalized_status().alias("status"))
            .where(F.col("status").isin("open", "pending"))
            .groupBy("region_name", "status").agg(F.count(F.lit(1)).alias("n")))


def request_resolution_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Mean hours from creation to closing of closed requests per region and type."""
    sr_type = F.lower(strip_space("sr_type"))
    hours = seconds_between("created_at", "closed_at") / F.lit(3600.0)
    return (table(spark, folder, "service_requests")
            .where(F.col("closed_at").isNotNull())
            .select("region_name", F.when(sr_type != "", sr_type).alias("sr_type"), hours.alias("h"))
            .groupBy("region_name", "sr_type")
            .agg(F.count(F.lit(1)).alias("requests"), F.avg("h").cast("double").alias("mean_hours")))
