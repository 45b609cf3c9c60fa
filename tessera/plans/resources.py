"""Global aggregates over the network resource inventory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.relational import usage_means
from tessera.plans.inputs import table

RESOURCE_USAGE_TOTALS_SQL = """
SELECT count(*)::BIGINT AS rows, sum(used)::BIGINT AS used_sum FROM network_resources
"""

# Integer quotient truncated toward zero, then widened.
RESOURCE_USAGE_MEANS_SQL = """
WITH s AS (SELECT count(*) AS n, sum(used)::BIGINT AS total,
                  sum(used) FILTER (WHERE used > 0)::BIGINT AS pos
           FROM network_resources WHERE used IS NOT NULL)
SELECT CASE WHEN n > 0 THEN (sign(total) * (abs(total) // n))::DOUBLE END AS truncated_mean,
       CASE WHEN n > 0 THEN (sign(pos) * (abs(pos) // n))::DOUBLE END AS positive_mean
FROM s
"""


def resource_usage_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Row count and 64-bit sum of ``used`` in one pass (partial aggregation per task)."""
    return (table(spark, folder, "network_resources")
            .agg(F.count(F.lit(1)).alias("rows"), F.sum(F.col("used").cast("bigint")).alias("used_sum")))


def resource_usage_means(spark: SparkSession, folder: str) -> DataFrame:
    """Truncated mean and positive-only mean of ``used`` over rows where it is present."""
    return usage_means(table(spark, folder, "network_resources").where(F.col("used").isNotNull()), "used")
