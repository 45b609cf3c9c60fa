"""Batch jobs over the topic archive and the offset log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import cdc, topics
from tessera.plans.changes import CHANGE_TOPIC, CSV_LINE_SQL, RENDERED_COLUMNS
from tessera.plans.inputs import table
from tessera.session import fresh_dir
from tessera.streaming.sources import publish

OUTPUT_TOPIC = "account_out"

DECODE_TOPIC_RECORDS_SQL = """
SELECT DISTINCT topic, "partition", "offset", decode(key) AS key, decode(value) AS value FROM topic_records
"""

BATCH_OFFSET_RANGES_SQL = """
SELECT date_trunc('hour', "timestamp") AS batch_start, "partition", min("offset") AS from_offset,
       max("offset") + 1 AS until_offset, count(DISTINCT "offset")::BIGINT AS records
FROM topic_records WHERE topic = 'crm_cdc' GROUP BY ALL
"""

PARSED_OFFSET_LOG_SQL = """
WITH f AS (SELECT line_no, regexp_split_to_array(trim(value, ' ' || chr(9) || chr(10) || chr(13)),
                                                 '\\s*,\\s*|\\s+') AS p FROM offset_log)
SELECT line_no, p[1] AS topic, TRY_CAST(p[2] AS INTEGER) AS "partition",
       TRY_CAST(p[3] AS BIGINT) AS from_offset, TRY_CAST(p[4] AS BIGINT) AS until_offset
FROM f
"""

PARSE_OFFSET_LOG_SQL = PARSED_OFFSET_LOG_SQL

LATEST_OFFSETS_FROM_LOG_SQL = f"""
WITH parsed AS ({PARSED_OFFSET_LOG_SQL})
SELECT topic, "partition", arg_max(until_offset, line_no) AS position, arg_max(from_offset, line_no) AS from_position
FROM parsed GROUP BY topic, "partition"
"""

OFFSET_LOG_CONSISTENCY_SQL = f"""
WITH parsed AS ({PARSED_OFFSET_LOG_SQL}),
w AS (SELECT *, coalesce(lag(until_offset) OVER (PARTITION BY topic, "partition" ORDER BY line_no), 0) AS prev
      FROM parsed),
breaks AS (SELECT topic, "partition", line_no,
                  CASE WHEN from_offset < prev THEN 'rewind' ELSE 'gap' END AS kind, from_offset, until_offset
           FROM w WHERE from_offset <> prev),
ends AS (SELECT topic, "partition", max("offset") + 1 AS e FROM topic_records WHERE topic = 'crm_cdc' GROUP BY ALL),
logged AS (SELECT topic, "partition", max(until_offset) AS l FROM parsed GROUP BY ALL)
SELECT * FROM breaks
UNION ALL
SELECT ends.topic, ends."partition", NULL, 'unlogged', coalesce(l, 0), e
FROM ends LEFT JOIN logged USING (topic, "partition") WHERE coalesce(l, 0) < e
"""

ASSIGNED_PARTITION_REPLAY_SQL = f"""
WITH parsed AS ({PARSED_OFFSET_LOG_SQL}),
starts AS (SELECT "partition", arg_max(until_offset, line_no) AS s FROM parsed
           WHERE topic = 'crm_cdc' AND "partition" % 2 = 0 GROUP BY ALL)
SELECT DISTINCT r."partition", r."offset", decode(r.key) AS key, decode(r.value) AS value
FROM topic_records r JOIN starts ON r."partition" = starts."partition"
WHERE r.topic = 'crm_cdc' AND r."offset" >= starts.s
"""

PUBLISH_ACCOUNT_CHANGES_SQL = f"""
SELECT 'account_out' AS topic, NULL::VARCHAR AS key, {CSV_LINE_SQL} AS value FROM account_snapshot
"""


def decode_topic_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of both topics once, with key and value as text."""
    return topics.decode_records(topics.distinct_records(table(spark, folder, "topic_records")))


def batch_offset_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Offset ranges of the change topic per publish hour and partition."""
    records = (table(spark, folder, "topic_records").where(F.col("topic") == CHANGE_TOPIC)
               .select(topics.hour_of().alias("batch_start"), "partition", "offset"))
    return topics.offset_ranges(records, by=("batch_start", "partition"))


def parse_offset_log(spark: SparkSession, folder: str, lenient: bool = False) -> DataFrame:
    """The offset log as typed columns; strict by default (a bad line fails the job)."""
    return topics.parse_offset_log(table(spark, folder, "offset_log"), lenient=lenient)


def latest_offsets_from_log(spark: SparkSession, folder: str) -> DataFrame:
    """Resume position per topic partition: the last logged line wins."""
    return topics.latest_offsets(parse_offset_log(spark, folder))


def offset_log_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """Gaps and rewinds between consecutive log lines, and partitions with unlogged records."""
    parsed = parse_offset_log(spark, folder)
    records = table(spark, folder, "topic_records").where(F.col("topic") == CHANGE_TOPIC).select(
        "topic", "partition", "offset")
    return topics.range_breaks(parsed).unionByName(topics.unlogged_tails(parsed, records))


def assigned_partition_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Records of the even partitions of the change topic from their logged positions on."""
    starts = (latest_offsets_from_log(spark, folder)
              .where((F.col("topic") == CHANGE_TOPIC) & (F.col("partition") % 2 == 0))
              .select("topic", "partition", F.col("position").alias("start")))
    records = table(spark, folder, "topic_records").where(F.col("topic") == CHANGE_TOPIC)
    picked = topics.distinct_records(topics.assign_from(records, starts))
    return topics.decode_records(picked, keep=("partition", "offset"))


def publish_account_changes(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Publish each account row as a CSV message with a null key to the output topic.

    The topic sink is a Parquet archive with the topic columns; the result is the
    messages read back from it.
    """
    path = path or fresh_dir(spark, "topic_account_out")
    accounts = table(spark, folder, "account_snapshot")
    messages = topics.to_messages(accounts, OUTPUT_TOPIC, cdc.render_values(RENDERED_COLUMNS))
    publish(messages, "parquet", path)
    return topics.decode_records(spark.read.parquet(path), keep=("topic",)).select("topic", "key", "value")
