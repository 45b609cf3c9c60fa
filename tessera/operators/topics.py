"""Topic records and offset bookkeeping.

``records`` are DataFrames with the Kafka source's columns (``key, value, topic,
partition, offset, timestamp, timestampType``), read from Kafka or from a Parquet
archive of a topic.  Offsets are half-open ranges: ``from`` inclusive, ``until``
exclusive.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.times import start_of_hour

RECORD_KEY = ["topic", "partition", "offset"]

# Offset-log lines: fields separated by a comma (optionally padded) or by white space.
OFFSET_LOG_SEPARATOR = r"\s*,\s*|\s+"


def decode_records(records: DataFrame, keep: Sequence[str] = ("topic", "partition", "offset")) -> DataFrame:
    """Key and value as UTF-8 text, with the record's position."""
    return records.select(*keep, F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"))


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset).

    An archive may hold copies of a record; a copy repeats the whole row, so a hash
    ``distinct`` removes it (cheaper than keeping the first row per key, which sorts).
    """
    return records.distinct()


def hour_of(ts: str = "timestamp") -> F.Column:
    """Publish hour a record belongs to (timestamp truncated to the hour)."""
    return start_of_hour(ts)


def offset_ranges(records: DataFrame, by: Sequence[str] = ("topic", "partition")) -> DataFrame:
    """From (least offset) and until (greatest plus one) per group, and distinct offsets in it."""
    positions = records.select(*by, "offset").distinct()
    return positions.groupBy(*by).agg(F.min("offset").alias("from_offset"),
                                      (F.max("offset") + 1).alias("until_offset"),
                                      F.count(F.lit(1)).alias("records"))


def parse_offset_log(log: DataFrame, lenient: bool = False, col: str = "value") -> DataFrame:
    """Offset-log lines ``topic,partition,from,until`` (commas or white space) to typed columns.

    The line is trimmed and split; each field is trimmed.  Strict mode fails the job on
    a short line or a bad number (whatever the session's ANSI setting); lenient mode
    gives null.  Extra fields are ignored.
    """
    line = F.regexp_replace(F.col(col), r"^\s+|\s+$", "")
    parts = F.split(line, OFFSET_LOG_SEPARATOR, -1)
    bad = F.raise_error(F.concat(F.lit("bad offset-log line: "), F.coalesce(F.col(col), F.lit("null"))))
    if not lenient:
        parts = F.when(F.size(parts) >= 4, parts).otherwise(bad)

    def number(i: int, t: str) -> F.Column:
        value = F.get(parts, i).try_cast(t)
        return value if lenient else F.coalesce(value, bad.cast(t))

    return log.select("line_no", F.get(parts, 0).alias("topic"), number(1, "int").alias("partition"),
                      number(2, "bigint").alias("from_offset"), number(3, "bigint").alias("until_offset"))


def latest_offsets(parsed_log: DataFrame, order: str = "line_no") -> DataFrame:
    """One resume position per topic partition: the entry with the greatest ``order`` wins.

    ``position`` is its until (where to resume); ``from_position`` its from.
    """
    last = F.max_by(F.struct("from_offset", "until_offset"), F.col(order))
    return (parsed_log.where(F.col("topic").isNotNull() & F.col("partition").isNotNull())
            .groupBy("topic", "partition").agg(last.alias("_l"))
            .select("topic", "partition", F.col("_l.until_offset").alias("position"),
                    F.col("_l.from_offset").alias("from_position")))


def range_breaks(parsed_log: DataFrame) -> DataFrame:
    """Log lines whose range does not start where the partition's previous line ended.

    ``kind`` is ``rewind`` when ``from`` is below the previous ``until`` and ``gap`` when
    above; a partition's first line compares with 0.  The window is per topic
    partition and ordered by line number; an offset log has one line per batch and
    partition, so each window holds that partition's history only.
    """
    w = Window.partitionBy("topic", "partition").orderBy("line_no")
    prev = F.coalesce(F.lag("until_offset").over(w), F.lit(0).cast("bigint"))
    with_prev = parsed_log.withColumn("_prev", prev)
    kind = (F.when(F.col("from_offset") < F.col("_prev"), F.lit("rewind"))
            .when(F.col("from_offset") > F.col("_prev"), F.lit("gap")))
    return (with_prev.withColumn("kind", kind).where(F.col("kind").isNotNull())
            .select("topic", "partition", "line_no", "kind", "from_offset", "until_offset"))


def unlogged_tails(parsed_log: DataFrame, records: DataFrame) -> DataFrame:
    """Partitions whose logged position is below the archive's end: records never logged."""
    logged = parsed_log.groupBy("topic", "partition").agg(F.max("until_offset").alias("_logged"))
    ends = records.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("_end"))
    joined = ends.join(logged, ["topic", "partition"], "left")
    start = F.coalesce(F.col("_logged"), F.lit(0).cast("bigint"))
    return (joined.where(start < F.col("_end"))
            .select("topic", "partition", F.lit(None).cast("bigint").alias("line_no"), F.lit("unlogged").alias("kind"),
                    start.alias("from_offset"), F.col("_end").alias("until_offset")))


def assign_from(records: DataFrame, starts: DataFrame) -> DataFrame:
    """Records of the listed partitions only, from each partition's start offset (inclusive).

    ``starts`` holds ``topic, partition, start``; it has one row per topic partition,
    a size bounded by the topic's partition count, so it is broadcast.
    """
    s = starts.select("topic", "partition", F.col("start").alias("_start"))
    return (records.join(F.broadcast(s), ["topic", "partition"], "inner")
            .where(F.col("offset") >= F.col("_start")).drop("_start"))


def to_messages(df: DataFrame, topic: str, value: F.Column, key: F.Column | None = None) -> DataFrame:
    """Rows as topic messages: ``topic``, ``key`` (null by default) and ``value`` as bytes."""
    key_col = key.cast("binary") if key is not None else F.lit(None).cast("binary")
    return df.select(F.lit(topic).alias("topic"), key_col.alias("key"), value.cast("binary").alias("value"))
