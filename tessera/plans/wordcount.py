"""Word counts over landing files and request descriptions."""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import format_day
from tessera.operators.relational import word_count
from tessera.plans.inputs import table
from tessera.session import fresh_dir
from tessera.sources import unescape_line, write_dated_text

# Java-style single-space split: "" gives one empty token, a line of spaces none,
# otherwise trailing spaces are dropped and every single space splits.
SPLIT_TOKENS_SQL = """CASE WHEN {c} = '' THEN ['']
            WHEN rtrim({c}, ' ') = '' THEN []::VARCHAR[]
            ELSE string_split(rtrim({c}, ' '), ' ') END"""

LANDING_WORD_COUNT_SQL = f"""
SELECT word, count(*)::BIGINT AS n
FROM (SELECT unnest({SPLIT_TOKENS_SQL.format(c='value')}) AS word FROM landing_lines)
GROUP BY word
"""

DESCRIPTION_WORD_COUNT_SQL = f"""
SELECT word, count(*)::BIGINT AS n
FROM (SELECT unnest({SPLIT_TOKENS_SQL.format(c='description')}) AS word
      FROM service_requests WHERE description IS NOT NULL)
GROUP BY word
"""

# With the default clock the folder day is the current UTC day.
DAILY_REQUEST_WORD_COUNT_FOLDER_SQL = f"""
SELECT strftime(timezone('UTC', now()), '%Y-%m-%d') AS day, word, n
FROM ({DESCRIPTION_WORD_COUNT_SQL})
"""


def landing_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Case-sensitive count of every token over all landing lines."""
    return word_count(table(spark, folder, "landing_lines"), "value")


def read_back_counts(spark: SparkSession, path: str) -> DataFrame:
    """Parse ``(word,n)`` lines written by :func:`write_dated_text`.

    The count is the digits after the last comma, so words holding commas or
    parentheses come back intact.
    """
    lines = spark.read.text(path)
    pattern = r"(?s)^\((.*),(-?\d+)\)$"
    return lines.select(unescape_line(F.regexp_extract("value", pattern, 1)).alias("word"),
                        F.regexp_extract("value", pattern, 2).cast("bigint").alias("n"))


def landing_word_count_dated(spark: SparkSession, folder: str, prefix: str | None = None,
                             run_date: dt.date | None = None) -> DataFrame:
    """Write the landing word count as ``(word,n)`` lines to ``<prefix><yyyy-MM-dd>``.

    The write fails if that folder already exists, so a day is never overwritten.
    Returns the counts read back from the folder.
    """
    prefix = prefix or fresh_dir(spark, "landing_word_count") + "/wordcount_"
    day = (run_date or dt.datetime.now(dt.timezone.utc).date()).isoformat()
    path = write_dated_text(landing_word_count(spark, folder), prefix, day)
    return read_back_counts(spark, path)


def daily_request_word_count_folder(spark: SparkSession, folder: str, prefix: str | None = None,
                                    clock_millis: int | None = None) -> DataFrame:
    """Word count of request descriptions, written under a folder named by the UTC day of a
    millisecond clock value (the current time by default).

    Returns ``day, word, n`` read back from the written folder.
    """
    millis = int(time.time() * 1000) if clock_millis is None else int(clock_millis)
    day = spark.range(1).select(format_day(F.lit(millis)).alias("d")).first()["d"]
    prefix = prefix or fresh_dir(spark, "request_word_count") + "/requests_"
    requests = table(spark, folder, "service_requests").where(F.col("description").isNotNull())
    path = write_dated_text(word_count(requests, "description"), prefix, day)
    return read_back_counts(spark, path).select(F.lit(day).alias("day"), "word", "n")
