"""Arithmetic on zoneless timestamps that doesn't depend on the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def seconds_between(start: str, end: str) -> Column:
    """Seconds from one zoneless timestamp to another, with six decimals."""
    return F.expr(f"CAST(CAST(`{end}` - `{start}` AS INTERVAL SECOND) AS DECIMAL(18, 6))").cast("double")


def start_of_hour(ts: str) -> Column:
    """A zoneless timestamp truncated to the hour."""
    return F.expr(f"make_timestamp_ntz(year(`{ts}`), month(`{ts}`), day(`{ts}`), hour(`{ts}`), 0, 0)")
