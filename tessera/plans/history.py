"""The account table over time: all versions, and the one that a service request met."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import cdc, timelines
from tessera.plans.changes import (
    ACCOUNT_CHANGES_SQL, ACCOUNT_KEY, CHANGE_FIELDS, account_schema, image_schema, routed_changes)
from tessera.plans.inputs import table

STATE_COLUMNS = ["name", "city", "balance", "delete_state"]


def _account_versions(spark: SparkSession, folder: str) -> DataFrame:
    # Copies of a message have the same key and position, which count once anyway.
    changes = routed_changes(spark, folder, dedup=False, fields=(*CHANGE_FIELDS, "op_ts")).where(f"status = '{cdc.CHANGE}'")
    conformed = cdc.conform_to_schema(changes, image_schema(spark, folder))
    return timelines.version_history(table(spark, folder, "account_snapshot"), conformed, ACCOUNT_KEY, account_schema(spark, folder))


def account_history_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of each account with the range of log positions over which it was current."""
    return _account_versions(spark, folder).drop("is_snapshot", "started")


def requests_with_account_at_creation(spark: SparkSession, folder: str) -> DataFrame:
    """Each service request with the state of its customer's account when the request was created."""
    requests = table(spark, folder, "service_requests").select("sr_id", "cust_id", "created_at")
    found = timelines.state_at(requests, "cust_id", "created_at", _account_versions(spark, folder), ACCOUNT_KEY, STATE_COLUMNS)
    return found.select("sr_id", "cust_id", "created_at", found["pos"].alias("account_pos"), *STATE_COLUMNS)


# ------------------------------------------------------------------ SQL statements

_VALUES = ["name", "age", "city", "balance", "open_ts", "remark"]

ACCOUNT_VERSIONS_SQL = ACCOUNT_CHANGES_SQL + """,
times AS (SELECT "partition", "offset", op_ts FROM env),
applied AS (SELECT c.*, t.op_ts FROM conformed c JOIN times t USING ("partition", "offset")
            LEFT JOIN account_snapshot s ON c.id = s.id
            WHERE c.id IS NOT NULL AND c.pos IS NOT NULL AND (s.last_pos IS NULL OR c.pos > s.last_pos)
            QUALIFY row_number() OVER (PARTITION BY c.id, c.pos ORDER BY c."offset") = 1),
every AS (SELECT id, last_pos AS from_pos, true AS is_snapshot, NULL::TIMESTAMP AS started, delete_state,
                 """ + ", ".join(f"{{'v': {c}}} AS {c}" for c in _VALUES) + """ FROM account_snapshot
          UNION ALL
          SELECT id, pos, false, op_ts, CASE WHEN op_type = 'D' THEN '1' ELSE '0' END,
                 """ + ", ".join(f"CASE WHEN p_{c} THEN {{'v': {c}}} END" for c in _VALUES) + """ FROM applied),
versions AS (SELECT id, from_pos, is_snapshot, started, delete_state, lead(from_pos) OVER w AS to_pos,
                    """ + ", ".join(f"last_value({c} IGNORE NULLS) OVER w AS {c}" for c in _VALUES) + """
             FROM every WINDOW w AS (PARTITION BY id ORDER BY from_pos NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
"""

ACCOUNT_HISTORY_INTERVALS_SQL = ACCOUNT_VERSIONS_SQL + \
    "SELECT id, from_pos, to_pos, " + ", ".join(f"{c}.v AS {c}" for c in _VALUES) + ", delete_state FROM versions"

REQUESTS_WITH_ACCOUNT_AT_CREATION_SQL = ACCOUNT_VERSIONS_SQL + """
SELECT r.sr_id, r.cust_id, r.created_at, v.from_pos AS account_pos, v.name.v AS name, v.city.v AS city, v.balance.v AS balance, v.delete_state
FROM service_requests r LEFT JOIN versions v ON r.cust_id = v.id AND (v.is_snapshot OR v.started <= r.created_at)
QUALIFY row_number() OVER (PARTITION BY r.sr_id ORDER BY v.from_pos DESC NULLS LAST) = 1
"""
