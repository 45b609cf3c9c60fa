"""Shared fixtures: one local session and a DuckDB connection over the same files."""

from __future__ import annotations

import math
import os

import duckdb
import pytest

from tessera.session import build_session

TABLES = [
    "topic_records", "offset_log", "account_snapshot", "service_requests", "crm_cells",
    "cell_mutations", "network_resources", "detail_rules", "count_rules", "landing_lines",
]


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    session = build_session("tessera-tests", master="local[4]", shuffle_partitions=8)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_dir():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir():
    return os.path.join(data_root(), "odd")


def duck_over(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def rows_of(values) -> list:
    return sorted((tuple(_norm(v) for v in row) for row in values), key=repr)


def assert_same_rows(spark_df, duck_rel_or_rows, columns=None):
    """Compare a Spark result with DuckDB rows as bags (order ignored)."""
    cols = columns or spark_df.columns
    got = rows_of(tuple(r[c] for c in cols) for r in spark_df.collect())
    if hasattr(duck_rel_or_rows, "fetchall"):
        expected = rows_of(duck_rel_or_rows.fetchall())
    else:
        expected = rows_of(duck_rel_or_rows)
    assert len(got) == len(expected), f"row count {len(got)} != {len(expected)}"
    assert got == expected
