"""Histories and lookups in time against plain computations, with one account that holds most rows."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql.types import StructType

from tessera.operators import timelines
from tessera.plans import changes, history
from tests.conftest import assert_same_rows, duck_over

START = dt.datetime(2026, 3, 1)


@pytest.mark.parametrize("job, sql", [
    (history.account_history_intervals, history.ACCOUNT_HISTORY_INTERVALS_SQL),
    (history.requests_with_account_at_creation, history.REQUESTS_WITH_ACCOUNT_AT_CREATION_SQL)])
@pytest.mark.parametrize("folder", ["small_dir", "sf_dir"])
def test_jobs_equal_their_sql(spark, request, job, sql, folder):
    folder = request.getfixturevalue(folder)
    assert_same_rows(job(spark, folder), duck_over(folder).sql(sql))


def test_current_versions_are_the_applied_table(spark, small_dir):
    current = history.account_history_intervals(spark, small_dir).where("to_pos is null")
    current = current.drop("to_pos").withColumnRenamed("from_pos", "last_pos")
    applied = changes.apply_changes_to_accounts(spark, small_dir)
    assert_same_rows(current, [tuple(r) for r in applied.select(current.columns).collect()])


@pytest.fixture
def many_ranges(spark):
    """Small tables stay divided over all tasks, as large ones are."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_an_account_cut_into_many_ranges(spark, many_ranges):
    # Made-up changes for the test: account 5 has nearly all of them and is cut into several ranges.
    draw = random.Random(4)
    schema = StructType.fromDDL("id long, name string, age int, delete_state string, last_pos string")
    snapshot = [(5, "five", 50, "0", f"{300:020d}"), (6, "six", None, "0", None), (9, "nine", 9, "1", f"{10 ** 6:020d}")]
    made = []
    for pos in range(1, 4000):
        key = 5 if draw.random() < 0.95 else draw.choice([6, 7, 9])
        has_name, has_age = draw.random() < 0.02, draw.random() < 0.5
        time = None if draw.random() < 0.1 else START + dt.timedelta(minutes=pos + draw.randint(-90, 90))
        made.append((key, f"{pos:020d}", draw.choice("IUD"), time, draw.choice(["x", "y", None]) if has_name else None, has_name,
                     pos if has_age else None, has_age))
    conformed = spark.createDataFrame(made, "id long, pos string, op_type string, op_ts timestamp_ntz, name string, "
                                            "name__present boolean, age int, age__present boolean")
    versions = timelines.version_history(spark.createDataFrame(snapshot, schema), conformed, "id", schema)

    want, states = [], {key: [(last, None, True, name, age, flag)] for key, name, age, flag, last in snapshot}
    for key, pos, op, time, name, has_name, age, has_age in made:
        own = states.setdefault(key, [])
        old = own[-1] if own else (None, None, None, None, None, None)
        if not own or (old[0] or "") < pos:
            own.append((pos, time, False, name if has_name else old[3], age if has_age else old[4], "1" if op == "D" else "0"))
    for key, own in states.items():
        want += [(key, v[0], after[0] if after else None, *v[3:]) for v, after in zip(own, [*own[1:], None])]
    assert_same_rows(versions.select("id", "from_pos", "to_pos", "name", "age", "delete_state"), want)

    asked = [(i, draw.choice([5, 5, 5, 6, 7, 8, 9, None]), START + dt.timedelta(minutes=draw.randint(-10, 4200))) for i in range(600)] + [(900, 5, None)]
    events = spark.createDataFrame(asked, "event long, account long, seen timestamp_ntz")
    found = timelines.state_at(events, "account", "seen", versions, "id", ["name", "age"])
    want = []
    for event, key, seen in asked:
        known = [v for v in states.get(key, []) if seen and (v[2] or (v[1] and v[1] <= seen))]
        best = max(known, key=lambda v: v[0] or "", default=(None,) * 6)
        want.append((event, key, seen, best[0], best[3], best[4]))
    assert_same_rows(found, want)
