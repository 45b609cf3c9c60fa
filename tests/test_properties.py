"""Property tests: round trips, idempotence and order independence of keyed updates."""

from __future__ import annotations

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from tessera.operators import cdc, keyed

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))

text = st.text(alphabet="ab 中\t", max_size=6)


@SETTINGS
@given(st.dictionaries(st.text(alphabet="0123", min_size=1, max_size=3),
                       st.tuples(st.none() | text, st.none() | text), max_size=6))
def test_cells_to_rows_undoes_rows_to_cells(spark, rows):
    data = [(k, a, b) for k, (a, b) in rows.items()]
    df = spark.createDataFrame(data, "rowkey string, a string, b string")
    back = keyed.cells_to_rows(keyed.rows_to_cells(df, "rowkey", "info", ["a", "b"]), "info", ["a", "b"])
    expected = {r for r in data if r[1] is not None or r[2] is not None}
    assert {tuple(r) for r in back.collect()} == expected


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["1", "2"]), st.sampled_from(["x", "y"]), st.none() | text,
                          st.integers(0, 5)), max_size=8))
def test_puts_are_idempotent(spark, puts):
    base = spark.createDataFrame([("1", "info", "x", "old")], keyed.CELL_SCHEMA)
    p = spark.createDataFrame([(k, "info", q, v, s) for k, q, v, s in puts],
                              keyed.CELL_SCHEMA + ", seq bigint")
    once = keyed.put_cells(base, p, seq="seq")
    twice = keyed.put_cells(once, p, seq="seq")
    assert sorted(once.collect(), key=repr) == sorted(twice.collect(), key=repr)


SCHEMA = StructType([StructField("id", LongType()), StructField("name", StringType()),
                     StructField("age", IntegerType()), StructField("delete_state", StringType()),
                     StructField("last_pos", StringType())])
IMAGE = cdc.conform_schema_of(SCHEMA)
change = st.tuples(st.sampled_from([1, 2]), st.sampled_from(["I", "U", "D"]),
                   st.dictionaries(st.sampled_from(["NAME", "AGE", "name"]), st.none() | st.integers(0, 9), max_size=3))


def _conformed(spark, log):
    msgs = []
    for pos, (i, op, fields) in enumerate(log):
        img = {"ID": i, **fields}
        env = {"table": "S.ACCOUNT", "op_type": op, "pos": f"{pos + 1:020d}"}
        env["before" if op == "D" else "after"] = img
        msgs.append((json.dumps(env),))
    df = spark.createDataFrame(msgs, "value string")
    routed = cdc.route_changes(cdc.parse_changes(df), ["account"])
    return cdc.conform_to_schema(routed.where(F.col("status") == "change"), IMAGE)


@SETTINGS
@given(st.lists(change, min_size=1, max_size=8), st.integers(1, 3), st.booleans())
def test_batches_in_any_order_give_the_same_table(spark, log, parts, reverse):
    snapshot = spark.createDataFrame([(1, "s", 50, "0", "00000000000000000000")], SCHEMA)
    cols = cdc.value_columns(SCHEMA, "id")
    conformed = _conformed(spark, log).cache()
    one = cdc.apply_changes(snapshot, conformed, "id", SCHEMA)
    state = cdc.snapshot_versions(snapshot, "id", cols)
    cuts = [conformed.where(F.col("pos").cast("bigint") % parts == k) for k in range(parts)]
    for part in (reversed(cuts) if reverse else cuts):
        state = cdc.merge_versions(state.unionByName(cdc.change_versions(part, "id", cols)), "id", cols)
    split = cdc.state_to_table(state, "id", SCHEMA)
    assert sorted(one.collect(), key=repr) == sorted(split.collect(), key=repr)
    again = cdc.apply_changes(one, conformed, "id", SCHEMA)
    assert sorted(one.collect(), key=repr) == sorted(again.collect(), key=repr)
