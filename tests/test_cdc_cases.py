from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructField, StructType

from tessera.operators import cdc

SCHEMA = StructType([StructField("id", LongType()), StructField("name", StringType())])
TABLE_SCHEMA = StructType(SCHEMA.fields + [StructField("delete_state", StringType()),
                                          StructField("last_pos", StringType())])


def _msg(op, pos, after=None, before=None, table="CRM.ACCOUNT", **extra):
    env = {"table": table, "op_type": op, "op_ts": "2026-03-01 10:00:00.000001",
           "current_ts": "2026-03-01T18:00:00.000002", "pos": f"{pos:020d}"}
    if after is not None:
        env["after"] = after
    if before is not None:
        env["before"] = before
    env.update(extra)
    return json.dumps(env)


def _conformed(spark, messages):
    df = spark.createDataFrame([(m,) for m in messages], "value string")
    routed = cdc.route_changes(cdc.parse_changes(df), ["account"]).where(F.col("status") == cdc.CHANGE)
    return cdc.conform_to_schema(routed, SCHEMA)


def _apply(spark, messages, snapshot_rows=()):
    snapshot = spark.createDataFrame(list(snapshot_rows), TABLE_SCHEMA)
    out = cdc.apply_changes(snapshot, _conformed(spark, messages), "id", TABLE_SCHEMA)
    return {r.id: (r.name, r.delete_state, r.last_pos) for r in out.collect()}


def test_statuses(spark):
    # Made-up messages for the test: truncated JSON, an empty object, a name without a dot.
    df = spark.createDataFrame([("{x",), ("{}",), (_msg("I", 1, {"ID": 1}, table="ACCOUNT"),),
                                (_msg("I", 2, {"ID": 1}, table="CRM.ORDER_LOG"),),
                                (_msg("I", 3, {"ID": 1}, table="crm.account"),)], "value string")
    got = [r.status for r in cdc.route_changes(cdc.parse_changes(df), ["account"]).collect()]
    assert got == ["malformed", "no_table", "unknown_table", "unknown_table", "change"]


def test_insert_then_delete_with_only_before(spark):
    got = _apply(spark, [_msg("I", 1, {"ID": 1, "NAME": "A"}), _msg("D", 2, before={"ID": 1, "NAME": "A"})])
    assert got == {1: ("A", "1", "00000000000000000002")}


def test_delete_with_null_after_uses_before(spark):
    got = _apply(spark, [_msg("I", 1, {"ID": 1, "NAME": "A"}),
                         json.dumps({"table": "CRM.ACCOUNT", "op_type": "D", "pos": "00000000000000000002",
                                     "after": None, "before": {"ID": 1}})])
    assert got[1][1] == "1"


def test_absent_field_keeps_value_and_null_clears(spark):
    got = _apply(spark, [_msg("I", 1, {"ID": 1, "NAME": "A"}), _msg("U", 2, {"ID": 1}),
                         _msg("I", 3, {"ID": 2, "NAME": "B"}), _msg("U", 4, {"ID": 2, "NAME": None})])
    assert got[1][0] == "A"
    assert got[2][0] is None


def test_lower_case_keys_and_upper_case_preferred(spark):
    row = _conformed(spark, [_msg("I", 1, {"id": 2, "ID": 1, "EXTRA": 9, "name": "x"})]).first()
    assert (row.id, row.name, row.present_cols) == (1, "x", ["id", "name"])


def test_order_of_batches_does_not_matter(spark):
    msgs = [_msg("I", 1, {"ID": 1, "NAME": "A"}), _msg("U", 3, {"ID": 1, "NAME": "C"}),
            _msg("U", 2, {"ID": 1, "NAME": "B"}), _msg("D", 4, before={"ID": 1})]
    one = _apply(spark, msgs)
    state = spark.createDataFrame([], TABLE_SCHEMA)
    for m in sorted(msgs, key=lambda m: json.loads(m)["pos"]):
        state = cdc.apply_changes(state, _conformed(spark, [m]), "id", TABLE_SCHEMA)
    assert {r.id: (r.name, r.delete_state, r.last_pos) for r in state.collect()} == one
    again = cdc.apply_changes(state, _conformed(spark, msgs), "id", TABLE_SCHEMA)
    assert {r.id: (r.name, r.delete_state, r.last_pos) for r in again.collect()} == one


def test_changes_at_or_below_last_pos_are_ignored(spark):
    got = _apply(spark, [_msg("U", 5, {"ID": 1, "NAME": "old"}), _msg("U", 7, {"ID": 1, "NAME": "new"})],
                 [(1, "snap", "0", "00000000000000000005")])
    assert got == {1: ("new", "0", "00000000000000000007")}
    got = _apply(spark, [_msg("U", 5, {"ID": 1, "NAME": "old"})], [(1, "snap", "0", "00000000000000000005")])
    assert got == {1: ("snap", "0", "00000000000000000005")}


def test_conversion_failures_become_null(spark):
    schema = StructType([StructField("id", LongType()), StructField("age", IntegerType()),
                         StructField("balance", DoubleType())])
    df = spark.createDataFrame([(_msg("I", 1, {"ID": "42", "AGE": "42.0", "BALANCE": "1.5"}),)], "value string")
    row = cdc.conform_to_schema(cdc.parse_changes(df), schema).first()
    assert (row.id, row.age, row.balance) == (42, None, 1.5)


def test_render_quotes_and_orders(spark):
    df = spark.createDataFrame([(1, "x,y", None, "0"), (2, 'say "hi"', 3, "1")],
                               "id bigint, name string, age int, delete_state string")
    got = [r.line for r in df.select(cdc.render_values(["id", "name", "age", "delete_state"])).collect()]
    assert got == ['1,"x,y",,0', '2,"say ""hi""",3,1']


def test_late_insert_does_not_undo_an_update(spark):
    # Made-up change records: the rename of badge 71 has the higher position but comes first.
    def message(op, pos, **image):
        return json.dumps({"table": "LAB.BADGES", "op_type": op, "op_ts": "2026-03-09 17:20:00.000000", "pos": f"{pos:020d}", "after": image})

    schema = StructType([StructField("id", IntegerType()), StructField("name", StringType()),
                         StructField("delete_state", StringType()), StructField("last_pos", StringType())])
    messages = [message("U", 880, ID=71, NAME="Ines"), message("I", 610, id=71, name="Inez"), message("I", 745, ID=90, NAME="Olu")]
    df = spark.createDataFrame([(m,) for m in messages], "value string")
    routed = cdc.route_changes(cdc.parse_changes(df), ["badges"])
    conformed = cdc.conform_to_schema(routed.where(F.col("status") == "change"), cdc.conform_schema_of(schema))
    out = cdc.apply_changes(spark.createDataFrame([], schema), conformed, "id", schema)
    assert sorted((r.id, r.name, r.delete_state) for r in out.collect()) == [(71, "Ines", "0"), (90, "Olu", "0")]


def test_latest_offsets_take_the_last_line_of_a_partition(spark):
    from tessera.operators import topics

    log = spark.createDataFrame([(1, "meters,0,0,120"), (2, "meters,1,0,7"), (3, "meters,0,120,121")], "line_no bigint, value string")
    got = {r.partition: (r.from_position, r.position) for r in topics.latest_offsets(topics.parse_offset_log(log)).collect()}
    assert got == {0: (120, 121), 1: (0, 7)}


def test_envelopes_are_taken_strictly(spark):
    # Made-up messages for the test.
    messages = {
        '{"table": "S.ACCOUNT", "op_type": "I", "after": {"BALANCE": 12345678.9, "AGE": "12", "NAME": null, "RATE": -74.0}}': "change",
        '{"table": "S.ACCOUNT"} and more': "malformed",
        '{"table": "S.ACCOUNT"}{"table": "S.ACCOUNT"}': "malformed",
        '{"table": 5, "op_type": "I"}': "no_table",
        '{"table": {"a": "b"}}': "no_table",
        '[{"table": "S.ACCOUNT"}]': "malformed",
        ' {"table": "S.ACCOUNT", "after": 7}\n': "change",
    }
    rows = cdc.parse_changes(spark.createDataFrame([(m,) for m in messages], "value string")).collect()
    assert {r.value: r.status for r in rows} == messages
    assert rows[0].after == {"BALANCE": "12345678.9", "AGE": "12", "NAME": None, "RATE": "-74.0"}


def test_only_plain_numbers_and_timestamps_are_converted(spark):
    images = [{"BALANCE": "12d", "OPEN_TS": "2024-01-02T03:04:05"}, {"BALANCE": "-1.5e2", "OPEN_TS": "2024-01-02 03:04:05.5"}]
    changes = spark.createDataFrame([(i, x, None) for i, x in enumerate(images)], "i int, after map<string,string>, before map<string,string>")
    schema = StructType.fromDDL("balance double, open_ts timestamp_ntz")
    rows = cdc.conform_to_schema(changes, schema).orderBy("i").collect()
    assert [(r.balance, r.open_ts) for r in rows] == [(None, None), (-150.0, dt.datetime(2024, 1, 2, 3, 4, 5, 500000))]


def test_numbers_keep_their_text_and_no_image_is_lost(spark):
    # Made-up messages for the test: numbers that a JSON library would write differently, and a repeated key.
    numbers = ["99999999999999999999", "1.50", "1e5", "-0", "0.0001", "12345678.9", "7", "-3.25E-2"]
    message = '{"table": "S.ACCOUNT", "pos": "1", "primary_keys": [12345678.9, "x"], "tokens": {"T": 1.50}, "after": {"ID": 5, "NOTE": "a, 1.50", '
    message += '"SUB": {"a": 1, "a": 2.50, "s": "q\\" 1"}, ' + ", ".join(f'"N{i}": {n}' for i, n in enumerate(numbers)) + "}}"
    bad = [message + "]", message + ',{"a": 1}', message.replace("1.50", "01.50"), message.replace("1.50", "1.5.0"), "[" + message + "]", message[:-1]]
    escapes = '{"table": "S.ACCOUNT", "after": {"ID": 1, "R": 1.50, "NAME": "' + r"\"\n" * 50_000 + '"}}'
    rows = cdc.parse_changes(spark.createDataFrame([(m,) for m in [message, escapes, *bad]], "value string")).collect()
    assert [r.status for r in rows] == ["change", "change"] + ["malformed"] * len(bad)
    image = rows[0].after
    assert [image[f"N{i}"] for i in range(len(numbers))] == numbers
    assert (image["ID"], image["NOTE"], image["SUB"]) == ("5", "a, 1.50", '{"a":1,"a":2.50,"s":"q\\" 1"}')
    assert (rows[0].primary_keys, rows[0].tokens) == (["12345678.9", "x"], {"T": "1.50"})
    assert rows[1].after["R"] == "1.50" and len(rows[1].after["NAME"]) == 100_000
    marked = cdc.parse_changes(spark.createDataFrame([(message,)], "value string"), marked_images=True)
    conformed = cdc.conform_to_schema(marked, StructType.fromDDL("id long, n1 string, n2 double")).first()
    assert (conformed.id, conformed.n1, conformed.n2) == (5, "1.50", 100000.0)
    assert cdc.after_images(marked, ["n7", "sub"]).first()["n7"] == "-3.25E-2"
