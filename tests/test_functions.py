from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from tessera import functions as fn
from tessera.sources import (
    from_rows,
    json_strings_to_table,
    list_catalog,
    read_json,
    read_lines,
    read_source,
    read_table,
    sql_over_global_views,
)


def test_field_case_space_and_keys(spark):
    df = spark.createDataFrame([("a.b|c", " \tMiXed　 ", 1200)], "s string, t string, id int")
    row = df.select(fn.field_at("s", "|", 1).alias("f1"), fn.field_at("s", "|", 5).alias("f5"),
                    fn.fold_case("t", upper=True).alias("up"), fn.strip_space("t").alias("trim"),
                    fn.strip_space(F.lit(" 传输 外线\t"), everywhere=True).alias("all"),
                    fn.reverse_key("id").alias("key")).first()
    assert (row.f1, row.f5, row.up.strip(), row.trim, row.all, row.key) == ("c", None, "MIXED", "MiXed", "传输外线", "0021")


def test_join_fields_keeps_null_positions(spark):
    df = spark.createDataFrame([("k", None, "v")], "a string, b string, c string")
    assert df.select(fn.join_fields(",", "a", "b", "c")).first()[0] == "k,,v"


def test_to_number_strict_and_lenient(spark):
    df = spark.createDataFrame([(" 42 ",), ("42.0",)], "s string")
    assert [r[0] for r in df.select(fn.to_number("s", "int", lenient=True)).collect()] == [42, None]
    with pytest.raises(Exception):
        df.select(fn.to_number("s", "int")).collect()


def test_utf8_and_day(spark):
    df = spark.createDataFrame([("无法归类", 1_774_915_200_000)], "s string, ms bigint")
    row = df.select(fn.utf8_convert("s").alias("b"), fn.format_day("ms").alias("d")).first()
    assert bytes(row.b) == "无法归类".encode() and row.d == "2026-03-31"


def test_json_numbers_keep_their_text(spark):
    df = spark.createDataFrame([('{"a": 12345678.9, "b": {"c": [1.50, "x"]}}',)], "v string")
    row = df.select(fn.json_to_map("v").alias("m"), fn.json_field("v", "$.a").alias("a"), fn.json_field("v", "$.b").alias("b")).first()
    assert row.m == {"a": "12345678.9", "b": '{"c":[1.50,"x"]}'} and (row.a, row.b) == ("12345678.9", '{"c":[1.50,"x"]}')


def test_json_field_and_map(spark):
    doc = json.dumps({"table": "S.T", "after": {"ID": "7", "NAME": None}})
    df = spark.createDataFrame([(doc,), ("{bad",)], "v string")
    rows = df.select(fn.json_field("v", "$.after.ID", "bigint").alias("id"),
                     fn.json_field("v", "$.nope").alias("nope"),
                     fn.json_to_map("v").alias("m")).collect()
    assert rows[0].id == 7 and rows[0].nope is None and rows[0].m["table"] == "S.T"
    assert rows[1].m is None
    value, present = fn.map_lookup_ignore_case(F.create_map(F.lit("name"), F.lit(None).cast("string")), "name")
    got = spark.range(1).select(value.alias("v"), present.alias("p")).first()
    assert (got.v, got.p) == (None, True)


def test_sources_and_catalog(spark, tmp_path):
    (tmp_path / "lines.txt").write_text("a b\n\nc\n")
    assert [r.value for r in read_lines(spark, str(tmp_path / "lines.txt")).collect()] == ["a b", "", "c"]
    (tmp_path / "people.json").write_text('{"name":"Noor","age":61}\n{"name":"Teo","age":47}\n{x\n')
    people = read_json(spark, str(tmp_path / "people.json")).cache()
    assert {r.name for r in people.where("age > 20").collect()} == {"Noor", "Teo"}
    assert people.where("_corrupt_record is not null").count() == 1
    strings = spark.createDataFrame([('{"k": 512}',), ('{"k": 1}',)], "props string")
    assert sorted(r.k for r in json_strings_to_table(strings, "props").collect()) == [1, 512]
    assert [r.k for r in json_strings_to_table(strings, "props", "k int").collect()] == [512, 1]
    people_rows = from_rows(spark, [("ada", 18), ("bo", 43), ("cy", 72)], "name string, age int")
    got = sql_over_global_views(spark, "SELECT name FROM global_temp.people_v WHERE age > 30", people_v=people_rows)
    assert {r.name for r in got.collect()} == {"bo", "cy"}
    assert read_table(spark, "global_temp.people_v").count() == 3
    assert "default" in [r[0] for r in list_catalog(spark).collect()]
    people_rows.write.parquet(str(tmp_path / "pq"))
    assert read_source(spark, "parquet", path=str(tmp_path / "pq")).count() == 3


def test_times_do_not_depend_on_the_session_zone(spark):
    from tessera.functions.times import seconds_between, start_of_hour

    # Clocks in New York skip the hour after 2026-03-08 02:00.
    df = spark.sql("SELECT TIMESTAMP_NTZ'2026-03-08 01:30:00' AS a, TIMESTAMP_NTZ'2026-03-08 02:45:00.5' AS b")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for name in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", name)
            row = df.select(seconds_between("a", "b").alias("s"), start_of_hour("b").cast("string").alias("h")).first()
            assert (row.s, row.h) == (4500.5, "2026-03-08 02:00:00")
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
