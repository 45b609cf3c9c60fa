"""Inferred tables, catalog databases and mutation no-ops, on the tables and on rows made up for the test."""

from __future__ import annotations

import json
import random

import pytest

from tessera.functions.json import typed_scalars
from tessera.operators import cdc, inference, timelines
from tessera.plans import cells, feeds
from tests.conftest import assert_same_rows, duck_over


def test_feed_tables_hold_every_image(spark, small_dir, tmp_path):
    root = str(tmp_path / "feed")
    columns = feeds.infer_change_feed_tables(spark, small_dir, root)
    assert_same_rows(columns, duck_over(small_dir).sql(feeds.INFER_CHANGE_FEED_TABLES_SQL))
    by_target = {}
    for row in columns.collect():
        by_target.setdefault(row.target, {})[row.column_name] = row
    for target, fields in by_target.items():
        stored = spark.read.parquet(inference.table_path(root, target))
        assert {f.name: f.dataType.simpleString() for f in stored.schema} == {n: f.data_type for n, f in fields.items()}
        filled = stored.selectExpr(*(f"count(`{n}`) as `{n}`" for n in fields)).first().asDict()
        assert filled == {n: f.filled for n, f in fields.items()}


def test_types_follow_from_all_values(spark, tmp_path):
    images = [{"ID": 1, "Rate": 1, "FLAG": True, "MIX": 1, "NOTE": "5", "BIG": 10 ** 25, "NONE": None, "SUB": {"a": 1.5}},
              {"id": 2, "RATE": 2.50, "flag": None, "MIX": "x", "TAGS": [1], "rate": "ignored"}, {}]
    df = spark.createDataFrame([(json.dumps({"table": "S.a/b", "after": image}),) for image in images], "value string")
    parsed = cdc.route_changes(cdc.parse_changes(df, fields=("after",), marked_images=True, typed=True), ())
    found = inference.write_typed_tables(parsed.selectExpr("target", "after as image"), str(tmp_path))
    assert {r.column_name: (r.data_type, r.filled) for r in found.collect()} == {
        "ID": ("bigint", 2), "RATE": ("double", 2), "FLAG": ("boolean", 1), "MIX": ("string", 2), "NOTE": ("string", 1),
        "BIG": ("string", 1), "NONE": ("string", 0), "SUB": ("string", 1), "TAGS": ("string", 1)}
    rows = spark.read.parquet(inference.table_path(str(tmp_path), "a/b")).orderBy("ID").collect()
    assert [(r.ID, r.RATE, r.FLAG, r.MIX, r.SUB) for r in rows] == [
        (None, None, None, None, None), (1, 1.0, True, "1", '{"a":1.5}'), (2, 2.5, None, "x", None)]
    assert df.select(typed_scalars(df.value)).count() == 3


def test_publishing_twice_gives_the_same_tables(spark, small_dir):
    want = duck_over(small_dir).sql(feeds.PUBLISH_CATALOG_DATABASES_SQL).fetchall()
    assert_same_rows(feeds.publish_catalog_databases(spark, small_dir), want)
    assert_same_rows(feeds.publish_catalog_databases(spark, small_dir), want)


def plain_noops(table: list[tuple], mutations: list[tuple]) -> dict[str, tuple[int, int]]:
    held, counts = {row[:3]: row[3] for row in table}, {}
    for _, _, key, family, qualifier, value, kind in sorted({m[0]: m for m in mutations}.values(), key=lambda m: (m[1], m[0])):
        before = dict(held) if kind == "delete_row" else None
        cell = key, family, qualifier
        if kind == "put":
            same = cell in held and held[cell] == value
            held[cell] = value
        elif kind == "delete_cell":
            same = cell not in held
            held.pop(cell, None)
        else:
            held = {c: v for c, v in held.items() if c[0] != key}
            same = held == before
        total, noops = counts.get(kind, (0, 0))
        counts[kind] = total + 1, noops + same
    return counts


@pytest.mark.parametrize("ranges", ["true", "false"])
def test_noops_equal_applying_in_order(spark, ranges):
    draw = random.Random(6)
    table = [(k, "info", q, draw.choice(["x", ""])) for k in ("01", "02", "7") for q in ("a", "b") if draw.random() < 0.7]
    made = []
    for i in range(1500):  # key 01 has most mutations, so that it is cut into several ranges
        kind = draw.choices(["put", "delete_cell", "delete_row"], [6, 4, 1])[0]
        key = "01" if draw.random() < 0.9 else draw.choice(["02", "7", "9"])
        family, qualifier = (None, None) if kind == "delete_row" else ("info", draw.choice("ab"))
        made.append((i, draw.randint(0, 700), key, family, qualifier, draw.choice(["x", "", None]) if kind == "put" else None, kind))
    made += made[:50]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", ranges)
    try:
        got = timelines.mutation_noops(
            spark.createDataFrame(table, "rowkey string, family string, qualifier string, value string"),
            spark.createDataFrame(made, "mutation_id long, seq long, rowkey string, family string, qualifier string, value string, kind string"))
        assert {r.kind: (r.mutations, r.noops) for r in got.collect()} == plain_noops(table, made)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_noops_of_the_cell_table(spark, small_dir):
    duck = duck_over(small_dir)
    table = duck.sql("SELECT rowkey, family, qualifier, value FROM crm_cells").fetchall()
    made = duck.sql("SELECT mutation_id, seq, rowkey, family, qualifier, value, kind FROM cell_mutations").fetchall()
    got = cells.cell_mutation_noops(spark, small_dir).collect()
    assert {r.kind: (r.mutations, r.noops) for r in got} == plain_noops(table, made)
