from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tessera.operators import keyed
from tessera.plans import cells
from tests.conftest import assert_same_rows, duck_over

SQL_CASES = [
    (cells.cells_to_request_rows, cells.CELLS_TO_REQUEST_ROWS_SQL),
    (cells.scan_cell_column, cells.SCAN_CELL_COLUMN_SQL),
    (cells.get_cells_by_keys, cells.GET_CELLS_BY_KEYS_SQL),
    (cells.count_cell_keys, cells.COUNT_CELL_KEYS_SQL),
    (cells.apply_cell_puts, cells.APPLY_CELL_PUTS_SQL),
    (cells.delete_cells, cells.DELETE_CELLS_SQL),
    (cells.delete_cell_rows, cells.DELETE_CELL_ROWS_SQL),
    (cells.apply_cell_mutations, cells.APPLY_CELL_MUTATIONS_SQL),
    (cells.flag_rows_without_cells, cells.FLAG_ROWS_WITHOUT_CELLS_SQL),
    (cells.first_cell_rows, cells.FIRST_CELL_ROWS_SQL),
    (cells.complete_cell_rows, cells.COMPLETE_CELL_ROWS_SQL),
    (cells.cells_utf8_roundtrip, cells.CELLS_UTF8_ROUNDTRIP_SQL),
    (cells.requests_bulk_load_cells, cells.REQUESTS_BULK_LOAD_CELLS_SQL),
    (cells.tag_unclassified_requests, cells.TAG_UNCLASSIFIED_REQUESTS_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=lambda x: getattr(x, "__name__", "sql"))
@pytest.mark.parametrize("folder_fixture", ["sf_dir", "odd_dir"])
def test_cell_job_matches_sql(spark, request, folder_fixture, job, sql):
    folder = request.getfixturevalue(folder_fixture)
    got = job(spark, folder)
    assert_same_rows(got, duck_over(folder).sql(sql))


def _cell_df(spark, rows):
    return spark.createDataFrame(rows, keyed.CELL_SCHEMA)


def _seed(spark):
    rows = []
    for key, (i, name, age) in {"001": (1, "A", 20), "002": (2, "B", 30), "003": (3, "C", 28)}.items():
        rows += [(key, "info", "id", str(i)), (key, "info", "name", name), (key, "info", "age", str(age))]
    return _cell_df(spark, rows)


def test_cell_walk_through(spark):
    table = _seed(spark)
    assert table.count() == 9
    people = spark.createDataFrame(
        [("004", 4, "D", 25), ("005", 5, "E", 33), ("006", 6, "F", 24),
         ("007", 7, "G", 25), ("008", 8, "H", 33), ("009", 9, "I", 24)],
        "rowkey string, id int, name string, age int")
    loaded = keyed.rows_to_cells(people, "rowkey", "info", ["id", "name", "age"])
    table = keyed.put_cells(table, loaded)
    assert (table.count(), table.select("rowkey").distinct().count()) == (27, 9)
    ids = spark.createDataFrame([(100,), (200,)], "sr_id int")
    tags = keyed.tag_keys(ids, "sr_id", {("info", "a"): "x", ("info", "b"): "y", ("info", "c"): "z"})
    table = keyed.put_cells(table, tags)
    assert table.count() == 33
    tags2 = keyed.tag_keys(ids, "sr_id", {("info", "a"): "x2", ("info", "b"): "y2", ("info", "c"): "z2"})
    table = keyed.put_cells(table, tags2)
    assert table.count() == 33
    assert table.where("rowkey = '001' and qualifier = 'a'").first()["value"] == "x2"
    table = keyed.delete_cells(table, _cell_df(spark, [("001", "info", "id", None)]))
    assert table.count() == 32
    table = keyed.delete_rows(table, spark.createDataFrame([("001",)], "rowkey string"))
    assert (table.count(), table.select("rowkey").distinct().count()) == (27, 8)


def test_put_twice_on_one_cell_latest_seq_wins(spark):
    table = _seed(spark)
    puts = spark.createDataFrame([("001", "info", "name", "X", 2), ("001", "info", "name", "Y", 1)],
                                 keyed.CELL_SCHEMA + ", seq bigint")
    out = keyed.put_cells(table, puts, seq="seq")
    assert out.where("rowkey = '001' and qualifier = 'name'").first()["value"] == "X"
    assert out.count() == 9
    again = keyed.put_cells(out, puts, seq="seq")
    assert sorted(again.collect()) == sorted(out.collect())


def test_flag_only_rows_without_cells(spark):
    table = _cell_df(spark, [("001", "info", "name", "A")])
    keys = spark.createDataFrame([("001",), ("002",), ("002",)], "rowkey string")
    got = keyed.put_if_row_absent(table, keys, "ext", "flag", "1").collect()
    assert [r.rowkey for r in got] == ["002"]


def test_row_key_order_is_text(spark):
    table = _cell_df(spark, [(k, "info", "q", "v") for k in ["2", "10", "001"]])
    got = [r.rowkey for r in keyed.first_rows(table, "info", 10).orderBy("rowkey").collect()]
    assert got == ["001", "10", "2"]


def test_mutations_in_batches_equal_one_pass(spark, sf_dir):
    base = spark.read.parquet(f"{sf_dir}/crm_cells.parquet").select(*keyed.CELL_COLUMNS)
    muts = spark.read.parquet(f"{sf_dir}/cell_mutations.parquet")
    one = keyed.apply_mutations(base, muts)
    cut = muts.approxQuantile("seq", [0.5], 0.0)[0]
    step = keyed.apply_mutations(base, muts.where(F.col("seq") <= cut))
    step = keyed.apply_mutations(step, muts.where(F.col("seq") > cut))
    assert sorted(one.collect(), key=repr) == sorted(step.collect(), key=repr)


def test_bulk_load_round_trips_to_rows(spark, sf_dir):
    got = cells.requests_bulk_load_cells(spark, sf_dir)
    cols = ["cust_id", "sr_type", "status", "region_name", "district_name", "channel", "description"]
    back = keyed.cells_to_rows(got, "info", cols)
    src = spark.read.parquet(f"{sf_dir}/service_requests.parquet").select(
        F.reverse(F.col("sr_id").cast("string")).alias("rowkey"), *[F.col(c).cast("string") for c in cols])
    assert back.exceptAll(src).count() == 0


def test_tagging_twice_changes_nothing(spark, sf_dir, tmp_path):
    import os

    first = cells.tag_unclassified_requests(spark, sf_dir, path=str(tmp_path / "t1"))
    folder = tmp_path / "again"
    folder.mkdir()
    os.symlink(f"{sf_dir}/service_requests.parquet", folder / "service_requests.parquet")
    first.write.parquet(str(folder / "crm_cells.parquet"))
    second = cells.tag_unclassified_requests(spark, str(folder), path=str(tmp_path / "t2"))
    assert sorted(first.collect(), key=repr) == sorted(second.collect(), key=repr)
