from __future__ import annotations

import os

import pyarrow as pa

from tessera.__main__ import main
from tessera.session import ARROW_ROWS_CONF, fresh_dir, keep_settings, shared_dir, small_batches


def test_shared_folder_comes_from_the_session(spark):
    root = shared_dir(spark)
    assert root
    a, b = fresh_dir(spark, "job"), fresh_dir(spark, "job")
    assert a != b and a.startswith(root) and b.startswith(root)


def test_command_line_runs_a_job(spark, small_dir, tmp_path, capsys):
    out = str(tmp_path / "keys")
    main(["cells.count_cell_keys", small_dir, "--output", out])
    assert os.path.isdir(out)
    got = {r.family: r.keys for r in spark.read.parquet(out).collect()}
    assert None in got and got[None] >= max(v for k, v in got.items() if k is not None)


def test_small_batches_hold_within_their_block_only(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.num_rows])], names=["n"])

    rows, before = spark.range(0, 2500, 1, 1), spark.conf.get(ARROW_ROWS_CONF)
    with small_batches(spark):
        assert [r.n for r in rows.mapInArrow(sizes, "n long").collect()] == [1000, 1000, 500]
    assert spark.conf.get(ARROW_ROWS_CONF) == before


def test_a_table_keeps_the_settings_it_was_made_with(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.num_rows])], names=["n"])

    with small_batches(spark):
        kept = keep_settings(spark.range(0, 2500, 1, 1).mapInArrow(sizes, "n long"))
    assert [r.n for r in kept.collect()] == [1000, 1000, 500]
    assert kept.sparkSession.conf.get("spark.sql.shuffle.partitions") == spark.conf.get("spark.sql.shuffle.partitions")
    assert not [t for t in spark.catalog.listTables("global_temp") if t.name.startswith("kept_")]
