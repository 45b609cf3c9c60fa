"""Jobs over the wide-column cell table of service requests."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import reverse_key, strip_space, utf8_convert
from tessera.operators import keyed, timelines
from tessera.plans.inputs import table
from tessera.plans.requests import normalized_status
from tessera.session import fresh_dir
from tessera.sources import insert_select

REQUEST_QUALIFIERS = ["sr_no", "cust_name", "sr_type", "sr_state", "accept_time", "region_code", "contact"]
COMPLETE_QUALIFIERS = ["sr_no", "cust_name", "sr_state"]

# Classification written for requests that have no type: code 10000005 and the note
# 无法归类 ("cannot be classified"); sr_state 1 marks the request as handled.
UNCLASSIFIED_CODE = "10000005"
UNCLASSIFIED_NOTE = "无法归类"
UNCLASSIFIED_TAGS = {
    ("ext", "auto_class"): UNCLASSIFIED_CODE,
    ("ext", "auto_class_note"): UNCLASSIFIED_NOTE,
    ("info", "sr_state"): "1",
}

CELLS_TO_REQUEST_ROWS_SQL = "SELECT rowkey, " + ", ".join(
    f"max(value) FILTER (WHERE qualifier = '{q}') AS {q}" for q in REQUEST_QUALIFIERS
) + " FROM crm_cells WHERE family = 'info' GROUP BY rowkey"

SCAN_CELL_COLUMN_SQL = """
SELECT rowkey, max(value) FILTER (WHERE qualifier = 'auto_class') AS value
FROM crm_cells WHERE family = 'ext' GROUP BY rowkey
"""

GET_CELLS_BY_KEYS_SQL = """
SELECT rowkey, family, qualifier, value FROM crm_cells
WHERE rowkey IN (SELECT reverse(sr_id::VARCHAR) FROM service_requests WHERE channel = 'hotline')
"""

COUNT_CELL_KEYS_SQL = "SELECT family, count(DISTINCT rowkey)::BIGINT AS keys FROM crm_cells GROUP BY ROLLUP (family)"

APPLY_CELL_PUTS_SQL = """
WITH p AS (SELECT rowkey, family, qualifier, value
           FROM (SELECT DISTINCT * FROM cell_mutations WHERE kind = 'put')
           QUALIFY row_number() OVER (PARTITION BY rowkey, family, qualifier
                                      ORDER BY seq DESC, mutation_id DESC) = 1)
SELECT rowkey, family, qualifier, value FROM p
UNION ALL
SELECT rowkey, family, qualifier, value FROM crm_cells c
WHERE NOT EXISTS (SELECT 1 FROM p WHERE p.rowkey = c.rowkey AND p.family = c.family
                  AND p.qualifier = c.qualifier)
"""

DELETE_CELLS_SQL = """
SELECT rowkey, family, qualifier, value FROM crm_cells c
WHERE NOT EXISTS (SELECT 1 FROM cell_mutations m WHERE m.kind = 'delete_cell' AND m.rowkey = c.rowkey
                  AND m.family = c.family AND m.qualifier = c.qualifier)
"""

DELETE_CELL_ROWS_SQL = """
SELECT rowkey, family, qualifier, value FROM crm_cells c
WHERE NOT EXISTS (SELECT 1 FROM cell_mutations m WHERE m.kind = 'delete_row' AND m.rowkey = c.rowkey)
"""

APPLY_CELL_MUTATIONS_SQL = """
WITH m AS (SELECT DISTINCT * FROM cell_mutations),
ev AS (SELECT rowkey, family, qualifier, value, 'base' AS kind, NULL::BIGINT AS seq, NULL::BIGINT AS mid
       FROM crm_cells
       UNION ALL
       SELECT rowkey, family, qualifier, value, kind, seq, mutation_id FROM m
       WHERE kind IN ('put', 'delete_cell')),
last AS (SELECT * FROM ev QUALIFY row_number() OVER (PARTITION BY rowkey, family, qualifier
                                                      ORDER BY seq DESC NULLS LAST, mid DESC NULLS LAST) = 1),
rd AS (SELECT rowkey, seq, mutation_id FROM m WHERE kind = 'delete_row'
       QUALIFY row_number() OVER (PARTITION BY rowkey ORDER BY seq DESC, mutation_id DESC) = 1)
SELECT l.rowkey, l.family, l.qualifier, l.value
FROM last l LEFT JOIN rd ON l.rowkey = rd.rowkey
WHERE l.kind IN ('base', 'put')
  AND (rd.rowkey IS NULL
       OR (l.seq IS NOT NULL AND (l.seq > rd.seq OR (l.seq = rd.seq AND l.mid > rd.mutation_id))))
"""

FLAG_ROWS_WITHOUT_CELLS_SQL = """
SELECT DISTINCT reverse(sr_id::VARCHAR) AS rowkey, 'ext' AS family, 'flag_unclassified' AS qualifier,
       '无法归类' AS value
FROM service_requests
WHERE lower(trim(status)) = 'open' AND reverse(sr_id::VARCHAR) NOT IN (SELECT rowkey FROM crm_cells)
"""

FIRST_CELL_ROWS_SQL = """
WITH k AS (SELECT DISTINCT rowkey FROM crm_cells WHERE family = 'info' ORDER BY rowkey LIMIT 10)
SELECT rowkey, qualifier, value FROM crm_cells WHERE family = 'info' AND rowkey IN (SELECT rowkey FROM k)
"""

COMPLETE_CELL_ROWS_SQL = """
SELECT rowkey, rowkey || ',sr_no:' || a || ',cust_name:' || b || ',sr_state:' || c AS line
FROM (SELECT rowkey,
             max(value) FILTER (WHERE qualifier = 'sr_no') AS a,
             max(value) FILTER (WHERE qualifier = 'cust_name') AS b,
             max(value) FILTER (WHERE qualifier = 'sr_state') AS c,
             count(*) FILTER (WHERE qualifier = 'sr_no') AS na,
             count(*) FILTER (WHERE qualifier = 'cust_name') AS nb,
             count(*) FILTER (WHERE qualifier = 'sr_state') AS nc
      FROM crm_cells WHERE family = 'info' GROUP BY rowkey)
WHERE na > 0 AND nb > 0 AND nc > 0
"""

CELLS_UTF8_ROUNDTRIP_SQL = """
SELECT rowkey, qualifier, family, encode(rowkey) AS rowkey_bytes, encode(value) AS value_bytes,
       value AS value_back
FROM crm_cells
"""

_TS_TEXT = "regexp_replace(regexp_replace(strftime({c}, '%Y-%m-%d %H:%M:%S.%f'), '0+$', ''), '[.]$', '')"

REQUESTS_BULK_LOAD_CELLS_SQL = f"""
SELECT reverse(sr_id::VARCHAR) AS rowkey, 'info' AS family, qualifier, value FROM (
  UNPIVOT (SELECT sr_id, cust_id::VARCHAR AS cust_id, sr_type, status, region_name, district_name, channel,
                  {_TS_TEXT.format(c='created_at')} AS created_at, {_TS_TEXT.format(c='closed_at')} AS closed_at,
                  description
           FROM service_requests)
  ON cust_id, sr_type, status, region_name, district_name, channel, created_at, closed_at, description
  INTO NAME qualifier VALUE value)
WHERE value IS NOT NULL
"""

TAG_UNCLASSIFIED_REQUESTS_SQL = """
WITH ids AS (SELECT DISTINCT reverse(sr_id::VARCHAR) AS rowkey FROM service_requests
             WHERE sr_type IS NULL OR trim(sr_type) = ''),
puts AS (SELECT rowkey, f AS family, q AS qualifier, v AS value
         FROM ids, (VALUES ('ext', 'auto_class', '10000005'), ('ext', 'auto_class_note', '无法归类'),
                           ('info', 'sr_state', '1')) t(f, q, v)
         UNION ALL
         SELECT rowkey, 'ext', 'flag_unclassified', '无法归类' FROM ids
         WHERE rowkey NOT IN (SELECT rowkey FROM crm_cells))
SELECT rowkey, family, qualifier, value FROM puts
UNION ALL
SELECT rowkey, family, qualifier, value FROM crm_cells c
WHERE NOT EXISTS (SELECT 1 FROM puts p WHERE p.rowkey = c.rowkey AND p.family = c.family
                  AND p.qualifier = c.qualifier)
"""


def _cells(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "crm_cells").select(*keyed.CELL_COLUMNS)


def _mutations(spark: SparkSession, folder: str, kind: str | None = None) -> DataFrame:
    muts = table(spark, folder, "cell_mutations")
    return muts if kind is None else muts.where(F.col("kind") == kind)


def _write_state(df: DataFrame, path: str) -> DataFrame:
    """Persist a new table state to its own location and read it back."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def cells_to_request_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The info family back as one row per key with a column per qualifier."""
    return keyed.cells_to_rows(_cells(spark, folder), "info", REQUEST_QUALIFIERS)


def scan_cell_column(spark: SparkSession, folder: str) -> DataFrame:
    """``ext:auto_class`` for every key that has an ext cell (null where missing)."""
    return keyed.scan_column(_cells(spark, folder), "ext", "auto_class")


def get_cells_by_keys(spark: SparkSession, folder: str) -> DataFrame:
    """All cells of the requests taken on the hotline, looked up by reversed id."""
    keys = (table(spark, folder, "service_requests").where(F.col("channel") == "hotline")
            .select(reverse_key("sr_id").alias("rowkey")))
    return keyed.get_cells(_cells(spark, folder), keys)


def count_cell_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct keys per family and overall (family null)."""
    return keyed.count_keys(_cells(spark, folder))


def apply_cell_puts(spark: SparkSession, folder: str) -> DataFrame:
    """The cell table after the put mutations (latest seq per cell wins)."""
    # A repeated mutation row is a whole-row copy, so a hash distinct removes it.
    puts = _mutations(spark, folder, "put").distinct()
    return keyed.put_cells(_cells(spark, folder), puts, seq="seq", tiebreak="mutation_id")


def delete_cells(spark: SparkSession, folder: str) -> DataFrame:
    """The cell table without the cells named by delete_cell mutations."""
    return keyed.delete_cells(_cells(spark, folder), _mutations(spark, folder, "delete_cell"))


def delete_cell_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The cell table without the rows named by delete_row mutations."""
    return keyed.delete_rows(_cells(spark, folder), _mutations(spark, folder, "delete_row"))


def apply_cell_mutations(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Apply all mutations in seq order and write the new state to a new location."""
    state = keyed.apply_mutations(_cells(spark, folder), _mutations(spark, folder))
    return _write_state(state, path or fresh_dir(spark, "cells_mutated"))


def cell_mutation_noops(spark: SparkSession, folder: str) -> DataFrame:
    """Per kind, how many mutations there are and how many changed nothing when applied in order."""
    return timelines.mutation_noops(_cells(spark, folder), table(spark, folder, "cell_mutations"))


def _open_keys(spark: SparkSession, folder: str) -> DataFrame:
    return (table(spark, folder, "service_requests").where(normalized_status() == "open")
            .select(reverse_key("sr_id").alias("rowkey")))


def flag_rows_without_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Default flag cells for open requests whose key has no cell at all."""
    return keyed.put_if_row_absent(_cells(spark, folder), _open_keys(spark, folder),
                                   "ext", "flag_unclassified", UNCLASSIFIED_NOTE)


def first_cell_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Info cells of the ten smallest row keys."""
    return keyed.first_rows(_cells(spark, folder), "info", 10).select("rowkey", "qualifier", "value")


def complete_cell_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Keys having sr_no, cust_name and sr_state, rendered as ``key,q:v,...`` lines."""
    return keyed.complete_rows(_cells(spark, folder), "info", COMPLETE_QUALIFIERS)


def cells_utf8_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Cell keys and values as UTF-8 bytes for a byte store, and the values decoded back."""
    cells = _cells(spark, folder)
    return cells.select("rowkey", "qualifier", "family",
                        utf8_convert("rowkey").alias("rowkey_bytes"),
                        utf8_convert("value").alias("value_bytes"),
                        utf8_convert(utf8_convert("value"), to_bytes=False).alias("value_back"))


def requests_bulk_load_cells(spark: SparkSession, folder: str, path: str | None = None,
                             name: str | None = None) -> DataFrame:
    """Bulk load the requests into a cell table (created if missing), one cell per value."""
    path = path or fresh_dir(spark, "request_cells")
    name = name or f"request_cells_{uuid.uuid4().hex[:8]}"
    requests = table(spark, folder, "service_requests")
    cells = keyed.rows_to_cells(requests, "sr_id", "info", key_expr=reverse_key("sr_id"))
    keyed.create_cell_table(spark, name, path)
    insert_select(cells, name)
    return spark.table(name).select(*keyed.CELL_COLUMNS)


def tag_unclassified_requests(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Tag requests without a type under their reversed ids and flag keys that had no cells.

    Row absence is tested against the cell table before the job; the updated table is
    written to a new location and read back.
    """
    cells = _cells(spark, folder)
    ids = (table(spark, folder, "service_requests")
           .where(F.col("sr_type").isNull() | (strip_space("sr_type") == "")).select("sr_id"))
    tags = keyed.tag_keys(ids, "sr_id", UNCLASSIFIED_TAGS)
    flags = keyed.put_if_row_absent(cells, tags.select("rowkey"), "ext", "flag_unclassified", UNCLASSIFIED_NOTE)
    state = keyed.put_cells(cells, tags.unionByName(flags))
    return _write_state(state, path or fresh_dir(spark, "cells_tagged"))
