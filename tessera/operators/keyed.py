"""Keyed tables as DataFrame transforms.

A wide-column table is held as a *cell table* ``rowkey, family, qualifier, value``,
unique on the first three.  Puts, deletes and lookups are joins and aggregations
that return the next state as a new DataFrame; callers persist it to a new location
(never over the one being read).

Updates use one pattern throughout: union the current cells with the batch of
changes, then keep, per cell, the version with the greatest ordering (``max_by``).
That is a single shuffle with partial aggregation, so a key that receives a large
share of the changes is combined map-side instead of landing in one task, and the
result does not depend on the order rows arrive in.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import reverse_key

CELL_KEY = ["rowkey", "family", "qualifier"]
CELL_COLUMNS = CELL_KEY + ["value"]
CELL_SCHEMA = "rowkey string, family string, qualifier string, value string"


def create_cell_table(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Create a cell table partitioned by family unless it exists; return it.

    Partitioning by family turns a family scan into partition pruning.
    """
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({CELL_SCHEMA}) USING parquet "
              f"PARTITIONED BY (family) LOCATION '{path}'")
    return spark.table(name)


def rows_to_cells(df: DataFrame, key: str, family: str, cols: Sequence[str] | None = None,
                  key_expr: Column | None = None) -> DataFrame:
    """Bulk load: one string cell per non-null column value.

    The row key is ``key_expr`` (default: ``key`` as text).  Values are cast to text:
    integers in decimal, timestamps as ``yyyy-MM-dd HH:mm:ss`` with the fraction's
    trailing zeros removed.
    """
    cols = [c for c in (cols or df.columns) if c != key]
    rowkey = key_expr if key_expr is not None else F.col(key).cast("string")
    wide = df.select(rowkey.alias("rowkey"), *[F.col(c).cast("string").alias(c) for c in cols])
    cells = wide.unpivot(["rowkey"], cols, "qualifier", "value")
    return (cells.where(F.col("value").isNotNull())
            .select("rowkey", F.lit(family).alias("family"), "qualifier", "value"))


def cells_to_rows(cells: DataFrame, family: str, qualifiers: Sequence[str]) -> DataFrame:
    """One row per key having a cell in ``family``; a column per qualifier, null when missing."""
    picked = [F.max(F.when(F.col("qualifier") == q, F.col("value"))).alias(q) for q in qualifiers]
    return cells.where(F.col("family") == family).groupBy("rowkey").agg(*picked)


def scan_column(cells: DataFrame, family: str, qualifier: str) -> DataFrame:
    """One row per key having ``family``; ``value`` of ``family:qualifier`` or null."""
    value = F.max(F.when(F.col("qualifier") == qualifier, F.col("value"))).alias("value")
    return cells.where(F.col("family") == family).groupBy("rowkey").agg(value)


def get_cells(cells: DataFrame, keys: DataFrame | None = None, family: str | None = None,
              qualifier: str | None = None) -> DataFrame:
    """Cells of the given keys (exact, case-sensitive match), optionally one family or cell.

    ``keys`` is a DataFrame with a ``rowkey`` column; without it this is a full scan.
    """
    out = cells
    if family is not None:
        out = out.where(F.col("family") == family)
    if qualifier is not None:
        out = out.where(F.col("qualifier") == qualifier)
    if keys is not None:
        out = out.join(keys.select("rowkey").where(F.col("rowkey").isNotNull()).distinct(),
                       "rowkey", "left_semi")
    return out.select(*CELL_COLUMNS)


def count_keys(cells: DataFrame) -> DataFrame:
    """Logical rows (distinct keys) per family, plus a row with null family for all keys."""
    pairs = cells.select("rowkey", "family").distinct()
    return pairs.rollup("family").agg(F.count_distinct("rowkey").alias("keys"))


def _versioned(df: DataFrame, rank: int, seq: Column, tiebreak: Column) -> DataFrame:
    return df.select(*CELL_KEY, F.struct(F.col("value")).alias("_v"),
                     F.struct(F.lit(rank).alias("r"), seq.alias("s"), tiebreak.alias("t")).alias("_o"))


def put_cells(cells: DataFrame, puts: DataFrame, seq: str | None = None,
              tiebreak: str | None = None) -> DataFrame:
    """Insert or replace single cells; the rest of each row stays.

    Within the batch the put with the greatest ``seq`` (then ``tiebreak``) wins; any
    put beats the table.  A null value is stored as a null-valued cell.  Applying the
    same puts twice gives the same table.
    """
    base = _versioned(cells.select(*CELL_COLUMNS), 0, F.lit(None).cast("bigint"), F.lit(None).cast("bigint"))
    seq_col = F.col(seq).cast("bigint") if seq else F.lit(0).cast("bigint")
    tie_col = F.col(tiebreak).cast("bigint") if tiebreak else F.lit(0).cast("bigint")
    batch = _versioned(puts, 1, seq_col, tie_col)
    merged = base.unionByName(batch).groupBy(*CELL_KEY).agg(F.max_by("_v", "_o").alias("_v"))
    return merged.select(*CELL_KEY, F.col("_v.value").alias("value"))


def delete_cells(cells: DataFrame, targets: DataFrame) -> DataFrame:
    """Remove the named cells (exact match on key, family and qualifier)."""
    keys = targets.select(*CELL_KEY).distinct()
    return cells.join(keys, CELL_KEY, "left_anti").select(*CELL_COLUMNS)


def delete_rows(cells: DataFrame, keys: DataFrame) -> DataFrame:
    """Remove every cell of the given row keys."""
    return cells.join(keys.select("rowkey").distinct(), "rowkey", "left_anti").select(*CELL_COLUMNS)


def apply_mutations(cells: DataFrame, mutations: DataFrame) -> DataFrame:
    """Apply puts, cell deletes and row deletes in ``seq`` order.

    ``mutations`` has ``mutation_id, rowkey, family, qualifier, value, kind, seq`` with
    kind ``put``, ``delete_cell`` or ``delete_row``.  Each cell ends in the state of the
    latest mutation touching it: a put or cell delete on that cell, or a row delete on
    its key.  Repeated mutation rows (whole-row copies) count once.  Order of arrival
    does not matter, so applying the mutations in seq-ordered batches gives the same
    table.
    """
    muts = mutations.distinct()
    order = F.struct(F.col("seq").cast("bigint").alias("s"), F.col("mutation_id").cast("bigint").alias("t"))
    base = cells.select(*CELL_KEY, F.struct(F.lit(True).alias("live"), F.col("value")).alias("_v"),
                        F.struct(F.lit(None).cast("bigint").alias("s"),
                                 F.lit(None).cast("bigint").alias("t")).alias("_o"))
    cell_muts = (muts.where(F.col("kind").isin("put", "delete_cell"))
                 .select(*CELL_KEY, F.struct((F.col("kind") == "put").alias("live"), F.col("value")).alias("_v"),
                         order.alias("_o")))
    # The table's own cells order below every mutation (null fields sort first).
    latest = (base.unionByName(cell_muts).groupBy(*CELL_KEY)
              .agg(F.max_by("_v", "_o").alias("_v"), F.max("_o").alias("_o")))
    row_deletes = (muts.where(F.col("kind") == "delete_row")
                   .groupBy("rowkey").agg(F.max(order).alias("_d")))
    joined = latest.join(row_deletes, "rowkey", "left")
    survives = F.col("_d").isNull() | (F.col("_o.s").isNotNull() & (F.col("_o") > F.col("_d")))
    return (joined.where(F.col("_v.live") & survives)
            .select(*CELL_KEY, F.col("_v.value").alias("value")))


def tag_keys(ids: DataFrame, id_col: str, tags: Mapping[tuple[str, str], str]) -> DataFrame:
    """Constant classification cells for each id, stored under the reversed id.

    ``tags`` maps ``(family, qualifier)`` to a value.  Ids are deduplicated.
    """
    literal = F.array(*[F.struct(F.lit(f).alias("family"), F.lit(q).alias("qualifier"), F.lit(v).alias("value"))
                        for (f, q), v in tags.items()])
    keys = ids.select(reverse_key(id_col).alias("rowkey")).where(F.col("rowkey").isNotNull()).distinct()
    return keys.select("rowkey", F.inline(literal))


def rows_without_cells(cells: DataFrame, keys: DataFrame) -> DataFrame:
    """Keys (column ``rowkey``) that have no cell at all in ``cells``."""
    return keys.select("rowkey").distinct().join(cells.select("rowkey"), "rowkey", "left_anti")


def put_if_row_absent(cells: DataFrame, keys: DataFrame, family: str, qualifier: str, value: str) -> DataFrame:
    """Cells ``family:qualifier = value`` for the keys whose row has no cell at all.

    Absence is tested against ``cells`` as given (the table before the batch).
    """
    return rows_without_cells(cells, keys).select(
        "rowkey", F.lit(family).alias("family"), F.lit(qualifier).alias("qualifier"), F.lit(value).alias("value"))


def first_rows(cells: DataFrame, family: str, n: int = 10) -> DataFrame:
    """All ``family`` cells of the ``n`` smallest row keys having that family.

    Keys order as text by code point.  The key list is a distributed top-n (each task
    keeps ``n``), and the ``n`` keys are broadcast to pick the cells.
    """
    fam = cells.where(F.col("family") == family)
    keys = fam.select("rowkey").distinct().orderBy("rowkey").limit(n)
    return fam.join(F.broadcast(keys), "rowkey", "left_semi")


def complete_rows(cells: DataFrame, family: str, qualifiers: Sequence[str]) -> DataFrame:
    """Keys whose family has every named qualifier, rendered ``rowkey,q1:v1,q2:v2,...``."""
    fam = cells.where((F.col("family") == family) & F.col("qualifier").isin(*qualifiers))
    picked = [F.max(F.when(F.col("qualifier") == q, F.struct(F.col("value")))).alias(q) for q in qualifiers]
    wide = fam.groupBy("rowkey").agg(*picked)
    complete = None
    for q in qualifiers:
        cond = F.col(q).isNotNull()
        complete = cond if complete is None else complete & cond
    parts = [F.concat(F.lit(f"{q}:"), F.col(f"{q}.value")) for q in qualifiers]
    return wide.where(complete).select("rowkey", F.concat_ws(",", F.col("rowkey"), *parts).alias("line"))


def upsert_rows(target: DataFrame, updates: DataFrame, key: str, seq: str) -> DataFrame:
    """Insert new keys and replace existing rows with their latest update (greatest ``seq``).

    Both inputs have the target's columns; ``updates`` also has ``seq``.  Any update
    beats the table's row.  One shuffle: rows are unioned and reduced per key with
    ``max_by`` (partial aggregation absorbs keys with many updates).
    """
    cols = target.columns
    others = [c for c in cols if c != key]
    base = target.select(*cols, F.struct(F.lit(0).alias("r"), F.lit(None).cast(updates.schema[seq].dataType)
                                         .alias("s")).alias("_o"))
    batch = updates.where(F.col(key).isNotNull()).select(
        *cols, F.struct(F.lit(1).alias("r"), F.col(seq).alias("s")).alias("_o"))
    merged = base.unionByName(batch).groupBy(key).agg(F.max_by(F.struct(*others), "_o").alias("_r"))
    return merged.select(key, *[F.col(f"_r.{c}").alias(c) for c in others])
