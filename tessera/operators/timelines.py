"""Histories of a keyed table, and lookups of the state that held at a moment.

Both need an account's rows in order, and one account may hold a large share of all rows.  Rows are
therefore sorted over all tasks by key and order, which cuts a large key into several ranges.  Each
range is worked on by itself; what a range needs from the ones before or after it is in a small table
with a row for each range of the keys that were cut.  Only the first and last key of a task's rows can
be cut, so that table has at most two rows for each task and is broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tessera.operators import cdc
from tessera.session import fresh_dir

#: Ranks of rows at the same position: a snapshot comes after the change that it includes.
_CHANGE, _SNAPSHOT, _FIRST = 0, 1, -1


def in_ranges(rows: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """The rows sorted by key and ``order`` and written, with the number of their range as ``part``."""
    folder = fresh_dir(rows.sparkSession, "ranges")
    (rows.repartitionByRange(key, *order).sortWithinPartitions(key, *order)
     .withColumn("part", F.spark_partition_id()).write.parquet(folder))
    return rows.sparkSession.read.parquet(folder)


def _cut_keys(ranges: DataFrame, key: str, totals: dict[str, Column], across: dict[str, Column]) -> DataFrame:
    """``across`` per range, computed from the ``totals`` of a key's ranges; only for keys with several."""
    parts = ranges.groupBy(key, "part").agg(*(c.alias(n) for n, c in totals.items()))
    several = F.count(F.lit(1)).over(Window.partitionBy(key)) > 1
    return F.broadcast(parts.select(key, "part", several.alias("several"), *(c.alias(n) for n, c in across.items()))
                       .where("several").drop("several"))


def _ranges_of(key: str) -> tuple:
    ordered = Window.partitionBy(key).orderBy("part")
    return ordered, ordered.rowsBetween(Window.unboundedPreceding, -1), ordered.rowsBetween(1, Window.unboundedFollowing)


def version_history(snapshot: DataFrame, conformed: DataFrame, key: str, schema: StructType, started: str = "op_ts") -> DataFrame:
    """Every version of each row of a keyed table, with the positions between which it was current.

    ``snapshot`` has one row for each key; ``conformed`` are changes from
    :func:`tessera.operators.cdc.conform_to_schema` with their time in ``started``.  Changes apply as in
    :func:`tessera.operators.cdc.apply_changes`: those without key or position and those at or below the
    snapshot's ``last_pos`` are left out, an absent column keeps its value.  Changes of equal key and position are one.
    Returns the key, ``from_pos`` (null for a snapshot without position), ``to_pos`` (exclusive, null
    for the current version), the columns, ``delete_state``, ``is_snapshot`` and the change's ``started``.
    """
    cols = cdc.value_columns(schema, key)
    last = F.col("last_pos")
    base = snapshot.select(key, F.coalesce(last, F.lit("")).alias("pos"), F.when(last.isNull(), _FIRST).otherwise(_SNAPSHOT).alias("rank"),
                           *(F.struct(F.col(c).alias("v")).alias(c) for c in cols), "delete_state",
                           F.lit(None).cast("timestamp_ntz").alias("started"))
    flagged = cdc.flag_deletes(conformed).where(F.col(key).isNotNull() & F.col("pos").isNotNull())
    values = [*(F.when(F.col(c + "__present"), F.struct(F.col(c).alias("v"))).alias(c) for c in cols),
              F.col("delete_state"), F.col(started).alias("started")]
    changes = flagged.groupBy(key, "pos").agg(F.max(F.struct(*values)).alias("new")).select(key, "pos", F.lit(_CHANGE).alias("rank"), "new.*")
    ranges = in_ranges(base.unionByName(changes), key, ["pos", "rank"])

    place, is_base = F.struct("pos", "rank"), F.col("rank") != _CHANGE
    ordered, before, after = _ranges_of(key)
    carried = _cut_keys(
        ranges, key,
        {"first": F.min("pos"), "base": F.max(F.when(is_base, place)), **{c: F.max_by(c, F.when(F.col(c).isNotNull(), place)) for c in cols}},
        {"next_pos": F.lead("first").over(ordered), "later_base": F.max("base").over(after),
         **{f"{c}__before": F.last(c, ignorenulls=True).over(before) for c in cols}})
    within = Window.partitionBy(key, "part").orderBy("pos", "rank")
    so_far = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = ranges.join(carried, [key, "part"], "left").select(
        key, "pos", "rank", "delete_state", "started", "later_base",
        F.coalesce(F.lead("pos").over(within), "next_pos").alias("to_pos"),
        F.max(F.when(is_base, place)).over(Window.partitionBy(key, "part")).alias("base"),
        *(F.coalesce(F.last(c, ignorenulls=True).over(so_far), f"{c}__before").alias(c) for c in cols))
    # A snapshot holds all columns, so nothing before it shows in later versions.
    current = filled.where(F.col("later_base").isNull() & (F.col("base").isNull() | (place >= F.col("base"))))
    return current.select(key, F.when(F.col("rank") != _FIRST, F.col("pos")).alias("from_pos"), "to_pos",
                          *(F.col(f"{c}.v").cast(schema[c].dataType).alias(c) for c in cols), "delete_state",
                          is_base.alias("is_snapshot"), "started")


def state_at(events: DataFrame, key: str, time: str, versions: DataFrame, version_key: str, cols: Sequence[str]) -> DataFrame:
    """Adds to each event the state that its key had at the event's time; null if it had none.

    ``versions`` come from :func:`version_history`.  Of those that start at or before the event the one
    with the highest position counts; a snapshot starts before every event, and a change without a
    readable time is never taken.  Adds ``pos`` and ``cols``, whose names ``events`` may not have.  Events
    and versions are merged in order of time, and the highest position so far is carried along.
    """
    kept = F.struct(*(F.col(f"`{c}`") for c in events.columns))
    best = F.struct(F.coalesce("from_pos", F.lit("")).alias("place"), F.col("is_snapshot"), F.col("from_pos").alias("pos"), *cols)
    starts = versions.where("is_snapshot or started is not null").select(
        F.col(version_key).alias("key"), F.col("started").alias("at"), F.lit(0).alias("kind"), best.alias("best"))
    # A missing time would sort with the snapshots; such an event finds nothing.
    asked = events.select(F.when(F.col(f"`{time}`").isNotNull(), F.col(f"`{key}`")).alias("key"), F.col(f"`{time}`").alias("at"),
                          F.lit(1).alias("kind"), kept.alias("event"))
    ranges = in_ranges(starts.unionByName(asked, allowMissingColumns=True), "key", ["at", "kind"])
    _, before, _ = _ranges_of("key")
    carried = _cut_keys(ranges, "key", {"highest": F.max("best")}, {"earlier": F.max("highest").over(before)})
    so_far = Window.partitionBy("key", "part").orderBy("at", "kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = (ranges.withColumn("best", F.max("best").over(so_far)).join(carried, ["key", "part"], "left").where("kind = 1")
             .withColumn("best", F.greatest("best", "earlier")))
    return found.select("event.*", "best.pos", *(F.col(f"best.{c}").alias(c) for c in cols))


def mutation_noops(cells: DataFrame, mutations: DataFrame) -> DataFrame:
    """Per kind, the number of mutations and how many changed nothing when applied in order.

    Columns and effects are those of :func:`tessera.operators.keyed.apply_mutations`; mutations of equal
    ``seq`` apply by ``mutation_id``, and rows with the same ``mutation_id`` are one.  A row delete ends
    a period of its key.  Within a period, a cell's mutation meets what the one before left; at its
    start there are no cells, except for the table's own in the first.  A row delete changed nothing if
    the period before it created no more cells than it deleted.
    """
    row = F.struct("rowkey", "family", "qualifier", "value", "kind", "seq")
    once = mutations.groupBy("mutation_id").agg(F.max(row).alias("m")).select("mutation_id", "m.*")
    is_row = F.col("kind") == "delete_row"
    ranges = in_ranges(once, "rowkey", ["seq", "mutation_id"])
    _, before, _ = _ranges_of("rowkey")
    carried = _cut_keys(ranges, "rowkey", {"deletes": F.count_if(is_row)}, {"earlier": F.sum("deletes").over(before)})
    so_far = Window.partitionBy("rowkey", "part").orderBy("seq", "mutation_id").rowsBetween(Window.unboundedPreceding, -1)
    numbered = ranges.withColumn("own", F.coalesce(F.count_if(is_row).over(so_far), F.lit(0))).join(carried, ["rowkey", "part"], "left")
    numbered = numbered.withColumn("period", F.col("own") + F.coalesce("earlier", F.lit(0))).drop("part", "own", "earlier")

    def events(rows: DataFrame, period: Column, live: Column, kind: Column, seq: Column, number: Column) -> DataFrame:
        return rows.select(F.struct("rowkey", "family", "qualifier", period.cast("long").alias("period")).alias("cell"),
                           F.struct(live.alias("live"), F.when(live, F.col("value")).alias("value")).alias("state"),
                           kind.alias("kind"), seq.cast("long").alias("seq"), number.cast("long").alias("number"))

    none = F.lit(None)
    own = events(cells, F.lit(0), F.lit(True), none.cast("string"), none, none)
    made = events(numbered.where(~is_row), F.col("period"), F.col("kind") == "put", F.col("kind"), F.col("seq"), F.col("mutation_id"))
    ranges = in_ranges(own.union(made), "cell", ["seq", "number"])
    _, before, _ = _ranges_of("cell")
    carried = _cut_keys(ranges, "cell", {"last": F.max_by("state", F.struct("seq", "number"))}, {"earlier": F.last("last").over(before)})
    met = F.coalesce(F.lag("state").over(Window.partitionBy("cell", "part").orderBy("seq", "number")), "earlier",
                     F.struct(F.lit(False).alias("live"), F.lit(None).cast("string").alias("value")))
    steps = ranges.join(carried, ["cell", "part"], "left").select(
        "cell.rowkey", "cell.period", "kind", (met == F.col("state")).alias("noop"),
        (F.col("state.live").cast("long") - met["live"].cast("long")).alias("more"))
    steps_folder = fresh_dir(cells.sparkSession, "steps")
    steps.write.parquet(steps_folder)
    steps = cells.sparkSession.read.parquet(steps_folder)

    left = steps.groupBy("rowkey", "period").agg(F.sum("more").alias("live"))
    rows = (numbered.where(is_row).join(left.withColumnsRenamed({"rowkey": "key", "period": "ended"}),
                                        F.col("rowkey").eqNullSafe(F.col("key")) & (F.col("period") == F.col("ended")), "left")
            .select("kind", (F.coalesce("live", F.lit(0)) == 0).alias("noop")))
    return (steps.where("kind is not null").select("kind", "noop").union(rows).groupBy("kind")
            .agg(F.count(F.lit(1)).alias("mutations"), F.count_if("noop").alias("noops")))
