"""A Merkle manifest of a data set: one digest for all rows, and a short proof for each.

Rows are leaves.  Within a branch (a source), every three consecutive nodes give one of the next
level, until one is left; the branches' last nodes give the root in the same way.  A row's proof
holds the other nodes of its run at each level, so anybody with the root can check a single row.

Rows are numbered within their branch, and blocks of 729 of them hold six levels of the tree.  In a
block, a node of level k stands on its first row, a fixed number of rows from its neighbours: lag and
lead columns supply them, for any size of branch.  Blocks are then the leaves of the next six levels.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import fresh_dir

RUN = 3
LEVELS = 6
BLOCK = RUN ** LEVELS
#: In a proof: the node's own place among its siblings, and the end of a level.
OWN, NEXT_LEVEL = "*", "/"


def row_digest(*columns: str | Column) -> Column:
    """SHA-256 in hex of a row's values, each ``-`` if null, else its length in bytes, a colon and its text."""
    texts = [(F.col(f"`{c}`") if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts)).cast("binary"), 256)


def folded_root(digest: Column, proof: Column) -> Column:
    """The root that a row's digest and its proof lead to."""
    levels = F.filter(F.split(proof, NEXT_LEVEL), lambda level: level != "")
    return F.aggregate(levels, digest, lambda node, level: F.sha2(F.replace(level, F.lit(OWN), node).cast("binary"), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 in hex of the siblings in a proof, from the row to the root."""
    return F.sha2(F.translate(proof, OWN + NEXT_LEVEL, "").cast("binary"), 256)


def _numbered(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Adds ``at``, a row's place in its branch, and ``size``, the branch's number of rows.

    The rows are sorted over all tasks and written; a place is then one in a file plus the rows of
    the files before, so no branch is sorted or counted by one task.
    """
    spark, folder = rows.sparkSession, fresh_dir(rows.sparkSession, "ordered")
    (rows.repartitionByRange("branch", *order).sortWithinPartitions("branch", *order)
     .withColumn("line", F.monotonically_increasing_id()).write.parquet(folder))
    ordered = spark.read.parquet(folder).withColumn("part", F.shiftright("line", 33))
    parts = ordered.groupBy("branch", "part").agg(F.count(F.lit(1)).alias("n"), F.min("line").alias("first"))
    branch = Window.partitionBy("branch")
    parts = parts.select("branch", "part", (F.sum("n").over(branch.orderBy("part")) - F.col("n") - F.col("first")).alias("shift"),
                         F.sum("n").over(branch).alias("size"))
    return (ordered.join(parts, ["branch", "part"]).withColumn("at", F.col("line") + F.col("shift"))
            .drop("part", "line", "shift"))


def _within_blocks(nodes: DataFrame) -> DataFrame:
    """Adds ``proof`` up to the block's last node, and that node as ``top``."""
    nodes = nodes.withColumn("block", F.expr(f"at div {BLOCK}"))
    window = Window.partitionBy("branch", "block").orderBy("at")
    nodes = nodes.withColumn("node0", F.col("digest"))
    for level in range(LEVELS):
        step, node = RUN ** level, f"node{level}"
        around = nodes.select("*", *(F.lag(node, k * step).over(window).alias(f"back{k}") for k in (1, 2)),
                              *(F.lead(node, k * step).over(window).alias(f"ahead{k}") for k in (1, 2)))
        slot = F.expr(f"at div {step} % {RUN}")
        join = lambda *parts: F.concat_ws("", *parts)
        line = (F.when(slot == 0, join(F.lit(OWN), "ahead1", "ahead2")).when(slot == 1, join("back1", F.lit(OWN), "ahead1"))
                .otherwise(join("back2", "back1", F.lit(OWN))))
        grows, stands = F.col("size") > step, F.col("at") % step == 0
        parent = F.when(grows, F.sha2(join(node, "ahead1", "ahead2").cast("binary"), 256)).otherwise(F.col(node))
        nodes = around.select(*nodes.columns, F.when(grows & stands, line).alias(f"line{level}"),
                              F.when(F.col("at") % (step * RUN) == 0, parent).alias(f"node{level + 1}")).drop(node)
    nodes = nodes.withColumn("proof", F.lit(""))
    for level in reversed(range(LEVELS)):  # a node's parent stands none, one or two steps before it
        step = RUN ** level
        slot = F.expr(f"at div {step} % {RUN}")
        above = (F.when(slot == 0, F.col("proof")).when(slot == 1, F.lag("proof", step).over(window))
                 .otherwise(F.lag("proof", 2 * step).over(window)))
        line = F.when(F.col(f"line{level}").isNotNull(), F.concat(f"line{level}", F.lit(NEXT_LEVEL))).otherwise("")
        nodes = nodes.withColumn("proof", F.concat(line, above)).drop(f"line{level}")
    return nodes.withColumn("top", F.first(f"node{LEVELS}").over(window)).drop(f"node{LEVELS}")


def _above_blocks(inner: DataFrame, largest: int) -> DataFrame:
    """Per block of ``inner``: ``branch``, ``block``, and ``proof`` and ``top`` from there to the branch's last node."""
    tops = inner.where(F.col("at") % BLOCK == 0)
    if largest <= BLOCK:
        return tops.select("branch", "block", F.lit("").alias("proof"), "top")
    blocks = -(-largest // BLOCK)
    nodes = tops.select("branch", F.col("block").alias("at"), F.expr(f"(size + {BLOCK - 1}) div {BLOCK}").alias("size"),
                        F.col("top").alias("digest"))
    return _joined(nodes, blocks).select("branch", F.col("at").alias("block"), "proof", "top")


def _joined(nodes: DataFrame, largest: int) -> DataFrame:
    inner = _within_blocks(nodes)
    return inner if largest <= BLOCK else _join_above(inner, _above_blocks(inner, largest))


def _join_above(inner: DataFrame, above: DataFrame) -> DataFrame:
    above = above.withColumnsRenamed({"proof": "rest", "top": "last"})
    return (inner.join(above, ["branch", "block"]).withColumn("proof", F.concat("proof", "rest")).withColumn("top", F.col("last"))
            .drop("rest", "last"))


def _largest(numbered: DataFrame) -> int:
    return numbered.where("at = 0").agg(F.max("size")).first()[0] or 0


def build_manifest(rows: DataFrame, columns: Sequence[str], key: str = "doc_id", branch: str = "source", keep: Sequence[str] = ()) -> DataFrame:
    """Per row: its key, ``leaf`` digest, ``subroot`` of its branch, ``root`` of all rows, and ``proof``.

    ``columns`` are the values that a leaf covers.  Leaves ascend by key in their branch, null keys first
    and rows of equal keys by digest; the null branch comes first, others by their bytes.  Equal rows are
    leaves of their own.  ``keep`` names columns to return as well.  An empty table has an empty manifest.
    """
    spark, kept = rows.sparkSession, [f"keep{i}" for i in range(len(keep))]
    # Branches as text that is never null: the null one becomes the empty text, which sorts first.
    named = F.coalesce(F.concat(F.lit("="), F.col(f"`{branch}`").cast("string")), F.lit(""))
    folder = fresh_dir(spark, "leaves")
    (rows.select(named.alias("branch"), F.col(f"`{key}`").alias("key"), row_digest(*columns).alias("digest"),
                 *(F.col(f"`{c}`").alias(k) for c, k in zip(keep, kept)), F.monotonically_increasing_id().alias("row"))
     .write.parquet(folder))
    leaves = _numbered(spark.read.parquet(folder), ["key", "digest", "row"]).drop("row")
    inner = _within_blocks(leaves)

    folder = fresh_dir(spark, "blocks")
    _above_blocks(inner, _largest(leaves)).write.parquet(folder)
    blocks = spark.read.parquet(folder)
    subroots = blocks.where("block = 0").select(F.lit("").alias("branch"), F.col("branch").alias("name"), F.col("top").alias("digest"))
    subroots = _numbered(subroots, ["name"])
    roots = _joined(subroots, _largest(subroots)).select(F.col("name").alias("branch"), F.col("proof").alias("last"), F.col("top").alias("root"))
    above = (blocks.join(roots, "branch")
             .select("branch", "block", F.concat("proof", "last").alias("rest"), F.col("top").alias("subroot"), "root"))
    return inner.join(above, ["branch", "block"]).select(
        F.col("key").alias(key), F.col("digest").alias("leaf"), "subroot", "root", F.concat("proof", "rest").alias("proof"),
        *(F.col(k).alias(c) for c, k in zip(keep, kept)))
