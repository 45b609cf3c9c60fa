"""Best-fit packing of token runs into sequences of a fixed capacity.

The plan is made for counts, not for documents: how many runs there are of each length is all
that best-fit needs, at most ``capacity`` numbers whatever the size of the corpus.  The plan says
for each length which ranks go to which sequences and offsets; a run then takes the place planned
for its rank among the runs of its length.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.tokens import ID_BYTES, MAX_WORDS, default_vocabulary, encoder
from tessera.session import fresh_dir, small_batches
from tessera.sources import read_parquet_table

CAPACITY = 4096
END_ID = 1
#: Each length's runs are ranked in this many groups, so that a very common length isn't one task's work.
SALTS = 64
_RANK_BITS = 48


def plan_sequences(counts: np.ndarray, capacity: int) -> np.ndarray:
    """Best-fit decreasing over ``counts[length]``.

    Returns rows ``(length, first rank, runs per sequence, offset, first sequence, sequences)``
    ordered by length and rank: from that rank on, each of the sequences takes so many runs of the
    length, starting at the offset.
    """
    rows, next_sequence = [], 0
    open_by_room: dict[int, list[tuple[int, int]]] = {}
    rooms: list[int] = []

    def reopen(room: int, first: int, n: int) -> None:
        if room and n:
            if room not in open_by_room:
                insort(rooms, room)
                open_by_room[room] = []
            open_by_room[room].append((first, n))

    for length in range(capacity, 0, -1):
        left, rank = int(counts[length]), 0
        while left:
            at = bisect_left(rooms, length)
            if at < len(rooms):
                room = rooms[at]
                first, n = open_by_room[room].pop()
                if not open_by_room[room]:
                    del open_by_room[room], rooms[at]
            else:
                room, first, n = capacity, next_sequence, -(-left // (capacity // length))
                next_sequence += n
            each = room // length
            for per, takers in ((each, min(n, left // each)), (left % each, 1)):
                if per and takers and n and left:
                    rows.append((length, rank, per, capacity - room, first, takers))
                    reopen(room - per * length, first, takers)
                    first, n, left, rank = first + takers, n - takers, left - per * takers, rank + per * takers
            reopen(room, first, n)
    return np.array(sorted(rows), np.int64).reshape(-1, 6)


def pack(runs: DataFrame, order: list[str], capacity: int = CAPACITY, salts: int = SALTS) -> DataFrame:
    """Place every run: adds ``sequence_id`` and ``offset`` to the rows of ``runs``.

    ``runs`` has a ``length`` column and is read twice, so pass a written table.  ``order`` names
    the columns that identify a run; fully equal rows are packed as separate runs.  A null or zero
    length takes no place and gets nulls; a length over the capacity is an error.  Columns of
    other names are kept.  An empty table gives an empty result.
    """
    salted = runs.withColumn("_salt", F.pmod(F.xxhash64(*order), F.lit(salts)).cast("int"))
    sized = F.col("length").isNotNull() & (F.col("length") > 0)
    found = salted.where(sized).groupBy("length", "_salt").agg(F.count(F.lit(1)).alias("n")).toPandas()
    if len(found) and found["length"].max() > capacity:
        raise ValueError(f"a run of {found['length'].max()} is longer than the capacity of {capacity}")
    grid = np.zeros((capacity + 1, salts), np.int64)
    grid[found["length"].to_numpy(np.int64), found["_salt"].to_numpy(np.int64)] = found["n"].to_numpy(np.int64)
    before = np.cumsum(grid, axis=1) - grid
    plan = plan_sequences(grid.sum(axis=1), capacity)
    starts = (plan[:, 0] << _RANK_BITS) | plan[:, 1]
    planned = np.vstack([np.zeros((1, 6), np.int64), plan])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            length = batch.column("length").fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
            salt, rank = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("_salt", "_rank"))
            ok = length > 0
            rank = np.where(ok, rank - 1 + before[np.where(ok, length, 0), salt], 0)
            row = planned[np.searchsorted(starts, (length << _RANK_BITS) | rank, "right")]
            nth = rank - row[:, 1]
            per = np.maximum(row[:, 2], 1)
            keep = [c for c in batch.schema.names if c not in ("_salt", "_rank")]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in keep),
                 pa.array(row[:, 4] + nth // per, pa.int64(), mask=~ok),
                 pa.array(row[:, 3] + nth % per * length, pa.int64(), mask=~ok)],
                names=[*keep, "sequence_id", "offset"])

    ranked = salted.withColumn("_rank", F.row_number().over(Window.partitionBy("length", "_salt").orderBy(*order)))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in runs.schema)
    return ranked.mapInArrow(place, f"{schema}, sequence_id long, offset long")


def token_runs(docs: DataFrame, key: Column | str = "doc_id", text: Column | str = "text",
               vocabulary: str | None = None, capacity: int = CAPACITY, end_id: int = END_ID,
               max_words: int = MAX_WORDS) -> DataFrame:
    """The token runs to pack: each document's ids and an end id, cut only where it is over the capacity.

    Returns ``doc_id, piece, start, length, ids_crc32``; a null text is an empty one, so every
    document has at least its end id.  Each worker process remembers the ids of up to ``max_words``
    words: fewer take less memory and more time.
    """
    path = vocabulary or default_vocabulary()
    end = end_id.to_bytes(ID_BYTES, "little")
    schema = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()),
                        ("length", pa.int64()), ("ids_crc32", pa.int64())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, step = encoder(path, max_words).encode, capacity * ID_BYTES
        for batch in batches:
            rows = []
            for doc_id, body in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encode(body.as_py()) + end
                rows += [(doc_id, i, at // ID_BYTES, len(run := ids[at:at + step]) // ID_BYTES, zlib.crc32(run))
                         for i, at in enumerate(range(0, len(ids), step))]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, f.type) for c, f in zip(zip(*rows), schema)] if rows else [pa.array([], f.type) for f in schema],
                schema=schema)

    columns = [F.col(c) if isinstance(c, str) else c for c in (key, text)]
    return docs.select(columns[0].cast("long").alias("doc_id"), columns[1].alias("text")).mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def pack_documents(docs: DataFrame, vocabulary: str | None = None, capacity: int = CAPACITY,
                   max_words: int = MAX_WORDS) -> DataFrame:
    """Encode, cut and pack whole documents; one row per piece with its place."""
    spark = docs.sparkSession
    folder = fresh_dir(spark, "token-runs")
    with small_batches(spark):
        token_runs(docs, vocabulary=vocabulary, capacity=capacity, max_words=max_words).write.parquet(folder)
    return pack(spark.read.parquet(folder), ["doc_id", "piece"], capacity)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All of ``documents`` packed into sequences of at most 4096 tokens."""
    return pack_documents(read_parquet_table(spark, folder, "documents"))
