"""Document digests of fixed length that can be compared by themselves.

Every triplet of bytes at fixed distances is hashed into one of 256 buckets.  The digest says for
each bucket in which quartile of all buckets its count lies (two bits), and how long the text is
(one byte, logarithmic).  Texts that share most of their content have most counts alike, so the
digests' difference is small; it has an upper bound, which makes a likeness between 0 and 1.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.columns import free_name
from tessera.llm.words import as_bytes
from tessera.session import fresh_dir
from tessera.sources import read_parquet_table

BUCKETS = 256
#: Distances of a triplet's second and third byte from its first.  Wide ones depend on a text's own
#: words more than on its language.
SECOND, THIRD = 9, 20
#: The difference of two buckets by their quartiles' distance: opposite quartiles count double.
_STEP = np.array([0, 1, 2, 6])
#: Difference of lengths that a factor of two makes, and the most that lengths add.
_DOUBLE, _MOST_FOR_LENGTH = 12, 96
_BOUND = int(_STEP[-1]) * BUCKETS + _MOST_FOR_LENGTH
_LENGTH_STEPS = 8


def digest(data: np.ndarray) -> bytes:
    """The digest of a text's UTF-8 bytes: a length byte, then the buckets' quartiles."""
    wide, n = data.astype(np.uint32), len(data) - THIRD
    counts = np.zeros(BUCKETS, np.int64)
    if n > 0:
        triplets = wide[:n] << 16 | wide[SECOND:SECOND + n] << 8 | wide[THIRD:]
        counts = np.bincount(triplets * np.uint32(0x9E3779B1) >> np.uint32(24), minlength=BUCKETS)
    elif len(data):  # too short for triplets: the bytes themselves, so that other texts differ
        counts = np.frombuffer(hashlib.shake_128(data.tobytes()).digest(BUCKETS), np.uint8)
    limits = np.sort(counts)[[BUCKETS // 4, BUCKETS // 2, 3 * BUCKETS // 4]]
    quartile = (counts[:, None] > limits).sum(axis=1).reshape(-1, 4)
    size = min(255, round(_LENGTH_STEPS * np.log2(1 + len(data))))
    return bytes([size]) + (quartile << [0, 2, 4, 6]).sum(axis=1).astype(np.uint8).tobytes()


def likeness(one: bytes, other: bytes) -> float:
    """1 for equal digests, down to 0 for digests at the greatest difference."""
    a, b = (np.frombuffer(x, np.uint8).astype(np.int64) for x in (one, other))
    quartiles = [x[1:, None] >> [0, 2, 4, 6] & 3 for x in (a, b)]
    lengths = min(_MOST_FOR_LENGTH, abs(int(a[0] - b[0])) * _DOUBLE // _LENGTH_STEPS)
    return 1 - (int(_STEP[np.abs(quartiles[0] - quartiles[1])].sum()) + lengths) / _BOUND


def with_digests(docs: DataFrame, text: str = "text") -> DataFrame:
    """Adds ``fingerprint``, the digest of each whole text in hexadecimal; a null text counts as empty.

    An own column of that name is replaced.
    """
    kept = [c for c in docs.columns if c != "fingerprint"]
    body_column = free_name(docs, "_text")

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([digest(as_bytes(x)).hex() for x in batch.column(body_column)], pa.string())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), found], names=[*kept, "fingerprint"])

    schema = ", ".join([*(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in kept), "fingerprint string"])
    return docs.select(*(F.col(f"`{c}`") for c in kept), F.col(text).alias(body_column)).mapInArrow(add, schema)


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Digests of each text, of an edited text, and of the next one: how well likeness tells them apart.

    Documents are taken in descending id order (null ids last), and the next of the last is the
    first.  The edited text has its last third replaced by the beginning of the next document's
    text.  A null text counts as empty; an empty table gives no rows.

    The ranges of ids are worked through side by side.  Each range leaves its first and its last
    document for a second step, which pairs the last of one range with the first of the next.
    """
    spark = docs.sparkSession
    results = "n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    names = ["doc_id", *(x.split()[0] for x in results.split(", "))]

    def compare(doc_id: int | None, text: str, own: bytes, following: str, other: bytes) -> tuple:
        cut = len(text) // 3
        edited = (text[:len(text) - cut] + following[:cut]).encode()
        changed = digest(np.frombuffer(edited, np.uint8))
        return (doc_id, len(text), hashlib.sha256(edited).hexdigest(), own.hex(), changed.hex(),
                likeness(own, changed), likeness(own, other))

    def of(text: str) -> bytes:
        return digest(np.frombuffer(text.encode(), np.uint8))

    def within(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, last = TaskContext.get().partitionId(), None
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].astype(object), batch["text"]):
                doc_id, text = None if pd.isna(doc_id) else int(doc_id), text or ""
                own = of(text)
                rows.append((part, "first", text, doc_id, *[None] * 6) if last is None else (part, None, None, *compare(*last, text, own)))
                last = doc_id, text, own
            yield pd.DataFrame(rows, columns=["part", "edge", "text", *names])
        if last:
            yield pd.DataFrame([(part, "last", last[1], last[0], *[None] * 6)], columns=["part", "edge", "text", *names])

    def across(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [compare(None if pd.isna(i) else int(i), t, of(t), n, of(n)) for i, t, n in zip(batch["doc_id"], batch["text"], batch["following"])]
            yield pd.DataFrame(rows, columns=names)

    folder = fresh_dir(spark, "digests")
    order = F.col("doc_id").desc_nulls_last()
    (docs.select(F.col("doc_id").cast("long"), "text")
         .repartitionByRange(int(spark.conf.get("spark.sql.shuffle.partitions")), order).sortWithinPartitions(order, "text")
         .mapInPandas(within, f"part int, edge string, text string, doc_id long, {results}").write.parquet(folder))
    done = spark.read.parquet(folder)
    parts = [r[0] for r in done.where("edge = 'first'").select("part").orderBy("part").collect()]
    before = spark.createDataFrame(list(zip(parts, parts[-1:] + parts[:-1])), "part int, previous int")
    first = (done.where("edge = 'first'").join(before, "part")
                 .select(F.col("previous").alias("part"), F.col("text").alias("following")))
    joined = done.where("edge = 'last'").join(first, "part").select("doc_id", "text", "following")
    return done.where("edge is null").select(*names).union(joined.mapInPandas(across, f"doc_id long, {results}"))


def edited_document_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint all ``documents`` and an edited copy of each."""
    return compare_with_edits(read_parquet_table(spark, folder, "documents"))
