"""A keyed store of token ids: raw id files, and an index with constant-time access.

Files of a store
    ``ids-*.bin``    ids of consecutive documents, little-endian and unsigned, nothing else; 16 bits
                     wide if the vocabulary allows it, else 32
    ``index-*.npz``  a minimal perfect hash over the document keys of one bucket, with a
                     fingerprint, file, offset and length for each document
    ``files``        a small Parquet table: the id files in key order, with the ids before each and
                     their width

A key's bucket is its hash; the perfect hash gives its slot there without comparing keys, and the
stored fingerprint tells keys apart that the store doesn't hold.
"""

from __future__ import annotations

import io
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.files import open_store, unique_name
from tessera.llm.tokens import ID_BYTES, default_vocabulary, encoder
from tessera.session import fresh_dir
from tessera.sources import read_parquet_table

END_ID = 1
#: Keys per index file; about 4 MB each.
BUCKET_KEYS = 100_000
#: Ids of a file that one task reads in order, 16 MB.
READ_TOGETHER = 1 << 22
_SPREAD = np.uint64(0x9E3779B97F4A7C15)


class PerfectHash:
    """A minimal perfect hash over distinct 64-bit numbers: 0 to n-1, each once.

    Level by level, a number keeps its place in a bit array twice as long as the numbers left,
    if no other number has it; the rest go on to the next level.  A number's slot is the count of
    set bits before its place.
    """

    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels
        self.bits = np.concatenate(levels) if levels else np.zeros(0, bool)
        self.before = np.cumsum(self.bits, dtype=np.int64) - self.bits

    @staticmethod
    def _place(numbers: np.ndarray, level: int, size: int) -> np.ndarray:
        mixed = (numbers ^ (numbers >> np.uint64(29))) * (_SPREAD + np.uint64(2 * level))
        mixed = (mixed ^ (mixed >> np.uint64(32))) * _SPREAD
        return ((mixed >> np.uint64(32)) % np.uint64(size)).astype(np.int64)

    @classmethod
    def build(cls, numbers: np.ndarray) -> PerfectHash:
        levels = []
        while len(numbers):
            size = 2 * len(numbers) + 1
            place = cls._place(numbers, len(levels), size)
            alone = np.bincount(place, minlength=size) == 1
            levels.append(alone)
            numbers = numbers[~alone[place]]
        return cls(levels)

    def slots(self, numbers: np.ndarray) -> np.ndarray:
        """The slot of each number; -1 or any slot for numbers that weren't there when it was built."""
        slots, todo, base = np.full(len(numbers), -1, np.int64), np.arange(len(numbers)), 0
        for level, bits in enumerate(self.levels):
            place = self._place(numbers[todo], level, len(bits))
            hit = bits[place]
            slots[todo[hit]] = self.before[base + place[hit]]
            todo, base = todo[~hit], base + len(bits)
        return slots


def _hashes(key: str) -> tuple:
    """A key's number and its fingerprint; a null key is a key like others."""
    text = F.col(key).cast("string")
    return F.xxhash64(text, F.lit(1)), F.xxhash64(F.lit(2), text)


def write_store(docs: DataFrame, folder: str, key: str = "doc_id", text: str = "text", vocabulary: str | None = None,
                end_id: int = END_ID, shards: int | None = None, bucket_keys: int = BUCKET_KEYS) -> None:
    """Encode whole texts and write them in ascending key order, each followed by ``end_id``.

    Null keys come first; rows of equal keys keep separate entries.  A null text has only its end
    id.  An empty table gives a store without id files.
    """
    spark = docs.sparkSession
    path = vocabulary or default_vocabulary()
    end = end_id.to_bytes(ID_BYTES, "little")
    width = 2 if max(encoder(path).library.get_vocab_size(), end_id + 1) <= 1 << 16 else ID_BYTES

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, encode, at, out = TaskContext.get().partitionId(), encoder(path).encode, 0, None
        store, root = open_store(folder)
        name = unique_name("ids", part, ".bin")
        for batch in batches:
            if not batch.num_rows:
                continue
            if out is None:
                store.create_dir(root, recursive=True)
                out = store.open_output_stream(f"{root}/{name}")
            lengths = []
            for body in batch.column(2):
                ids = encode(body.as_py()) + end
                out.write(np.frombuffer(ids, "<u4").astype(f"<u{width}").tobytes())
                lengths.append(len(ids) // ID_BYTES)
            ends = at + np.cumsum(lengths)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([part] * len(lengths), pa.int32()),
                 pa.array([name] * len(lengths)), pa.array(ends - lengths, pa.int64()), pa.array(lengths, pa.int64())],
                names=["number", "fingerprint", "part", "file", "offset", "length"])
            at = int(ends[-1])
        if out is not None:
            out.close()

    shards = shards or int(spark.conf.get("spark.sql.shuffle.partitions"))
    entries = f"{folder}/entries"
    (docs.select(F.col(key).alias("_key"), F.col(text).alias("_text"))
         .repartitionByRange(shards, F.col("_key").asc_nulls_first())
         .sortWithinPartitions(F.col("_key").asc_nulls_first(), "_text")
         .select(*(c.alias(n) for c, n in zip(_hashes("_key"), ("number", "fingerprint"))), "_text")
         .mapInArrow(write, "number long, fingerprint long, part int, file string, offset long, length long")
         .write.parquet(entries))
    written = spark.read.parquet(entries)
    files = written.groupBy("part", "file").agg(F.sum("length").alias("n_ids"), F.count(F.lit(1)).alias("n_keys")).toPandas()
    files = files.sort_values("part", ignore_index=True)
    files["before"] = files["n_ids"].cumsum() - files["n_ids"]
    buckets = max(1, -(-int(files["n_keys"].sum()) // bucket_keys))
    files["buckets"], files["width"] = buckets, width
    numbered = {name: i for i, name in enumerate(files["file"])}

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_store(folder)
        if not (rows := [b for b in batches if b.num_rows]):
            return
        table = pa.Table.from_batches(rows)
        column = {c: table.column(c).to_numpy() for c in ("bucket", "number", "fingerprint", "offset", "length")}
        column["shard"] = np.array([numbered[f] for f in table.column("file").to_pylist()], np.int32)
        for bucket in np.unique(column["bucket"]):
            own = {k: v[column["bucket"] == bucket] for k, v in column.items()}
            keys, slot_of = np.unique(own["number"].view(np.uint64), return_inverse=True)
            perfect = PerfectHash.build(keys)
            slot = perfect.slots(keys)[slot_of]
            order = np.lexsort((own["offset"], own["shard"], slot))
            raw = io.BytesIO()
            np.savez(raw, sizes=[len(x) for x in perfect.levels], bits=np.packbits(perfect.bits),
                     first=np.searchsorted(slot[order], np.arange(len(keys) + 1)),
                     **{k: own[k][order] for k in ("fingerprint", "shard", "offset", "length")})
            final, own_try = f"{root}/index-{bucket:05d}.npz", unique_name("try", int(bucket), ".npz")
            with store.open_output_stream(f"{root}/{own_try}") as out:
                out.write(raw.getvalue())
            store.move(f"{root}/{own_try}", final)
            yield pa.RecordBatch.from_arrays([pa.array([int(bucket)], pa.int32())], names=["bucket"])

    (written.withColumn("bucket", F.pmod("number", F.lit(buckets)).cast("int")).drop("part")
            .repartition(buckets, "bucket").mapInArrow(index, "bucket int").write.parquet(f"{folder}/buckets"))
    schema = "part int, file string, n_ids long, n_keys long, before long, buckets int, width int"
    spark.createDataFrame(files.astype(object).values.tolist(), schema).coalesce(1).write.parquet(f"{folder}/files")


def read_store(keys: DataFrame, folder: str, key: str = "doc_id") -> DataFrame:
    """Look up each row's key: adds ``start``, ``n_tokens`` and ``ids`` (little-endian unsigned
    32-bit), a row for each document found.

    ``start`` counts the ids of all documents before it in the store.  Keys that the store doesn't
    hold give no row; pass each key once, or its documents come once for each time.
    """
    spark = keys.sparkSession
    files = spark.read.parquet(f"{folder}/files").orderBy("part").toPandas()
    kind = keys.schema[key].dataType.simpleString()
    if files.empty:
        return spark.createDataFrame([], f"`{key}` {kind}, start long, n_tokens long, ids binary")
    names, before, buckets = files["file"].tolist(), files["before"].to_numpy(np.int64), int(files["buckets"][0])
    width = int(files["width"][0])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_store(folder)
        loaded: dict[int, tuple] = {}
        for batch in batches:
            asked = batch.column("bucket").to_numpy()
            for bucket in np.unique(asked):
                if bucket not in loaded:
                    with store.open_input_file(f"{root}/index-{bucket:05d}.npz") as raw:
                        saved = dict(np.load(io.BytesIO(raw.read())))
                    bits = np.unpackbits(saved["bits"])[:saved["sizes"].sum()].astype(bool)
                    loaded = {bucket: (PerfectHash(np.split(bits, np.cumsum(saved["sizes"])[:-1])), saved)}
                perfect, saved = loaded[bucket]
                rows = np.flatnonzero(asked == bucket)
                slot = perfect.slots(batch.column("number").to_numpy()[rows].view(np.uint64))
                first, last = saved["first"][slot], saved["first"][slot + 1]
                last = np.where(slot < 0, first, last)
                each = np.repeat(np.arange(len(rows)), last - first)
                entry = np.arange(len(each)) - np.repeat(np.cumsum(last - first) - (last - first), last - first) + first[each]
                same = saved["fingerprint"][entry] == batch.column("fingerprint").to_numpy()[rows[each]]
                each, entry = each[same], entry[same]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(rows[each])), *(pa.array(saved[c][entry], t) for c, t in (
                        ("shard", pa.int32()), ("offset", pa.int64()), ("length", pa.int64())))],
                    names=[key, "shard", "offset", "length"])

    def load(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_store(folder)
        current, source = -1, None
        for batch in batches:
            found = []
            at = [batch.column(c).to_pylist() for c in ("shard", "offset", "length")]
            for shard, offset, length in zip(*at):
                if shard != current:
                    source, current = store.open_input_file(f"{root}/{names[shard]}"), shard
                ids = np.frombuffer(source.read_at(length * width, offset * width), f"<u{width}")
                found.append(ids.astype("<u4").tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(before[np.array(at[0], np.int64)] + np.array(at[1], np.int64), pa.int64()),
                 batch.column("length"), pa.array(found, pa.binary())], names=[key, "start", "n_tokens", "ids"])

    number, fingerprint = _hashes(key)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (keys.select(F.col(key), number.alias("number"), fingerprint.alias("fingerprint"))
                .withColumn("bucket", F.pmod("number", F.lit(buckets)).cast("int"))
                .repartition(parts, "bucket").sortWithinPartitions("bucket")
                .mapInArrow(find, f"`{key}` {kind}, shard int, offset long, length long")
                .repartition(parts, "shard", F.floor(F.col("offset") / READ_TOGETHER)).sortWithinPartitions("shard", "offset")
                .mapInArrow(load, f"`{key}` {kind}, start long, n_tokens long, ids binary"))


def stored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write all of ``documents`` to a store, then read every one back by its key."""
    docs = read_parquet_table(spark, folder, "documents")
    store = fresh_dir(spark, "token-store")
    write_store(docs, store)
    found = read_store(docs.select("doc_id").distinct(), store)
    return found.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
