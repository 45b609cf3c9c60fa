"""Web archives in seekable Zstandard bundles.

A bundle is a WARC file whose records are independent Zstandard frames, followed by a seek table in
a skippable frame, as the public seekable format describes: any reader can decompress the whole
file, and one that knows the table can start at any frame.  The archive's catalog maps each record
identifier to its bundle, frame and the record's offset within the frame's content.

Records with equal payloads are stored once: the others are ``revisit`` records that refer to it.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.files import open_store, unique_name
from tessera.session import fresh_dir
from tessera.sources import read_parquet_table

#: Shorter payloads are always stored: a revisit record would not be smaller.
LEAST_SHARED = 100
#: Content of a frame, and of a bundle, after which the next one begins.
FRAME_BYTES = 256 << 10
BUNDLE_BYTES = 1 << 30
_SKIPPABLE, _SEEKABLE = 0x184D2A5E, 0x8F92EAB1


def record(page_id: object, url: str | None, payload: bytes, digest: str, refers_to: object) -> bytes:
    """One WARC record; a revisit has no payload of its own."""
    kind = "response" if refers_to is None else "revisit"
    head = [("WARC-Type", kind), ("WARC-Record-ID", f"<urn:page:{page_id}>"),
            ("WARC-Target-URI", (url or "").replace("\r", "%0D").replace("\n", "%0A")),
            ("WARC-Payload-Digest", f"sha256:{digest}"), ("X-Payload-Length", str(len(payload)))]
    if refers_to is not None:
        head += [("WARC-Refers-To", f"<urn:page:{refers_to}>"),
                 ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")]
        payload = b""
    head += [("Content-Length", str(len(payload)))]
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head).encode() + b"\r\n" + payload + b"\r\n\r\n"


def parse(content: bytes, at: int) -> tuple[dict[str, str], bytes, int]:
    """The record that begins at an offset: its headers, its payload, and where the next one begins."""
    end = content.index(b"\r\n\r\n", at)
    head = dict(line.split(": ", 1) for line in content[at:end].decode().split("\r\n")[1:])
    begin = end + 4
    return head, content[begin:begin + int(head["Content-Length"])], begin + int(head["Content-Length"]) + 4


class BundleWriter:
    """Writes frames to one bundle and ends it with the seek table."""

    def __init__(self, store: object, root: str, name: str):
        store.create_dir(root, recursive=True)
        self.out, self.name = store.open_output_stream(f"{root}/{name}", compression=None), name
        self.packer, self.frames, self.content, self.written = zstandard.ZstdCompressor(level=3), [], bytearray(), 0

    def add(self, data: bytes) -> tuple[int, int]:
        """Append a record; returns its frame and its offset there."""
        if len(self.content) >= FRAME_BYTES:
            self._end_frame()
        place = len(self.frames), len(self.content)
        self.content += data
        self.written += len(data)
        return place

    def _end_frame(self) -> None:
        packed = self.packer.compress(bytes(self.content))
        self.out.write(packed)
        self.frames.append((len(packed), len(self.content)))
        self.content.clear()

    def close(self) -> None:
        self._end_frame()
        table = b"".join(struct.pack("<II", *x) for x in self.frames) + struct.pack("<IBI", len(self.frames), 0, _SEEKABLE)
        self.out.write(struct.pack("<II", _SKIPPABLE, len(table)) + table)
        self.out.close()


class BundleReader:
    """Reads single frames of a bundle by its seek table."""

    def __init__(self, store: object, path: str):
        self.file = store.open_input_file(path)
        size = self.file.size()
        n, _, magic = struct.unpack("<IBI", self.file.read_at(9, size - 9))
        if magic != _SEEKABLE:
            raise ValueError(f"{path} has no seek table")
        table = self.file.read_at(8 * n, size - 9 - 8 * n)
        self.frames, at = [], 0
        for packed, content in struct.iter_unpack("<II", table):
            self.frames.append((at, packed, content))
            at += packed

    def frame(self, number: int) -> bytes:
        at, packed, content = self.frames[number]
        return zstandard.ZstdDecompressor().decompress(self.file.read_at(packed, at), max_output_size=content)


def write_archive(pages: DataFrame, folder: str, least_shared: int = LEAST_SHARED) -> DataFrame:
    """Archive whole pages (``page_id``, ``url``, ``html``); returns the catalog, also kept in the folder.

    Of the pages with one payload of at least ``least_shared`` bytes, that with the smallest id is
    stored and the others refer to it; copies of that very row are stored too.  A null ``html`` is an
    empty payload.  Catalog: ``page_id, bundle, frame, offset``.
    """
    spark = pages.sparkSession
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", payload.alias("payload")).withColumn("digest", F.sha2("payload", 256))
    # Only payloads that occur more than once need an original, so this table stays narrow and short.
    shared = (rows.where(F.octet_length("payload") >= least_shared).groupBy("digest")
                  .agg(F.min("page_id").alias("original"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"))
    refers = F.when(F.col("page_id") != F.col("original"), F.col("original"))
    linked = rows.join(shared, "digest", "left").select("page_id", "url", "payload", "digest", refers.alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_store(folder)
        part, bundle = TaskContext.get().partitionId(), None
        for batch in batches:
            places = []
            for row in zip(*(batch.column(c).to_pylist() for c in ("page_id", "url", "payload", "digest", "refers_to"))):
                if bundle is not None and bundle.written >= BUNDLE_BYTES:
                    bundle.close()
                    bundle = None
                bundle = bundle or BundleWriter(store, root, unique_name("pages", part, ".warc.zst"))
                places.append((bundle.name, *bundle.add(record(*row))))
            names, frames, offsets = zip(*places) if places else ((), (), ())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names, pa.string()), pa.array(frames, pa.int32()),
                                              pa.array(offsets, pa.int64())], names=["page_id", "bundle", "frame", "offset"])
        if bundle is not None:
            bundle.close()

    linked.mapInArrow(write, "page_id long, bundle string, frame int, offset long").write.parquet(f"{folder}/catalog")
    return spark.read.parquet(f"{folder}/catalog")


def read_records(catalog: DataFrame, folder: str) -> DataFrame:
    """Fetch the records that a catalog's rows point to, each frame once.

    Returns ``page_id, url, record_type, payload_bytes, payload_digest, refers_to, payload``.  The
    digest of a stored payload is computed from what was read and must agree with its header.
    """
    def number(urn: str | None) -> int | None:
        return None if urn in (None, "<urn:page:None>") else int(urn[10:-1])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_store(folder)
        reader, opened, at, content = None, None, None, b""
        for batch in batches:
            rows = []
            for bundle, frame, offset in zip(*(batch.column(c).to_pylist() for c in ("bundle", "frame", "offset"))):
                if bundle != opened:
                    reader, opened, at = BundleReader(store, f"{root}/{bundle}"), bundle, None
                if frame != at:
                    content, at = reader.frame(frame), frame
                head, payload, _ = parse(content, offset)
                stored = head["WARC-Type"] == "response"
                digest = head["WARC-Payload-Digest"].removeprefix("sha256:")
                if stored and hashlib.sha256(payload).hexdigest() != digest:
                    raise ValueError(f"{bundle}, frame {frame}: the payload at {offset} doesn't have its digest")
                rows.append((number(head["WARC-Record-ID"]), head["WARC-Target-URI"], head["WARC-Type"], int(head["X-Payload-Length"]),
                             digest, number(head.get("WARC-Refers-To")), payload if stored else None))
            columns = zip(*rows) if rows else [()] * len(schema)
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("payload_bytes", pa.int64()),
                        ("payload_digest", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary())])
    parts = int(catalog.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (catalog.repartition(parts, "bundle", F.floor(F.col("frame") / 64)).sortWithinPartitions("bundle", "frame", "offset")
                   .mapInArrow(read, "page_id long, url string, record_type string, payload_bytes long, payload_digest string, "
                                     "refers_to long, payload binary"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all ``pages``, then read every record back from the bundles."""
    archive = fresh_dir(spark, "archive")
    catalog = write_archive(read_parquet_table(spark, folder, "pages"), archive)
    return read_records(catalog, archive).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
