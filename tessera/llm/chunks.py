"""BPE encoding with content-defined chunks.

A rolling hash over the bytes cuts texts into chunks.  Where a cut falls depends only on the bytes
right before it, so a passage that many documents share gives the same chunks in all of them, and
such a chunk is encoded once by each worker process, whatever documents it then works on.

A cut can fall inside a word, where the ids on both sides are wrong.  A chunk's ids are therefore
used only between two white spaces at which its own encoding splits: the text before the first and
after the last is encoded again, and the search goes on to the next white space until the ids
agree.  The loose ends of neighbours are joined and encoded together.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.columns import free_name
from tessera.llm.tokens import ID_BYTES, WordEncoder, default_vocabulary, encoder
from tessera.llm.words import mix
from tessera.sources import read_parquet_table

#: Bytes of a chunk: the mean between two cuts, and the least.
MEAN_BYTES, LEAST_BYTES = 2048, 256
#: Ids of chunks that a worker process keeps; the oldest go first.
KEPT_BYTES = 48 << 20
#: Rows that leave a task together.
ROWS_OUT = 512
_GEAR = mix(np.arange(1, 257, dtype=np.uint64)).astype(np.uint32)
_BREAK = re.compile(r"(?<=\S)\s")


class Chunk(NamedTuple):
    """The ids of a chunk's inside, and the text on both sides of it that has to be encoded again."""

    head: str
    ids: bytes | None
    tail: str

    def size(self) -> int:
        return len(self.head) + len(self.ids or b"") + len(self.tail)


def cuts(data: bytes) -> list[int]:
    """Where to cut a text's UTF-8 bytes, its end included; never inside a character."""
    letters = np.frombuffer(data, np.uint8)
    rolling = _GEAR[letters]
    for width in (1, 2, 4, 8):  # each step doubles the bytes that a position's hash depends on
        rolling[width:] += rolling[:-width] << np.uint32(width)
    found, last = [], 0
    for at in (np.flatnonzero(rolling >> np.uint32(16) & np.uint32(MEAN_BYTES - 1) == 0) + 1).tolist():
        while at < len(data) and data[at] & 0xC0 == 0x80:
            at += 1
        if at - last >= LEAST_BYTES and at < len(data):
            found.append(at)
            last = at
    return [*found, len(data)]


class ChunkEncoder:
    """Encodes texts chunk by chunk, with the result that encoding them whole would give."""

    def __init__(self, words: WordEncoder, kept_bytes: int = KEPT_BYTES):
        self.encode_whole, self.room = words.encode, kept_bytes
        self.known: dict[bytes, Chunk] = {}
        self.reused = 0

    def _chunk(self, text: str) -> Chunk:
        ids = self.encode_whole(text)
        breaks = [m.start() for m in _BREAK.finditer(text)]
        first = next((b for b in breaks if ids.startswith(self.encode_whole(text[:b]))), None)
        last = next((b for b in reversed(breaks) if ids.endswith(self.encode_whole(text[b:]))), None)
        if first is None or last is None or first >= last:
            return Chunk(text, None, "")
        head, tail = text[:first], text[last:]
        return Chunk(head, ids[len(self.encode_whole(head)):len(ids) - len(self.encode_whole(tail))], tail)

    def encode(self, text: str | None) -> bytes:
        if not text:
            return b""
        data, begin, loose, out = text.encode(), 0, "", []
        for end in cuts(data):
            part, begin = data[begin:end], end
            key = xxhash.xxh3_128_digest(part)
            chunk = self.known.get(key)
            if chunk is None:
                chunk = self.known[key] = self._chunk(part.decode())
                self.room -= chunk.size()
                while self.room < 0 and len(self.known) > 1:
                    self.room += self.known.pop(next(iter(self.known))).size()
            else:
                self.reused += 1
            loose += chunk.head
            if chunk.ids is not None:
                out += self.encode_whole(loose), chunk.ids
                loose = chunk.tail
        return b"".join([*out, self.encode_whole(loose)])


@lru_cache(maxsize=2)
def chunk_encoder(path: str) -> ChunkEncoder:
    return ChunkEncoder(encoder(path))


def encode_documents(docs: DataFrame, text: str = "text", vocabulary: str | None = None, decode: bool = False) -> DataFrame:
    """Adds ``ids``, the token ids of whole texts as little-endian unsigned 32-bit integers.

    With ``decode``, also ``decoded``, the text that these ids stand for.  A null text has no ids.
    All rows and other columns are kept; own columns of those names are replaced.
    """
    path = vocabulary or default_vocabulary()
    new = ["ids", "decoded"][:1 + decode]
    kept = [c for c in docs.columns if c not in new]
    body_column = free_name(docs, "_text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks, words = chunk_encoder(path), encoder(path)
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_OUT):
                rows = batch.slice(at, ROWS_OUT)
                ids = [chunks.encode(x) for x in rows.column(body_column).to_pylist()]
                made = [pa.array(ids, pa.binary())] + ([pa.array(map(words.decode, ids), pa.string())] if decode else [])
                yield pa.RecordBatch.from_arrays([*(rows.column(c) for c in kept), *made], names=[*kept, *new])

    schema = ", ".join([*(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in kept), "ids binary", "decoded string"][:len(kept) + len(new)])
    return docs.select(*(F.col(f"`{c}`") for c in kept), F.col(text).alias(body_column)).mapInArrow(run, schema)


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Encode all ``documents`` and decode them again; digests of both."""
    docs = read_parquet_table(spark, folder, "documents")
    coded = encode_documents(docs.select("doc_id", F.col("text").alias("body")), "body", decode=True)
    return coded.select("doc_id", (F.octet_length("ids") / ID_BYTES).cast("long").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
