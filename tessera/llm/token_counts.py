"""Token counts of whole texts, without making their ids.

In a vocabulary whose pieces have white space only in front, no piece reaches from one word into the
next.  A text is then a bag of pre-tokens, and its number of tokens is the sum of theirs.  Each
distinct pre-token of the corpus is given to the ``sentencepiece`` library once; documents send only
how often they hold each pre-token, and joining the two gives the totals.

The most frequent pre-tokens, a bounded number, are known to every task, which sums them on the spot;
only the others go through the join.  For a vocabulary with other pieces, a whole text is one pre-token.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import sentencepiece
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from tessera.session import fresh_dir
from tessera.sources import read_parquet_table

MODEL = "piece_bpe_32k.model"
LIMIT = 4096
#: Pre-tokens that every task knows: at most so many, each with a key of at most KEY_CHARS characters.
KNOWN = 100_000
KEY_CHARS = 40
#: Distinct pre-tokens that a task counts before it passes them on.
TALLY = 400_000
ROWS_OUT = 50_000
_MARK = "▁"  # how the library writes a space
_UNIT = re.compile(r" ( *[^ \n]*)|(\n[^ \n]*)")


class PieceCounter:
    """Cuts texts into pre-tokens and counts the pieces of a pre-token.

    A pre-token is written without its first space; one that starts with a line break had none.
    """

    def __init__(self, path: str):
        self.library = sentencepiece.SentencePieceProcessor(model_file=path)
        model = sentencepiece_model_pb2.ModelProto.FromString(self.library.serialized_model_proto())
        rules, texts = model.normalizer_spec, [p.piece for p in model.pieces if p.type == p.NORMAL]
        self.cuts = (model.trainer_spec.model_type == model.trainer_spec.BPE and not rules.precompiled_charsmap
                     and rules.add_dummy_prefix and rules.escape_whitespaces and not rules.remove_extra_whitespaces
                     and not model.trainer_spec.treat_whitespace_as_suffix
                     and not any(p.type == p.USER_DEFINED for p in model.pieces)
                     and not any("\n" in t or _MARK in t.lstrip(_MARK) for t in texts))

    def units(self, text: str | None) -> list[str]:
        if not text:
            return []
        if not self.cuts:
            return [text]
        text = text.replace(_MARK, " ")
        if text[0] == " " or "  " in text:
            return [a or b for a, b in _UNIT.findall(" " + text)]
        return text.replace("\n", " \n").split(" ")

    def pieces(self, units: list[str]) -> list[int]:
        if not self.cuts:
            return [len(ids) for ids in self.library.encode(units, num_threads=1)]
        # The library puts a space in front of every text: the pre-token's own, or one piece too many.
        return [len(ids) - (u[:1] == "\n") if u else 1
                for u, ids in zip(units, self.library.encode(units, num_threads=1))]


@lru_cache(maxsize=2)
def piece_counter(path: str) -> PieceCounter:
    """One per worker process and model file."""
    return PieceCounter(path)


def default_model() -> str:
    """The model file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL)


def _short(unit: str) -> str:
    """The key of a pre-token: itself, or a digest if it is long; no pre-token has a space after a line break."""
    return unit if len(unit) <= KEY_CHARS else "\n " + xxhash.xxh3_128_hexdigest(unit.encode())


def distinct_units(texts: DataFrame, model: str) -> DataFrame:
    """The pre-tokens of a column of texts: ``unit``, its key ``short``, ``n`` occurrences and ``pieces``."""

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        units, found = piece_counter(model).units, Counter()

        def out() -> pa.RecordBatch:
            batch = pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], names=["unit", "n"])
            found.clear()
            return batch

        for batch in batches:
            for text in batch.column(0):
                found.update(units(text.as_py()))
                if len(found) >= TALLY:
                    yield out()
        yield out()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units = batch.column(0).to_pylist()
            yield pa.RecordBatch.from_arrays(
                [pa.array(map(_short, units), pa.string()), batch.column(1), pa.array(piece_counter(model).pieces(units), pa.int64())],
                names=["short", "n", "pieces"])

    counts = texts.mapInArrow(tally, "unit string, n long").groupBy("unit").agg(F.sum("n").alias("n"))
    return counts.mapInArrow(count, "short string, n long, pieces long")


def _frequent(pieces: DataFrame, most: int) -> DataFrame:
    """The pre-tokens above the least frequency at which there are at most so many."""
    level = F.floor(F.log2("n") * 8).cast("int")
    sizes = pieces.groupBy(level.alias("level")).agg(F.count(F.lit(1)).alias("size")).collect()  # a few hundred levels
    total, least = 0, None
    for row in sorted(sizes, reverse=True):
        total += row.size
        if total > most:
            break
        least = row.level
    return pieces.where(level >= least if least is not None else F.lit(False)).select("short", "pieces")


def count_tokens(docs: DataFrame, key: str = "doc_id", text: str = "text", model: str | None = None, known: int = KNOWN) -> DataFrame:
    """Per row of ``docs``: its key, ``n_bytes`` of UTF-8 and ``n_tokens`` of its whole text.

    Counts are those of the library's ``encode`` without begin and end marks; strings like ``</s>``
    in a text are ordinary text.  A null or empty text has none.  Null and repeated keys, and equal
    rows, keep a row each.  Other columns of ``docs`` are neither read nor returned.
    """
    spark, path = docs.sparkSession, model or default_model()
    texts = docs.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text"))
    folder = fresh_dir(spark, "pre-tokens")
    distinct_units(texts.select("text"), path).write.parquet(folder)
    pieces = spark.read.parquet(folder)
    frequent = _frequent(pieces, known).toPandas()
    at_hand = dict(zip(frequent["short"], frequent["pieces"].tolist()))
    names = ["key", "body", "short", "n", "n_bytes"]

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row for each document with the sum of its known pre-tokens, and one for each other pre-token."""
        units = piece_counter(path).units

        def out(keys: pa.Array, rows: list[tuple]) -> pa.RecordBatch:
            at, *rest = zip(*rows)
            kinds = pa.int64(), pa.string(), pa.int64(), pa.int64()
            return pa.RecordBatch.from_arrays([keys.take(pa.array(at)), *map(pa.array, rest, kinds)], names=names)

        for batch in batches:
            rows = []
            for at, value in enumerate(batch.column(1)):
                body = value.as_py() or ""
                data = body.encode()
                digest, total = xxhash.xxh3_64_intdigest(data) >> 1, 0
                for unit, n in Counter(units(body)).items():
                    short = _short(unit)
                    one = at_hand.get(short)
                    if one is None:
                        rows.append((at, digest, short, n, None))
                    else:
                        total += n * one
                # This row's own key matches no pre-token and spreads such rows over all tasks.
                rows.append((at, digest, f"\n  {digest}", total, len(data)))
                if len(rows) >= ROWS_OUT:
                    yield out(batch.column(0), rows)
                    rows = []
            if rows:
                yield out(batch.column(0), rows)

    kind = texts.schema["key"].dataType.simpleString()
    parts = texts.mapInArrow(frequencies, f"key {kind}, body long, short string, n long, n_bytes long")
    sums = (parts.join(pieces.select("short", "pieces"), "short", "left").groupBy("key", "body")
            .agg(F.sum(F.col("n") * F.coalesce("pieces", F.lit(1))).alias("total"), F.max("n_bytes").alias("n_bytes"),
                 F.count("n_bytes").alias("copies")))
    return sums.select(F.col("key").alias(key), "n_bytes", F.expr("total div copies").alias("n_tokens"),
                       F.explode(F.expr("sequence(1L, copies)")).alias("copy")).drop("copy")


def documents_over_limit(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of all ``documents``, and whether a text is longer than a model's context."""
    counts = count_tokens(read_parquet_table(spark, folder, "documents"))
    return counts.withColumn("over_limit", F.col("n_tokens") > LIMIT)
