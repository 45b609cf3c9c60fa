"""A quality classifier: logistic regression over hashed word n-grams.

Features are single tokens and pairs of neighbours, hashed into a fixed number of weights; a token
is a run of letters and digits or a run of symbols, and a pair of equal tokens is one feature
whatever the token, so that stuttering texts look alike.  Training is online, one document after the
other, by follow-the-regularised-leader updates, which keep rare weights at zero.  A score is the
sparse dot product of a document's features and the weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.columns import free_name
from tessera.llm.language import fold_of
from tessera.llm.words import SPACE, as_bytes, mix, span_hashes
from tessera.sources import read_parquet_table

BITS = 18
#: Labelled documents that one task learns from, in order; drawn by a hash of their ids.
MAX_TRAINING_DOCS = 10_000
PASSES = 4
ALPHA, BETA, L1, L2 = 0.5, 1.0, 0.02, 0.001
THRESHOLD = 0.3
_SYMBOL = np.zeros(256, np.int8)
_SYMBOL[[i for i in range(33, 127) if not chr(i).isalnum()]] = 1
_KIND = np.where(SPACE, 2, _SYMBOL).astype(np.int8)


def features(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct feature numbers of a text and their values; number 0 is always there with value 1."""
    kind = _KIND[data]
    starts = np.flatnonzero(np.diff(kind, prepend=np.int8(-1)))
    ends = np.r_[starts[1:], len(data)]
    word = kind[starts] != 2
    tokens = span_hashes(data, starts[word], ends[word])
    pairs = np.where(tokens[1:] == tokens[:-1], np.uint64(1), tokens[1:] * np.uint64(3) + tokens[:-1])
    found, n = np.unique(mix(np.r_[tokens, pairs]) >> np.uint64(64 - BITS), return_counts=True)
    numbers = np.r_[0, found.astype(np.int64) + 1]
    return numbers, np.r_[1.0, 4 * n / max(len(tokens), 1)]


def weights_of(z: np.ndarray, n: np.ndarray) -> np.ndarray:
    """The weights that the updates so far lead to."""
    return np.where(np.abs(z) <= L1, 0, (np.sign(z) * L1 - z) / ((BETA + np.sqrt(n)) / ALPHA + L2))


def probability(margin: float) -> float:
    return float(1 / (1 + np.exp(-np.clip(margin, -35, 35))))


def train(docs: DataFrame, label: str, key: str = "doc_id", text: str = "text", max_docs: int = MAX_TRAINING_DOCS) -> np.ndarray:
    """Learn weights from rows with a 0 or 1 in ``label``; other rows teach nothing.

    At most about ``max_docs`` whole documents are used.  Without rows all weights are 0 and every
    score is one half.
    """
    known = docs.where(F.col(label).isin(0, 1)).select(key, label, text)
    total = known.select(label).count()
    if total > max_docs:
        known = known.where(F.pmod(F.xxhash64(key), F.lit(1 << 20)) < int(max_docs / total * (1 << 20)))

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        z, n = np.zeros((1 << BITS) + 1), np.zeros((1 << BITS) + 1)
        seen = [(*features(as_bytes(x)), int(y)) for b in batches for y, x in zip(b.column(0).to_pylist(), b.column(1))]
        for _ in range(PASSES):
            for at, value, y in seen:
                weight = weights_of(z[at], n[at])
                gradient = (probability(weight @ value) - y) * value
                square = gradient * gradient
                z[at] += gradient - (np.sqrt(n[at] + square) - np.sqrt(n[at])) / ALPHA * weight
                n[at] += square
        weight = weights_of(z, n)
        found = np.flatnonzero(weight)
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.int32()), pa.array(weight[found])], names=["feature", "weight"])

    learned = (known.repartition(1).sortWithinPartitions(F.xxhash64(F.lit(1), key), text)
                    .select(F.col(label).cast("int"), text).mapInArrow(learn, "feature int, weight double").toPandas())
    weights = np.zeros((1 << BITS) + 1)
    weights[learned["feature"].to_numpy(np.int64)] = learned["weight"].to_numpy()
    return weights


def score(docs: DataFrame, weights: np.ndarray, text: str = "text") -> DataFrame:
    """Adds ``score``, the probability of label 1, for whole texts; null texts count as empty.

    An own column of that name is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(weights)
    kept = [c for c in docs.columns if c != "score"]
    body_column = free_name(docs, "_text")

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = []
            for body in batch.column(body_column):
                at, value = features(as_bytes(body))
                scores.append(probability(shared.value[at] @ value))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(scores, pa.float64())], names=[*kept, "score"])

    schema = ", ".join([*(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in kept), "score double"])
    return docs.select(*(F.col(f"`{c}`") for c in kept), F.col(text).alias(body_column)).mapInArrow(rate, schema)


def documents_by_quality_score(spark: SparkSession, folder: str) -> DataFrame:
    """Score all ``documents``; a fifth of the labelled ones is held out from training."""
    docs = read_parquet_table(spark, folder, "documents").select("doc_id", "text").withColumn("held_out", fold_of("doc_id", 5) == 0)
    labels = (read_parquet_table(spark, folder, "labels").where(F.col("doc_id").isNotNull() & (fold_of("doc_id", 5) != 0))
              .groupBy("doc_id").agg(F.min("quality").alias("quality")))
    weights = train(labelled(docs, labels), "quality")
    scored = score(docs, weights).drop("text")
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def labelled(docs: DataFrame, labels: DataFrame, max_docs: int = MAX_TRAINING_DOCS) -> DataFrame:
    """Documents with their labels, for a bounded number of labels drawn by a hash of their ids."""
    known = labels.where(F.col("quality").isNotNull())
    total = known.count()
    if total > max_docs:
        known = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(max_docs / total * (1 << 20)))
    return docs.join(F.broadcast(known), "doc_id")
