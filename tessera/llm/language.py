"""Language identification by prediction by partial matching.

For each language a tree of byte contexts up to three bytes long holds how often each byte followed
each context.  A byte costs ``-log2 p`` bits under the longest context that has seen it; each
shorter step before that costs an escape (method C: a context with T occurrences of q different
bytes escapes with probability q / (T + q)).  The counts are frozen after training, so the cost of a
byte depends on it and the three before it only.  The tables hold the contexts that occur, so a model's
size follows its training texts.  A text's language is the one that codes it in the fewest bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.columns import free_name, set_aside
from tessera.llm.words import as_bytes
from tessera.sources import read_parquet_table

ORDER = 3
#: Bytes that are scored at a time; each takes about 60 bytes of memory meanwhile.
BLOCK = 1 << 18
#: Labelled documents that the statistics are taken from, drawn by a hash of their texts, with an equal
#: share for each language.
MAX_TRAINING_DOCS = 20_000
#: No prediction: the text is null or has no letter.
UNKNOWN = "und"
#: A document whose language is less certain than this isn't in a known language.
LEAST_CERTAIN = 0.5
#: So many bits per byte more than usual in its language, and a document is noise or in a language that
#: was not learned.  Short texts vary more, by the second number over the root of their bytes.
MOST_OVER = 3.0
MOST_OVER_SHORT = 8.0


class ContextTree:
    """The costs of bytes after contexts of up to ORDER bytes, for one language."""

    def __init__(self, codes: np.ndarray, counts: np.ndarray):
        self.levels = []
        for order in range(ORDER + 1):
            seen, which = np.unique(codes & np.uint32(256 ** (order + 1) - 1), return_inverse=True)
            n = np.bincount(which, counts)
            contexts, of = np.unique(seen >> np.uint32(8), return_inverse=True)
            total, kinds = np.bincount(of, n), np.bincount(of)
            self.levels.append((seen, -np.log2(n / (total + kinds)[of]), contexts, -np.log2(kinds / (total + kinds))))

    def bits(self, codes: np.ndarray) -> np.ndarray:
        """The cost of each code's last byte after the three before it."""
        costs, left = np.zeros(len(codes)), np.arange(len(codes))
        for order in range(ORDER, -1, -1):
            seen, likely, contexts, escape = self.levels[order]
            wanted = codes[left] & np.uint32(256 ** (order + 1) - 1)
            at = np.minimum(np.searchsorted(seen, wanted), len(seen) - 1)
            known = seen[at] == wanted
            costs[left[known]] += likely[at[known]]
            left, context = left[~known], wanted[~known] >> np.uint32(8)
            at = np.minimum(np.searchsorted(contexts, context), len(contexts) - 1)
            costs[left] += np.where(contexts[at] == context, escape[at], 0)
        costs[left] += 8
        return costs


@dataclass
class LanguageModel:
    languages: list[str]
    trees: list[ContextTree]

    def code_lengths(self, texts: list[np.ndarray]) -> np.ndarray:
        """Bits that each language (a column) needs for each whole text, as if it followed a line break."""
        lengths = np.zeros((len(texts), len(self.trees)))
        for rows, starts, codes in blocks(texts):
            distinct, which = np.unique(codes, return_inverse=True)
            for i, tree in enumerate(self.trees):
                np.add.at(lengths[:, i], rows, np.add.reduceat(tree.bits(distinct)[which], starts))
        return lengths


def grams(data: np.ndarray, before: np.ndarray) -> np.ndarray:
    """Each byte with the ORDER bytes before it, as one number."""
    every = np.concatenate([before, data]).astype(np.uint32)
    code = every[:len(data)].copy()
    for i in range(1, ORDER + 1):
        code = code << np.uint32(8) | every[i:i + len(data)]
    return code


def blocks(texts: list[np.ndarray]) -> Iterator[tuple[list[int], list[int], np.ndarray]]:
    """The texts' grams, about BLOCK at a time: rows, where each row's part starts, and the grams."""
    rows, starts, parts, size = [], [], [], 0
    for row, data in enumerate(texts):
        for at in range(0, len(data), BLOCK):
            before = data[at - ORDER:at] if at else np.full(ORDER, 10, np.uint8)
            rows.append(row)
            starts.append(size)
            parts.append(grams(data[at:at + BLOCK], before))
            size += len(parts[-1])
            if size >= BLOCK:
                yield rows, starts, np.concatenate(parts)
                rows, starts, parts, size = [], [], [], 0
    if rows:
        yield rows, starts, np.concatenate(parts)


def train(docs: DataFrame, text: str = "text", language: str = "lang", max_docs: int = MAX_TRAINING_DOCS) -> LanguageModel:
    """Count contexts in labelled texts; rows with a null text or language teach nothing.

    At most about ``max_docs`` different texts are used, whole, with an equal share for each language, so
    neither copies nor frequent languages push others out.  Case is ignored.  Without any labelled text
    the model has no language, and every prediction is UNKNOWN.
    """
    known = docs.select(F.col(language).cast("string").alias("lang"), F.col(text).alias("text")).where("text <> '' and lang is not null")
    per_language = {r[0]: r[1] for r in known.groupBy("lang").count().collect()}
    languages = sorted(per_language)
    if not languages:
        return LanguageModel([], [])
    share = max_docs / len(languages)
    drawn = F.create_map(*(F.lit(x) for name, n in per_language.items() for x in (name, int(min(1, share / n) * (1 << 20)))))
    sample = known.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < drawn[F.col("lang")]).distinct()

    def count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = np.array(batch.column(0).to_pylist(), object)
            for name in set(names):
                texts = [as_bytes(batch.column(1)[int(i)]) for i in np.flatnonzero(names == name)]
                for _, _, codes in blocks(texts):
                    found, n = np.unique(codes, return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array([name] * len(found), pa.string()), pa.array(found.astype(np.int64)),
                                                      pa.array(n.astype(np.int64))], names=["lang", "gram", "n"])

    counted = (sample.select("lang", F.lower("text").alias("text")).mapInArrow(count_grams, "lang string, gram long, n long")
                     .groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas())
    trees = {name: ContextTree(own["gram"].to_numpy().astype(np.uint32), own["n"].to_numpy()) for name, own in counted.groupby("lang")}
    return LanguageModel(sorted(trees), [trees[name] for name in sorted(trees)])


def predict(docs: DataFrame, model: LanguageModel, text: str = "text", with_bits: bool = False) -> DataFrame:
    """Adds ``lang_pred`` and ``score``, the probability of that language if all are as likely before.

    A text that is null or has no letter gets UNKNOWN and 0.  All rows and columns are kept, but
    own columns of the added names are replaced.
    ``with_bits`` also adds ``n_bytes`` and ``bits``, the bits per byte under that language; both are
    null without a prediction.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    added = {"lang_pred": "string", "score": "double"} | ({"n_bytes": "long", "bits": "double"} if with_bits else {})
    kept = [c for c in docs.columns if c not in added]
    lowered = free_name(docs, "_lowered")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            bodies = batch.column(lowered)
            rated = np.flatnonzero(bodies.is_valid().to_numpy(zero_copy_only=False)) if known.languages else []
            texts = [as_bytes(bodies[int(i)]) for i in rated]
            best, sure, sizes, bits = ([x] * len(bodies) for x in (UNKNOWN, 0.0, None, None))
            for i, data, lengths in zip(rated, texts, known.code_lengths(texts)):
                least = int(lengths.argmin())
                best[i] = known.languages[least]
                sure[i] = float(1 / np.exp2(np.maximum(lengths[least] - lengths, -1000)).sum())
                sizes[i], bits[i] = len(data), float(lengths[least] / len(data))
            found = [pa.array(best, pa.string()), pa.array(sure, pa.float64())]
            if with_bits:
                found += [pa.array(sizes, pa.int64()), pa.array(bits, pa.float64())]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *found], names=[*kept, *added])

    schema = ", ".join([*(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in kept), *(f"{c} {kind}" for c, kind in added.items())])
    lettered = F.when(F.col(text).rlike(r"\p{L}"), F.lower(text))
    return docs.select(*(F.col(f"`{c}`") for c in kept), lettered.alias(lowered)).mapInArrow(score, schema)


def usual_bits(docs: DataFrame, model: LanguageModel, text: str = "text", language: str = "lang") -> DataFrame:
    """``lang_pred, usual``: the median bits per byte of labelled texts that the model recognises, for each language.

    Texts that the model was trained on cost less than others, so ``docs`` should be held out.
    """
    known = predict(docs.select(text, language), model, text, with_bits=True).where(F.col("lang_pred") == F.col(language))
    return known.groupBy("lang_pred").agg(F.percentile_approx("bits", 0.5).alias("usual"))


def in_known_language(docs: DataFrame, text: str = "text", language: str = "lang") -> DataFrame:
    """The rows whose text is in one of the languages that ``docs`` names; missing languages are filled in.

    Null and letterless texts go, as do noise and texts in other languages.  Other columns are kept.
    """
    docs, all_columns = set_aside(docs, [text, language])
    held_out = fold_of(text, 8) == 0
    model = train(docs.where(~held_out), text, language)
    usual = F.broadcast(usual_bits(docs.where(held_out), model, text, language))
    found = predict(docs, model, text, with_bits=True).join(usual, "lang_pred", "left")
    most = F.col("usual") + MOST_OVER + MOST_OVER_SHORT / F.sqrt("n_bytes")
    kept = found.where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= LEAST_CERTAIN) & F.coalesce(F.col("bits") <= most, F.lit(True)))
    return kept.withColumn(language, F.coalesce(language, "lang_pred")).select(all_columns)


def fold_of(key: str, folds: int) -> Column:
    """A fixed split of rows: the crc32 of the key as text, modulo the number of folds."""
    return F.crc32(F.coalesce(F.col(key).cast("string"), F.lit("")).cast("binary")) % folds


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of all ``documents``; a quarter of them is held out from training."""
    docs = read_parquet_table(spark, folder, "documents").withColumn("held_out", fold_of("doc_id", 4) == 2)
    model = train(docs.where(~F.col("held_out")))
    return predict(docs.select("doc_id", "held_out", "text"), model).drop("text")
