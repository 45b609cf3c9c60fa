"""Quality rules as a ledger of failure bits.

Each document is measured once and each rule evaluated once; the ledger keeps the measurements
and one bit for each rule that the document fails.  A policy is a version's set of rules, a bit
mask, so applying another policy, or asking what a rule costs, reads the ledger only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.columns import free_name
from tessera.llm.words import SPACE, as_bytes, window_hashes, word_hashes
from tessera.sources import read_parquet_table

WINDOW = 5
#: Failure conditions over the measurements, in the order of their bits.  New rules go to the end.
RULES = {
    "few_words": "n_words < 10",
    "repeated_windows": "100 * n_repeat_words > 20 * n_words",
    "many_symbols": "100 * n_symbols > 20 * n_words",
    "many_bars": "100 * n_lone_symbols > 20 * n_words",
    "upper_case": "100 * n_upper > 40 * n_ascii_letters",
    "repeated_lines": "n_lines >= 4 and 100 * n_dup_lines > 50 * n_lines",
    "stutter": "100 * n_stutter > 20 * n_words",
    "long_words": "word_chars > 25 * n_words",
}
#: Versioned policies: the rules that reject a document.
POLICIES = {
    "base": ("few_words", "repeated_windows"),
    "1": tuple(RULES),
}
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_lone_symbols",
            "n_upper", "n_ascii_letters", "n_stutter")
_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_UPPER = np.isin(np.arange(256), np.arange(65, 91))
_LOWER = np.isin(np.arange(256), np.arange(97, 123))
_LATER_BYTE = (np.arange(256) & 0xC0) == 0x80


def measure(data: np.ndarray) -> tuple[int, ...]:
    """The measurements of one text, in the order of MEASURES.

    ``n_repeat_words`` counts the words inside 5-word windows that occur twice or more in the text,
    ``n_dup_lines`` the lines with a word that equal an earlier one, ``n_stutter`` the words equal
    to the word before them, ``n_lone_symbols`` the symbols that stand as words of their own.
    """
    words = word_hashes(data)
    windows = window_hashes(words, WINDOW)
    covered = np.zeros(len(words) + 1, np.int64)
    if len(windows):
        order = np.argsort(windows)
        same = windows[order[1:]] == windows[order[:-1]]
        at = order[np.r_[same, False] | np.r_[False, same]]
        np.add.at(covered, at, 1)
        np.add.at(covered, at + WINDOW, -1)
    space, symbol = SPACE[data], _SYMBOL[data]
    alone = np.r_[True, space, True]
    lines = [x for x in data.tobytes().split(b"\n") if x.strip()]
    return (len(words), int((~space & ~_LATER_BYTE[data]).sum()), int(symbol.sum()), len(lines) - len(set(lines)),
            int((np.cumsum(covered) > 0).sum()), len(lines), int((symbol & alone[:-2] & alone[2:]).sum()),
            int((upper := _UPPER[data]).sum()), int((upper | _LOWER[data]).sum()), int((words[1:] == words[:-1]).sum()))


def quality_ledger(docs: DataFrame, text: str = "text") -> DataFrame:
    """Measure whole texts and evaluate every rule; adds the measurements and ``failed`` to the rows.

    Bit i of ``failed`` is set if the i-th rule of RULES fails.  A null text is measured as an empty
    one.  Measurements replace columns of the same names; all other columns are kept.
    """
    kept = [c for c in docs.columns if c not in (*MEASURES, "failed")]
    body_column = free_name(docs, "_text")

    def ledger(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([measure(as_bytes(x)) for x in batch.column(body_column)], np.int64).reshape(-1, len(MEASURES))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), *(pa.array(found[:, i]) for i in range(len(MEASURES)))],
                names=[*kept, *MEASURES])

    schema = ", ".join([*(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in kept), *(f"{m} long" for m in MEASURES)])
    measured = docs.select(*(F.col(f"`{c}`") for c in kept), F.col(text).alias(body_column)).mapInArrow(ledger, schema)
    bits = [F.when(F.expr(rule), F.lit(1 << i)).otherwise(F.lit(0)) for i, rule in enumerate(RULES.values())]
    return measured.withColumn("failed", sum(bits[1:], bits[0]).cast("long"))


def policy_mask(policy: str) -> int:
    """The bits of the rules that a policy applies."""
    names = list(RULES)
    return sum(1 << names.index(rule) for rule in POLICIES[policy])


def passes(policy: str):
    """A condition on a ledger's rows: the document fails none of the policy's rules."""
    return F.col("failed").bitwiseAND(F.lit(policy_mask(policy))) == 0


def ablations(ledger: DataFrame, policy: str) -> DataFrame:
    """What each rule of a policy rejects in all, and what only it rejects: ``rule, rejected, only_this``."""
    own = F.col("failed").bitwiseAND(F.lit(policy_mask(policy)))
    by_bits = ledger.groupBy(own.alias("bits")).agg(F.count(F.lit(1)).alias("n"))
    rules = F.array(*(F.struct(F.lit(r).alias("rule"), F.lit(1 << list(RULES).index(r)).cast("long").alias("bit"))
                      for r in POLICIES[policy]))
    return (by_bits.select("bits", "n", F.explode(rules).alias("r"))
                   .groupBy(F.col("r.rule").alias("rule"))
                   .agg(F.sum(F.when(F.col("bits").bitwiseAND(F.col("r.bit")) != 0, F.col("n")).otherwise(0)).alias("rejected"),
                        F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("n")).otherwise(0)).alias("only_this")))


def documents_by_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Measure all of ``documents`` and apply the current policy."""
    ledger = quality_ledger(read_parquet_table(spark, folder, "documents").select("doc_id", "text")).drop("text")
    return ledger.select("doc_id", *MEASURES[:5], (~passes("base")).alias("base_failed"),
                         (passes("base") & passes("1")).alias("kept"), "failed")
