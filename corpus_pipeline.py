"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before it kept; its result is written as Parquet and
read again, so a lost executor costs one stage's work at most.  All stages but the last return the
columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import language, lines, packing, quality, similar
from tessera.llm.columns import set_aside
from tessera.session import fresh_dir, keep_settings, small_batches
from tessera.sources import read_parquet_table

POLICY = "1"
#: Words whose ids each worker process remembers, about 40 MB.  All stages share these processes, so what
#: one keeps adds to what the others need.
PACKING_WORDS = 200_000


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a recognisable language; fill in languages that were not given."""
    with small_batches(spark):
        return keep_settings(language.in_known_language(docs))


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a rule of the current policy."""
    docs, all_columns = set_aside(docs, ["text"])
    with small_batches(spark):
        return keep_settings(quality.quality_ledger(docs).where(quality.passes(POLICY)).select(all_columns))


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take lines out of the texts that stand on many sources; drop documents of nothing else."""
    docs, all_columns = set_aside(docs, ["doc_id", "source", "text", "n_chars"])
    cleaned = lines.remove_boilerplate(docs).where("n_removed = 0 or text <> ''")
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(all_columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies, and one of equal rows."""
    groups = similar.similar_groups(docs)
    first = groups.where(F.col("id").eqNullSafe(F.col("component_id"))).select("id").distinct()
    return docs.join(first, docs["doc_id"].eqNullSafe(first["id"]), "left_semi").dropDuplicates(["doc_id", "text"])


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the remaining documents and place them in sequences."""
    return packing.pack_documents(docs, max_words=PACKING_WORDS)


STAGES = [
    ("language", identify_language),
    ("quality rules", apply_quality_rules),
    ("line dedup", remove_shared_lines),
    ("near duplicates", keep_one_of_similar),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; returns the packed pieces."""
    docs, folder = read_parquet_table(spark, sf_dir, "documents"), fresh_dir(spark, "pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
