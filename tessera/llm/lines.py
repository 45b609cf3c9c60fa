"""Removal of lines that many sites share: menus, notices, licence texts and other boilerplate.

What counts is on how many distinct sites a line stands, not how often.  A HyperLogLog sketch of
the sites is kept for each line hash; sketches merge by aggregation, so a line that is everywhere
is combined before it is shuffled.  A sketch is an estimate, so lines near the threshold get an
exact count of their sites before anything is removed.

Copies of one document bring its lines to many sites without making them boilerplate.  So the lines
found are counted again over groups of like texts, each of which stands for one site.  Pages that
consist mostly of one notice are like texts too, but each has lines of its own that resemble none of
the widespread ones, while a copy has only edits of those.  Such pages count by themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.columns import free_name
from tessera.llm.similar import components, shingles, texts_of
from tessera.llm.words import as_bytes, mix
from tessera.session import fresh_dir, small_batches
from tessera.sources import read_parquet_table

#: A line on at least so many sites is boilerplate.
LEAST_SITES = 5
#: Sketches of 2**8 registers are off by 6.5 % (one standard deviation); lines whose estimate is
#: within four of these of the threshold are counted exactly.
SKETCH_BITS = 8
MARGIN = 0.26
#: Texts are like if so much of their signatures agrees, which estimates the Jaccard similarity of
#: their word shingles with a standard deviation of 0.04.  Two near copies of one text, each with a
#: similarity of 0.75 to it, have at least this much in common.
LEAST_ALIKE = 0.5
SHINGLE_WORDS = 5
SIGNATURE = 128
#: Texts are compared if one of so many runs of BAND numbers in their signatures is the same; of
#: texts with a similarity of 0.6, 4 in 10,000 have none.
BANDS = 32
BAND = 3
#: A text has content of its own if so much of its words, and at least so many, stand in lines of which
#: under LEAST_EDITED of the runs of RUN_WORDS words are found in widespread lines.
LEAST_OWN = 0.1
LEAST_OWN_WORDS = 10
LEAST_EDITED = 0.25
RUN_WORDS = 3
_FACTORS = mix(np.arange(1, SIGNATURE + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)


def line_sites(docs: DataFrame, site: str = "source", text: str = "text") -> DataFrame:
    """Each distinct line's hash with the sites it stands on, one row for each document and line.

    White space around a line doesn't count, and lines without anything else aren't lines.
    """
    line = F.explode(F.array_distinct(F.transform(F.split(text, "\n"), _line_hash)))
    return docs.select(F.col(site).cast("string").alias("site"), line.alias("line")).where("line is not null and site is not null")


def _line_hash(line: Column) -> Column:
    trimmed = F.btrim(line, F.lit(" \t\r\v\f"))
    return F.when(trimmed != "", F.xxhash64(trimmed))


def widespread_lines(docs: DataFrame, site: str = "source", text: str = "text", least_sites: int = LEAST_SITES) -> DataFrame:
    """Hashes of the lines that stand on ``least_sites`` or more distinct sites, copies included: ``line``, once each."""
    spark = docs.sparkSession
    folder = fresh_dir(spark, "line-spread")
    lines = line_sites(docs, site, text)
    (lines.groupBy("line").agg(F.hll_sketch_agg("site", SKETCH_BITS).alias("sites"))
          .select("line", F.hll_sketch_estimate("sites").alias("spread"))
          .where(F.col("spread") >= least_sites * (1 - MARGIN)).write.parquet(folder))
    spread = spark.read.parquet(folder)
    sure = spread.where(F.col("spread") > least_sites * (1 + MARGIN)).select("line")
    near = spread.where(F.col("spread") <= least_sites * (1 + MARGIN)).select("line")
    counted = (lines.join(near, "line", "left_semi").distinct().groupBy("line").agg(F.count(F.lit(1)).alias("n"))
                    .where(F.col("n") >= least_sites).select("line"))
    return sure.union(counted)


def signature(data: np.ndarray) -> np.ndarray:
    """The smallest shingle hash under each of SIGNATURE orders, 16 bits of it."""
    hashes, least = shingles(data, SHINGLE_WORDS), np.full(SIGNATURE, np.iinfo(np.uint64).max)
    for at in range(0, len(hashes), 512):
        np.minimum(least, (hashes[at:at + 512, None] * _FACTORS).min(axis=0), out=least)
    return (mix(least) >> np.uint64(48)).astype(np.uint16).view(np.int16)


def like_texts(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """``id, component``: groups of like texts among the ``wanted`` ids of ``id, text``; texts like no other are left out."""
    spark = texts.sparkSession

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            signed = [signature(as_bytes(text)) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(signed, pa.list_(pa.int16()))], names=["id", "signature"])

    folder = fresh_dir(spark, "line-signatures")
    # Signing takes most of the time, so texts that aren't wanted are left out before.
    signatures = texts_of(texts, wanted).mapInArrow(sign, "id long, signature array<short>")
    with small_batches(spark):
        signatures.join(wanted, "id", "left_semi").distinct().write.parquet(folder)
    signed = spark.read.parquet(folder)
    bands = signed.select("id", F.explode(F.array(*(
        F.xxhash64(F.lit(i), F.slice("signature", BAND * i + 1, BAND)) for i in range(BANDS)))).alias("band"))
    # Each text is compared with the first one of its band only, so the cost grows with a group's size, not its square.
    first = bands.groupBy("band").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").select("band", "first")
    pairs = bands.join(first, "band").where("id <> first").select("id", "first").distinct()
    agreed = F.size(F.filter(F.zip_with("signature", "other", lambda x, y: x == y), lambda same: same))
    links = (pairs.join(signed, "id").join(signed.toDF("first", "other"), "first")
                  .where(agreed >= LEAST_ALIKE * SIGNATURE).select(F.col("id").alias("a"), F.col("first").alias("b")))
    return components(links)


def with_own_content(texts: DataFrame, members: DataFrame, spread: DataFrame) -> DataFrame:
    """Ids of the ``members`` that hold more than widespread lines and edits of them: ``id``, once each.

    ``texts`` has ``id, text`` and ``spread`` the hashes of the widespread lines.
    """
    spark = texts.sparkSession
    folder = fresh_dir(spark, "line-content")
    body = F.explode(F.array_distinct(F.split("text", "\n")))
    lines = (texts.join(members, "id", "left_semi").select("id", "text").distinct().select("id", body.alias("body"))
                  .select("id", _line_hash(F.col("body")).alias("line"), F.filter(F.split("body", r"\s+"), lambda w: w != "").alias("words"))
                  .where("line is not null").join(spread.withColumn("shared", F.lit(True)), "line", "left"))
    runs = F.transform(F.sequence(F.lit(1), F.greatest(F.size("words") - RUN_WORDS + 1, F.lit(1))),
                       lambda i: F.xxhash64(F.slice("words", i, RUN_WORDS)))
    # A widespread line is cut into runs once for each task that meets it, not once for each text.
    lines.select("id", "line", "shared", F.size("words").alias("n_words"), F.when(F.col("shared").isNull(), runs).alias("runs"),
                 F.when(F.col("shared"), F.col("words")).alias("words")).write.parquet(folder)
    written = spark.read.parquet(folder)
    known = (written.where("shared").select("words").distinct().select(F.explode(runs).alias("run")).distinct().withColumn("known", F.lit(1)))
    edits = (written.where("shared is null").select("id", "line", F.explode("runs").alias("run")).join(known, "run", "left")
                    .groupBy("id", "line").agg((F.count("known") >= LEAST_EDITED * F.count(F.lit(1))).alias("edited")).where("edited"))
    own = written.join(edits, ["id", "line"], "left").groupBy("id").agg(
        F.sum("n_words").alias("n"), F.sum(F.when(F.col("shared").isNull() & F.col("edited").isNull(), F.col("n_words")).otherwise(0)).alias("own"))
    return own.where((F.col("own") >= LEAST_OWN_WORDS) & (F.col("own") >= LEAST_OWN * F.col("n"))).select("id")


def boilerplate_lines(docs: DataFrame, site: str = "source", text: str = "text", least_sites: int = LEAST_SITES) -> DataFrame:
    """Hashes of the lines that stand on ``least_sites`` or more distinct sites: ``line``, once each.

    Of a group of like texts only one site counts, so copies of a document don't make its lines
    boilerplate; texts with content of their own count by themselves.  Null texts have no lines and null sites count for nothing.
    """
    spark = docs.sparkSession
    folder = fresh_dir(spark, "line-holders")
    texts = docs.where(F.col(text).isNotNull()).select(F.xxhash64(text).alias("id"), F.col(text).alias("text"), F.col(site).alias("site"))
    held = texts.where("site is not null").select(
        "id", F.xxhash64(F.col("site").cast("string")).alias("site"), F.explode(F.array_distinct(F.transform(F.split("text", "\n"), _line_hash))).alias("line"))
    held.join(widespread_lines(docs, site, text, least_sites), "line").distinct().write.parquet(folder)
    held = spark.read.parquet(folder)
    like = like_texts(texts.select("id", "text"), held.select("id").distinct())
    own = with_own_content(texts, like, held.select("line").distinct())
    grouped = held.join(like.join(own, "id", "left_anti"), "id", "left")
    # A group's site is picked by a hash order of its own, so that no site is preferred over all groups.
    one_site = (grouped.groupBy("line", F.coalesce("component", "id").alias("group"))
                       .agg(F.min(F.col("site").bitwiseXOR(F.coalesce("component", "id"))).alias("picked"))
                       .select("line", F.col("picked").bitwiseXOR(F.col("group")).alias("site")))
    return one_site.distinct().groupBy("line").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least_sites).select("line")


def remove_boilerplate(docs: DataFrame, key: str = "doc_id", site: str = "source", text: str = "text",
                       least_sites: int = LEAST_SITES) -> DataFrame:
    """Take boilerplate lines out of whole texts; adds ``n_removed``, the number of lines taken out.

    All rows and other columns stay.  A null text stays null, a text without boilerplate stays as it
    was, and a text of nothing but boilerplate becomes empty.  Rows of one key share their boilerplate.
    """
    shared = boilerplate_lines(docs, site, text, least_sites)
    row_key, found = free_name(docs, "_key"), free_name(docs, "_shared")
    by_doc = (docs.select(F.col(key).alias(row_key), F.explode(F.transform(F.split(text, "\n"), _line_hash)).alias("line"))
                  .join(shared, "line").groupBy(row_key).agg(F.collect_set("line").alias(found)))
    lines = F.split(text, "\n")
    own = F.filter(lines, lambda x: ~F.coalesce(F.array_contains(found, _line_hash(x)), F.lit(False)))
    rest = F.when(F.exists(own, lambda x: _line_hash(x).isNotNull()), F.array_join(own, "\n")).otherwise("")
    removed = F.col(found).isNotNull() & F.col(text).isNotNull()
    joined = docs.join(by_doc, docs[key].eqNullSafe(F.col(row_key)), "left")
    kept = [F.when(removed, rest).otherwise(F.col(text)).alias(text) if c == text else F.col(f"`{c}`") for c in docs.columns if c != "n_removed"]
    return joined.select(*kept, F.when(removed, F.size(lines) - F.size(own)).otherwise(0).alias("n_removed"))


def documents_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """All ``documents`` with the lines taken out that stand on several sources."""
    return remove_boilerplate(read_parquet_table(spark, folder, "documents").select("doc_id", "source", "text"))
