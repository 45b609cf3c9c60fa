"""Typed tables from row images whose schema isn't known beforehand."""

from __future__ import annotations

from urllib.parse import quote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.json import MARK, plain_text
from tessera.session import fresh_dir

_WHOLE = rf"^{MARK}-?[0-9]+$"
_NUMBER = rf"^{MARK}-?[0-9]"


def _by_upper_name(image: str) -> F.Column:
    """An image with its names in upper case; of names that differ by case only, the upper-case one counts."""
    entries = F.map_entries(image)
    names = F.array_distinct(F.transform(F.map_keys(image), F.upper))
    other = lambda name: F.get(F.filter(entries, lambda e: F.upper(e["key"]) == name), F.lit(0))["value"]
    return F.map_from_arrays(names, F.transform(names, lambda name: F.when(F.map_contains_key(image, name), F.try_element_at(image, name))
                                                .otherwise(other(name))))


def infer_columns(images: DataFrame) -> DataFrame:
    """Per ``target``, the columns of its images with their types and numbers of values.

    ``image`` maps names in upper case to values with marked scalars (see
    :func:`tessera.functions.json.typed_scalars`).  A column is ``bigint``, ``double`` or ``boolean`` if all its
    values are such, else ``string``; so are whole numbers beyond 64 bits.  Each task reduces its rows
    to what it saw per column, and those findings are merged.
    """
    value = F.col("value")
    long = value.rlike(_WHOLE) & plain_text(value).try_cast("long").isNotNull()
    kind = (F.when(long, "bigint").when(value.rlike(_NUMBER) & ~value.rlike(_WHOLE), "double")
            .when(value.startswith(MARK) & ~value.rlike(_NUMBER), "boolean").otherwise("string"))
    seen = images.select("target", F.explode("image").alias("column_name", "value")).withColumn("kind", F.when(value.isNotNull(), kind))
    has = lambda *kinds: F.bool_and(F.col("kind").isin(*kinds))
    data_type = (F.when(has("bigint"), "bigint").when(has("bigint", "double"), "double").when(has("boolean"), "boolean").otherwise("string"))
    return seen.groupBy("target", "column_name").agg(F.coalesce(data_type, F.lit("string")).alias("data_type"), F.count("value").alias("filled"))


def write_typed_tables(images: DataFrame, root: str) -> DataFrame:
    """Store each target's images as a typed Parquet table under ``root``, one row for each image.

    ``images`` has ``target`` and an ``image`` with marked scalars, never null.  They are written once,
    divided by target; the schemas follow from all values, and each target's part then becomes its
    table, at :func:`table_path`.  Returns the columns of all tables.  A target whose images are all empty gets none.
    """
    spark, staged = images.sparkSession, fresh_dir(images.sparkSession, "images")
    named = images.select("target", _by_upper_name("image").alias("image"), F.hex("target").alias("part"))
    named.write.partitionBy("part").parquet(staged)
    stored = spark.read.option("basePath", staged).schema("target string, image map<string,string>, part string").parquet(staged)
    infer_columns(stored).write.parquet(f"{root}/columns")
    columns = spark.read.parquet(f"{root}/columns")
    # One row for each column of the source tables, not of their rows.
    schemas = columns.groupBy("target").agg(F.sort_array(F.collect_list(F.struct("column_name", "data_type"))).alias("fields"))
    for target, fields in schemas.collect():
        own = stored.where(F.col("part") == F.hex(F.lit(target)))
        own.select(*(plain_text(F.try_element_at("image", F.lit(name))).try_cast(kind).alias(name) for name, kind in fields)).write.parquet(table_path(root, target))
    return columns


def table_path(root: str, target: str) -> str:
    """Where :func:`write_typed_tables` stores a target."""
    return f"{root}/tables/of-{quote(target, safe='')}"
