"""File scans and sinks."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

CTRL_A = "\x01"
NULL_MARKER = "\u0000"


def read_parquet_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan ``<folder>/<name>.parquet``; filters and projections reach the scan."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per text line, column ``value``."""
    return spark.read.text(path)


def from_rows(spark: SparkSession, rows: Iterable, schema: StructType | str | None = None) -> DataFrame:
    """A table from literal scalars, tuples or records (small, driver-side input)."""
    rows = list(rows)
    if rows and not isinstance(rows[0], (tuple, list, dict)) and not hasattr(rows[0], "__fields__"):
        rows = [(r,) for r in rows]
    return spark.createDataFrame(rows, schema)


def read_json(spark: SparkSession, path: str, schema: StructType | str | None = None,
              corrupt_column: str = "_corrupt_record") -> DataFrame:
    """JSON-lines scan; with no schema the schema is inferred from the data.

    Lines that are not JSON objects land in ``corrupt_column``.
    """
    reader = spark.read.option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", corrupt_column)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def json_strings_to_table(df: DataFrame, col: str, schema: StructType | str | None = None,
                          corrupt_column: str = "_corrupt_record") -> DataFrame:
    """A column of JSON strings to typed columns.

    With a schema this is a projection (``from_json``); without one the JSON reader
    infers the schema from the strings, as ``spark.read.json`` does for files.
    """
    if schema is not None:
        parsed = F.from_json(F.col(col), schema)
        return df.select(parsed.alias("_j")).select("_j.*")
    spark = df.sparkSession
    strings = df.select(F.col(col).cast("string"))
    return (spark.read.option("mode", "PERMISSIVE")
            .option("columnNameOfCorruptRecord", corrupt_column)
            .json(strings.rdd.map(lambda r: r[0])))


def read_source(spark: SparkSession, fmt: str = "parquet", options: dict | None = None,
                path: str | None = None) -> DataFrame:
    """Connector scan, by format and options (parquet by default)."""
    reader = spark.read.format(fmt).options(**(options or {}))
    return reader.load(path) if path else reader.load()


def _escape_line(c: Column) -> Column:
    for raw, written in (("\\", "\\\\"), ("\n", "\\n"), ("\r", "\\r")):
        c = F.replace(c, F.lit(raw), F.lit(written))
    return c


def unescape_line(c: Column) -> Column:
    """The value that :func:`write_dated_text` wrote as ``c``."""
    parts = F.split(c, r"\\\\", -1)  # at doubled backslashes; what is left of them are escapes
    return F.array_join(F.transform(parts, lambda p: F.replace(F.replace(p, F.lit("\\n"), F.lit("\n")), F.lit("\\r"), F.lit("\r"))), "\\")


def write_dated_text(df: DataFrame, prefix: str, run_date: str, cols: tuple[str, str] = ("word", "n")) -> str:
    """Write ``(a,b)`` lines to ``<prefix><run_date>``; fails if that folder exists.

    Line breaks in values are written as ``\\n`` and ``\\r`` and backslashes doubled, so each pair
    stays on its line; :func:`unescape_line` undoes that.
    """
    a, b = cols
    path = f"{prefix}{run_date}"
    (df.select(F.format_string("(%s,%s)", *(_escape_line(F.col(c).cast("string")) for c in (a, b))).alias("value"))
       .write.mode("errorifexists").text(path))
    return path


def export_delimited(df: DataFrame, path: str, sep: str = CTRL_A) -> str:
    """Overwrite a folder with separator-delimited rows, later read back by position.

    Values keep their leading and trailing spaces; values holding the separator, a
    quote or a line break are quoted; nulls are written unquoted-empty and empty
    strings as a quoted empty value, so both read back as they were.
    """
    (df.write.mode("overwrite")
       .option("sep", sep)
       .option("lineSep", "\n")
       .option("quoteAll", "false")
       .option("escape", '"')
       .option("ignoreLeadingWhiteSpace", "false")
       .option("ignoreTrailingWhiteSpace", "false")
       .option("nullValue", "")
       .option("emptyValue", '""')
       .csv(path))
    return path


def read_delimited(spark: SparkSession, path: str, schema: StructType | str, sep: str = CTRL_A) -> DataFrame:
    """Read a folder written by :func:`export_delimited`, fields taken by position."""
    return (spark.read.schema(schema)
            .option("sep", sep)
            .option("lineSep", "\n")
            .option("escape", '"')
            .option("multiLine", "true")
            .option("ignoreLeadingWhiteSpace", "false")
            .option("ignoreTrailingWhiteSpace", "false")
            # An unquoted empty field is a null and a quoted one an empty string; the
            # reader's null marker is U+0000 so that the two do not collapse into null.
            .option("nullValue", NULL_MARKER)
            .option("emptyValue", "")
            .option("mode", "FAILFAST")
            .csv(path))
