"""Change data capture: JSON change records to typed rows and a keyed table with soft deletes.

A change record is a JSON envelope::

    {"table": "SCHEMA.TABLE", "op_type": "I|U|D", "op_ts": "...", "current_ts": "...",
     "pos": "<20 digits>", "primary_keys": [...], "tokens": {...},
     "before": {...row image...}, "after": {...row image...}}

Everything here is a column expression or a DataFrame transform, so it works on a
batch table or inside a streaming micro-batch alike.

Applying changes (:func:`apply_changes`) is order-independent: every row version
(snapshot row or change) carries, per column, an ordering ``(pos, rank)``; the table
keeps per column the value with the greatest ordering.  The snapshot's ordering is
``(last_pos, 1)``, so a change at or below the row's ``last_pos`` never wins, and a
later change always does.  Because the merge is a ``max_by`` per key it is one
shuffle with partial aggregation: a key holding a large share of all changes is
combined map-side rather than in one task, and splitting the changes into batches
in any order gives the same table.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StringType, StructField, StructType, VariantType

from tessera.functions import map_lookup_ignore_case
from tessera.functions.json import MARK, exact_numbers, plain_text, typed_scalars

CORRUPT = "_corrupt_record"

_IMAGE = MapType(StringType(), StringType())
ENVELOPE_SCHEMA = StructType(
    [StructField(n, StringType()) for n in ("table", "op_type", "op_ts", "current_ts", "pos")]
    + [StructField("primary_keys", ArrayType(StringType()))]
    + [StructField(n, _IMAGE) for n in ("tokens", "before", "after")])
# Messages must be JSON as the standard has it.
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

ENVELOPE_COLUMNS = ["table", "op_type", "op_ts", "current_ts", "pos", "primary_keys", "tokens", "before", "after"]

# Message status values.
CHANGE = "change"
MALFORMED = "malformed"
NO_TABLE = "no_table"
UNKNOWN_TABLE = "unknown_table"
NO_KEY = "no_key"
NO_POSITION = "no_position"

_TIMESTAMP_TEXT = r"^\d{4}-\d{2}-\d{2}[%s]\d{2}:\d{2}:\d{2}(\.\d{1,6})?$"
_NUMBER_TEXT = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def zoneless_timestamp(c: Column, separators: str = " T") -> Column:
    """Zoneless timestamp text (one of ``separators``, up to 6 fraction digits); else null."""
    return F.when(c.rlike(_TIMESTAMP_TEXT % separators), c.try_cast("timestamp_ntz"))


def _string_member(value: Column, text: Column, name: str) -> Column:
    """A member if it is a JSON string, else null.

    Other values are read as their text; only for texts that look so is the member's type looked up.
    """
    typed = F.from_json(text, StructType([StructField(name, VariantType())]))[name]
    other = value.rlike(rf"^(?:[{{\[0-9\-{MARK}]|true$|false$)") & ~F.schema_of_variant(typed).eqNullSafe(F.lit("STRING"))
    return F.when(~other, value)


def parse_changes(df: DataFrame, col: str = "value", fields: Sequence[str] = ENVELOPE_COLUMNS,
                  marked_images: bool = False, typed: bool = False) -> DataFrame:
    """Unpack each message into envelope columns and a ``status``.

    ``status`` is ``malformed`` when the text is not one JSON object and nothing else,
    ``no_table`` for an object without a string ``table`` (such as a schema announcement),
    else ``change``.
    Row images become ``map<string,string>`` (numbers keep their JSON text, JSON null
    is a null value).  Malformed rows have null envelope columns.  Other input columns
    are kept.  ``fields`` limits the envelope columns parsed and returned (``table``
    is always parsed); leaving out the row images makes the parse much cheaper.
    With ``marked_images``, numbers in images keep the mark of
    :func:`tessera.functions.json.exact_numbers`; :func:`after_images` and
    :func:`conform_to_schema` remove it from the few values that they pick.  With ``typed`` too, all
    numbers, true and false are marked, which tells the types of values.
    """
    wanted = [n for n in ENVELOPE_COLUMNS if n in set(fields) | {"table"}]
    schema = ArrayType(StructType([ENVELOPE_SCHEMA[n] for n in wanted]))
    text = F.col(col).cast("string")
    # The message is read as the first of two members of an array.  If anything else than one
    # object stands in it, the array can't be read or the second member isn't where it should be.
    end = F.lit(f',{{"table":"{MARK}"}}]')
    body = typed_scalars(text) if typed else exact_numbers(text) if {"primary_keys", "tokens", "before", "after"} & set(wanted) else text
    parsed = F.from_json(F.concat(F.lit("["), body, end), schema, _STRICT)
    # One row in, one row out.  Producing the parsed envelope from a generator keeps the
    # parse in one place: the optimizer would otherwise copy the from_json call into every
    # expression and pushed-down filter that uses a field, parsing each message many times.
    out = df.select("*", F.inline(F.array(F.struct(parsed.alias("_parsed")))))
    env = F.get("_parsed", F.lit(0))
    whole = (F.size("_parsed") == 2) & F.get("_parsed", F.lit(1))["table"].eqNullSafe(F.lit(MARK)) & env.isNotNull()
    table = _string_member(env["table"], text, "table")
    status = F.when(~F.coalesce(whole, F.lit(False)), F.lit(MALFORMED)).when(table.isNull(), F.lit(NO_TABLE)).otherwise(CHANGE)
    out = out.withColumn("status", status)
    columns = []
    for name in wanted:
        value = env[name]
        if name in ("op_ts", "current_ts"):
            value = zoneless_timestamp(value)
        elif name in ("table", "op_type"):
            value = _string_member(value, text, name)
        elif name == "pos":
            value = plain_text(value)
        elif name == "primary_keys":
            value = F.transform(value, plain_text)
        elif name == "tokens" or not marked_images:
            value = F.transform_values(value, lambda _, v: plain_text(v))
        columns.append(F.when(F.col("status") != MALFORMED, value).alias(name))
    return out.select(*[c for c in df.columns], "status", *columns)


def route_changes(changes: DataFrame, known_tables: Iterable[str]) -> DataFrame:
    """Add ``target`` and mark changes to tables we do not keep as ``unknown_table``.

    ``target`` is the part of ``table`` after the first dot, lower-cased; a name
    without a dot, or whose target is not in ``known_tables``, is ``unknown_table``.
    """
    known = list(known_tables)
    table = F.col("table")
    target = F.when(F.instr(table, ".") > 0, F.lower(F.expr("substr(`table`, instr(`table`, '.') + 1)")))
    routed = changes.withColumn("target", F.when(F.col("status") == CHANGE, target))
    status = (F.when((F.col("status") == CHANGE) & (F.col("target").isNull() | ~F.col("target").isin(*known)),
                     F.lit(UNKNOWN_TABLE))
              .otherwise(F.col("status")))
    return routed.withColumn("status", status)


def image(changes: DataFrame) -> Column:
    """The row image of a change: ``after`` when it is an object, else ``before``."""
    return F.coalesce(F.col("after"), F.col("before"))


def after_images(changes: DataFrame, cols: Sequence[str]) -> DataFrame:
    """The image's fields as text columns, one per target column.

    Each column takes the field named as the upper-cased column name; if only a
    differently cased key exists it is used.  Absent and null fields both give null.
    """
    img = image(changes)
    out = changes.withColumn("_img", img)
    return out.select(*changes.columns, *[plain_text(map_lookup_ignore_case("_img", c)[0]).alias(c) for c in cols]).drop("_img")


def _convert(text: Column, dtype: DataType) -> Column:
    name = dtype.simpleString()
    if name == "string":
        return text
    if name in ("timestamp_ntz", "timestamp"):
        return zoneless_timestamp(text, separators=" ").cast(dtype)
    # A cast alone also accepts type suffixes, as in "12d".
    return F.when(text.rlike(_NUMBER_TEXT), text.try_cast(dtype)) if name in ("double", "float") else text.try_cast(dtype)


def conform_to_schema(changes: DataFrame, schema: StructType, present_suffix: str = "__present") -> DataFrame:
    """Convert each change's image to the target schema.

    Per target column: the matched field (see :func:`after_images`) converted to the
    column's type, null when it cannot be converted (``"42.0"`` is not an int); a flag
    ``<col>__present`` tells whether the field exists in the image (an explicit null is
    present).  ``present_cols`` lists the present columns in schema order.  Extra image
    fields are ignored; text is kept exactly.
    """
    out = changes.withColumn("_img", image(changes))
    values, flags = [], []
    for field in schema.fields:
        text, present = map_lookup_ignore_case("_img", field.name)
        values.append(_convert(plain_text(text), field.dataType).alias(field.name))
        flags.append(present.alias(field.name + present_suffix))
    out = out.select(*changes.columns, *values, *flags)
    present_cols = F.filter(
        F.array(*[F.when(F.col(f.name + present_suffix), F.lit(f.name)) for f in schema.fields]),
        lambda x: x.isNotNull())
    return out.withColumn("present_cols", present_cols)


def quarantine_status(conformed: DataFrame, key: str) -> Column:
    """Status of each message, with changes that can't be applied told apart.

    A change without a usable key is ``no_key``, one with a key but no position ``no_position``.
    """
    is_change = F.col("status") == CHANGE
    return (F.when(is_change & F.col(key).isNull(), F.lit(NO_KEY))
            .when(is_change & F.col("pos").isNull(), F.lit(NO_POSITION)).otherwise(F.col("status")))


def flag_deletes(changes: DataFrame, col: str = "delete_state") -> DataFrame:
    """Soft-delete flag of each change: ``"1"`` for operation ``D``, else ``"0"``."""
    return changes.withColumn(col, F.when(F.col("op_type") == "D", F.lit("1")).otherwise(F.lit("0")))


def csv_field(c: Column) -> Column:
    """One CSV field: null as empty; quoted, with quotes doubled, when it holds a comma,
    quote or line break."""
    text = c.cast("string")
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.coalesce(F.when(text.rlike('[,"\r\n]'), quoted).otherwise(text), F.lit(""))


def render_values(cols: Sequence[str], alias: str = "line") -> Column:
    """Each row as one CSV line of ``cols`` in order (see :func:`csv_field`)."""
    return F.concat_ws(",", *[csv_field(F.col(c)) for c in cols]).alias(alias)


# ----------------------------------------------------------------------------------
# Keyed state with per-column versions.

SNAPSHOT_RANK = 1
CHANGE_RANK = 0


def _order(pos: Column, rank: int) -> Column:
    return F.struct(pos.alias("pos"), F.lit(rank).alias("rank"))


def snapshot_versions(snapshot: DataFrame, key: str, cols: Sequence[str]) -> DataFrame:
    """Snapshot rows as versions: every column present at ordering ``(last_pos, 1)``.

    A null ``last_pos`` orders below every change.
    """
    order = _order(F.coalesce(F.col("last_pos"), F.lit("")), SNAPSHOT_RANK)
    return snapshot.select(
        F.col(key),
        *[F.struct(F.col(c).alias("v"), order.alias("o")).alias(c) for c in cols],
        F.struct(F.col("delete_state").alias("v"), order.alias("o")).alias("delete_state"),
        F.col("last_pos").alias("last_pos"))


def change_versions(conformed: DataFrame, key: str, cols: Sequence[str],
                    present_suffix: str = "__present") -> DataFrame:
    """Conformed changes as versions: present columns at ordering ``(pos, 0)``.

    Changes without a key or a position are left out.
    """
    order = _order(F.col("pos"), CHANGE_RANK)
    flagged = flag_deletes(conformed)
    return (flagged.where(F.col(key).isNotNull() & F.col("pos").isNotNull())
            .select(F.col(key),
                    *[F.when(F.col(c + present_suffix), F.struct(F.col(c).alias("v"), order.alias("o"))).alias(c)
                      for c in cols],
                    F.struct(F.col("delete_state").alias("v"), order.alias("o")).alias("delete_state"),
                    F.col("pos").alias("last_pos")))


def merge_versions(versions: DataFrame, key: str, cols: Sequence[str]) -> DataFrame:
    """Reduce versions to one per key: per column the version with the greatest ordering."""
    aggs = [F.max_by(F.col(c), F.col(c + ".o")).alias(c) for c in cols + ["delete_state"]]
    return versions.groupBy(key).agg(*aggs, F.max("last_pos").alias("last_pos"))


BOOKKEEPING = ("delete_state", "last_pos")


def value_columns(schema: StructType, key: str) -> list[str]:
    """Columns of a keyed table that changes set: all but the key and the bookkeeping."""
    return [f.name for f in schema.fields if f.name != key and f.name not in BOOKKEEPING]


def state_to_table(state: DataFrame, key: str, schema: StructType) -> DataFrame:
    """Drop the versions: plain target columns, ``delete_state`` and ``last_pos``."""
    cols = value_columns(schema, key)
    return state.select(F.col(key).cast(schema[key].dataType).alias(key),
                        *[F.col(f"{c}.v").cast(schema[c].dataType).alias(c) for c in cols],
                        F.col("delete_state.v").alias("delete_state"),
                        F.col("last_pos"))


def apply_changes(target: DataFrame, conformed: DataFrame, key: str, schema: StructType) -> DataFrame:
    """Apply conformed changes to a keyed table, keeping deleted rows flagged.

    Per key, each column takes the value of the highest-``pos`` change whose image
    holds it (an explicit null clears it); otherwise the table's value.  The
    soft-delete flag follows the highest-``pos`` change.  Changes at or below a row's
    ``last_pos`` are ignored, and ``last_pos`` becomes the highest applied position.
    ``pos`` compares as text (20 digits can exceed a long).
    """
    cols = value_columns(schema, key)
    versions = snapshot_versions(target, key, cols).unionByName(change_versions(conformed, key, cols))
    return state_to_table(merge_versions(versions, key, cols), key, schema)


def conform_schema_of(target_schema: StructType, drop: Sequence[str] = BOOKKEEPING) -> StructType:
    """Target columns a change image can set (everything but the bookkeeping columns)."""
    return StructType([StructField(f.name, f.dataType, True) for f in target_schema.fields if f.name not in drop])
