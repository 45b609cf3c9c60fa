"""Text, key and number expressions."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Any white space, including the Unicode space separators (U+3000 ideographic space,
# U+00A0 no-break space) that Java's plain \s does not match.
WHITE_SPACE = r"[\s\p{Z}]"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokenize(c: ColumnOrName) -> Column:
    """Split a line on single spaces the way Java's ``String.split(" ")`` does.

    Leading and inner empty tokens are kept and trailing ones dropped: an empty line
    gives ``[""]``, a line of only spaces gives ``[]``, ``"a  b "`` gives
    ``["a", "", "b"]``.  Only U+0020 separates tokens; tabs stay inside them.
    """
    line = _col(c)
    trimmed = F.rtrim(line)
    return (F.when(line == "", F.array(F.lit("")))
            .when(trimmed == "", F.array().cast("array<string>"))
            .otherwise(F.split(trimmed, " ", -1)))


def field_at(c: ColumnOrName, sep: str, i: int) -> Column:
    """The ``i``-th field (from 0) of a delimited string, null when there are fewer."""
    return F.get(F.split(_col(c), re.escape(sep), -1), i)


def fold_case(c: ColumnOrName, upper: bool = False) -> Column:
    """Upper- or lower-case a string by Unicode rules."""
    return F.upper(_col(c)) if upper else F.lower(_col(c))


def strip_space(c: ColumnOrName, everywhere: bool = False) -> Column:
    """Trim white space from both ends, or remove it everywhere.

    Unlike Spark's ``trim``, which removes only U+0020, this removes tabs, line
    breaks and Unicode spaces too.
    """
    if everywhere:
        return F.regexp_replace(_col(c), WHITE_SPACE + "+", "")
    return F.regexp_replace(_col(c), f"^{WHITE_SPACE}+|{WHITE_SPACE}+$", "")


def reverse_key(c: ColumnOrName) -> Column:
    """Reverse an id's decimal text, so ``1200`` becomes ``"0021"``.

    Reversed ids spread sequential keys over the key space of a range-partitioned store.
    """
    return F.reverse(_col(c).cast("string"))


def join_fields(sep: str, *cols: ColumnOrName, null_as: str | None = "") -> Column:
    """Join values with a separator; nulls become ``null_as`` instead of being skipped."""
    parts = [_col(c).cast("string") for c in cols]
    if null_as is not None:
        parts = [F.coalesce(p, F.lit(null_as)) for p in parts]
    return F.concat_ws(sep, *parts)


def to_number(c: ColumnOrName, type_name: str = "int", lenient: bool = False) -> Column:
    """Text to an integral type.  Padded numbers are accepted.

    Strict mode fails the job on a bad value (ANSI cast); lenient mode yields null.
    """
    return _col(c).try_cast(type_name) if lenient else _col(c).cast(type_name)


def utf8_convert(c: ColumnOrName, to_bytes: bool = True) -> Column:
    """String to UTF-8 bytes, or bytes back to a string."""
    return F.encode(_col(c), "UTF-8") if to_bytes else F.decode(_col(c), "UTF-8")


def format_day(millis: ColumnOrName) -> Column:
    """Epoch milliseconds to a ``yyyy-MM-dd`` day in UTC, whatever the session zone."""
    return F.date_from_unix_date(F.floor(_col(millis) / F.lit(86_400_000)).cast("int")).cast("string")
