"""JSON expressions that never fail on dirty input."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tessera.functions.text import ColumnOrName, _col

STRING_MAP = "map<string,string>"
#: A noncharacter, which no exchanged text holds.
MARK = "\uFDD0"
# Numbers that Spark's JSON reader would write differently: those with an exponent, zeros at the end of
# the fraction, very large, small or long ones.  It may also match in strings, which does no harm.
_REWRITTEN = (r"[:,\[](?<![0-9]:)\s*+(?:-0(?![0-9.])|-?(?=[0-9]++[.eE])"
              r"(?!(?:0|[1-9][0-9]{0,6})\.(?:0|(?!00)[0-9]{0,6}[1-9])(?![0-9eE])))")
# One that JSON doesn't allow isn't matched, so the parser still meets and refuses it.
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+\-]?[0-9]++)?+(?![0-9.eE+\-])"


def _marked(text: Column, scalar: str, starts: str) -> Column:
    """Scalars outside of strings, by their pattern and first characters, as strings behind ``MARK``."""
    # Possessive, so nothing is tried twice and long texts need no deep recursion.
    gap = rf'[^"{starts}]*+(?:"[^"\\]*+(?:\\.[^"\\]*+)*+"[^"{starts}]*+)*+'
    return F.regexp_replace(text, rf"\G({gap})({scalar})", f'$1"{MARK}$2"')


def exact_numbers(text: Column) -> Column:
    """JSON text in which numbers keep their text when they are read as strings.

    Spark's JSON reader writes some numbers anew (``1.50`` as ``1.5``, ``1e5`` as ``100000.0``).  Texts
    with such numbers get all their numbers turned into strings that start with ``MARK``, which tells
    them from real strings until :func:`plain_text` removes it.
    """
    return F.when(text.rlike(_REWRITTEN), _marked(text, _NUMBER, r"0-9\-")).otherwise(text)


def typed_scalars(text: Column) -> Column:
    """As :func:`exact_numbers`, but every number, ``true`` and ``false`` is marked: other values are strings,
    objects and arrays."""
    return _marked(text, f"{_NUMBER}|true|false", r"0-9\-tf")


def plain_text(value: Column) -> Column:
    """The text of a value read from :func:`exact_numbers`, marks removed, also inside nested values."""
    unmarked = F.regexp_replace(value, f'^{MARK}|"{MARK}([^"]*)"', "$1")
    return F.when(value.contains(MARK), unmarked).otherwise(value)


def json_to_map(c: ColumnOrName) -> Column:
    """A JSON object as ``map<string,string>``.

    Nested values keep their JSON text, numbers their JSON text and JSON null becomes a
    null value.  Anything that is not a JSON object (truncated text, arrays, scalars)
    gives null.
    """
    return F.transform_values(F.from_json(exact_numbers(_col(c)), STRING_MAP), lambda _, v: plain_text(v))


def json_field(c: ColumnOrName, path: str, type_name: str = "string") -> Column:
    """A member of a JSON document by path (``$.after.ID``), null when absent.

    Values of another shape or not convertible to ``type_name`` give null, never an error.
    """
    value = plain_text(F.get_json_object(exact_numbers(_col(c)), path))
    return value if type_name == "string" else value.try_cast(type_name)


def map_lookup_ignore_case(m: ColumnOrName, name: str) -> tuple[Column, Column]:
    """Look a key up in a string map, preferring the upper-case spelling.

    Returns ``(value, present)``.  The upper-case key wins when it exists; otherwise
    the first key equal to it ignoring case is used.  ``present`` is true when such a
    key exists, even with a null value.
    """
    mc = _col(m)
    upper = name.upper()
    exact = F.map_contains_key(mc, F.lit(upper))
    others = F.filter(F.map_entries(mc), lambda e: F.upper(e["key"]) == F.lit(upper))
    value = F.when(exact, F.try_element_at(mc, F.lit(upper))).otherwise(F.get(others, 0)["value"])
    present = F.coalesce(exact | (F.size(others) > 0), F.lit(False))
    return value, present
