"""Column expressions used by the jobs.

Every function here returns a :class:`pyspark.sql.Column` built from Spark's built-in
expressions, so it runs inside whole-stage code generation with no Python on the
executors.
"""

from tessera.functions.text import (
    field_at,
    fold_case,
    format_day,
    join_fields,
    reverse_key,
    strip_space,
    to_number,
    tokenize,
    utf8_convert,
)
from tessera.functions.json import json_field, json_to_map, map_lookup_ignore_case

__all__ = [
    "field_at",
    "fold_case",
    "format_day",
    "join_fields",
    "json_field",
    "json_to_map",
    "map_lookup_ignore_case",
    "reverse_key",
    "strip_space",
    "to_number",
    "tokenize",
    "utf8_convert",
]
