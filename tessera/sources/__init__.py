"""Scans and sinks: files, JSON, databases over JDBC and catalog tables."""

from tessera.sources.files import (
    export_delimited,
    from_rows,
    json_strings_to_table,
    read_delimited,
    read_json,
    read_lines,
    read_parquet_table,
    read_source,
    unescape_line,
    write_dated_text,
)
from tessera.sources.catalog import (
    describe_table,
    insert_select,
    list_catalog,
    publish_table,
    read_table,
    refresh_table,
    sql_over_global_views,
    sql_over_views,
    truncate_table,
)
from tessera.sources.jdbc import read_jdbc, write_jdbc

__all__ = [
    "describe_table",
    "export_delimited",
    "from_rows",
    "insert_select",
    "json_strings_to_table",
    "list_catalog",
    "publish_table",
    "read_delimited",
    "read_jdbc",
    "read_json",
    "read_lines",
    "read_parquet_table",
    "read_source",
    "read_table",
    "refresh_table",
    "sql_over_global_views",
    "sql_over_views",
    "truncate_table",
    "unescape_line",
    "write_dated_text",
    "write_jdbc",
]
