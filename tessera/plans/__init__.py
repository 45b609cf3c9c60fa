"""Jobs over the CRM platform tables.

Each public job takes ``(spark, folder)`` where ``folder`` holds one Parquet file per
table (``<folder>/<table>.parquet``) and returns a DataFrame.  Jobs that write (sinks,
keyed-table states, streams) write under the session's shared folder
(``spark.checkpoint.dir``) and return what they read back.

Where a job's result can be stated in SQL, the module defines a ``*_SQL`` constant
with that statement in DuckDB's dialect over views named after the tables; the test
suite runs it against the same files and compares.
"""
