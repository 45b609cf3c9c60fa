"""Micro-batch streams: topic consumers, offset ledgers and line streams.

Streams read with Structured Streaming (``readStream``) from Kafka or from a folder of
Parquet files holding the Kafka source's columns (a topic archive), and process each
micro-batch in ``foreachBatch``.  Spark's checkpoint keeps the source position, so a
restarted query continues where the last committed batch ended.  ``foreachBatch`` is
at-least-once: a batch that failed half-way runs again with the same ``batch_id``, so
every write here replaces the folder of its own batch (``.../batch_id=N``) and a
retried batch leaves exactly one copy of its output.
"""
