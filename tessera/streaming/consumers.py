"""Topic consumers: decoded delivery, per-batch counts, offset ledgers and the CDC pipeline."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tessera.operators import cdc, topics
from tessera.streaming.sources import (
    archive_stream,
    kafka_stream,
    read_batches,
    run_to_end,
    starting_offsets_json,
    write_batch,
)

DELIVERED_SCHEMA = StructType.fromJson({"type": "struct", "fields": [
    {"name": n, "type": t, "nullable": True, "metadata": {}} for n, t in [
        ("topic", "string"), ("partition", "integer"), ("offset", "long"), ("key", "string"),
        ("value", "string"), ("timestamp", "timestamp_ntz")]]})

HOUR_VALUE_SCHEMA = StructType.fromJson({"type": "struct", "fields": [
    {"name": n, "type": t, "nullable": True, "metadata": {}} for n, t in [
        ("partition", "integer"), ("offset", "long"), ("batch_start", "timestamp_ntz"), ("value", "string")]]})

RANGE_SCHEMA = StructType.fromJson({"type": "struct", "fields": [
    {"name": n, "type": t, "nullable": True, "metadata": {}} for n, t in [
        ("batch_start", "timestamp_ntz"), ("topic", "string"), ("partition", "integer"),
        ("from_offset", "long"), ("until_offset", "long")]]})

LEDGER_SCHEMA = StructType.fromJson({"type": "struct", "fields": [
    {"name": n, "type": t, "nullable": True, "metadata": {}} for n, t in [
        ("topic", "string"), ("partition", "integer"), ("from_offset", "long"), ("until_offset", "long"),
        ("records", "long")]]})


def record_ledger(batch: DataFrame, ledger: str, batch_id: int) -> None:
    """Save the batch's offset range per topic partition as ledger rows of this batch."""
    write_batch(topics.offset_ranges(batch.select("topic", "partition", "offset")), ledger, batch_id)


def ledger_positions(spark: SparkSession, ledger: str) -> DataFrame:
    """Current position per topic partition: the until of its latest range."""
    rows = read_batches(spark, ledger, LEDGER_SCHEMA)
    return (rows.groupBy("topic", "partition")
            .agg(F.max_by("until_offset", "batch_id").alias("position")))


def archive_from_ledger(spark: SparkSession, path: str, topic_names: Sequence[str], ledger: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream an archive from the positions that a ledger holds, for a start without a checkpoint.

    Partitions that the ledger doesn't name start at their first record.  The positions are
    read once, when the stream is made.  The new run numbers its micro-batches from 0, so it
    must write to a new checkpoint, output and ledger.
    """
    # One row for each topic partition, whatever the size of the topics.
    saved = spark.createDataFrame(ledger_positions(spark, ledger).collect(), "topic string, partition int, _position long")
    stream = archive_stream(spark, path, topic_names, max_files_per_trigger)
    return (stream.join(F.broadcast(saved), ["topic", "partition"], "left")
            .where(F.col("_position").isNull() | (F.col("offset") >= F.col("_position")))
            .select(*stream.columns))


def kafka_starts(saved: Iterable[tuple[str, int, int]], partitions: Mapping[str, int]) -> str:
    """Kafka's start offsets for all partitions of the topics: the saved position, else the first record.

    Kafka refuses start offsets that lack a partition, such as one added since the positions were saved.
    """
    known = {(topic, number): position for topic, number, position in saved}
    return starting_offsets_json((topic, n, known.get((topic, n))) for topic, count in partitions.items() for n in range(count))


def kafka_from_ledger(spark: SparkSession, servers: str, partitions: Mapping[str, int], ledger: str, **options) -> DataFrame:
    """Subscribe to Kafka from the positions that a ledger holds (see :func:`archive_from_ledger`).

    ``partitions`` gives each topic's present number of partitions; ``options`` are those of
    :func:`tessera.streaming.sources.kafka_stream`.
    """
    saved = ledger_positions(spark, ledger).collect()
    return kafka_stream(spark, servers, list(partitions), starting_offsets=kafka_starts(map(tuple, saved), partitions), **options)


def deliver_decoded(stream: DataFrame, out: str, checkpoint: str) -> None:
    """Write every record of the stream, decoded, into per-batch folders of ``out``.

    Copies of a record are written too; :func:`delivered` reads each record once.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        decoded = topics.decode_records(batch, keep=("topic", "partition", "offset", "timestamp"))
        write_batch(decoded.select(*DELIVERED_SCHEMA.fieldNames()), out, batch_id)

    run_to_end(stream, handle, checkpoint)


def delivered(spark: SparkSession, out: str) -> DataFrame:
    """The delivered records, one per (topic, partition, offset)."""
    return (read_batches(spark, out, DELIVERED_SCHEMA).drop("batch_id")
            .dropDuplicates(topics.RECORD_KEY))


def count_values_per_hour(stream: DataFrame, out: str, checkpoint: str) -> None:
    """Keep each message's position, publish hour and whole text (no tokenising) for counting.

    The counts are made in :func:`value_counts`, over all micro-batches: a copy of a record
    may arrive in a later one, and only its position tells that it has been counted.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        values = batch.select("partition", "offset", topics.hour_of().alias("batch_start"),
                              F.col("value").cast("string").alias("value"))
        write_batch(values, out, batch_id)

    run_to_end(stream, handle, checkpoint)


def value_counts(spark: SparkSession, out: str) -> DataFrame:
    """Counts per publish hour and value; each record counts once."""
    return (read_batches(spark, out, HOUR_VALUE_SCHEMA).drop("batch_id").distinct()
            .groupBy("batch_start", "value").agg(F.count(F.lit(1)).alias("n")))


def keep_offset_ledger(stream: DataFrame, results: str, ledger: str, checkpoint: str) -> None:
    """Per micro-batch: write the hour ranges (results) first, then the batch's ledger rows."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        records = batch.select(topics.hour_of().alias("batch_start"), "topic", "partition", "offset").distinct().cache()
        ranges = topics.offset_ranges(records, by=("batch_start", "topic", "partition")).drop("records")
        write_batch(ranges, results, batch_id)
        record_ledger(records, ledger, batch_id)
        records.unpersist()

    run_to_end(stream, handle, checkpoint)


def hour_ranges(spark: SparkSession, results: str) -> DataFrame:
    """Final ledger per hour, topic and partition; ranges split over micro-batches are merged."""
    return (read_batches(spark, results, RANGE_SCHEMA)
            .groupBy("batch_start", "topic", "partition")
            .agg(F.min("from_offset").alias("from_offset"), F.max("until_offset").alias("until_offset")))


# ------------------------------------------------------------------------- CDC


class ChangeApplier:
    """Apply change records from a stream to a keyed table with soft deletes.

    Each micro-batch parses and routes its messages; sets aside (quarantines)
    malformed, ``no_table``, ``unknown_table``, keyless and positionless messages with their status;
    appends the batch's change versions to its own folder; and then writes the batch's
    offset ranges to the ledger.  A batch counts only once its ledger rows exist, so a
    retried batch simply replaces its own folders.

    The table is merged on read: the latest compacted base plus the versions of every
    finished batch after it, reduced per key and column (see
    :func:`tessera.operators.cdc.merge_versions`).  That merge is associative and
    idempotent, so how changes are grouped into batches, in what order they arrive,
    and how often they are compacted does not change the table.  A micro-batch costs
    in proportion to its own changes; every ``compact_every`` batches one batch also
    writes a new base, which bounds how many version folders a read merges.
    """

    def __init__(self, snapshot: DataFrame, key: str, schema: StructType, known_tables: Sequence[str],
                 root: str, compact_every: int = 8):
        self.snapshot = snapshot
        self.key = key
        self.schema = schema
        self.cols = cdc.value_columns(schema, key)
        self.image_schema = cdc.conform_schema_of(schema)
        self.known = list(known_tables)
        self.root = root.rstrip("/")
        self.compact_every = max(1, int(compact_every))

    @property
    def versions_root(self) -> str:
        return f"{self.root}/versions"

    @property
    def base_root(self) -> str:
        return f"{self.root}/base"

    @property
    def ledger_root(self) -> str:
        return f"{self.root}/ledger"

    @property
    def quarantine_root(self) -> str:
        return f"{self.root}/quarantine"

    def _snapshot_versions(self) -> DataFrame:
        return cdc.snapshot_versions(self.snapshot, self.key, self.cols)

    def _finished(self, spark: SparkSession, also: int | None = None) -> DataFrame:
        """Ids of finished batches (one row per batch), plus ``also`` if given."""
        ids = read_batches(spark, self.ledger_root, LEDGER_SCHEMA).select("batch_id").distinct()
        if also is not None:
            ids = ids.unionByName(spark.range(also, also + 1).select(F.col("id").alias("batch_id"))).distinct()
        return ids

    def _merged(self, spark: SparkSession, also: int | None = None) -> DataFrame:
        """Per-key versions: latest finished base plus later finished batches' versions."""
        version_schema = self._snapshot_versions().schema
        finished = self._finished(spark, also)
        # A base counts only once its batch finished; the batch being compacted (``also``)
        # may have left a base from a failed attempt, which must not be read.
        bases = read_batches(spark, self.base_root, version_schema)
        base_id = (bases.select("batch_id").distinct().join(self._finished(spark), "batch_id", "left_semi")
                   .agg(F.max("batch_id")).first()[0])
        if base_id is None:
            base, after = self._snapshot_versions(), -1
        else:
            base, after = spark.read.parquet(f"{self.base_root}/batch_id={base_id}"), base_id
        deltas = (read_batches(spark, self.versions_root, version_schema)
                  .where(F.col("batch_id") > after).join(finished, "batch_id", "left_semi").drop("batch_id"))
        return cdc.merge_versions(base.unionByName(deltas), self.key, self.cols)

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # Parsing again for each output is cheaper than caching the parsed images.
        parsed = cdc.parse_changes(batch, fields=("op_type", "pos", "before", "after"), marked_images=True)
        routed = cdc.route_changes(parsed, self.known)
        conformed = cdc.conform_to_schema(routed, self.image_schema)
        rejected = conformed.select("topic", "partition", "offset", cdc.quarantine_status(conformed, self.key).alias("status"),
                                    F.col("value").cast("string").alias("value")).where(F.col("status") != cdc.CHANGE)
        write_batch(rejected, self.quarantine_root, batch_id)
        versions = cdc.change_versions(conformed.where(F.col("status") == cdc.CHANGE), self.key, self.cols)
        # Reduced per key within the batch, so a key changed many times is stored once.
        write_batch(cdc.merge_versions(versions, self.key, self.cols), self.versions_root, batch_id)
        if (batch_id + 1) % self.compact_every == 0:
            write_batch(self._merged(spark, also=batch_id), self.base_root, batch_id)
        record_ledger(batch, self.ledger_root, batch_id)

    def run(self, stream: DataFrame, checkpoint: str) -> None:
        run_to_end(stream, self.handle, checkpoint)

    def table(self, spark: SparkSession) -> DataFrame:
        """The keyed table after the last finished batch (the snapshot before any)."""
        return cdc.state_to_table(self._merged(spark), self.key, self.schema)

    def write_table(self, spark: SparkSession, path: str) -> DataFrame:
        """Write the current table to ``path`` (a new location) and read it back."""
        self.table(spark).write.mode("errorifexists").parquet(path)
        return spark.read.parquet(path)

    def quarantined(self, spark: SparkSession) -> DataFrame:
        """The messages set aside, each record once, with their status."""
        schema = StructType.fromJson({"type": "struct", "fields": [
            {"name": n, "type": t, "nullable": True, "metadata": {}} for n, t in [
                ("topic", "string"), ("partition", "integer"), ("offset", "long"), ("status", "string"),
                ("value", "string")]]})
        return read_batches(spark, self.quarantine_root, schema).drop("batch_id").distinct()
