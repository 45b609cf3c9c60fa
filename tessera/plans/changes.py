"""Change-record jobs over the topic archive: parsing, routing, conforming and applying.

The change topic ``crm_cdc`` carries one JSON change record per message.  Account
changes are those whose ``SCHEMA.TABLE`` routes to the ``account`` target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tessera.functions.json import plain_text
from tessera.functions.times import seconds_between
from tessera.operators import cdc, keyed
from tessera.plans.inputs import table
from tessera.session import fresh_dir

CHANGE_TOPIC = "crm_cdc"
KNOWN_TARGETS = ("account",)
ACCOUNT_KEY = "id"
# Columns of the account table a change image can set, in table order.
ACCOUNT_COLUMNS = ["id", "name", "age", "city", "balance", "open_ts", "remark"]
RENDERED_COLUMNS = ACCOUNT_COLUMNS + ["delete_state"]
AS_OF_POSITION = "17735000000000000000"


def account_schema(spark: SparkSession, folder: str) -> StructType:
    """Schema of the keyed account table, read from the snapshot."""
    return table(spark, folder, "account_snapshot").schema


def image_schema(spark: SparkSession, folder: str) -> StructType:
    return cdc.conform_schema_of(account_schema(spark, folder))


def change_records(spark: SparkSession, folder: str, dedup: bool = True) -> DataFrame:
    """Records of the change topic; an archived row repeated (same partition and offset) once.

    Archive repeats are whole-row copies, so a hash ``distinct`` over the needed
    columns removes them without a sort.  Jobs that return few small columns of a message
    take the records with ``dedup=False`` and call :func:`once_each` on those columns, so
    that whole messages aren't shuffled.
    """
    records = (table(spark, folder, "topic_records").where(F.col("topic") == CHANGE_TOPIC)
               .select("topic", "partition", "offset", "timestamp", "value"))
    return records.distinct() if dedup else records


def once_each(messages: DataFrame, *columns: str | Column) -> DataFrame:
    """The given columns of each record once, whatever copies of it the archive holds."""
    return messages.select("partition", "offset", *columns).distinct()


def routed_changes(spark: SparkSession, folder: str, dedup: bool = True,
                   fields=cdc.ENVELOPE_COLUMNS) -> DataFrame:
    """Parsed and routed change messages with ``status`` and ``target``; numbers in images are marked."""
    parsed = cdc.parse_changes(change_records(spark, folder, dedup), fields=fields, marked_images=True)
    return cdc.route_changes(parsed, KNOWN_TARGETS)


# Envelope fields that applying a change needs.
CHANGE_FIELDS = ("op_type", "pos", "before", "after")


def account_changes(spark: SparkSession, folder: str, dedup: bool = True) -> DataFrame:
    """Messages with status ``change`` to the account target."""
    return routed_changes(spark, folder, dedup, fields=CHANGE_FIELDS).where(F.col("status") == cdc.CHANGE)


def conformed_account_changes(spark: SparkSession, folder: str, dedup: bool = True) -> DataFrame:
    """Account changes converted to the account table's column types, with presence flags."""
    return cdc.conform_to_schema(account_changes(spark, folder, dedup), image_schema(spark, folder))


# ---------------------------------------------------------------------------- jobs


def parse_change_envelopes(spark: SparkSession, folder: str) -> DataFrame:
    """Each change message unpacked into envelope columns, images as maps, and a status."""
    parsed = cdc.parse_changes(change_records(spark, folder))
    return parsed.select("partition", "offset", "status", *cdc.ENVELOPE_COLUMNS)


def classify_change_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Message counts by status and routed target (producer retries count again)."""
    target = F.when(F.col("status").isin(cdc.CHANGE, cdc.UNKNOWN_TABLE), F.col("target")).alias("target")
    return (once_each(routed_changes(spark, folder, dedup=False, fields=("table",)), "status", target)
            .groupBy("status", "target").agg(F.count(F.lit(1)).alias("n")))


def after_image_columns(spark: SparkSession, folder: str) -> DataFrame:
    """The row image of each account change as text columns."""
    texts = cdc.after_images(account_changes(spark, folder), ACCOUNT_COLUMNS)
    return texts.select("pos", "op_type", *ACCOUNT_COLUMNS)


def conform_account_images(spark: SparkSession, folder: str) -> DataFrame:
    """Account change images in the account table's types, with the present columns listed."""
    return conformed_account_changes(spark, folder).select("pos", "op_type", *ACCOUNT_COLUMNS, "present_cols")


def flag_change_deletes(spark: SparkSession, folder: str) -> DataFrame:
    """Soft-delete flag of each account change with the change's key."""
    flagged = cdc.flag_deletes(conformed_account_changes(spark, folder, dedup=False))
    return once_each(flagged, "pos", "id", "op_type", "delete_state").drop("partition", "offset")


def render_change_values(spark: SparkSession, folder: str) -> DataFrame:
    """Each conformed account change as one CSV line, delete flag last."""
    flagged = cdc.flag_deletes(conformed_account_changes(spark, folder))
    return flagged.select("pos", cdc.render_values(RENDERED_COLUMNS))


def change_field_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Top-level and nested fields of each change message; null when absent or unparsable."""
    parsed = cdc.parse_changes(change_records(spark, folder, dedup=False), fields=("op_type", "before", "after"), marked_images=True)
    ok = F.col("status") != cdc.MALFORMED
    return once_each(
        parsed,
        F.when(ok, F.col("table")).alias("table"),
        F.when(ok, F.col("op_type")).alias("op_type"),
        plain_text(F.try_element_at("after", F.lit("ID"))).try_cast("bigint").alias("after_id"),
        plain_text(F.try_element_at("before", F.lit("NAME"))).alias("before_name"))


def _apply(spark: SparkSession, folder: str, upto: str | None = None) -> DataFrame:
    schema = account_schema(spark, folder)
    # Archive repeats and producer retries carry the same position and image, and the
    # merge keeps one version per position, so no separate de-duplication pass is needed.
    changes = conformed_account_changes(spark, folder, dedup=False)
    if upto is not None:
        changes = changes.where(F.col("pos") <= F.lit(upto))
    return cdc.apply_changes(table(spark, folder, "account_snapshot"), changes, ACCOUNT_KEY, schema)


def _persist(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def apply_changes_to_accounts(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """All account changes applied to the snapshot in one batch; written to a new location."""
    return _persist(_apply(spark, folder), path or fresh_dir(spark, "accounts_applied"))


def account_state_as_of(spark: SparkSession, folder: str, position: str = AS_OF_POSITION) -> DataFrame:
    """The account table as of a log position: snapshot plus changes with ``pos <= position``."""
    return _apply(spark, folder, upto=position)


def deleted_accounts_report(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts soft-deleted after all changes, and whether a change deleted them."""
    schema = account_schema(spark, folder)
    cols = cdc.value_columns(schema, ACCOUNT_KEY)
    changes = conformed_account_changes(spark, folder, dedup=False)
    versions = (cdc.snapshot_versions(table(spark, folder, "account_snapshot"), ACCOUNT_KEY, cols)
                .unionByName(cdc.change_versions(changes, ACCOUNT_KEY, cols)))
    state = cdc.merge_versions(versions, ACCOUNT_KEY, cols)
    return (state.where(F.col("delete_state.v") == "1")
            .select(ACCOUNT_KEY, "last_pos",
                    (F.col("delete_state.o.rank") == cdc.CHANGE_RANK).alias("deleted_by_change")))


def upsert_accounts_full_images(spark: SparkSession, folder: str) -> DataFrame:
    """Whole-row upserts: the latest insert or update image per id replaces the row.

    Columns missing from that image become null; deletes are ignored.
    """
    snapshot = table(spark, folder, "account_snapshot")
    updates = (conformed_account_changes(spark, folder, dedup=False)
               .where(F.col("op_type").isin("I", "U") & F.col("id").isNotNull() & F.col("pos").isNotNull())
               .select(*ACCOUNT_COLUMNS, F.lit("0").alias("delete_state"), F.col("pos").alias("last_pos"),
                       F.col("pos").alias("seq")))
    return keyed.upsert_rows(snapshot, updates, ACCOUNT_KEY, "seq")


def json_lines_field_census(spark: SparkSession, folder: str) -> DataFrame:
    """Messages carrying each top-level field, plus the count of lines that are not objects."""
    records = change_records(spark, folder, dedup=False)
    # Top-level keys only (no values are materialised); null when the line is not an object.
    fields = F.array_distinct(F.json_object_keys(F.col("value").cast("string")))
    keyed = once_each(records, F.when(fields.isNull(), F.array(F.lit(cdc.CORRUPT))).otherwise(fields).alias("_keys"))
    return keyed.select(F.explode("_keys").alias("field")).groupBy("field").agg(F.count(F.lit(1)).alias("messages"))


def changes_per_table_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily message volume per source table (as written) and operation, by commit day."""
    routed = (routed_changes(spark, folder, dedup=False, fields=("op_type", "op_ts"))
              .where(F.col("status").isin(cdc.CHANGE, cdc.UNKNOWN_TABLE)))
    return (once_each(routed, F.to_date("op_ts").alias("day"), "table", "op_type")
            .groupBy("day", "table", "op_type").agg(F.count(F.lit(1)).alias("n")))


def _delays(spark: SparkSession, folder: str) -> DataFrame:
    parsed = (cdc.parse_changes(change_records(spark, folder, dedup=False), fields=("op_ts", "pos"))
              .where((F.col("status") == cdc.CHANGE) & F.col("op_ts").isNotNull()))
    return once_each(parsed, "pos", "op_ts", "timestamp").withColumn("delay_seconds", seconds_between("op_ts", "timestamp"))


def late_change_records(spark: SparkSession, folder: str, threshold_seconds: float = 3600.0) -> DataFrame:
    """Messages published more than an hour after their commit time, with the delay."""
    return (_delays(spark, folder).where(F.col("delay_seconds") > threshold_seconds)
            .select("partition", "offset", "pos", "op_ts", "timestamp", "delay_seconds"))


def publish_lag_quantiles(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 99th percentile commit-to-publish delay per partition.

    ``percentile_approx`` keeps a bounded sketch per group, so the estimate is one
    aggregation with partial sketches merged after the shuffle; its rank error is at
    most ``1 / accuracy`` of the group size.
    """
    return (_delays(spark, folder).groupBy("partition")
            .agg(F.percentile_approx("delay_seconds", [0.5, 0.99], accuracy).alias("_q"))
            .select("partition", F.col("_q")[0].alias("p50_seconds"), F.col("_q")[1].alias("p99_seconds")))


def duplicate_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Messages delivered more than once: copies (rows) and distinct offsets per message.

    Messages are grouped by a SHA-256 digest of their bytes with their position, so the
    shuffle carries 32-byte digests instead of whole messages.  Counting first per
    (message, partition, offset) avoids a distinct aggregate.
    """
    records = change_records(spark, folder, dedup=False)
    parsed = (cdc.parse_changes(records, fields=("pos",))
              .where((F.col("status") == cdc.CHANGE) & F.col("pos").isNotNull()))
    per_offset = (parsed.select("pos", F.sha2(F.col("value"), 256).alias("digest"), "partition", "offset")
                  .groupBy("pos", "digest", "partition", "offset").agg(F.count(F.lit(1)).alias("_rows")))
    per_value = per_offset.groupBy("pos", "digest").agg(F.sum("_rows").alias("copies"),
                                                       F.count(F.lit(1)).alias("offsets"))
    return per_value.where(F.col("copies") > 1).select("pos", "copies", "offsets")


def quarantine_by_status_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Change messages the account pipeline sets aside, per status and publish day.

    Statuses: ``malformed``, ``no_table``, ``unknown_table`` and, for account changes,
    ``no_key`` if the image has no usable ``ID`` and ``no_position`` if only ``pos`` is
    missing; archive repeats count once.  A rising count of one status points at a problem
    in the upstream feed.
    """
    routed = routed_changes(spark, folder, dedup=False, fields=CHANGE_FIELDS)
    conformed = cdc.conform_to_schema(routed, image_schema(spark, folder))
    status = cdc.quarantine_status(conformed, ACCOUNT_KEY)
    return (once_each(conformed, F.to_date("timestamp").alias("day"), status.alias("status"))
            .where(F.col("status") != cdc.CHANGE)
            .groupBy("day", "status").agg(F.count(F.lit(1)).alias("n")))


def field_update_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Per operation, how many account changes carry each column in their image.

    Full images carry every column; a column carried by few updates marks partial
    images, whose absent columns keep their old values when changes are applied.
    Archive repeats count once; ``changes`` is the operation's number of changes.
    """
    changes = once_each(conformed_account_changes(spark, folder, dedup=False), "op_type", "present_cols")
    counts = changes.groupBy("op_type").agg(
        F.count(F.lit(1)).alias("changes"),
        *[F.count_if(F.array_contains("present_cols", c)).alias(c) for c in ACCOUNT_COLUMNS])
    return (counts.unpivot(["op_type", "changes"], ACCOUNT_COLUMNS, "column", "carried")
            .where("carried > 0").select("op_type", "column", "carried", "changes"))


def top_changed_accounts(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """The accounts with the most changes (producer retries once by position), with their share."""
    changes = (conformed_account_changes(spark, folder, dedup=False)
               .where(F.col("id").isNotNull()).select("id", "pos").distinct())
    # The grand total is a row of the same aggregation: the first of the n + 1 rows kept.
    counts = changes.rollup("id").agg(F.count(F.lit(1)).alias("changes"), F.grouping("id").alias("all"))
    top = counts.orderBy(F.col("all").desc(), F.col("changes").desc(), F.col("id").asc()).limit(n + 1)
    total = F.max("changes").over(Window.partitionBy())
    return top.withColumn("share", F.col("changes") / total).where("all = 0").select("id", "changes", "share")


# ------------------------------------------------------------------ SQL statements
# DuckDB statements over views named after the tables, stating what the jobs return.

_TEXT_TYPES = {"id": "BIGINT", "age": "INTEGER"}


def _pick(c: str) -> str:
    u = c.upper()
    return (f"CASE WHEN list_contains(k, '{u}') THEN '{u}' "
            f"ELSE list_filter(k, lambda x: upper(x) = '{u}')[1] END AS k_{c}")


def _typed(c: str) -> str:
    t = f"t_{c}"
    if c in _TEXT_TYPES:
        return (f"CASE WHEN regexp_full_match(trim({t}), '[+-]?[0-9]+') "
                f"THEN TRY_CAST(trim({t}) AS {_TEXT_TYPES[c]}) END AS {c}")
    if c == "balance":
        return f"TRY_CAST({t} AS DOUBLE) AS {c}"
    if c == "open_ts":
        return (f"CASE WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}([.][0-9]{{1,6}})?') "
                f"THEN TRY_CAST({t} AS TIMESTAMP) END AS {c}")
    return f"{t} AS {c}"


CHANGE_MESSAGES_SQL = """
WITH rec AS (SELECT DISTINCT "partition", "offset", "timestamp", value FROM topic_records WHERE topic = 'crm_cdc'),
txt AS (SELECT "partition", "offset", "timestamp", decode(value) AS v FROM rec),
msg AS (SELECT "partition", "offset", "timestamp",
               CASE WHEN json_valid(v) AND json_type(v) = 'OBJECT' THEN CAST(v AS JSON) END AS j FROM txt),
env AS (SELECT "partition", "offset", "timestamp", j,
               CASE WHEN j IS NULL THEN 'malformed' WHEN json_type(j->'table') IS DISTINCT FROM 'VARCHAR' THEN 'no_table'
                    ELSE 'change' END AS status,
               j->>'table' AS tbl, j->>'op_type' AS op_type, j->>'pos' AS pos,
               CASE WHEN regexp_full_match(j->>'op_ts', '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9:]{8}([.][0-9]{1,6})?')
                    THEN TRY_CAST(replace(j->>'op_ts', 'T', ' ') AS TIMESTAMP) END AS op_ts,
               CASE WHEN strpos(j->>'table', '.') > 0
                    THEN lower(substr(j->>'table', strpos(j->>'table', '.') + 1)) END AS target
        FROM msg),
routed AS (SELECT *, CASE WHEN status = 'change' AND (target IS NULL OR target <> 'account') THEN 'unknown_table'
                          ELSE status END AS routed_status
           FROM env)
"""

ACCOUNT_CHANGES_SQL = CHANGE_MESSAGES_SQL + """,
acc AS (SELECT "partition", "offset", pos, op_type,
               CASE WHEN json_type(j->'after') = 'OBJECT' THEN j->'after'
                    WHEN json_type(j->'before') = 'OBJECT' THEN j->'before' END AS img
        FROM routed WHERE routed_status = 'change'),
keyed AS (SELECT *, coalesce(json_keys(img), []::VARCHAR[]) AS k FROM acc),
picked AS (SELECT *, """ + ", ".join(_pick(c) for c in ACCOUNT_COLUMNS) + """ FROM keyed),
texts AS (SELECT *, """ + ", ".join(
    f"CASE WHEN k_{c} IS NOT NULL THEN json_extract_string(img, '$.\"' || k_{c} || '\"') END AS t_{c}"
    for c in ACCOUNT_COLUMNS) + """ FROM picked),
conformed AS (SELECT "partition", "offset", pos, op_type, """ + ", ".join(_typed(c) for c in ACCOUNT_COLUMNS) + ", " + \
    ", ".join(f"k_{c} IS NOT NULL AS p_{c}" for c in ACCOUNT_COLUMNS) + """ FROM texts)
"""

CLASSIFY_CHANGE_MESSAGES_SQL = CHANGE_MESSAGES_SQL + """
SELECT routed_status AS status, CASE WHEN routed_status IN ('change', 'unknown_table') THEN target END AS target,
       count(*)::BIGINT AS n
FROM routed GROUP BY ALL
"""

AFTER_IMAGE_COLUMNS_SQL = ACCOUNT_CHANGES_SQL + "SELECT pos, op_type, " + ", ".join(
    f"t_{c} AS {c}" for c in ACCOUNT_COLUMNS) + " FROM texts"

CONFORM_ACCOUNT_IMAGES_SQL = ACCOUNT_CHANGES_SQL + "SELECT pos, op_type, " + ", ".join(ACCOUNT_COLUMNS) + \
    ", list_filter([" + ", ".join(f"CASE WHEN p_{c} THEN '{c}' END" for c in ACCOUNT_COLUMNS) + \
    "], lambda x: x IS NOT NULL) AS present_cols FROM conformed"

FLAG_CHANGE_DELETES_SQL = ACCOUNT_CHANGES_SQL + """
SELECT pos, id, op_type, CASE WHEN op_type = 'D' THEN '1' ELSE '0' END AS delete_state FROM conformed
"""

_VALUE_COLUMNS = [c for c in ACCOUNT_COLUMNS if c != "id"]

_APPLY_TAIL = """,
ch AS (SELECT * FROM conformed WHERE id IS NOT NULL AND pos IS NOT NULL {extra}),
ok AS (SELECT ch.* FROM ch LEFT JOIN account_snapshot s ON ch.id = s.id
       WHERE s.last_pos IS NULL OR ch.pos > s.last_pos),
agg AS (SELECT id, """ + ", ".join(
    f"arg_max_null({c}, pos) FILTER (WHERE p_{c}) AS {c}, bool_or(p_{c}) AS h_{c}" for c in _VALUE_COLUMNS) + """,
               arg_max(op_type, pos) AS last_op, max(pos) AS max_pos
        FROM ok GROUP BY id),
final AS (
SELECT coalesce(a.id, s.id) AS id, """ + ", ".join(
    f"CASE WHEN a.h_{c} THEN a.{c} ELSE s.{c} END AS {c}" for c in _VALUE_COLUMNS) + """,
       CASE WHEN a.id IS NOT NULL THEN (CASE WHEN a.last_op = 'D' THEN '1' ELSE '0' END) ELSE s.delete_state END
           AS delete_state,
       CASE WHEN a.id IS NOT NULL THEN a.max_pos ELSE s.last_pos END AS last_pos,
       a.id IS NOT NULL AS changed
FROM agg a FULL OUTER JOIN account_snapshot s ON a.id = s.id)
"""

APPLY_CHANGES_TO_ACCOUNTS_SQL = ACCOUNT_CHANGES_SQL + _APPLY_TAIL.format(extra="") + \
    "SELECT id, name, age, city, balance, open_ts, remark, delete_state, last_pos FROM final"

ACCOUNT_STATE_AS_OF_SQL = ACCOUNT_CHANGES_SQL + _APPLY_TAIL.format(extra=f"AND pos <= '{AS_OF_POSITION}'") + \
    "SELECT id, name, age, city, balance, open_ts, remark, delete_state, last_pos FROM final"

DELETED_ACCOUNTS_REPORT_SQL = ACCOUNT_CHANGES_SQL + _APPLY_TAIL.format(extra="") + \
    "SELECT id, last_pos, changed AS deleted_by_change FROM final WHERE delete_state = '1'"

UPSERT_ACCOUNTS_FULL_IMAGES_SQL = ACCOUNT_CHANGES_SQL + """,
u AS (SELECT * FROM conformed WHERE op_type IN ('I', 'U') AND id IS NOT NULL AND pos IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY id ORDER BY pos DESC) = 1)
SELECT id, name, age, city, balance, open_ts, remark, '0' AS delete_state, pos AS last_pos FROM u
UNION ALL
SELECT * FROM account_snapshot s WHERE NOT EXISTS (SELECT 1 FROM u WHERE u.id = s.id)
"""

CHANGES_PER_TABLE_DAILY_SQL = CHANGE_MESSAGES_SQL + """
SELECT CAST(op_ts AS DATE) AS day, tbl AS "table", op_type, count(*)::BIGINT AS n
FROM routed WHERE routed_status IN ('change', 'unknown_table') GROUP BY ALL
"""

LATE_CHANGE_RECORDS_SQL = CHANGE_MESSAGES_SQL + """
SELECT "partition", "offset", pos, op_ts, "timestamp",
       date_diff('microsecond', op_ts, "timestamp") / 1e6 AS delay_seconds
FROM routed WHERE status = 'change' AND op_ts IS NOT NULL
  AND date_diff('microsecond', op_ts, "timestamp") / 1e6 > 3600
"""

DUPLICATE_MESSAGES_SQL = """
WITH rec AS (SELECT "partition", "offset", value, decode(value) AS v FROM topic_records WHERE topic = 'crm_cdc'),
ok AS (SELECT *, CAST(v AS JSON)->>'pos' AS pos FROM rec
       WHERE json_valid(v) AND json_type(v) = 'OBJECT' AND CAST(v AS JSON)->>'table' IS NOT NULL
         AND CAST(v AS JSON)->>'pos' IS NOT NULL)
SELECT pos, count(*)::BIGINT AS copies, count(DISTINCT ("partition", "offset"))::BIGINT AS offsets
FROM ok GROUP BY pos, value HAVING count(*) > 1
"""

TOP_CHANGED_ACCOUNTS_SQL = ACCOUNT_CHANGES_SQL + """,
d AS (SELECT DISTINCT id, pos FROM conformed WHERE id IS NOT NULL),
c AS (SELECT id, count(*)::BIGINT AS changes FROM d GROUP BY id)
SELECT id, changes, changes / (SELECT sum(changes) FROM c)::DOUBLE AS share
FROM c ORDER BY changes DESC, id ASC LIMIT 20
"""

JSON_LINES_FIELD_CENSUS_SQL = """
WITH rec AS (SELECT DISTINCT "partition", "offset", value FROM topic_records WHERE topic = 'crm_cdc'),
txt AS (SELECT decode(value) AS v FROM rec),
k AS (SELECT CASE WHEN json_valid(v) AND json_type(v) = 'OBJECT' THEN json_keys(v) ELSE ['_corrupt_record'] END AS ks
      FROM txt)
SELECT field, count(*)::BIGINT AS messages FROM (SELECT unnest(ks) AS field FROM k) GROUP BY field
"""

CHANGE_FIELD_EXTRACT_SQL = CHANGE_MESSAGES_SQL + """
SELECT "partition", "offset", j->>'table' AS "table", j->>'op_type' AS op_type,
       CASE WHEN json_type(j->'after') = 'OBJECT' AND regexp_full_match(trim(j->'after'->>'ID'), '[+-]?[0-9]+')
            THEN TRY_CAST(trim(j->'after'->>'ID') AS BIGINT) END AS after_id,
       CASE WHEN json_type(j->'before') = 'OBJECT' THEN j->'before'->>'NAME' END AS before_name
FROM env
"""

QUARANTINE_BY_STATUS_DAILY_SQL = ACCOUNT_CHANGES_SQL + """
SELECT CAST("timestamp" AS DATE) AS day, routed_status AS status, count(*)::BIGINT AS n
FROM routed WHERE routed_status <> 'change' GROUP BY ALL
UNION ALL
SELECT CAST(r."timestamp" AS DATE), CASE WHEN c.id IS NULL THEN 'no_key' ELSE 'no_position' END, count(*)::BIGINT
FROM conformed c JOIN routed r USING ("partition", "offset") WHERE c.id IS NULL OR c.pos IS NULL GROUP BY ALL
"""

FIELD_UPDATE_FREQUENCY_SQL = ACCOUNT_CHANGES_SQL + """,
present AS (SELECT op_type, list_filter([""" + ", ".join(f"CASE WHEN p_{c} THEN '{c}' END" for c in ACCOUNT_COLUMNS) + \
    """], lambda x: x IS NOT NULL) AS cols FROM conformed),
totals AS (SELECT op_type, count(*)::BIGINT AS changes FROM conformed GROUP BY ALL),
carried AS (SELECT op_type, "column", count(*)::BIGINT AS carried
            FROM (SELECT op_type, unnest(cols) AS "column" FROM present) GROUP BY ALL)
SELECT c.op_type, c."column", c.carried, t.changes
FROM carried c JOIN totals t ON c.op_type IS NOT DISTINCT FROM t.op_type
"""


def _csv_field_sql(c: str) -> str:
    t = f"CAST({c} AS VARCHAR)"
    return (f"coalesce(CASE WHEN regexp_matches({t}, '[,\"\\r\\n]') "
            f"THEN '\"' || replace({t}, '\"', '\"\"') || '\"' ELSE {t} END, '')")


CSV_LINE_SQL = "concat_ws(',', " + ", ".join(_csv_field_sql(c) for c in RENDERED_COLUMNS) + ")"

RENDER_CHANGE_VALUES_SQL = ACCOUNT_CHANGES_SQL + f"""
SELECT pos, {CSV_LINE_SQL} AS line
FROM (SELECT *, CASE WHEN op_type = 'D' THEN '1' ELSE '0' END AS delete_state FROM conformed)
"""


def _text_map_sql(expr: str) -> str:
    return (f"CASE WHEN json_type({expr}) = 'OBJECT' THEN map_from_entries(list_transform(json_keys({expr}), "
            f"lambda k: {{'key': k, 'value': json_extract_string({expr}, '$.\"' || k || '\"')}})) END")


_TS_SQL = ("CASE WHEN regexp_full_match(j->>'{f}', '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[ T][0-9:]{{8}}([.][0-9]{{1,6}})?') "
           "THEN TRY_CAST(replace(j->>'{f}', 'T', ' ') AS TIMESTAMP) END")

PARSE_CHANGE_ENVELOPES_SQL = CHANGE_MESSAGES_SQL + f"""
SELECT "partition", "offset", status, tbl AS "table", op_type, op_ts,
       {_TS_SQL.format(f="current_ts")} AS current_ts, pos,
       CASE WHEN json_type(j->'primary_keys') = 'ARRAY' THEN CAST(j->'primary_keys' AS VARCHAR[]) END AS primary_keys,
       {_text_map_sql("j->'tokens'")} AS tokens,
       {_text_map_sql("j->'before'")} AS before,
       {_text_map_sql("j->'after'")} AS after
FROM env
"""
