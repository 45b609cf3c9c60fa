"""Audit jobs: detail rules that select resource rows and count rules that produce counts.

Rules live in the ``detail_rules`` and ``count_rules`` tables.  Their statements query
``network_resources`` and ``service_requests``, which are registered as views
under those names, in a session of their own, before any rule is analysed.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tessera.functions import strip_space
from tessera.operators import audit
from tessera.plans.inputs import table
from tessera.session import fresh_dir, session_like
from tessera.sources import insert_select, refresh_table

log = logging.getLogger(__name__)

AUDITED_TABLES = ("network_resources", "service_requests")

# Route table of each specialty (white space removed): outside transmission lines,
# spatial resources, inside transmission lines, wireless.
SPECIALTY_ROUTES = {"传输外线": "gis", "空间": "spc", "传输内线": "trs", "无线": "wls"}
SKIPPED_ROUTE = "skipped"

DETAIL_NEEDS = ("res_id", "res_name", "check_value", "iscorrect")
COUNT_NEEDS = ("res_count",)

DETAIL_SCHEMA = StructType.fromJson({"type": "struct", "fields": [
    {"name": n, "type": t, "nullable": True, "metadata": {}} for n, t in [
        ("rule_id", "long"), ("rule_name", "string"), ("specialty", "string"), ("res_id", "long"),
        ("res_name", "string"), ("region_name", "string"), ("district_name", "string"),
        ("check_value", "double")]]})

COUNT_SCHEMA = StructType.fromJson({"type": "struct", "fields": [
    {"name": n, "type": t, "nullable": True, "metadata": {}} for n, t in [
        ("rule_id", "long"), ("rule_name", "string"), ("region_name", "string"), ("res_count", "long")]]})

COUNT_TABLE_DDL = "rule_id bigint, rule_name string, region_name string, res_count bigint"


def rule_session(spark: SparkSession, folder: str) -> SparkSession:
    """A new session in which rule statements find the audited tables and no other views.

    It has the settings of ``spark``; what other jobs name in their session doesn't change
    which rules are valid.
    """
    session = session_like(spark)
    for name in AUDITED_TABLES:
        table(session, folder, name).createOrReplaceTempView(name)
    return session


def detail_rules(spark: SparkSession, folder: str) -> list[audit.Rule]:
    return audit.load_rules(table(spark, folder, "detail_rules"), "chk_sql",
                            fixed_cols=("region_name", "district_name"), specialty_col="specialty")


def count_rules(spark: SparkSession, folder: str) -> list[audit.Rule]:
    return audit.load_rules(table(spark, folder, "count_rules"), "v_sql", fixed_cols=("region_name",))


def _selected(spark: SparkSession, rules: list[audit.Rule]) -> DataFrame:
    frames = []
    for rule in rules:
        rows = audit.rule_query(spark, rule).where(F.col("iscorrect") == 1)
        frames.append(audit.bind_rule_columns(rows, rule, DETAIL_SCHEMA,
                                              from_rule=("region_name", "district_name")))
    return audit.union_all(frames, DETAIL_SCHEMA, spark)


def _checked_detail_rules(spark: SparkSession, folder: str) -> tuple[SparkSession, list[audit.Rule]]:
    """All detail rules, checked, and the session to run them in."""
    session, rules = rule_session(spark, folder), detail_rules(spark, folder)
    audit.require_valid(audit.check_rules(session, rules, DETAIL_NEEDS))
    return session, rules


def _checked_count_rules(spark: SparkSession, folder: str) -> tuple[SparkSession, list[audit.Rule]]:
    """All count rules, checked, and the session to run them in."""
    session, rules = rule_session(spark, folder), count_rules(spark, folder)
    audit.require_valid(audit.check_rules(session, rules, COUNT_NEEDS))
    return session, rules


def validate_audit_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Check every detail and count rule's statement, without running any."""
    session, rows = rule_session(spark, folder), []
    for kind, rules, needs in (("detail", detail_rules(spark, folder), DETAIL_NEEDS),
                               ("count", count_rules(spark, folder), COUNT_NEEDS)):
        for check in audit.check_rules(session, rules, needs):
            rows.append((kind, check.rule.rule_id, check.rule.specialty, check.valid, check.error))
    df = spark.createDataFrame(rows, "kind string, rule_id bigint, specialty string, valid boolean, error string")
    return df.withColumn("specialty", strip_space("specialty", everywhere=True))


def audit_detail_selected_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Every row a detail rule selects (``iscorrect = 1``), bound to the detail columns."""
    return _selected(*_checked_detail_rules(spark, folder))


def audit_detail_run(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Run all detail rules and load the selected rows into the four route tables.

    All rules are checked before anything is written.  The route tables are the
    ``route=<name>`` folders under ``path``; one overwrite of ``path`` empties all four
    and writes each route's rows to its own folder in a single pass.  Rules whose
    specialty routes nowhere are reported and contribute no rows.
    """
    session, rules = _checked_detail_rules(spark, folder)
    for rule in rules:
        if audit.route_name(rule.specialty, SPECIALTY_ROUTES) is None:
            log.warning("audit rule %s (%s) has specialty %r, which routes to no table; skipped",
                        rule.rule_id, rule.rule_name, rule.specialty)
    path = path or fresh_dir(spark, "audit_details")
    routed = _selected(session, rules).withColumn("route", audit.route_of("specialty", SPECIALTY_ROUTES))
    routed.where(F.col("route").isNotNull()).write.mode("overwrite").partitionBy("route").parquet(path)
    schema = StructType([*DETAIL_SCHEMA.fields, StructField("route", StringType())])
    return spark.read.schema(schema).parquet(path)


def route_audit_details(spark: SparkSession, folder: str) -> DataFrame:
    """Selected rows and contributing rules per route table (``skipped`` for no route)."""
    session, rules = _checked_detail_rules(spark, folder)
    routes = session.createDataFrame(
        [(r.rule_id, audit.route_name(r.specialty, SPECIALTY_ROUTES) or SKIPPED_ROUTE) for r in rules],
        "rule_id bigint, route string")
    per_rule = _selected(session, rules).groupBy("rule_id").agg(F.count(F.lit(1)).alias("n"))
    return (routes.join(per_rule, "rule_id", "left")
            .groupBy("route").agg(F.count(F.lit(1)).alias("rules"),
                                  F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows")))


def audit_rule_hit_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Per detail rule: rows returned, rows selected and their ratio."""
    session, rules = _checked_detail_rules(spark, folder)
    frames = [audit.rule_query(session, r).agg(
        F.lit(r.rule_id).cast("bigint").alias("rule_id"),
        F.count(F.lit(1)).alias("returned"),
        F.count(F.when(F.col("iscorrect") == 1, F.lit(1))).alias("selected")) for r in rules]
    counts = audit.union_all(frames, "rule_id bigint, returned bigint, selected bigint", session)
    rate = F.when(F.col("returned") > 0, F.col("selected") / F.col("returned"))
    return counts.select("rule_id", "returned", "selected", rate.cast("double").alias("rate"))


def count_rows(spark: SparkSession, rules: list[audit.Rule]) -> DataFrame:
    """Every result row of every count rule, bound to the count columns."""
    frames = [audit.bind_rule_columns(audit.rule_query(spark, r), r, COUNT_SCHEMA, from_rule=("region_name",))
              for r in rules]
    return audit.union_all(frames, COUNT_SCHEMA, spark)


def create_count_table(spark: SparkSession, name: str, path: str) -> None:
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({COUNT_TABLE_DDL}) USING parquet LOCATION '{path}'")


def audit_count_run(spark: SparkSession, folder: str, name: str | None = None,
                    path: str | None = None) -> DataFrame:
    """Run all count rules and replace the count table's contents with their rows.

    Every rule is checked first; one invalid rule fails the job with the table untouched.
    The reload is an overwrite by column name, so the table never holds a mix of runs.
    """
    session, rules = _checked_count_rules(spark, folder)
    name = name or f"audit_counts_{uuid.uuid4().hex[:8]}"
    create_count_table(spark, name, path or fresh_dir(spark, "audit_counts"))
    insert_select(count_rows(session, rules), name, overwrite=True)
    spark.catalog.refreshTable(name)  # written from the rules' own session
    return spark.table(name)


def refresh_count_table(spark: SparkSession, folder: str, name: str | None = None,
                        path: str | None = None, reload: bool = True) -> DataFrame:
    """Empty the count table, then (by default) reload it with the count rules' rows."""
    session, rules = _checked_count_rules(spark, folder) if reload else (spark, [])
    name = name or f"audit_counts_{uuid.uuid4().hex[:8]}"
    create_count_table(spark, name, path or fresh_dir(spark, "audit_counts"))
    refresh_table(spark, name, count_rows(session, rules) if reload else None)
    spark.catalog.refreshTable(name)
    return spark.table(name)
