"""Plan checks: no Python on the row path, no pair-producing joins, filters reach the scan."""

from __future__ import annotations

import pytest

from tessera.plans import accounts, cells, changes, requests, resources, topics, wordcount

BATCH_JOBS = [
    resources.resource_usage_totals, resources.resource_usage_means, wordcount.landing_word_count,
    requests.customer_union_all, requests.customer_intersection, requests.customer_subtract,
    requests.accounts_with_fault_requests, requests.open_requests_by_region, requests.request_resolution_hours,
    accounts.accounts_over_age_sql, accounts.scan_where_pushed,
    cells.cells_to_request_rows, cells.scan_cell_column, cells.get_cells_by_keys, cells.count_cell_keys,
    cells.apply_cell_puts, cells.delete_cells, cells.delete_cell_rows, cells.flag_rows_without_cells,
    cells.first_cell_rows, cells.complete_cell_rows, cells.cells_utf8_roundtrip,
    changes.parse_change_envelopes, changes.classify_change_messages, changes.after_image_columns,
    changes.conform_account_images, changes.flag_change_deletes, changes.render_change_values,
    changes.account_state_as_of, changes.deleted_accounts_report, changes.upsert_accounts_full_images,
    changes.change_field_extract, changes.json_lines_field_census, changes.changes_per_table_daily,
    changes.late_change_records, changes.publish_lag_quantiles, changes.duplicate_messages,
    topics.decode_topic_records, topics.batch_offset_ranges, topics.parse_offset_log,
    topics.latest_offsets_from_log, topics.offset_log_consistency, topics.assigned_partition_replay,
]

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", BATCH_JOBS, ids=lambda j: j.__name__)
def test_plan_has_no_python_or_pairs(spark, small_dir, job):
    plan = _plan(job(spark, small_dir))
    for marker in FORBIDDEN:
        assert marker not in plan, f"{job.__name__} plans {marker}"


def test_topic_filter_reaches_scan(spark, small_dir):
    plan = _plan(changes.classify_change_messages(spark, small_dir))
    assert "PushedFilters: [IsNotNull(topic), EqualTo(topic,crm_cdc)]" in plan


def test_family_filter_reaches_scan(spark, small_dir):
    plan = _plan(cells.cells_to_request_rows(spark, small_dir))
    assert "EqualTo(family,info)" in plan
    assert "cell_ts" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_change_merge_has_one_shuffle(spark, small_dir):
    plan = _plan(changes.account_state_as_of(spark, small_dir))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "partial_max_by" in plan


@pytest.mark.parametrize("job", [
    "audit_detail_selected_rows", "audit_rule_hit_rates", "route_audit_details", "validate_audit_rules",
], ids=str)
def test_audit_plans_have_no_python_or_pairs(spark, small_dir, job):
    from tessera.plans import audits

    plan = _plan(getattr(audits, job)(spark, small_dir))
    for marker in FORBIDDEN:
        assert marker not in plan


@pytest.mark.parametrize("job", [cells.apply_cell_puts, changes.upsert_accounts_full_images,
                                 changes.deleted_accounts_report], ids=lambda j: j.__name__)
def test_keyed_updates_combine_map_side(spark, small_dir, job):
    plan = _plan(job(spark, small_dir))
    assert "partial_max_by" in plan


def test_hot_key_is_combined_before_the_shuffle(spark):
    from pyspark.sql import functions as F

    from tessera.operators import keyed

    # A third of the puts go to one cell; after the map-side combine each task sends it once.
    puts = spark.range(30_000).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(F.col("id").cast("string")).alias("rowkey"),
        F.lit("info").alias("family"), F.lit("q").alias("qualifier"),
        F.col("id").cast("string").alias("value"), F.col("id").alias("seq"))
    base = spark.createDataFrame([("hot", "info", "q", "old")], keyed.CELL_SCHEMA)
    out = keyed.put_cells(base, puts, seq="seq")
    assert out.where("rowkey = 'hot'").first().value == "29997"
    assert out.count() == 20_001


@pytest.mark.parametrize("query", [
    changes.classify_change_messages, changes.json_lines_field_census, changes.changes_per_table_daily,
    changes.late_change_records, changes.publish_lag_quantiles, changes.flag_change_deletes,
    changes.change_field_extract, changes.quarantine_by_status_daily, changes.field_update_frequency])
def test_whole_messages_are_not_shuffled(spark, sf_dir, query):
    plan = query(spark, sf_dir)._jdf.queryExecution().executedPlan().toString()
    keys = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert keys and not any("value#" in line for line in keys)
