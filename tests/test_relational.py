from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from tessera.plans import accounts, requests, resources
from tests.conftest import assert_same_rows, duck_over

SQL_CASES = [
    (requests.customer_union_all, requests.CUSTOMER_UNION_ALL_SQL),
    (requests.customer_intersection, requests.CUSTOMER_INTERSECTION_SQL),
    (requests.customer_subtract, requests.CUSTOMER_SUBTRACT_SQL),
    (requests.accounts_with_fault_requests, requests.ACCOUNTS_WITH_FAULT_REQUESTS_SQL),
    (requests.open_requests_by_region, requests.OPEN_REQUESTS_BY_REGION_SQL),
    (requests.request_resolution_hours, requests.REQUEST_RESOLUTION_HOURS_SQL),
    (resources.resource_usage_totals, resources.RESOURCE_USAGE_TOTALS_SQL),
    (resources.resource_usage_means, resources.RESOURCE_USAGE_MEANS_SQL),
    (accounts.accounts_over_age_sql, accounts.ACCOUNTS_OVER_AGE_SQL),
    (accounts.cross_session_view_query, accounts.CROSS_SESSION_VIEW_QUERY_SQL),
    (accounts.scan_where_pushed, accounts.SCAN_WHERE_PUSHED_SQL),
    (accounts.write_keyed_accounts, accounts.WRITE_KEYED_ACCOUNTS_SQL),
    (accounts.export_rules_ctrl_a, accounts.EXPORT_RULES_CTRL_A_SQL),
    (accounts.describe_tables, accounts.DESCRIBE_TABLES_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=lambda x: getattr(x, "__name__", "sql"))
@pytest.mark.parametrize("folder_fixture", ["sf_dir", "odd_dir"])
def test_job_matches_sql(spark, request, folder_fixture, job, sql):
    folder = request.getfixturevalue(folder_fixture)
    assert_same_rows(job(spark, folder), duck_over(folder).sql(sql))


def test_scan_where_pushes_predicate(spark, sf_dir):
    plan = accounts.scan_where_pushed(spark, sf_dir)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(age), GreaterThanOrEqual(age,20)]" in plan
    assert "ReadSchema: struct<name:string,age:int>" in plan


def test_keyed_accounts_reject_repeated_key(spark, tmp_path):
    from tessera.operators.sinks import write_hashed_table

    df = spark.createDataFrame([(1, "a"), (1, "b")], "id bigint, name string")
    with pytest.raises(ValueError):
        write_hashed_table(df, "dup_keys", "id", str(tmp_path / "t"))
    assert not (tmp_path / "t").exists()


def test_describe_tables_lists_columns(spark, sf_dir):
    got = accounts.describe_tables(spark, sf_dir)
    rows = {(r.table_name, r.position): (r.column_name, r.data_type) for r in got.collect()}
    assert rows[("account_snapshot", 1)] == ("id", "bigint")
    assert rows[("account_snapshot", 6)] == ("open_ts", "timestamp_ntz")
    assert rows[("network_resources", 8)] == ("capacity", "int")
    assert {t for t, _ in rows} == set(accounts.DESCRIBED_TABLES)


def test_per_partition_sink_writes_every_row(spark, sf_dir, tmp_path):
    got = accounts.per_partition_sink_write(spark, sf_dir, path=str(tmp_path / "sink"))
    src = spark.read.parquet(f"{sf_dir}/service_requests.parquet")
    assert got.count() == src.count()
    assert got.select("sr_id").distinct().count() == src.count()


def test_ctrl_a_export_keeps_empty_null_padding_and_specials(spark, tmp_path):
    from tessera.sources import export_delimited, read_delimited

    schema = "id bigint, a string, b string, c string, d string, e string"
    rows = [(1, "", None, " padded ", 'say "hi"', "a\x01b"), (2, None, "", "line\nbreak", "x,y", "\\N"),
            (None, "x", "y", "z", "", " ")]
    df = spark.createDataFrame(rows, schema)
    export_delimited(df, str(tmp_path / "out"))
    export_delimited(df, str(tmp_path / "out"))
    back = read_delimited(spark, str(tmp_path / "out"), schema)
    assert sorted(back.collect(), key=repr) == sorted(df.collect(), key=repr)


def test_hashed_tables_join_without_a_shuffle(spark, tmp_path):
    from tessera.operators.sinks import write_hashed_table

    names = [f"hashed_{side}_{tmp_path.name.replace('-', '_')}" for side in ("left", "right")]
    sides = [write_hashed_table(spark.range(0, 5000, step, 6).withColumn(f"v{step}", F.lit(step)), name, "id", str(tmp_path / name), buckets=8)
             for name, step in zip(names, (1, 3))]
    for name in names:
        assert len(list((tmp_path / name).glob("part-*.parquet"))) == 8
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = sides[0].join(sides[1], "id")
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Exchange" not in plan
        assert joined.count() == 1667
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
        for name in names:
            spark.sql(f"DROP TABLE {name}")
