from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tessera.operators import audit
from tessera.plans import audits
from tests.conftest import duck_over, rows_of


def _duck_rule_rows(folder, sql_col, table_name):
    """Run each stored rule statement in DuckDB (an independent engine) with its rule row."""
    con = duck_over(folder)
    rules = con.sql(f"SELECT * FROM {table_name} ORDER BY rule_id").fetchall()
    names = [d[0] for d in con.sql(f"SELECT * FROM {table_name}").description]
    out = []
    for values in rules:
        rule = dict(zip(names, values))
        # Spark SQL unescapes backslashes in string literals; DuckDB does not.
        stmt = rule[sql_col].replace("\\\\", "\\")
        rel = con.sql(stmt)
        cols = [d[0].lower() for d in rel.description]
        out.append((rule, [dict(zip(cols, r)) for r in rel.fetchall()]))
    return out


def _expected_details(folder):
    rows = []
    for rule, result in _duck_rule_rows(folder, "chk_sql", "detail_rules"):
        for r in result:
            if r["iscorrect"] == 1:
                rows.append((rule["rule_id"], rule["rule_name"], rule["specialty"], r["res_id"], r["res_name"],
                             rule["region_name"], rule["district_name"],
                             None if r["check_value"] is None else float(r["check_value"])))
    return rows


@pytest.mark.parametrize("folder_fixture", ["sf_dir", "odd_dir"])
def test_detail_rows_match_independent_run(spark, request, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    got = audits.audit_detail_selected_rows(spark, folder)
    assert rows_of(got.collect()) == rows_of(_expected_details(folder))


def test_detail_run_routes(spark, sf_dir, tmp_path):
    got = audits.audit_detail_run(spark, sf_dir, path=str(tmp_path / "details"))
    expected = []
    for row in _expected_details(sf_dir):
        route = audit.route_name(row[2], audits.SPECIALTY_ROUTES)
        if route:
            expected.append(row + (route,))
    assert rows_of(got.collect()) == rows_of(expected)
    assert sorted(p.name for p in (tmp_path / "details").iterdir() if p.is_dir()) == [
        f"route={r}" for r in sorted({e[-1] for e in expected})]
    routes = {r.route: (r.rules, r.rows) for r in audits.route_audit_details(spark, sf_dir).collect()}
    assert sum(r for _, r in routes.values()) == len(_expected_details(sf_dir))
    assert sum(n for n, _ in routes.values()) == spark.read.parquet(f"{sf_dir}/detail_rules.parquet").count()
    assert "skipped" in routes


def test_count_run_matches_independent_run(spark, sf_dir, tmp_path):
    expected = []
    for rule, result in _duck_rule_rows(sf_dir, "v_sql", "count_rules"):
        for r in result:
            expected.append((rule["rule_id"], rule["rule_name"], rule["region_name"], int(r["res_count"])))
    got = audits.audit_count_run(spark, sf_dir, name="counts_a", path=str(tmp_path / "counts"))
    assert rows_of(got.collect()) == rows_of(expected)
    again = audits.refresh_count_table(spark, sf_dir, name="counts_a", path=str(tmp_path / "counts"))
    assert rows_of(again.collect()) == rows_of(expected)
    empty = audits.refresh_count_table(spark, sf_dir, name="counts_a", reload=False)
    assert empty.count() == 0


def test_invalid_rule_leaves_target_untouched(spark, sf_dir, tmp_path):
    rules = spark.read.parquet(f"{sf_dir}/count_rules.parquet")
    bad = rules.limit(1).select(F.lit(999).cast("bigint").alias("rule_id"), F.lit("bad").alias("rule_name"),
                                F.lit("select nope from network_resources").alias("v_sql"),
                                F.lit(None).cast("string").alias("region_name"))
    folder = tmp_path / "inputs"
    folder.mkdir()
    for name in ["network_resources", "service_requests"]:
        os.symlink(f"{sf_dir}/{name}.parquet", folder / f"{name}.parquet")
    rules.unionByName(bad).write.parquet(str(folder / "count_rules.parquet"))
    target = audits.audit_count_run(spark, sf_dir, name="counts_b", path=str(tmp_path / "counts"))
    before = rows_of(target.collect())
    with pytest.raises(ValueError, match="rule 999"):
        audits.audit_count_run(spark, str(folder), name="counts_b", path=str(tmp_path / "counts"))
    assert rows_of(spark.table("counts_b").collect()) == before


def test_validate_lists_every_rule(spark, sf_dir):
    got = audits.validate_audit_rules(spark, sf_dir).collect()
    assert len(got) == 20 and all(r.valid for r in got)
    assert {r.specialty for r in got if r.kind == "count"} == {None}


def test_hit_rates(spark, sf_dir):
    per_rule = {rule["rule_id"]: (len(res), sum(1 for r in res if r["iscorrect"] == 1))
                for rule, res in _duck_rule_rows(sf_dir, "chk_sql", "detail_rules")}
    got = {r.rule_id: (r.returned, r.selected, r.rate) for r in audits.audit_rule_hit_rates(spark, sf_dir).collect()}
    for rid, (ret, sel) in per_rule.items():
        assert got[rid][:2] == (ret, sel)
        assert got[rid][2] == (sel / ret if ret else None)


def test_binding_by_exact_name_and_rule_precedence(spark):
    from pyspark.sql.types import LongType, StringType, StructField, StructType

    target = StructType([StructField("rule_id", LongType()), StructField("name", StringType()),
                         StructField("region_name", StringType())])
    rule = audit.Rule(rule_id=7, rule_name="r", sql="", fixed={"region_name": "North"})
    result = spark.createDataFrame([("x", "South")], "NAME string, region_name string")
    row = audit.bind_rule_columns(result, rule, target, from_rule=("region_name",)).first()
    assert (row.rule_id, row.name, row.region_name) == (7, "x", "North")
    bare = audit.Rule(rule_id=8, rule_name="r", sql="", fixed={"region_name": None})
    assert audit.bind_rule_columns(result, bare, target, from_rule=("region_name",)).first().region_name is None
    with pytest.raises(ValueError):
        audit.bind_rule_columns(spark.createDataFrame([("x",)], "other string"), bare, target)


def test_all_rules_run_without_a_cap(spark, sf_dir):
    spark = audits.rule_session(spark, sf_dir)
    rules = [audit.Rule(rule_id=i, rule_name=f"r{i}", sql=f"select {i} as res_count", fixed={"region_name": None})
             for i in range(11)]
    checks = audit.check_rules(spark, rules, audits.COUNT_NEEDS)
    assert all(c.valid for c in checks)
    assert sorted(r.res_count for r in audits.count_rows(spark, rules).collect()) == list(range(11))
    bad = audit.Rule(rule_id=99, rule_name="bad", sql="drop table network_resources", fixed={})
    assert not audit.check_rules(spark, [bad], audits.COUNT_NEEDS)[0].valid
    assert spark.table("network_resources").count() > 0


def test_rules_see_only_the_audited_tables(spark, sf_dir):
    spark.range(1).createOrReplaceTempView("other_view")
    session = audits.rule_session(spark, sf_dir)
    rules = [audit.Rule(rule_id=1, rule_name="a", sql="select count(*) as res_count from service_requests -- all", fixed={}),
             audit.Rule(rule_id=2, rule_name="b", sql="select id as res_count from other_view", fixed={})]
    assert [c.valid for c in audit.check_rules(session, rules, audits.COUNT_NEEDS)] == [True, False]
    assert session.conf.get("spark.sql.session.timeZone") == spark.conf.get("spark.sql.session.timeZone")
