"""Rule-driven audits: SQL rules stored in a table, evaluated into result tables.

A rule is a row holding a SELECT statement plus descriptive columns.  Rule rows are
small, trusted configuration and are collected to the driver; the rule queries and
everything they return stay on Spark.  Every rule is analysed (not run) before any
target is touched, and each rule runs as a subquery so that a statement that is not
a single query (a command, several statements) is rejected instead of executed.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tessera.functions import strip_space


@dataclass(frozen=True)
class Rule:
    rule_id: int
    rule_name: str
    sql: str
    fixed: Mapping[str, object]
    specialty: str | None = None


@dataclass(frozen=True)
class RuleCheck:
    rule: Rule
    valid: bool
    error: str | None


def load_rules(rules: DataFrame, sql_col: str, fixed_cols: Sequence[str] = (),
               specialty_col: str | None = None, limit: int | None = None) -> list[Rule]:
    """Collect rule rows (small configuration) into :class:`Rule` objects, ordered by id.

    All rules are loaded unless ``limit`` is given.
    """
    cols = ["rule_id", "rule_name", sql_col, *fixed_cols] + ([specialty_col] if specialty_col else [])
    picked = rules.select(*cols).orderBy("rule_id")
    if limit is not None:
        picked = picked.limit(limit)
    out = []
    for row in picked.collect():
        out.append(Rule(rule_id=row["rule_id"], rule_name=row["rule_name"], sql=row[sql_col],
                        fixed={c: row[c] for c in fixed_cols},
                        specialty=row[specialty_col] if specialty_col else None))
    return out


def rule_query(spark: SparkSession, rule: Rule) -> DataFrame:
    """The rule's statement as a DataFrame, wrapped as a subquery so only a query is accepted."""
    text = rule.sql.strip().rstrip(";")
    # The line break ends a trailing comment before the bracket.
    return spark.sql(f"SELECT * FROM ({text}\n) AS rule_{abs(int(rule.rule_id))}")


def check_rules(spark: SparkSession, rules: Sequence[Rule], needed: Sequence[str]) -> list[RuleCheck]:
    """Analyse every rule without running it: it must resolve and yield the needed columns."""
    checks = []
    for rule in rules:
        try:
            if not rule.sql or not rule.sql.strip():
                raise ValueError("empty rule statement")
            columns = {c.lower() for c in rule_query(spark, rule).columns}
            missing = [c for c in needed if c.lower() not in columns]
            if missing:
                raise ValueError(f"rule query does not return {', '.join(missing)}")
            checks.append(RuleCheck(rule, True, None))
        except Exception as exc:  # analysis errors of any kind make the rule invalid
            checks.append(RuleCheck(rule, False, str(exc).strip() or type(exc).__name__))
    return checks


def require_valid(checks: Sequence[RuleCheck]) -> None:
    """Raise, naming every invalid rule, unless all rules are valid."""
    bad = [c for c in checks if not c.valid]
    if bad:
        details = "; ".join(f"rule {c.rule.rule_id}: {c.error}" for c in bad)
        raise ValueError(f"{len(bad)} invalid audit rule(s): {details}")


def bind_rule_columns(result: DataFrame, rule: Rule, target_schema: StructType,
                      from_rule: Sequence[str] = (), null_cols: Sequence[str] = ()) -> DataFrame:
    """Shape one rule's result into the target columns, by exact name ignoring case.

    Each target column comes, in order of precedence, from the rule's own value (for
    ``from_rule`` columns, when the rule gives one), NULL (for ``null_cols`` or
    ``from_rule`` columns the rule leaves empty), or the query's column of that name.
    A target column that resolves to none of these is an error.
    """
    by_lower = {c.lower(): c for c in result.columns}
    attrs = {"rule_id": rule.rule_id, "rule_name": rule.rule_name, "specialty": rule.specialty}
    out = []
    for field in target_schema.fields:
        name = field.name
        if name in attrs:
            value = F.lit(attrs[name])
        elif name in from_rule:
            fixed = rule.fixed.get(name)
            value = F.lit(fixed) if fixed is not None else F.lit(None)
        elif name in null_cols:
            value = F.lit(None)
        elif name.lower() in by_lower:
            value = F.col(by_lower[name.lower()])
        else:
            raise ValueError(f"rule {rule.rule_id}: no value for target column {name}")
        out.append(value.cast(field.dataType).alias(name))
    return result.select(*out)


def union_all(frames: Sequence[DataFrame], schema: StructType | str, spark: SparkSession) -> DataFrame:
    """Union many same-shaped frames; an empty list gives an empty frame of ``schema``."""
    if not frames:
        return spark.createDataFrame([], schema)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def route_of(specialty_col: str, routes: Mapping[str, str]) -> F.Column:
    """Route of a specialty after removing all white space; null when it routes nowhere."""
    key = strip_space(specialty_col, everywhere=True)
    mapping = F.create_map(*[x for k, v in routes.items() for x in (F.lit(k), F.lit(v))])
    return F.try_element_at(mapping, key)


def route_name(specialty: str | None, routes: Mapping[str, str]) -> str | None:
    """The same routing for one rule's specialty, on the driver."""
    if specialty is None:
        return None
    return routes.get(re.sub(r"\s+", "", specialty))
