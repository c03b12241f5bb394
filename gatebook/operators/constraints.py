"""Validate rows against a table's declared constraints.

The ``check_*`` functions return violations as ``(row_ref, rule, column_name)``. Nulls violate only the
``not_null`` and ``primary_key`` rules.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    inline,
    length,
    lit,
    struct,
    when,
    zeroifnull,
)

from gatebook.functions.text import concat_matching_labels, normalize_text
from gatebook.operators.conform import has_type_error
from gatebook.plans.frames import explode_labels, union_all
from gatebook.plans.joins import lookup_join, with_skewed_match_flag
from gatebook.schema import LOGIN_LOGS, ROW_REF, Kind, TableSpec

REASONS = "reasons"


class Rule(NamedTuple):
    """A validation rule on one column, with the condition that flags a violation."""

    name: str
    column: str
    broken: Column


def type_rules(rows: DataFrame, spec: TableSpec) -> list[Rule]:
    """Build rules requiring strings to parse as their column's declared type."""
    typed_columns = [
        column.name for column in spec.columns if column.kind is not Kind.TEXT
    ]
    return [Rule("type", name, has_type_error(rows, name)) for name in typed_columns]


def not_null_rule(rows: DataFrame, name: str) -> Rule:
    """Build the not-null rule for column ``name``. Nulls caused by parse failures violate the type rule instead."""
    return Rule("not_null", name, col(name).isNull() & ~has_type_error(rows, name))


def not_null_rules(rows: DataFrame, spec: TableSpec) -> list[Rule]:
    """Build a not-null rule for each required column."""
    return [
        not_null_rule(rows, column.name) for column in spec.columns if column.required
    ]


def length_rules(spec: TableSpec) -> list[Rule]:
    """Build rules enforcing each column's maximum length."""
    return [
        Rule("length", c.name, length(c.name) > c.max_length)
        for c in spec.columns
        if c.max_length
    ]


def domain_rules(spec: TableSpec) -> list[Rule]:
    """Build rules restricting columns to their allowed values."""
    return [
        Rule("domain", c.name, ~col(c.name).isin(*c.allowed))
        for c in spec.columns
        if c.allowed
    ]


def row_rules(rows: DataFrame, spec: TableSpec) -> list[Rule]:
    """Build the row-level rules of ``spec`` for typed rows: not-null, length and domain."""
    return not_null_rules(rows, spec) + length_rules(spec) + domain_rules(spec)


def with_rejection_reasons(
    rows: DataFrame,
    rules: Sequence[Rule],
    parent: DataFrame | None = None,
    foreign_key: str = "user_id",
) -> DataFrame:
    """Add ``reasons``: each violated ``rule:column``, sorted and comma-separated; empty for a valid row.

    If ``parent`` is given, a non-null ``foreign_key`` must also exist in it.
    """
    if parent is not None:
        rows = with_skewed_match_flag(rows, parent, foreign_key, "_has_parent")
        is_orphan = col(foreign_key).isNotNull() & ~col("_has_parent")
        rules = [*rules, Rule("foreign_key", foreign_key, is_orphan)]
    sorted_rules = sorted(rules, key=lambda rule: (rule.name, rule.column))
    reasons = concat_matching_labels(
        {f"{rule.name}:{rule.column}": rule.broken for rule in sorted_rules}
    )
    return rows.withColumn(REASONS, reasons).drop("_has_parent")


def validate_keyed_rows(
    rows: DataFrame, spec: TableSpec, parent: DataFrame | None = None
) -> DataFrame:
    """Add ``reasons`` to typed rows with pre-assigned ids. Cross-row rules such as uniqueness are not checked."""
    null_key_rule = Rule("primary_key", spec.identity, col(spec.identity).isNull())
    return with_rejection_reasons(
        rows, [*row_rules(rows, spec), null_key_rule], parent, spec.foreign_key
    )


def is_valid() -> Column:
    """Return whether :func:`with_rejection_reasons` found no violations for the row."""
    return col(REASONS) == ""


def check_not_null(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Find nulls in required columns. Blank strings do not count as null."""
    return _find_row_violations(rows, "not_null", not_null_rules(rows, spec))


def check_length(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Find strings that exceed their column's maximum length in code points. Values are not trimmed first."""
    return _find_row_violations(rows, "length", length_rules(spec))


def check_domain(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Find values outside their column's allowed set, using exact comparison."""
    return _find_row_violations(rows, "domain", domain_rules(spec))


def check_primary_key(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Find rows with a null or duplicate primary key, including the first occurrence of each duplicate."""
    keyed = rows.select(ROW_REF, col(spec.identity).alias("key"))
    flagged = with_skewed_match_flag(
        keyed, find_duplicate_keys(keyed), "key", "repeated"
    )
    return _select_violations(
        flagged.filter(col("key").isNull() | col("repeated")),
        "primary_key",
        spec.identity,
    )


def check_unique(
    rows: DataFrame, spec: TableSpec, existing: DataFrame | None = None
) -> DataFrame:
    """Find rows whose unique key is duplicated or already in ``existing``, ignoring case and surrounding spaces."""
    key = normalize_text(spec.unique).alias("key")
    keyed = rows.select(ROW_REF, key)
    all_keys = (
        keyed if existing is None else keyed.select("key").union(existing.select(key))
    )
    return _select_violations(
        lookup_join(keyed, find_duplicate_keys(all_keys), "key", "left_semi"),
        "unique",
        spec.unique,
    )


def check_foreign_key(logs: DataFrame, users: DataFrame) -> DataFrame:
    """Find login attempts that reference a nonexistent account."""
    key = LOGIN_LOGS.foreign_key
    return _select_violations(
        lookup_join(logs.dropna(subset=key), users.select(key), key, "left_anti"),
        "foreign_key",
        key,
    )


def check_cardinality(users: DataFrame, logs: DataFrame) -> DataFrame:
    """Return ``(user_id, email)`` for accounts with no login attempts. These are reported, never rejected."""
    return users.select("user_id", "email").join(
        logs.select("user_id").distinct(), "user_id", "left_anti"
    )


def find_duplicate_keys(df: DataFrame) -> DataFrame:
    """Return the values of column ``key`` that occur more than once."""
    return df.groupBy("key").count().filter(col("count") > 1).select("key")


def _find_row_violations(
    rows: DataFrame, rule_name: str, rules: Sequence[Rule]
) -> DataFrame:
    if not rules:
        return _select_violations(rows.limit(0), rule_name, "")
    violations = explode_labels(
        rows, [ROW_REF], "column_name", {rule.column: rule.broken for rule in rules}
    )
    return violations.select(ROW_REF, lit(rule_name).alias("rule"), "column_name")


def _select_violations(rows: DataFrame, rule_name: str, column: str) -> DataFrame:
    return rows.select(
        ROW_REF, lit(rule_name).alias("rule"), lit(column).alias("column_name")
    )


def build_constraint_report(
    rows: DataFrame, spec: TableSpec, parent: DataFrame | None = None
) -> DataFrame:
    """Return ``(rule, column_name, violations, total_rows)`` for every rule of ``spec``, including passing rules.

    Row-level rules are evaluated in a single pass without a shuffle. Key rules run on row counts aggregated by key.
    """
    is_duplicate = col("count") > 1
    id_counts = rows.groupBy(col(spec.identity).alias("key")).count()
    reports = [
        _count_violations(rows.withColumn("count", lit(1)), row_rules(rows, spec)),
        _count_violations(
            id_counts,
            [Rule("primary_key", spec.identity, col("key").isNull() | is_duplicate)],
        ),
    ]
    if spec.unique:
        value_counts = rows.groupBy(normalize_text(spec.unique).alias("key")).count()
        reports.append(
            _count_violations(
                value_counts,
                [Rule("unique", spec.unique, col("key").isNotNull() & is_duplicate)],
            )
        )
    if spec.foreign_key and parent is not None:
        key = spec.foreign_key
        fk_counts = with_skewed_match_flag(
            rows.groupBy(key).count(), parent, key, "found"
        )
        reports.append(
            _count_violations(
                fk_counts,
                [Rule("foreign_key", key, col(key).isNotNull() & ~col("found"))],
            )
        )
    return union_all(reports)


def _count_violations(counts: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    rule_summaries = [
        struct(
            lit(rule.name).alias("rule"),
            lit(rule.column).alias("column_name"),
            zeroifnull(F.sum(when(rule.broken, col("count")))).alias("violations"),
            zeroifnull(F.sum("count")).alias("total_rows"),
        )
        for rule in rules
    ]
    return counts.agg(array(*rule_summaries).alias("lines")).select(inline("lines"))
