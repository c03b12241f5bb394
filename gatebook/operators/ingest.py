"""Validate raw batches against a target table's constraints and assign ids to accepted rows."""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, nullif, size, split, struct, when

from gatebook.functions.text import normalize_text
from gatebook.functions.times import time_literal
from gatebook.operators.conform import (
    TYPE_ERRORS,
    assign_identity,
    coerce_types,
    conform,
)
from gatebook.operators.constraints import (
    REASONS,
    is_valid,
    not_null_rule,
    row_rules,
    type_rules,
    with_rejection_reasons,
)
from gatebook.plans.frames import union_all
from gatebook.plans.joins import lookup_join, filter_by_key_ranges
from gatebook.plans.scratch import ScratchTable, materialize
from gatebook.schema import LOGIN_LOGS, ROW_REF, TableSpec


def validated_append(
    batch: DataFrame,
    existing: DataFrame,
    spec: TableSpec,
    as_of: datetime,
    parent: DataFrame | None = None,
    last_id: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Split ``batch`` into ``(accepted, rejected)`` using :func:`validate_batch`. Both keep ``row_ref``."""
    validated = materialize(
        validate_batch(batch, existing, spec, as_of, parent, last_id)
    )
    return validated.filter(is_valid()).drop(REASONS), validated.filter(~is_valid())


def validate_batch(
    batch: DataFrame,
    existing: DataFrame,
    spec: TableSpec,
    as_of: datetime,
    parent: DataFrame | None = None,
    last_id: int | None = None,
) -> DataFrame:
    """Validate a bulk insert against ``spec``, returning ``row_ref``, the table's columns and ``reasons``.

    If the batch has no identity column, accepted rows get sequential ids in ``row_ref`` order starting after
    ``last_id``, which defaults to the highest id in ``existing``.
    """
    if spec.foreign_key and parent is None:
        raise ValueError(
            f"{spec.name} needs its parent table to check {spec.foreign_key}"
        )
    checked = _check_row_constraints(conform(batch, spec, as_of), spec, parent)
    rows = _check_key_conflicts(checked, existing, spec)
    if spec.identity not in batch.columns:
        if last_id is None:
            last_id = existing.agg(F.max(spec.identity)).first()[0] or 0
        outcomes = materialize(rows.select(ROW_REF, REASONS))
        with_ids = assign_identity(
            outcomes, spec.identity, [ROW_REF], last_id, where=is_valid()
        )
        rows = checked.drop(REASONS).join(with_ids, ROW_REF)
    return rows.select(ROW_REF, *spec.names, REASONS)


def _check_row_constraints(
    rows: DataFrame, spec: TableSpec, parent: DataFrame | None
) -> DataFrame:
    """Check row-level constraints. Runs before the key conflict check so an invalid row never displaces a valid one."""
    rules = type_rules(rows, spec) + row_rules(rows, spec)
    if spec.identity in rows.columns:
        rules.append(not_null_rule(rows, spec.identity))
    return materialize(
        with_rejection_reasons(rows, rules, parent, spec.foreign_key).drop(TYPE_ERRORS)
    )


def _check_key_conflicts(
    rows: DataFrame, existing: DataFrame, spec: TableSpec
) -> DataFrame:
    """Reject valid rows that duplicate a key of an existing or earlier accepted row. Rejected rows reserve no keys."""
    constraints = {}
    if spec.identity in rows.columns:
        existing_in_range = filter_by_key_ranges(
            existing, rows.filter(is_valid()), spec.identity
        )
        constraints[f"primary_key:{spec.identity}"] = (
            col(spec.identity),
            existing_in_range,
        )
    if spec.unique:
        constraints[f"unique:{spec.unique}"] = (normalize_text(spec.unique), existing)
    if not constraints:
        return rows
    candidates = new_candidates = rows.filter(is_valid()).select(
        ROW_REF, *(key.alias(name) for name, (key, _) in constraints.items())
    )
    existing_keys = {
        name: table.select(key.alias(name))
        for name, (key, table) in constraints.items()
    }
    for name, key_values in existing_keys.items():
        new_candidates = new_candidates.join(key_values, name, "left_anti")
    accepted = _resolve_key_conflicts(new_candidates, list(constraints))

    first_key = list(constraints)[0]
    last_key = list(constraints)[-1]
    rejected = candidates.join(accepted.select(ROW_REF), ROW_REF, "left_anti")
    reason = lit(last_key)
    if first_key != last_key:
        key_owners = union_all([existing_keys[first_key].distinct(), accepted]).select(
            first_key, struct(ROW_REF).alias("_holder")
        )
        rejected = lookup_join(rejected, key_owners, first_key)
        # Existing rows have a null ``row_ref``, which inside a struct sorts before any non-null value.
        reason = when(col("_holder") < struct(ROW_REF), first_key).otherwise(last_key)
    flagged = rows.join(
        rejected.select(ROW_REF, reason.alias("_refusal")), ROW_REF, "left"
    )
    return flagged.withColumn(REASONS, coalesce("_refusal", REASONS)).select(
        rows.columns
    )


def _resolve_key_conflicts(candidates: DataFrame, keys: list[str]) -> DataFrame:
    """Return the candidates that row-by-row inserts in ``row_ref`` order would accept.

    Each iteration accepts the rows that are earliest for all their keys and drops the rows that conflict with them.
    This may make other rows the earliest in the next iteration.
    """
    if len(keys) == 1:
        return candidates.groupBy(keys).agg(F.min(ROW_REF).alias(ROW_REF))
    pending, accepted = ScratchTable(candidates), []
    while not accepted or not pending.rows.isEmpty():
        earliest_per_key = (
            pending.rows.groupBy(key).agg(F.min(ROW_REF).alias(ROW_REF)) for key in keys
        )
        accepted.append(
            materialize(
                reduce(lambda left, right: left.join(right, ROW_REF), earliest_per_key)
            )
        )
        remaining = pending.rows
        for key in keys:
            remaining = remaining.join(accepted[-1].select(key), key, "left_anti")
        pending.replace(remaining)
    return union_all(accepted)


def parse_export_lines(
    lines: DataFrame, logs: DataFrame, users: DataFrame
) -> DataFrame:
    """Parse tab-separated log lines that already have ids, adding the log's columns and ``reasons``.

    A line without exactly the log's six fields is ``malformed``. Empty fields become null; defaults are not applied.
    """
    fields = split("line_text", "\t")
    parsed = lines.withColumn(
        "_fields", when(size(fields) == len(LOGIN_LOGS.names), fields)
    ).select(
        *lines.columns,
        col("_fields").isNull().alias("_malformed"),
        *(
            nullif(col("_fields")[index], lit("")).alias(name)
            for index, name in enumerate(LOGIN_LOGS.names)
        ),
    )
    validated = _check_key_conflicts(
        _check_row_constraints(coerce_types(parsed, LOGIN_LOGS), LOGIN_LOGS, users),
        logs,
        LOGIN_LOGS,
    )
    reasons = when(col("_malformed"), "malformed").otherwise(col(REASONS))
    return validated.select(*lines.columns, *LOGIN_LOGS.names, reasons.alias(REASONS))


def with_user_id(attempts: DataFrame, users: DataFrame) -> DataFrame:
    """Look up each attempt's ``user_id`` by normalized email: the lowest id if several match, or null if none do."""
    email_owners = users.groupBy(normalize_text("email").alias("_email_key")).agg(
        F.min("user_id").alias("user_id")
    )
    return lookup_join(
        attempts.withColumn("_email_key", normalize_text("email")),
        email_owners,
        "_email_key",
    ).drop("_email_key")


def resolve_attempts(
    attempts: DataFrame, users: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split raw attempts into ``(resolved, unresolved)``. Only resolved attempts can be stored in the log."""
    matched = with_user_id(attempts, users)
    return matched.dropna(subset="user_id"), matched.filter(
        col("user_id").isNull()
    ).drop("user_id")


def classify_attempts(
    attempts: DataFrame, users: DataFrame, as_of: datetime, last_id: int
) -> DataFrame:
    """Convert front-end attempts to log rows with an ``outcome`` of ``recorded``, ``unresolved`` or ``rejected``.

    Null timestamps default to ``as_of``. Recorded attempts get sequential ids in time order, starting after ``last_id``.
    """
    timestamped = attempts.withColumn(
        "attempted_at", coalesce("attempted_at", time_literal(as_of))
    )
    rules = [
        rule
        for rule in row_rules(timestamped, LOGIN_LOGS)
        if rule.column in attempts.columns
    ]
    outcome = (
        when(~is_valid(), "rejected")
        .when(col("user_id").isNull(), "unresolved")
        .otherwise("recorded")
    )
    classified = materialize(
        with_user_id(with_rejection_reasons(timestamped, rules), users).withColumn(
            "outcome", outcome
        )
    )
    is_recorded = col("outcome") == "recorded"
    with_ids = assign_identity(
        classified, "log_id", ["attempted_at", ROW_REF], last_id, where=is_recorded
    )
    return with_ids.select(ROW_REF, "outcome", REASONS, *LOGIN_LOGS.names)
