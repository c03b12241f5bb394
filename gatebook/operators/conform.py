"""Conform a raw batch to a table's schema: types, defaults, derived columns and ids."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    find_in_set,
    lit,
    localtimestamp,
    make_ym_interval,
    raise_error,
    try_add,
    when,
)

from gatebook.functions.text import concat_matching_labels, parse_text
from gatebook.functions.times import time_literal
from gatebook.plans.ordered import running_count, prefix_scan
from gatebook.schema import VALIDITY_MONTHS, Kind, TableSpec

TYPE_ERRORS = "type_errors"
OMITTED = "omitted"


def conform(batch: DataFrame, spec: TableSpec, as_of: datetime) -> DataFrame:
    """Cast ``batch`` to its declared types, fill omitted values and compute derived columns. Does not assign ids."""
    df = fill_insert_timestamps(
        apply_defaults(coerce_types(batch, spec), spec), spec, as_of
    )
    missing_columns = [
        name for name in spec.names if name not in (*df.columns, spec.identity)
    ]
    df = df.withColumns(
        {name: lit(None).cast(spec.types[name]) for name in missing_columns}
    )
    return derive_valid_to(df, spec.validity_months) if spec.validity_months else df


def coerce_types(batch: DataFrame, spec: TableSpec) -> DataFrame:
    """Parse the string columns that ``spec`` declares as ids, flags, timestamps or tokens.

    A value that fails to parse becomes null and its column is listed in ``type_errors``, sorted and comma-separated.
    """
    text_columns = {name for name, data_type in batch.dtypes if data_type == "string"}
    kinds = {
        c.name: c.kind
        for c in spec.columns
        if c.kind is not Kind.TEXT and c.name in text_columns
    }
    parsed_columns = {name: f"_parsed_{name}" for name in sorted(kinds)}
    parse_failures = {
        name: col(name).isNotNull() & col(parsed).isNull()
        for name, parsed in parsed_columns.items()
    }
    return (
        batch.withColumns(
            {
                parsed: parse_text(name, kinds[name])
                for name, parsed in parsed_columns.items()
            }
        )
        .withColumn(TYPE_ERRORS, concat_matching_labels(parse_failures))
        .withColumns({name: col(parsed) for name, parsed in parsed_columns.items()})
        .drop(*parsed_columns.values())
    )


def has_type_error(batch: DataFrame, name: str) -> Column:
    """Return whether :func:`coerce_types` failed to parse column ``name``."""
    if TYPE_ERRORS not in batch.columns:
        return lit(False)
    return find_in_set(lit(name), col(TYPE_ERRORS)) > 0


def apply_defaults(batch: DataFrame, spec: TableSpec) -> DataFrame:
    """Fill omitted values with their declared constant defaults.

    A value is omitted if its column is missing from the batch, or if it is null and listed in the row's ``omitted``
    array. Explicit nulls are preserved.
    """
    return _fill_omitted(
        batch, {c.name: lit(c.default) for c in spec.columns if c.default is not None}
    )


def fill_insert_timestamps(
    batch: DataFrame, spec: TableSpec, as_of: datetime | None = None
) -> DataFrame:
    """Fill omitted insert timestamps with one value per batch: ``as_of``, defaulting to the session's local time."""
    batch_time = (
        as_of or batch.sparkSession.range(1).select(localtimestamp()).first()[0]
    )
    return _fill_omitted(
        batch, {c.name: time_literal(batch_time) for c in spec.columns if c.stamped}
    )


def _fill_omitted(batch: DataFrame, defaults: dict[str, Column]) -> DataFrame:
    filled = {}
    for name, default in defaults.items():
        if name not in batch.columns:
            filled[name] = default
        elif OMITTED in batch.columns:
            is_omitted = (
                col(name).isNull()
                & array_contains(OMITTED, name)
                & ~has_type_error(batch, name)
            )
            filled[name] = when(
                is_omitted, default.cast(batch.schema[name].dataType)
            ).otherwise(col(name))
    return batch.withColumns(filled)


def derive_valid_to(users: DataFrame, months: int = VALIDITY_MONTHS) -> DataFrame:
    """Set ``valid_to`` to ``created_at`` plus calendar months, clamping to month end and preserving the time of day."""
    return users.withColumn(
        "valid_to", col("created_at") + make_ym_interval(lit(0), lit(months))
    )


def assign_identity(
    df: DataFrame,
    column: str,
    order_by: Sequence[str],
    last_id: int = 0,
    where: Column | None = None,
) -> DataFrame:
    """Assign consecutive ids from ``last_id + 1``, sorted by ``order_by``, which must define a total order.

    If ``where`` is given, only matching rows get an id and the rest get null. The job fails on 64-bit id
    overflow.
    """
    needs_id = lit(True) if where is None else where
    ranked = prefix_scan(df, [], order_by, _rank=running_count(needs_id))
    overflow = raise_error(f"identity overflow: no {column} is left after {last_id}")
    identity = coalesce(try_add(col("_rank"), lit(last_id)), overflow)
    return ranked.withColumn(column, when(needs_id, identity)).drop("_rank")
