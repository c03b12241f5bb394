"""Skew-tolerant window functions that avoid processing a hot key, or a whole table, in a single task.

A plain window sorts all rows of a key in one task. Here a hot key is range-partitioned into evenly sized slices (see
:mod:`gatebook.plans.cuts`). The window runs per key and slice, and the partial results of the key's other slices
are joined back as one summary row per slice.

The rows are shuffled once but read up to four times (count, sample, summaries, window). Materialize the
input first if it is expensive to compute.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    greatest,
    lag,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from gatebook.plans.cuts import KEY_HASH, MAX_SLICES, SLICE, RangeBoundaries


class _WindowSpecs(NamedTuple):
    """A window spec in two forms: without a frame for lag/lead, and with a frame for running aggregates."""

    ordered: WindowSpec
    framed: WindowSpec


@dataclass(frozen=True)
class RunningAggregate:
    """A running aggregate of ``value`` per key. ``merge`` combines two partial results."""

    value: Column
    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]

    def summary(self, order: Sequence[str]) -> Column:
        """Return a slice's partial aggregate, which is carried over to later slices."""
        return self.aggregate(self.value)

    def over(self, value: Column, windows: _WindowSpecs) -> Column:
        """Apply the running aggregate over a slice's rows or a key's slice summaries."""
        return self.aggregate(value).over(windows.framed)


@dataclass(frozen=True)
class OffsetValue:
    """A lag or lead value, wrapped in a struct to distinguish a null value from a missing row."""

    value: Column
    forward: bool

    def summary(self, order: Sequence[str]) -> Column:
        """Return the value that the adjacent slice needs: this slice's first for lead, or its last for lag."""
        return (min_by if self.forward else max_by)(self.value, struct(*order))

    def over(self, value: Column, windows: _WindowSpecs) -> Column:
        return (F.lead if self.forward else lag)(value).over(windows.ordered)

    @staticmethod
    def merge(local: Column, carry: Column) -> Column:
        return coalesce(local, carry)["value"]


def running_sum(value: Column) -> RunningAggregate:
    """Define a running sum of ``value``, which is 0 until the first non-null value."""
    return RunningAggregate(
        value, F.sum, lambda local, carry: zeroifnull(local) + zeroifnull(carry)
    )


def running_count(condition: Column | None = None) -> RunningAggregate:
    """Define a running count of all rows, or of those matching ``condition``."""
    return running_sum(lit(1) if condition is None else condition.cast("int"))


def running_max(value: Column) -> RunningAggregate:
    """Define a running maximum of ``value``, which is null until the first non-null value."""
    return RunningAggregate(value, F.max, greatest)


def running_min(value: Column) -> RunningAggregate:
    """Define a running minimum of ``value``, which is null until the first non-null value."""
    return RunningAggregate(value, F.min, least)


def previous(value: Column) -> OffsetValue:
    """Define a one-row lag of ``value``, which is null on a key's first row."""
    return OffsetValue(struct(value.alias("value")), forward=False)


def lead(value: Column) -> OffsetValue:
    """Define a one-row lead of ``value``, which is null on a key's last row."""
    return OffsetValue(struct(value.alias("value")), forward=True)


def prefix_scan(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    **exprs: RunningAggregate | OffsetValue,
) -> DataFrame:
    """Add one column per window expression, computed over each key's rows in ``order``, including the current row.

    ``order`` is ascending with nulls first and must be a total order within each key. With no ``keys`` the scan is
    global. Spark then warns about an unpartitioned window, but that window only holds the summary rows.
    """
    bounds = RangeBoundaries(df, keys, order)
    sliced_df = bounds.slice(df)
    slice_window = Window.partitionBy(*keys, SLICE).orderBy(*order)
    summary_window = Window.partitionBy(*keys).orderBy(SLICE)
    partial_df = _scan_within_slices(
        sliced_df,
        exprs,
        _WindowSpecs(
            slice_window, slice_window.rowsBetween(Window.unboundedPreceding, 0)
        ),
    )
    return _merge_slice_results(
        partial_df,
        sliced_df,
        bounds,
        exprs,
        _WindowSpecs(
            summary_window, summary_window.rowsBetween(Window.unboundedPreceding, -1)
        ),
    )


def exclusive_prefix_scan(
    df: DataFrame,
    bounds: RangeBoundaries,
    source: DataFrame | None = None,
    **exprs: RunningAggregate,
) -> DataFrame:
    """Add one column per running aggregate, computed over the key's rows with a strictly lower position.

    ``bounds`` specifies the keys and the single integer position column. Tied rows do not affect each other's
    results, so any number of rows tied on a boundary can form their own slice, which is salted across many tasks.

    Pass ``source``, the same rows as they were before an earlier scan, to avoid recomputing that scan.
    """

    def assign_salted_slices(input_df: DataFrame) -> DataFrame:
        salt = when(
            bounds.is_on_cut(), pmod(xxhash64(*input_df.columns), lit(MAX_SLICES))
        )
        slice_id = 2 * col(SLICE) - bounds.is_on_cut().cast("int")
        return bounds.slice(input_df).withColumns({SLICE: slice_id, "_scatter": salt})

    def build_exclusive_windows(window: WindowSpec) -> _WindowSpecs:
        return _WindowSpecs(window, window.rangeBetween(Window.unboundedPreceding, -1))

    slice_windows = build_exclusive_windows(
        Window.partitionBy(*bounds.keys, SLICE, "_scatter").orderBy(*bounds.order)
    )
    summary_windows = build_exclusive_windows(
        Window.partitionBy(*bounds.keys).orderBy("_first")
    )
    partial_df = _scan_within_slices(
        assign_salted_slices(df), exprs, slice_windows
    ).drop("_scatter")
    return _merge_slice_results(
        partial_df,
        assign_salted_slices(df if source is None else source),
        bounds,
        exprs,
        summary_windows,
    )


def _scan_within_slices(
    sliced_df: DataFrame,
    exprs: dict[str, RunningAggregate | OffsetValue],
    slice_windows: _WindowSpecs,
) -> DataFrame:
    return sliced_df.withColumns(
        {name: expr.over(expr.value, slice_windows) for name, expr in exprs.items()}
    )


def _merge_slice_results(
    partial_df: DataFrame,
    sliced_df: DataFrame,
    bounds: RangeBoundaries,
    exprs: dict[str, RunningAggregate | OffsetValue],
    summary_windows: _WindowSpecs,
) -> DataFrame:
    """Merge each slice's results in ``partial_df`` with the values carried over from the key's other slices."""
    carry_cols = {name: f"_carried_{name}" for name in exprs}
    key_aliases = {name: f"_summary_{name}" for name in (*bounds.keys, SLICE)}
    summary_df = (
        sliced_df.filter(bounds.is_busy)
        .groupBy(*key_aliases)
        .agg(
            F.min(bounds.order[0]).alias("_first"),
            *(expr.summary(bounds.order).alias(name) for name, expr in exprs.items()),
        )
        .select(
            *(col(name).alias(alias) for name, alias in key_aliases.items()),
            *(
                expr.over(col(name), summary_windows).alias(carry_cols[name])
                for name, expr in exprs.items()
            ),
        )
    )
    # Safe to broadcast: only hot keys have summaries, at most three per boundary, regardless of table size.
    join_conditions = [
        col(name).eqNullSafe(col(alias)) for name, alias in key_aliases.items()
    ]
    return (
        partial_df.join(broadcast(summary_df), join_conditions, "left")
        .withColumns(
            {
                name: expr.merge(col(name), col(carry_cols[name]))
                for name, expr in exprs.items()
            }
        )
        .drop(KEY_HASH, SLICE, *key_aliases.values(), *carry_cols.values())
    )
