"""Count the events in a time window around each row in linear time, using a sweep line.

A range join pairs every row with every nearby event, and a sliding window frame recounts its rows at each step, so
both are quadratic on bursts. Here each event is an interval that emits +1 at its start and -1 at its end, and a
row's count is the running sum at its position.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import array, col, count, explode, inline, lit, struct, when

from gatebook.plans.cuts import RangeBoundaries
from gatebook.plans.frames import union_all
from gatebook.plans.ordered import running_sum, exclusive_prefix_scan

_POSITION = "_position"


def count_covering_intervals(
    points: DataFrame,
    position: Column,
    intervals: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
) -> DataFrame:
    """Add one column per measure to ``points``, counting the intervals with the same keys that cover ``position``.

    ``intervals`` contains ``keys``, an integer ``start`` and one end column per measure. An interval covers
    ``[start, end)`` and is excluded from any measure whose end is null. It should also have an id column, so that
    tied intervals can be salted across tasks.
    """
    events = _build_sweep_events(points, position, intervals, measures)
    return _sweep(events, RangeBoundaries(events, keys, [_POSITION]), measures).select(
        *points.columns, *measures
    )


def count_in_windows(
    df: DataFrame, position: Column, keys: Sequence[str], widths: Mapping[str, int]
) -> DataFrame:
    """Add one column per window width, counting the rows with the same keys in ``[position - width, position]``.

    For a key that fits in one task, this is the difference of two running counts. Only hot keys, whose windows
    can span any number of slices, incur the extra rows of the sweep line.
    """
    interval_ends = {name: col("start") + width + 1 for name, width in widths.items()}
    events = _build_sweep_events(
        df,
        position,
        df.withColumn("start", position).withColumns(interval_ends),
        list(widths),
    )
    event_positions = explode(
        array(position, position - 1, *(position + width for width in widths.values()))
    )
    bounds = RangeBoundaries(
        df.withColumn(_POSITION, event_positions), keys, [_POSITION]
    )
    hot_df = _sweep(events.filter(bounds.is_busy), bounds, list(widths))
    key_window = Window.partitionBy(*keys).orderBy(_POSITION)

    def count_up_to(offset: int) -> Column:
        return count("*").over(
            key_window.rangeBetween(Window.unboundedPreceding, offset)
        )

    counts = {
        name: count_up_to(0) - count_up_to(-width - 1) for name, width in widths.items()
    }
    non_hot_df = (
        df.filter(~bounds.is_busy)
        .withColumn(_POSITION, position)
        .withColumns(counts)
        .drop(_POSITION)
    )
    return non_hot_df.union(hot_df.select(non_hot_df.columns))


def _build_sweep_events(
    points: DataFrame, position: Column, intervals: DataFrame, measures: Sequence[str]
) -> DataFrame:
    """Union the points with one event per interval endpoint, placed just before the first position it affects."""

    def build_endpoint(
        position_col: str, delta: int, affected_measures: Sequence[str]
    ) -> Column:
        deltas = [
            when(col(name).isNotNull(), delta if name in affected_measures else 0)
            for name in measures
        ]
        delta_cols = [
            value.alias(f"_step_{name}") for name, value in zip(measures, deltas)
        ]
        return struct((col(position_col) - 1).alias(_POSITION), *delta_cols)

    endpoint_cols = inline(
        array(
            build_endpoint("start", 1, measures),
            *(build_endpoint(name, -1, [name]) for name in measures),
        )
    )
    endpoints = (
        intervals.select("*", endpoint_cols)
        .drop("start", *measures)
        .dropna(subset=_POSITION)
    )
    return union_all(
        [points.withColumns({_POSITION: position, "_is_point": lit(True)}), endpoints]
    )


def _sweep(
    events: DataFrame, bounds: RangeBoundaries, measures: Sequence[str]
) -> DataFrame:
    running_sums = {name: running_sum(col(f"_step_{name}")) for name in measures}
    return exclusive_prefix_scan(events, bounds, **running_sums).filter("_is_point")
