"""Point-in-time aggregates of account and IP address activity before each login attempt."""

from collections.abc import Mapping, Sequence
from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from gatebook.functions.times import epoch_micros
from gatebook.plans.cuts import RangeBoundaries
from gatebook.plans.joins import salted_lookup_join
from gatebook.plans.ordered import RunningAggregate, exclusive_prefix_scan
from gatebook.plans.scratch import materialize


def with_history(
    logs: DataFrame,
    accounts: DataFrame,
    scopes: Mapping[str, Sequence[str]],
    earlier: DataFrame | None = None,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add ``at`` (epoch microseconds), ``<scope>_<aggregate>`` per scope and aggregate, and the ``accounts`` columns.

    Each scope lists its grouping keys, such as the account or IP address. Aggregates may reference ``at`` and cover
    strictly earlier attempts only, which prevents label leakage. ``earlier`` optionally provides the
    :func:`history_totals` of all attempts that precede ``logs``. ``logs`` is scanned once.
    """
    enriched_df = timestamped_df = materialize(logs).withColumn(
        "at", epoch_micros("attempted_at")
    )
    get_boundaries = cache(lambda *keys: RangeBoundaries(timestamped_df, keys, ["at"]))
    for scope, keys in scopes.items():
        scoped_aggs = {f"{scope}_{name}": agg for name, agg in aggregates.items()}
        enriched_df = exclusive_prefix_scan(
            enriched_df, get_boundaries(*keys), source=timestamped_df, **scoped_aggs
        )
        if earlier is not None:
            merged_columns = {
                column: scoped_aggs[column].merge(col(column), col(name))
                for column, name in zip(scoped_aggs, aggregates)
            }
            joined_df = salted_lookup_join(
                enriched_df,
                _roll_up_totals(earlier, keys, aggregates),
                get_boundaries(*keys),
            )
            enriched_df = joined_df.withColumns(merged_columns).drop(*aggregates)
    return salted_lookup_join(enriched_df, accounts, get_boundaries("user_id"))


def history_totals(
    logs: DataFrame,
    keys: Sequence[str],
    earlier: DataFrame | None = None,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Return the final value of each aggregate over ``logs`` and the ``earlier`` totals, grouped by ``keys``."""
    timestamped_df = logs.withColumn("at", epoch_micros("attempted_at"))
    values = timestamped_df.select(
        *keys, *(agg.value.alias(name) for name, agg in aggregates.items())
    )
    return _roll_up_totals(
        values if earlier is None else values.unionByName(earlier), keys, aggregates
    )


def _roll_up_totals(
    totals: DataFrame, keys: Sequence[str], aggregates: Mapping[str, RunningAggregate]
) -> DataFrame:
    return totals.groupBy(*keys).agg(
        *(agg.aggregate(col(name)).alias(name) for name, agg in aggregates.items())
    )
