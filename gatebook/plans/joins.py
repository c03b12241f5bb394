"""Skew-resistant joins that stay distributed across tasks when one key dominates a table."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    greatest,
    lit,
    log2,
    percentile_approx,
    pmod,
    sequence,
    signum,
    struct,
    when,
    xxhash64,
)

from gatebook.plans.cuts import RangeBoundaries

ROWS_PER_SALT_BUCKET = 1000


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to ``lookup_df`` on ``keys`` so that Spark can always split a skewed key in ``df``.

    Adaptive query execution (AQE) splits a skewed join only if both sides come directly from the join's own
    shuffle and no downstream step relies on its partitioning. An adjacent aggregation on the same key breaks both
    conditions, sending the skewed key to a single task. Each key is therefore compared as ``greatest(key, key)``,
    which has the same value but prevents adjacent steps from sharing the join's partitioning.

    No join hint is applied: Spark broadcasts ``lookup_df`` only when its size is below the session's threshold.
    """
    join_keys = [keys] if isinstance(keys, str) else list(keys)
    key_aliases = {key: f"_lookup_{key}" for key in join_keys}
    aliased_df = lookup_df.dropna(subset=join_keys).withColumnsRenamed(key_aliases)
    join_conditions = [
        greatest(key, key) == greatest(alias, alias)
        for key, alias in key_aliases.items()
    ]
    return df.join(aliased_df, join_conditions, how).drop(*key_aliases.values())


def salted_lookup_join(
    df: DataFrame, lookup_df: DataFrame, boundaries: RangeBoundaries
) -> DataFrame:
    """Run a left :func:`lookup_join` on ``boundaries.keys``, salting skewed keys to spread them across tasks.

    AQE splits a key only once it reaches hundreds of megabytes. Here a skewed key gets one salt bucket per range
    slice, regardless of its size, at the cost of replicating its ``lookup_df`` row once per boundary.
    """
    num_buckets = boundaries.slice_count()
    salted_df = df.withColumn("_piece", pmod(F.hash(*df.columns), num_buckets) + 1)
    # Align the key types: skewed keys are identified by their hash, which depends on the data type.
    cast_df = lookup_df.withColumns(
        {key: col(key).try_cast(df.schema[key].dataType) for key in boundaries.keys}
    )
    replicated_df = cast_df.withColumn("_piece", explode(sequence(lit(1), num_buckets)))
    return lookup_join(salted_df, replicated_df, [*boundaries.keys, "_piece"]).drop(
        "_piece"
    )


def with_skewed_match_flag(
    df: DataFrame, lookup_df: DataFrame, key: str, flag_col: str
) -> DataFrame:
    """Add a boolean ``flag_col`` indicating whether each row's ``key`` exists in ``lookup_df``.

    The key may be skewed in ``df`` but must be unique in ``lookup_df``.
    """
    joined_df = lookup_join(df, lookup_df.select(key, lit(True).alias(flag_col)), key)
    return joined_df.withColumn(flag_col, col(flag_col).isNotNull())


def with_match_flag(
    df: DataFrame, lookup_df: DataFrame, key: str, flag_col: str
) -> DataFrame:
    """Add the same flag as :func:`with_skewed_match_flag` for a key that is unique on both sides.

    Uses a plain join, which can share shuffles with adjacent steps.
    """
    joined_df = df.join(lookup_df.select(key, lit(True).alias(flag_col)), key, "left")
    return joined_df.select(*df.columns, col(flag_col).isNotNull().alias(flag_col))


def with_key_count(
    df: DataFrame, key: str, count_col: str, reference_df: DataFrame | None = None
) -> DataFrame:
    """Add ``count_col``, the number of rows with the same ``key`` in ``reference_df`` (``df`` by default).

    Unlike a window function, the join lets Spark split a skewed key across tasks.
    """
    source_df = df if reference_df is None else reference_df
    return lookup_join(df, source_df.groupBy(key).agg(count("*").alias(count_col)), key)


def join_many_to_many(
    left_df: DataFrame, right_df: DataFrame, key: str, size: str
) -> DataFrame:
    """Run a salted inner join on ``key``, where both sides may have many rows per key.

    AQE detects skew from a task's input size, so it misses the fan-out in the output. Both sides must therefore
    have the column named by ``size``, an upper bound on the key's row count in ``right_df``, which determines the
    number of salt buckets.
    """
    num_buckets = ceil(col(size) / ROWS_PER_SALT_BUCKET)
    salted_df = right_df.withColumn(
        "_piece", pmod(xxhash64(*right_df.columns), num_buckets) + 1
    ).drop(size)
    replicated_df = left_df.withColumn(
        "_piece", explode(sequence(lit(1), num_buckets))
    ).drop(size)
    return replicated_df.join(salted_df, [key, "_piece"]).drop("_piece")


def filter_by_key_ranges(df: DataFrame, batch_df: DataFrame, key: str) -> DataFrame:
    """Filter ``df`` to rows whose integer ``key`` falls within the key ranges spanned by ``batch_df``.

    The range predicates are pushed down to the Parquet scan, so joining a small batch skips most of a table sorted
    by id. Keys are bucketed by signed log2 distance from the approximate median, with one range per bucket (at most
    129), so an outlier does not widen any range much.
    """
    median_key = batch_df.agg(percentile_approx(key, 0.5, 100)).scalar()
    distance = col(key).cast("double") - median_key
    bucket = signum(distance) * ceil(log2(F.abs(distance) + 1))
    bounds_df = (
        batch_df.dropna(subset=key)
        .select(key, bucket.alias("band"))
        .groupBy("band")
        .agg(F.min(key), F.max(key))
    )
    predicates = [
        col(key).between(min_key, max_key)
        for _, min_key, max_key in bounds_df.collect()
    ]
    return df.filter(reduce(operator.or_, predicates, lit(False)))


def update_rows(target_df: DataFrame, updates_df: DataFrame, key: str) -> DataFrame:
    """Return ``target_df`` with shared columns overwritten from ``updates_df`` for rows that match on ``key``."""
    update_cols = [
        name for name in updates_df.columns if name in target_df.columns and name != key
    ]
    joined_df = target_df.join(
        updates_df.select(key, struct(*update_cols).alias("_new")), key, "left"
    )
    is_unmatched = col("_new").isNull()
    update_exprs = {
        name: when(is_unmatched, col(name)).otherwise(col("_new")[name])
        for name in update_cols
    }
    return joined_df.withColumns(update_exprs).select(target_df.columns)


def upsert_rows(target_df: DataFrame, updates_df: DataFrame, key: str) -> DataFrame:
    """Upsert ``updates_df`` into ``target_df``, replacing rows that match on ``key`` and inserting the rest."""
    unchanged_df = target_df.join(updates_df.select(key), key, "left_anti")
    return updates_df.select(target_df.columns).unionByName(unchanged_df)
