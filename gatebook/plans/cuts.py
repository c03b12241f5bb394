"""Detect hot keys that are too large for one task and compute range boundaries that split them into slices."""

import json
import operator
from collections import Counter
from collections.abc import Sequence
from functools import reduce
from itertools import groupby

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    from_json,
    get,
    lit,
    map_from_arrays,
    when,
    xxhash64,
)

MAX_SLICES = 65_536
SLICES_PER_PARTITION = 4
SAMPLES_PER_SLICE = 16

KEY_HASH = "_key_hash"
SLICE = "_slice"


class RangeBoundaries:
    """At most ``2 * MAX_SLICES`` sorted boundaries ``(key hash, *order)``, sampled from ``df``.

    A key is *hot* (``is_busy``) if it has a boundary. Sampling only affects load balancing: any boundaries give
    the same exact results. They are embedded in the plan as literals, so they stay the same across task retries.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str], order: Sequence[str]):
        self.keys, self.order = keys, order
        self._key_hash = xxhash64(lit(0), *keys)
        sort_keys_df = df.select(self._key_hash.alias(KEY_HASH), *order)
        bounds = [
            bound
            for _, samples in groupby(
                _collect_sorted_sample(sort_keys_df),
                key=lambda sample: sample[KEY_HASH],
            )
            for bound in list(samples)[SAMPLES_PER_SLICE::SAMPLES_PER_SLICE]
        ]
        self.is_busy = (
            self._key_hash.isin({int(bound[KEY_HASH]) for bound in bounds})
            if bounds
            else lit(False)
        )
        self._count = len(bounds)
        self._per_key = Counter(bound[KEY_HASH] for bound in bounds)
        self._arrays = {
            name: _array_literal([bound[name] for bound in bounds], dtype)
            for name, dtype in sort_keys_df.dtypes
        }

    def slice(self, df: DataFrame) -> DataFrame:
        """Add the key hash and slice id: for a hot key, the index of the last boundary at or before the row, else -1.

        The binary search is a single expression, as the optimizer would expand a chain of projections exponentially.
        """

        def search_step(index: Column, stride: Column) -> Column:
            return when(self._has_reached(index + stride), index + stride).otherwise(
                index
            )

        strides = lit(
            [2**power for power in reversed(range(max(self._count, 1).bit_length()))]
        )
        slice_id = when(
            self.is_busy, aggregate(strides, lit(-1), search_step)
        ).otherwise(-1)
        return df.withColumn(KEY_HASH, self._key_hash).withColumn(SLICE, slice_id)

    def slice_count(self) -> Column:
        """Return the number of slices for the row's key, which is 1 unless the key is hot."""
        key_hashes = _array_literal(list(self._per_key), "bigint")
        slice_counts = _array_literal(
            [str(num_bounds + 1) for num_bounds in self._per_key.values()], "int"
        )
        return when(
            self.is_busy, map_from_arrays(key_hashes, slice_counts)[self._key_hash]
        ).otherwise(1)

    def is_on_cut(self) -> Column:
        """Check whether a sliced row equals the lower boundary of its slice."""
        conditions = [
            get(bounds, SLICE).eqNullSafe(col(name))
            for name, bounds in self._arrays.items()
        ]
        return reduce(operator.and_, conditions)

    def _has_reached(self, index: Column) -> Column:
        """Check whether boundary ``index`` exists and sorts at or before the row, nulls first."""
        is_at_or_before = lit(True)
        for name, bounds in reversed(self._arrays.items()):
            bound, value = get(bounds, index), col(name)
            is_at_or_before = when(bound.eqNullSafe(value), is_at_or_before).otherwise(
                coalesce(bound < value, bound.isNull())
            )
        return (index < self._count) & is_at_or_before


def _collect_sorted_sample(df: DataFrame) -> list[Row]:
    """Collect about ``SAMPLES_PER_SLICE`` rows per slice, sorted, and cast to strings to preserve microseconds."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sample_size = (
        min(num_partitions * SLICES_PER_PARTITION, MAX_SLICES) * SAMPLES_PER_SLICE
    )
    sample_df = df.sample(sample_size / max(df.count(), sample_size), seed=0)
    capped_df = sample_df.orderBy(df.columns).limit(2 * sample_size)
    return capped_df.select([col(name).cast("string") for name in df.columns]).collect()


def _array_literal(values: list[str | None], element_type: str) -> Column:
    return from_json(lit(json.dumps(values)), "array<string>").cast(
        f"array<{element_type}>"
    )
