"""Data quality checks and profiling for inputs and stored tables."""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    bit_or,
    bitwise_not,
    call_function,
    coalesce,
    col,
    count_if,
    getbit,
    inline,
    length,
    lit,
    pmod,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    struct,
    transform,
    trim,
    when,
)

from gatebook.functions.text import concat_matching_labels
from gatebook.functions.times import truncate_to_date
from gatebook.plans.joins import lookup_join
from gatebook.plans.ordered import previous, running_max, running_min, prefix_scan
from gatebook.plans.scratch import materialize
from gatebook.schema import LOGIN_LOGS, ROW_REF, USERS

_WORD_SHIFT = 6
_WORD_BITS = 1 << _WORD_SHIFT


def diff_account_imports(imports: DataFrame, users: DataFrame) -> DataFrame:
    """Classify each imported row as ``no_id``, ``new``, ``same`` or ``changed``, and list the changed columns.

    Values are compared exactly and never included in the output. ``valid_to`` is derived on load, so it is excluded.
    """
    compared_columns = sorted(set(USERS.names) - {"user_id", "valid_to"})
    joined = lookup_join(
        imports,
        users.select("user_id", struct(*compared_columns).alias("stored")),
        "user_id",
    )
    is_stored = col("stored").isNotNull()
    change_conditions = {
        name: is_stored & ~col(name).eqNullSafe(col(f"stored.{name}"))
        for name in compared_columns
    }
    status = (
        when(col("user_id").isNull(), "no_id")
        .when(~is_stored, "new")
        .when(col("changed_columns") == "", "same")
        .otherwise("changed")
    )
    diff = joined.withColumn(
        "changed_columns", concat_matching_labels(change_conditions)
    )
    return diff.select(ROW_REF, "user_id", status.alias("status"), "changed_columns")


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return null, blank and distinct counts, top value frequency and maximum length for each string column."""
    value, count = col("value"), col("count")
    column_stats = (
        df.unpivot([], list(columns), "column_name", "value")
        .groupBy("column_name", "value")
        .count()
        .groupBy("column_name")
        .agg(
            F.sum(when(value.isNull(), count)).alias("null_rows"),
            F.sum(when(trim(value) == "", count)).alias("blank_rows"),
            F.count(value).alias("distinct_values"),
            F.max(when(value.isNotNull(), count)).alias("top_value_rows"),
            F.max(length(value)).alias("max_length"),
        )
    )
    column_names = df.sparkSession.tvf.explode(lit(list(columns))).toDF("column_name")
    return column_names.join(column_stats, "column_name", "left").fillna(0)


def find_identity_gaps(df: DataFrame, column: str) -> DataFrame:
    """Return ``(gap_start, gap_end, missing_ids)`` for each range of integers missing between two ids.

    Ids are mostly consecutive, so each task packs them into 64-bit bitmaps before the shuffle, and only the
    endpoints of consecutive runs are sorted.
    """
    bit_mask = call_function(
        "shiftleft", lit(1).cast("bigint"), pmod(column, lit(_WORD_BITS)).cast("int")
    )
    base_id = shiftleft(
        shiftright(col(column).cast("bigint"), _WORD_SHIFT), _WORD_SHIFT
    )
    bitmaps = (
        df.dropna(subset=column)
        .groupBy(base_id.alias("base"))
        .agg(bit_or(bit_mask).alias("bits"))
    )
    run_starts = _ids_without_neighbour(shiftleft("bits", 1)).alias("first")
    run_ends = _ids_without_neighbour(shiftrightunsigned("bits", 1)).alias("last")
    runs = materialize(bitmaps.select(inline(arrays_zip(run_starts, run_ends))))
    ordered = prefix_scan(runs, [], ["first"], before=previous(col("last")))
    return (
        ordered.filter(col("before") + 1 < col("first"))
        .select(
            (col("before") + 1).alias("gap_start"), (col("first") - 1).alias("gap_end")
        )
        .withColumn("missing_ids", col("gap_end") - col("gap_start") + 1)
    )


def _ids_without_neighbour(neighbour_mask: Column) -> Column:
    """Return a sorted array of the ids whose bit is set in ``bits`` but not in ``neighbour_mask``."""
    boundary_bits = col("bits").bitwiseAND(bitwise_not(neighbour_mask))
    offsets = F.filter(
        sequence(lit(0), lit(_WORD_BITS - 1)),
        lambda offset: getbit(boundary_bits, offset) == 1,
    )
    return transform(offsets, lambda offset: col("base") + offset)


def find_double_submits(logs: DataFrame) -> DataFrame:
    """Return ``(log_id, user_id, original_log_id)`` for each attempt that duplicates an earlier one under a new id."""
    payload_columns = [name for name in LOGIN_LOGS.names if name != "log_id"]
    with_original_id = prefix_scan(
        logs, payload_columns, ["log_id"], original_log_id=running_min(col("log_id"))
    )
    return with_original_id.filter(col("log_id") > col("original_log_id")).select(
        "log_id", "user_id", "original_log_id"
    )


def compute_feed_lateness(
    feed: DataFrame, thresholds: Mapping[str, timedelta]
) -> DataFrame:
    """Count rows per arrival date that lag the maximum event time seen so far by more than each threshold.

    Watermarks act on this same lag, so the result shows what watermark delay a stream on this feed needs.
    """
    deliveries = feed.select("received_at", ROW_REF, "attempted_at")
    ordered = prefix_scan(
        deliveries,
        [],
        ["received_at", ROW_REF],
        newest=running_max(col("attempted_at")),
    )
    lag = coalesce(col("newest") - col("attempted_at"), lit(timedelta(0)))
    return ordered.groupBy(truncate_to_date("received_at").alias("received_date")).agg(
        F.count("*").alias("deliveries"),
        *(
            count_if(lag > lit(threshold)).alias(name)
            for name, threshold in thresholds.items()
        ),
        F.max(lag).cast("bigint").alias("max_lag_seconds"),
    )
