"""Helpers for building document keys and joining results back to the input DataFrame."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    xxhash64,
)

from gatebook.plans.joins import lookup_join
from gatebook.plans.scratch import materialize

WHITESPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(text_col: str) -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return coalesce(col(text_col), lit(""))


def document_key(id_col: str, text_col: str) -> Column:
    """Build a non-null key that sorts by id, nulls last. The text hash only distinguishes rows that share an id."""
    return F.struct(
        col(id_col).isNull().alias("unnamed"),
        col(id_col).alias("id"),
        xxhash64(text_or_empty(text_col)).alias("version"),
    )


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a column name that is not a substring of any column name in ``df``."""
    while any(base_name in name.lower() for name in df.columns):
        base_name += "_"
    return base_name


def join_results(
    df: DataFrame, key: Column, results_df: DataFrame, how: str = "left"
) -> DataFrame:
    """Join ``results_df`` to ``df`` on ``key`` = ``document``, which must be unique. Unmatched rows default to null."""
    key_col = unique_column_name(df, "_document")
    result_cols = [name for name in results_df.columns if name != "document"]
    keyed_df = df.withColumn(key_col, key).drop(*result_cols)
    return lookup_join(
        keyed_df, results_df.withColumnRenamed("document", key_col), key_col, how
    ).drop(key_col)


def join_dedup_results(df: DataFrame, key: Column, results_df: DataFrame) -> DataFrame:
    """Join materialized results like :func:`join_results`, leaving ``kept`` true on at most one row per key.

    ``results_df`` must contain every document, with its row count in ``rows``. Only kept documents with multiple rows
    need a tiebreak.
    """
    needs_tiebreak = col("kept") & (col("rows") > 1)
    resolved_df, tied_df = (
        results_df.filter(cond).drop("rows")
        for cond in (~needs_tiebreak, needs_tiebreak)
    )
    # Each partition's results are much smaller than its texts, so use a shuffle hash join to avoid a sort-merge's sort.
    marked_df = join_results(df, key, resolved_df.hint("shuffle_hash"), "inner")
    if tied_df.isEmpty():
        return marked_df
    group_col = unique_column_name(df, "_group")
    duplicates_df = join_results(
        df.withColumn(group_col, key), col(group_col), tied_df, "inner"
    )
    return marked_df.union(
        _mark_one_kept_per_group(duplicates_df, group_col).drop(group_col)
    )


def _mark_one_kept_per_group(df: DataFrame, group_col: str) -> DataFrame:
    """Mark one row per group as ``kept``, chosen by row hash. Aggregating avoids sending a whole group to one task.

    Ties between identical rows are broken by a generated id, which is materialized to stay stable across task retries.
    """
    order_col = unique_column_name(df, "_place")
    min_order_col = unique_column_name(df, "_first")
    row_hash = xxhash64(F.struct("*").cast("string"))
    numbered_df = df.withColumn(
        order_col, F.struct(row_hash, monotonically_increasing_id())
    )
    safe_names = [f"c{index}" for index in range(len(numbered_df.columns))]
    materialized_df = materialize(numbered_df.toDF(*safe_names)).toDF(
        *numbered_df.columns
    )
    group_min_df = materialized_df.groupBy(group_col).agg(
        F.min(order_col).alias(min_order_col)
    )
    return (
        lookup_join(materialized_df, group_min_df, group_col)
        .withColumn("kept", col(order_col) == col(min_order_col))
        .drop(order_col, min_order_col)
    )


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of ``struct`` as a column, evaluating the struct only once."""
    temp_col = unique_column_name(df, "_fields")
    struct_df = df.withColumn(temp_col, struct)
    return (
        struct_df.drop(*struct_df.schema[temp_col].dataType.names)
        .select("*", f"{temp_col}.*")
        .drop(temp_col)
    )


def shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def require_positive(**values: float) -> None:
    """Raise ``ValueError`` if any argument is not positive."""
    for name, value in values.items():
        if not value > 0:
            raise ValueError(f"{name} must be positive, got {value}")
