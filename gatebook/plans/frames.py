"""Helpers for creating and reshaping DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, explode, lit, when
from pyspark.sql.types import StructType


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with no rows that the optimizer recognises as an empty relation."""
    null_cols = [lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(0).select(null_cols).filter(lit(False))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def explode_labels(
    df: DataFrame,
    keep_cols: Sequence[str],
    label_col: str,
    conditions: Mapping[str, Column],
) -> DataFrame:
    """Explode each row into one row per true condition, with ``keep_cols`` and the label in ``label_col``."""
    labels = array(*(when(condition, label) for label, condition in conditions.items()))
    flagged_df = df.filter(
        reduce(lambda left, right: left | right, conditions.values())
    )
    return flagged_df.select(*keep_cols, explode(labels).alias(label_col)).dropna(
        subset=label_col
    )
