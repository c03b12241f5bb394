"""Constraint checks and data profiling for raw inputs and stored tables."""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from gatebook.operators import constraints, quality
from gatebook.plans.frames import union_all
from gatebook.queries.tables import read_logs, read_raw_input, users
from gatebook.schema import LOGIN_LOGS, USERS, Kind, TableSpec

_TYPED_INPUTS = {"user_imports": USERS, "login_feed": LOGIN_LOGS}
_LATENESS_LIMITS = {
    "late_10m": timedelta(minutes=10),
    "late_1h": timedelta(hours=1),
    "late_1d": timedelta(days=1),
}


def _union_with_table_name(dfs_by_table: dict[str, DataFrame]) -> DataFrame:
    return union_all(
        df.select(lit(name).alias("table_name"), "*")
        for name, df in dfs_by_table.items()
    )


def _read_stored_tables(
    spark: SparkSession, data_dir: str
) -> dict[TableSpec, DataFrame]:
    return {USERS: users(spark, data_dir), LOGIN_LOGS: read_logs(spark, data_dir)}


def _check_typed_inputs(
    spark: SparkSession,
    data_dir: str,
    check: Callable[[DataFrame, TableSpec], DataFrame],
) -> DataFrame:
    return _union_with_table_name(
        {
            name: check(read_raw_input(spark, data_dir, name), spec)
            for name, spec in _TYPED_INPUTS.items()
        }
    )


def constraint_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of each declared constraint in the imported accounts and the login feed."""
    parent_df = users(spark, data_dir)
    return _check_typed_inputs(
        spark,
        data_dir,
        lambda df, spec: constraints.build_constraint_report(df, spec, parent_df),
    )


def stored_constraint_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of each declared constraint in the stored tables, as the file format enforces none."""
    tables = _read_stored_tables(spark, data_dir)
    parent_df = tables[USERS]
    return _union_with_table_name(
        {
            spec.name: constraints.build_constraint_report(df, spec, parent_df)
            for spec, df in tables.items()
        }
    )


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find nulls in required columns of the imported accounts and the login feed."""
    return _check_typed_inputs(spark, data_dir, constraints.check_not_null)


def check_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find strings that exceed their maximum length in the imported accounts and the login feed."""
    return _check_typed_inputs(spark, data_dir, constraints.check_length)


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find imported accounts and login feed records with a null or duplicate primary key."""
    return _check_typed_inputs(spark, data_dir, constraints.check_primary_key)


def check_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find imported accounts whose role is not an allowed value."""
    return constraints.check_domain(
        read_raw_input(spark, data_dir, "user_imports"), USERS
    )


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sign-ups whose email is duplicated within the batch or already belongs to an account."""
    return constraints.check_unique(
        read_raw_input(spark, data_dir, "signups"), USERS, users(spark, data_dir)
    )


def check_foreign_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find login feed records that reference an unknown account."""
    return constraints.check_foreign_key(
        read_raw_input(spark, data_dir, "login_feed"), users(spark, data_dir)
    )


def check_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts with no login attempts."""
    return constraints.check_cardinality(
        users(spark, data_dir), read_logs(spark, data_dir)
    )


def account_import_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each imported account with the stored one, listing the columns that differ."""
    return quality.diff_account_imports(
        read_raw_input(spark, data_dir, "user_imports"), users(spark, data_dir)
    )


def import_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the text columns of the account import without exposing their values."""
    text_cols = [
        column.name
        for column in USERS.columns
        if column.kind in (Kind.TEXT, Kind.TOKEN)
    ]
    return quality.profile_columns(
        read_raw_input(spark, data_dir, "user_imports"), text_cols
    )


def identity_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in the account and log id sequences, which indicate lost or deleted rows."""
    tables = _read_stored_tables(spark, data_dir)
    return _union_with_table_name(
        {
            spec.name: quality.find_identity_gaps(df, spec.identity)
            for spec, df in tables.items()
        }
    )


def double_submits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find login attempts that duplicate an earlier one under a new id, which inflates counts."""
    return quality.find_double_submits(read_logs(spark, data_dir))


def feed_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure, per day, how far login feed records lag behind the latest event time seen so far."""
    return quality.compute_feed_lateness(
        read_raw_input(spark, data_dir, "login_feed"), _LATENESS_LIMITS
    )
