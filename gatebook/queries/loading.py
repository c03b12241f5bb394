"""Queries that validate and load raw inputs and write the tables to files."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, lit, when, zeroifnull

from gatebook.functions.states import failed
from gatebook.functions.times import truncate_to_date
from gatebook.jobs import accounts as account_jobs
from gatebook.jobs import compaction, exports
from gatebook.jobs import logs as log_jobs
from gatebook.operators import conform, ingest
from gatebook.operators.constraints import REASONS, is_valid
from gatebook.plans.frames import union_all
from gatebook.plans.scratch import allocate_scratch_folder
from gatebook.queries.settings import AS_OF
from gatebook.queries.tables import (
    TRIAL_RUN,
    get_input_path,
    read_logs,
    read_raw_input,
    sandbox,
    split_into_loads,
    users,
)
from gatebook.schema import LOGIN_LOGS, ROW_REF, USERS, Kind
from gatebook.sources import files
from gatebook.sources.warehouse import Warehouse

# Sign-up columns that arrive as strings and are parsed into booleans, timestamps or tokens.
_TYPED_COLUMNS = [
    c.name
    for c in USERS.columns
    if c.kind is not Kind.TEXT and c.name not in ("user_id", "valid_to")
]


def load_accounts(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Load sign-ups into the users table and return each row's rejection reasons or stored ID and values."""
    results = account_jobs.load_accounts(
        sandbox(spark, data_dir), TRIAL_RUN, get_input_path(data_dir, "signups"), as_of
    )
    output_columns = ["user_id", "email", "role", *_TYPED_COLUMNS, "valid_to"]
    return results.select(
        ROW_REF,
        REASONS,
        *(when(is_valid(), col(name)).alias(name) for name in output_columns)
    )


def upsert_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert imported accounts by ID, keeping the latest version, and return the table with each row's action."""
    return account_jobs.upsert_accounts(
        sandbox(spark, data_dir), TRIAL_RUN, get_input_path(data_dir, "user_imports")
    )


def record_login_attempts(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Append front-end attempts to the log with new IDs, labelling each as recorded, unresolved or rejected."""
    attempts_path = get_input_path(data_dir, "login_attempts")
    return log_jobs.record_login_attempts(
        sandbox(spark, data_dir), TRIAL_RUN, attempts_path, as_of
    )


def import_log_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import a TSV log export, preserving its IDs, and return each line's values and constraint violations."""
    return log_jobs.import_log_export(
        sandbox(spark, data_dir),
        TRIAL_RUN,
        get_input_path(data_dir, "log_export_lines"),
    )


def merge_feed_into_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the log from the feed and return each row with its origin and count of conflicting deliveries."""
    warehouse = sandbox(spark, data_dir)
    outcome = col("outcome")
    merge_stats = (
        log_jobs.merge_feed_into_log(
            warehouse, TRIAL_RUN, get_input_path(data_dir, "login_feed")
        )
        .filter(outcome.isin("inserted", "conflict"))
        .groupBy("log_id")
        .agg(
            bool_or(outcome == "inserted").alias("inserted"),
            count_if(outcome == "conflict").alias("conflicts"),
        )
    )
    origin = when(col("inserted"), "inserted").otherwise("stored")
    merged = warehouse.login_logs().join(merge_stats, "log_id", "left")
    return merged.select(
        *LOGIN_LOGS.names,
        origin.alias("origin"),
        zeroifnull("conflicts").alias("conflicts")
    )


def compact_login_log(spark: SparkSession, data_dir: str, loads: int = 10) -> DataFrame:
    """Write the log in batches, compact it and return daily statistics with file counts before and after."""
    root = allocate_scratch_folder(spark, "warehouse")
    root.create()
    warehouse = Warehouse(spark, root.path)
    for batch in split_into_loads(read_logs(spark, data_dir), loads):
        warehouse.append_logs(batch)
    file_counts = compaction.compact_login_log(warehouse)
    daily_stats = (
        warehouse.login_logs()
        .groupBy(truncate_to_date("attempted_at").alias(files.DATE_PARTITION_COLUMN))
        .agg(
            count("*").alias("attempts"),
            count_if(failed()).alias("failures"),
            F.min("log_id").alias("first_log_id"),
            F.max("log_id").alias("last_log_id"),
        )
    )
    return daily_stats.join(file_counts, files.DATE_PARTITION_COLUMN)


def validated_append(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Validate imported accounts as inserts with their source IDs and return outcomes and rejection reasons."""
    imports = read_raw_input(spark, data_dir, "user_imports")
    accepted, rejected = ingest.validated_append(
        imports, users(spark, data_dir), USERS, as_of
    )
    results = _union_with_outcome(
        accepted=accepted.withColumn(REASONS, lit("")), rejected=rejected
    )
    return results.select(ROW_REF, "outcome", REASONS, "user_id", "email", "valid_to")


def resolve_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match front-end attempts to accounts by submitted email, labelling each as resolved or unresolved."""
    resolved, unresolved = ingest.resolve_attempts(
        read_raw_input(spark, data_dir, "login_attempts"), users(spark, data_dir)
    )
    return _union_with_outcome(resolved=resolved, unresolved=unresolved)


def _union_with_outcome(**dfs_by_outcome: DataFrame) -> DataFrame:
    return union_all(
        df.withColumn("outcome", lit(outcome)) for outcome, df in dfs_by_outcome.items()
    )


def coerce_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse sign-up strings into booleans, timestamps and tokens, listing the columns that fail to parse."""
    typed = conform.coerce_types(read_raw_input(spark, data_dir, "signups"), USERS)
    return typed.select(ROW_REF, *_TYPED_COLUMNS, conform.TYPE_ERRORS)


def apply_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sign-up's role and flags, filling omitted values with the schema defaults."""
    filled = conform.apply_defaults(
        conform.coerce_types(read_raw_input(spark, data_dir, "signups"), USERS), USERS
    )
    return filled.select(ROW_REF, "role", "is_verified", "is_active", "is_locked_out")


def stamp_times(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each sign-up's creation and update timestamps, filling omitted values with ``as_of``."""
    filled = conform.fill_insert_timestamps(
        conform.coerce_types(read_raw_input(spark, data_dir, "signups"), USERS),
        USERS,
        as_of,
    )
    return filled.select(ROW_REF, "created_at", "updated_at")


def derive_valid_to(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each imported account's source and derived ``valid_to`` (creation plus six calendar months)."""
    imports = read_raw_input(spark, data_dir, "user_imports").withColumn(
        "sent_valid_to", col("valid_to")
    )
    return conform.derive_valid_to(imports).select(
        ROW_REF, "created_at", "sent_valid_to", "valid_to"
    )


def assign_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive IDs to all front-end attempts in time order, starting after the log's last ID."""
    attempts = read_raw_input(spark, data_dir, "login_attempts").select(
        ROW_REF, "attempted_at"
    )
    last_id = Warehouse(spark, data_dir).last_id(LOGIN_LOGS)
    return conform.assign_identity(
        attempts, "log_id", ["attempted_at", ROW_REF], last_id
    )


def scan_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the current users table with its declared schema, excluding the password hash and salt."""
    return users(spark, data_dir).drop("password_hash", "salt")


def scan_login_logs(
    spark: SparkSession,
    data_dir: str,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Read the login log with its declared schema, optionally filtered to a time range."""
    return Warehouse(spark, data_dir).login_logs(start, end)


def users_snapshot_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the users table as Parquet, CSV and JSON snapshots, then read them back and union the results."""
    warehouse = Warehouse(spark, data_dir)
    return union_all(
        exports.export_users(
            warehouse, allocate_scratch_folder(spark, "snapshot").path, file_format
        ).select(lit(file_format).alias("file_format"), "*")
        for file_format in files.FORMATS
    )


def write_table(
    spark: SparkSession, data_dir: str, file_format: str = "csv"
) -> DataFrame:
    """Export both tables and count the rows read back from the users snapshot and each log partition."""
    warehouse = Warehouse(spark, data_dir)
    exported_tables = {
        USERS.name: exports.export_users(
            warehouse, allocate_scratch_folder(spark, "snapshot").path, file_format
        ),
        LOGIN_LOGS.name: exports.export_login_logs(
            warehouse, allocate_scratch_folder(spark, "log").path, file_format
        ),
    }
    combined = union_all(
        df.withColumn("table_name", lit(name)) for name, df in exported_tables.items()
    )
    return combined.groupBy("table_name", files.DATE_PARTITION_COLUMN).agg(
        count("*").alias("stored_rows")
    )


def login_logs_store_and_scan(
    spark: SparkSession,
    data_dir: str,
    start: datetime = datetime(2023, 12, 20, 12),
    end: datetime = datetime(2024, 1, 10, 6),
) -> DataFrame:
    """Write the full log partitioned by date, then read back a time range using partition pruning."""
    path = allocate_scratch_folder(spark, "log").path
    files.write_table(Warehouse(spark, data_dir).login_logs(), LOGIN_LOGS, path)
    return files.scan_login_logs(spark, path, start=start, end=end)
