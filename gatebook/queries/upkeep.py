"""Account lifecycle updates to the users table, from verification to deletion."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from gatebook.functions.keyed import random_tokens
from gatebook.functions.states import succeeded
from gatebook.jobs import accounts as jobs
from gatebook.jobs import erasure
from gatebook.operators import lifecycle
from gatebook.queries.settings import (
    AS_OF,
    LOCKOUT_THRESHOLD,
    LOCKOUT_WINDOW,
    LOG_RETENTION,
    UNLOCK_COOLDOWN,
    TOKEN_LIFETIME,
)
from gatebook.queries.tables import TRIAL_RUN, get_input_path, sandbox, users
from gatebook.schema import CONTACT_COLUMNS


def apply_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the latest change to each contact field and return the new users snapshot."""
    return jobs.apply_changes(
        sandbox(spark, data_dir), TRIAL_RUN, get_input_path(data_dir, "profile_changes")
    )


def change_credentials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply imported email and password changes and return the new users snapshot, marking what changed."""
    return jobs.change_credentials(
        sandbox(spark, data_dir), TRIAL_RUN, get_input_path(data_dir, "user_imports")
    )


def merge_duplicate_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate to one account per person, with the latest contact details and combined login activity."""
    warehouse = sandbox(spark, data_dir)
    merges = jobs.merge_duplicate_accounts(warehouse, TRIAL_RUN)
    duplicate_counts = merges.groupBy(col("survivor_id").alias("user_id")).count()
    activity = (
        warehouse.login_logs()
        .groupBy("user_id")
        .agg(
            count("*").alias("attempts"),
            F.max(when(succeeded(), col("attempted_at"))).alias("last_success_at"),
        )
    )
    merged = (
        warehouse.users()
        .join(duplicate_counts, "user_id", "left")
        .join(activity, "user_id", "left")
        .fillna(0)
    )
    account_count = (col("count") + 1).alias("accounts")
    return merged.select(
        "user_id",
        "email",
        *CONTACT_COLUMNS,
        account_count,
        "attempts",
        "last_success_at"
    )


def issue_tokens(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    ttl: timedelta = TOKEN_LIFETIME,
) -> DataFrame:
    """Return the users table with a new random token for each unverified account that has no valid token."""
    return lifecycle.issue_tokens(
        users(spark, data_dir), random_tokens(spark), ttl, as_of
    )


def verify_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify accounts that submitted their token before it expired and return the new users snapshot."""
    return jobs.verify_accounts(
        sandbox(spark, data_dir),
        TRIAL_RUN,
        get_input_path(data_dir, "token_submissions"),
    )


def clear_expired_tokens(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the users table with expired verification tokens cleared."""
    return lifecycle.clear_expired_tokens(users(spark, data_dir), as_of)


def expire_accounts(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the users table with expired accounts deactivated."""
    return lifecycle.expire_accounts(users(spark, data_dir), as_of)


def apply_lockouts(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    threshold: int = LOCKOUT_THRESHOLD,
    window: timedelta = LOCKOUT_WINDOW,
) -> DataFrame:
    """Lock accounts that reached ``threshold`` failures within ``window`` and return the new users snapshot."""
    return jobs.apply_lockouts(
        sandbox(spark, data_dir), TRIAL_RUN, as_of, threshold, window
    )


def unlock_accounts(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    quiet: timedelta = UNLOCK_COOLDOWN,
    threshold: int = LOCKOUT_THRESHOLD,
    window: timedelta = LOCKOUT_WINDOW,
) -> DataFrame:
    """Unlock accounts past the ``quiet`` cooldown, then a day later relock those with a new failure burst."""
    warehouse = sandbox(spark, data_dir)
    jobs.unlock_accounts(warehouse, TRIAL_RUN, as_of, quiet)
    snapshot = jobs.relock_accounts(
        warehouse, TRIAL_RUN, as_of + timedelta(days=1), threshold, window
    )
    latest_unlocks = (
        warehouse.releases()
        .groupBy("user_id")
        .agg(F.max("released_at").alias("released_at"))
    )
    post_unlock_action = when(col("is_locked_out"), "relocked").otherwise("unlocked")
    action = when(col("released_at").isNull(), "kept").otherwise(post_unlock_action)
    return snapshot.join(latest_unlocks, "user_id", "left").select(
        *snapshot.columns, action.alias("action"), "released_at"
    )


def nightly_account_maintenance(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    threshold: int = LOCKOUT_THRESHOLD,
    window: timedelta = LOCKOUT_WINDOW,
) -> DataFrame:
    """Run verification, token cleanup, expiry and lockout, and return the new snapshot with the actions taken."""
    submissions_path = get_input_path(data_dir, "token_submissions")
    return jobs.nightly_account_maintenance(
        sandbox(spark, data_dir), TRIAL_RUN, submissions_path, as_of, threshold, window
    )


def restrict_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete requested accounts that have no login attempts, labelling every account as deleted, blocked or kept."""
    outcomes = jobs.delete_accounts(
        sandbox(spark, data_dir),
        TRIAL_RUN,
        get_input_path(data_dir, "deletion_requests"),
    )
    accounts = users(spark, data_dir).select("user_id", "email")
    return accounts.join(outcomes, "user_id", "left").fillna({"outcome": "kept"})


def purge_and_erase(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    retention: timedelta = LOG_RETENTION,
) -> DataFrame:
    """Purge attempts past retention, delete requested accounts with none left and return each account's outcome."""
    requests_path = get_input_path(data_dir, "deletion_requests")
    return jobs.purge_and_erase(
        sandbox(spark, data_dir), TRIAL_RUN, requests_path, as_of - retention
    )


def complete_erasure(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    retention: timedelta = LOG_RETENTION,
) -> DataFrame:
    """Remove erased accounts from every table and raw input, reporting their original and remaining row counts."""
    return erasure.complete_erasure(
        sandbox(spark, data_dir), TRIAL_RUN, data_dir, as_of - retention
    )
