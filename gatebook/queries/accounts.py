"""Reports on account status, geography and lifecycle."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from gatebook.operators import accounts, contacts, engagement, matching, reviews
from gatebook.queries.settings import AS_OF, IDLE_PERIOD, UNLOCK_COOLDOWN
from gatebook.queries.tables import read_logs, read_raw_input, users


def account_status(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return a single status and the days until expiry for each account."""
    return accounts.account_status(users(spark, data_dir), as_of)


def state_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find inconsistent account states that no declared constraint covers."""
    return accounts.state_conflicts(users(spark, data_dir))


def credential_audit(
    spark: SparkSession, data_dir: str, hash_length: int = accounts.HASH_LENGTH
) -> DataFrame:
    """Find accounts with a shared salt, a shared password hash or a hash of unexpected length."""
    return accounts.credential_audit(users(spark, data_dir), hash_length)


def geo_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accounts by country and city, with subtotals and a grand total."""
    return accounts.geo_rollup(users(spark, data_dir))


def signup_cohorts(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Count accounts and their states by sign-up month and role."""
    return accounts.signup_cohorts(users(spark, data_dir), as_of)


def valid_accounts_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the accounts that become valid, expire and remain valid each day, including future expiries."""
    return accounts.valid_accounts_daily(users(spark, data_dir))


def dormant_accounts(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    idle: timedelta = IDLE_PERIOD,
) -> DataFrame:
    """Find active accounts without a recent successful login."""
    return reviews.dormant_accounts(
        users(spark, data_dir), read_logs(spark, data_dir), idle, as_of
    )


def admin_access_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each admin (role A) account: login outcomes, shared IPs, use after expiry and last login."""
    return reviews.audit_admin_access(
        users(spark, data_dir), read_logs(spark, data_dir)
    )


def logins_despite_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find locked, inactive or unverified accounts that logged in successfully."""
    return reviews.find_ineligible_logins(
        users(spark, data_dir), read_logs(spark, data_dir)
    )


def expiring_accounts(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    notice: timedelta = timedelta(days=30),
) -> DataFrame:
    """Find active accounts that expire within ``notice`` and report their usage."""
    return reviews.find_expiring_accounts(
        users(spark, data_dir), read_logs(spark, data_dir), notice, as_of
    )


def unlock_candidates(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    quiet: timedelta = UNLOCK_COOLDOWN,
) -> DataFrame:
    """Find locked accounts with no failed logins during the ``quiet`` cooldown period."""
    return reviews.unlock_candidates(
        users(spark, data_dir), read_logs(spark, data_dir), quiet, as_of
    )


def token_submission_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count weekly verification token submissions by outcome: on time, expired, or wrong token or account."""
    return reviews.summarize_token_submissions(
        users(spark, data_dir), read_raw_input(spark, data_dir, "token_submissions")
    )


def active_accounts_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily, weekly and monthly active accounts (DAU, WAU, MAU) for each day."""
    return engagement.count_daily_active_accounts(read_logs(spark, data_dir))


def retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each monthly sign-up cohort that logs in during each later month."""
    return engagement.compute_cohort_retention(
        users(spark, data_dir), read_logs(spark, data_dir)
    )


def signup_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the funnel for each weekly sign-up cohort: verification, first login and return login."""
    return engagement.build_signup_funnel(
        users(spark, data_dir), read_logs(spark, data_dir)
    )


def profile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a history table (SCD Type 2) of contact changes, with a validity period for each value."""
    return contacts.build_profile_history(
        read_raw_input(spark, data_dir, "profile_changes"), users(spark, data_dir)
    )


def account_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine all events for each account into one timeline with sequence numbers."""
    feeds = (
        read_raw_input(spark, data_dir, name)
        for name in ("profile_changes", "token_submissions", "deletion_requests")
    )
    return engagement.build_account_timeline(
        users(spark, data_dir), read_logs(spark, data_dir), *feeds
    )


def duplicate_account_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts that share a name and either a phone number or a home address."""
    return matching.cluster_duplicate_accounts(users(spark, data_dir))
