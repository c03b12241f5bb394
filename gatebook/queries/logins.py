"""Login activity reports, persisted summaries and exports."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from gatebook.jobs import exports, summaries
from gatebook.operators import engagement, logins, matching, reviews, sketches
from gatebook.plans.scratch import allocate_scratch_folder
from gatebook.queries.tables import read_logs, read_raw_input, split_into_loads, users
from gatebook.schema import ROW_REF
from gatebook.sources.warehouse import Warehouse


def user_login_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's success, failure and distinct IP counts, with its latest success and failure."""
    return logins.user_login_summary(users(spark, data_dir), read_logs(spark, data_dir))


def join_user_logins(
    spark: SparkSession, data_dir: str, how: str = "left"
) -> DataFrame:
    """Join attempts to their account's name, role and email, including accounts with no attempts by default."""
    return logins.join_user_logins(
        users(spark, data_dir), read_logs(spark, data_dir), how
    )


def ip_login_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize login activity by IP address."""
    return logins.summarize_ip_logins(read_logs(spark, data_dir))


def login_timeseries(
    spark: SparkSession,
    data_dir: str,
    size: timedelta = timedelta(hours=1),
    slide: timedelta = timedelta(minutes=15),
) -> DataFrame:
    """Count attempts and outcomes over sliding windows."""
    return logins.build_login_timeseries(read_logs(spark, data_dir), size, slide)


def running_ip_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each attempt with the running totals and previous attempt time for its IP address."""
    return logins.compute_running_ip_totals(read_logs(spark, data_dir))


def recent_attempts(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Return the latest ``n`` attempts for each account."""
    return logins.get_recent_attempts(read_logs(spark, data_dir), n)


def login_visits(
    spark: SparkSession, data_dir: str, gap: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Sessionize each account's attempts and report each session's successful login time, if any."""
    return logins.sessionize_logins(read_logs(spark, data_dir), gap)


def email_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return attempts whose submitted email differs from the account's current email."""
    return logins.detect_email_drift(users(spark, data_dir), read_logs(spark, data_dir))


def attempts_outside_validity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return attempts dated before their account was created or after it expired."""
    return reviews.find_attempts_outside_validity(
        users(spark, data_dir), read_logs(spark, data_dir)
    )


def mistyped_email_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match unknown emails to accounts whose email differs by a single typo."""
    return matching.match_mistyped_emails(
        read_raw_input(spark, data_dir, "login_attempts"), users(spark, data_dir)
    )


def logins_by_country_at_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count monthly logins by the account's country as of each attempt."""
    changes = read_raw_input(spark, data_dir, "profile_changes")
    return engagement.count_logins_by_country_as_of(
        users(spark, data_dir), read_logs(spark, data_dir), changes
    )


def incremental_daily_summary(
    spark: SparkSession, data_dir: str, loads: int = 3
) -> DataFrame:
    """Load the log incrementally into a summary table and return logins per day and account."""
    summary = summaries.DailySummary(
        spark, allocate_scratch_folder(spark, "summary").path
    )
    for batch in split_into_loads(read_logs(spark, data_dir), loads):
        summary.load(batch)
    return summary.read()


def pseudonymised_log_export(
    spark: SparkSession, data_dir: str, secret: bytes
) -> DataFrame:
    """Export the log for analysts with stable pseudonyms for accounts and IP addresses, and no emails."""
    return exports.export_pseudonymised_log(
        Warehouse(spark, data_dir),
        allocate_scratch_folder(spark, "export").path,
        secret,
    )


def approx_distinct_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct accounts and IPs per day, week, month and overall from persisted daily sketches."""
    return summaries.update_daily_sketches(
        Warehouse(spark, data_dir), allocate_scratch_folder(spark, "sketches").path
    )


def approx_retry_gap_quantiles(
    spark: SparkSession, data_dir: str, percentiles: tuple[int, ...] = (25, 50, 90, 99)
) -> DataFrame:
    """Estimate monthly percentiles of the time to an account's next attempt, after failures and successes."""
    return sketches.estimate_retry_gap_quantiles(
        read_logs(spark, data_dir), percentiles
    )


def approx_email_prescreen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prescreen front-end attempts against a persisted filter of known emails, with no false negatives."""
    email_filter = summaries.store_email_filter(
        Warehouse(spark, data_dir), allocate_scratch_folder(spark, "emails").path
    )
    return sketches.prescreen_emails(
        read_raw_input(spark, data_dir, "login_attempts"), email_filter
    ).select(ROW_REF, "maybe_known")
