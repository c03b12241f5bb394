"""Reports on password guessing, password spraying and account takeover."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from gatebook.operators import links, lockouts, logins, similarity, sketches, threats
from gatebook.queries.settings import LOCKOUT_THRESHOLD, LOCKOUT_WINDOW
from gatebook.queries.tables import read_logs, read_raw_input, users


def detect_lockouts(
    spark: SparkSession,
    data_dir: str,
    threshold: int = LOCKOUT_THRESHOLD,
    window: timedelta = LOCKOUT_WINDOW,
) -> DataFrame:
    """Return each failure that brings its account to the lockout threshold within ``window``."""
    return lockouts.detect_lockouts(read_logs(spark, data_dir), threshold, window)


def lockout_policy_comparison(
    spark: SparkSession,
    data_dir: str,
    thresholds: tuple[int, ...] = (3, 5, 10),
    window_minutes: tuple[int, ...] = (5, 15, 60, 1440),
) -> DataFrame:
    """Count the accounts that each threshold and window would have locked, and their subsequent logins."""
    return lockouts.lockout_policy_comparison(
        read_logs(spark, data_dir), thresholds, window_minutes
    )


def failure_streaks(
    spark: SparkSession, data_dir: str, min_length: int = 3
) -> DataFrame:
    """Find streaks of consecutive failed logins for each account."""
    return logins.find_failure_streaks(read_logs(spark, data_dir), min_length)


def distributed_guessing(
    spark: SparkSession,
    data_dir: str,
    min_addresses: int = 5,
    window: timedelta = timedelta(hours=24),
) -> DataFrame:
    """Return failures that occur while an account is targeted from many IPs, which per-IP rate limits miss."""
    return lockouts.detect_distributed_guessing(
        read_logs(spark, data_dir), min_addresses, window
    )


def takeover_suspects(
    spark: SparkSession,
    data_dir: str,
    min_failures: int = 3,
    window: timedelta = timedelta(hours=1),
) -> DataFrame:
    """Return first successful logins from an IP after repeated failures, with contact changes made soon after."""
    changes = read_raw_input(spark, data_dir, "profile_changes")
    return lockouts.detect_takeover_suspects(
        read_logs(spark, data_dir), changes, min_failures, window
    )


def top_failing_ips(
    spark: SparkSession, data_dir: str, k: int = 100, min_users: int = 3
) -> DataFrame:
    """Rank the top ``k`` IPs by failure count among those that failed on at least ``min_users`` accounts."""
    return threats.top_failing_ips(read_logs(spark, data_dir), k, min_users)


def password_spray_hours(
    spark: SparkSession,
    data_dir: str,
    min_users: int = 5,
    min_failure_percent: int = 80,
) -> DataFrame:
    """Return the hours in which one IP failed across many accounts, with the number of accounts it accessed."""
    return threats.detect_password_spraying(
        read_logs(spark, data_dir), min_users, min_failure_percent
    )


def unknown_email_probes(
    spark: SparkSession, data_dir: str, min_unknown: int = 5
) -> DataFrame:
    """Detect email enumeration by finding IP addresses that try many unregistered emails."""
    return threats.detect_email_enumeration(
        read_raw_input(spark, data_dir, "login_attempts"),
        users(spark, data_dir),
        min_unknown,
    )


def network_failure_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate attempts by /24 and /64 subnet to reveal attackers rotating through neighbouring IPs."""
    return threats.summarize_network_failures(read_logs(spark, data_dir))


def failure_spikes(
    spark: SparkSession, data_dir: str, deviations: int = 4
) -> DataFrame:
    """Compare hourly failure counts with the preceding week's baseline and flag spikes."""
    return threats.detect_failure_spikes(read_logs(spark, data_dir), deviations)


def approx_heavy_addresses(
    spark: SparkSession, data_dir: str, share: float = 0.002
) -> DataFrame:
    """Find each month's heavy-hitter IPs by share of failures, without counting every IP."""
    return sketches.find_heavy_hitter_ips(read_logs(spark, data_dir), share)


def attack_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group IP addresses into campaigns by the accounts they targeted without ever logging in."""
    return links.find_attack_campaigns(read_logs(spark, data_dir))


def attack_core(spark: SparkSession, data_dir: str, min_links: int = 3) -> DataFrame:
    """Find coordinated attacks as the k-core of the IP-account failure graph, with k = ``min_links``."""
    return links.find_attack_core(read_logs(spark, data_dir), min_links)


def similar_attack_addresses(
    spark: SparkSession,
    data_dir: str,
    min_targets: int = 5,
    min_similarity: float = 0.5,
) -> DataFrame:
    """Find pairs of IP addresses that target similar sets of accounts."""
    return similarity.similar_attack_addresses(
        read_logs(spark, data_dir), min_targets, min_similarity
    )


def risk_propagation(
    spark: SparkSession, data_dir: str, iterations: int = 10, damping: float = 0.85
) -> DataFrame:
    """Score each account by propagating risk from locked accounts through shared IP addresses."""
    return links.propagate_risk(
        users(spark, data_dir), read_logs(spark, data_dir), iterations, damping
    )
