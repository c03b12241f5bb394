"""Detect repeated login failures on an account within a sliding time window.

Each window looks back from a failure, with both bounds inclusive. The count includes the failure itself and all
failures with the same timestamp. A successful login does not reset it.
"""

from collections.abc import Mapping, Sequence
from datetime import timedelta
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    inline,
    least,
    lit,
    struct,
    when,
    zeroifnull,
)

from gatebook.functions.states import LOG_ORDER, failed, succeeded
from gatebook.functions.times import epoch_micros, to_micros
from gatebook.plans.frames import union_all
from gatebook.plans.joins import lookup_join
from gatebook.plans.ordered import lead, prefix_scan
from gatebook.plans.scratch import materialize
from gatebook.plans.spans import count_covering_intervals, count_in_windows


def detect_lockouts(
    logs: DataFrame,
    threshold: int,
    window: timedelta,
    keys: Sequence[str] = ("user_id",),
) -> DataFrame:
    """Return each failure at which its account, or other ``keys``, has at least ``threshold`` failures within ``window``."""
    failure_counts = _count_failures_in_windows(
        logs, keys, {"failures_in_window": window}
    )
    return failure_counts.filter(col("failures_in_window") >= threshold)


def _count_failures_in_windows(
    logs: DataFrame, keys: Sequence[str], windows: Mapping[str, timedelta]
) -> DataFrame:
    """Count failures per window in one scan of the log. Sampling and counting use a materialized projection."""
    failures = materialize(
        logs.filter(failed()).select(*keys, "log_id", "attempted_at")
    )
    window_micros = {name: to_micros(window) for name, window in windows.items()}
    return count_in_windows(failures, epoch_micros("attempted_at"), keys, window_micros)


def lockout_policy_comparison(
    logs: DataFrame, thresholds: Sequence[int], window_minutes: Sequence[int]
) -> DataFrame:
    """Backtest each threshold and window combination, reporting ``triggers``, ``locked_users`` and ``later_successes``.

    ``later_successes`` is a policy's cost: the successful logins it would have blocked after an account's first trigger.
    All policies share one pass over the failures and one over the successes.
    """
    policies = list(product(thresholds, window_minutes))
    windows = {
        f"within_{minutes}": timedelta(minutes=minutes) for minutes in window_minutes
    }
    failure_counts = _count_failures_in_windows(logs, ["user_id"], windows)
    trigger_conditions = [
        col(f"within_{minutes}") >= threshold for threshold, minutes in policies
    ]
    accounts = materialize(
        failure_counts.filter(col(f"within_{max(window_minutes)}") >= min(thresholds))
        .groupBy("user_id")
        .agg(
            array(*(count_if(condition) for condition in trigger_conditions)).alias(
                "triggers"
            ),
            array(
                *(
                    F.min(when(condition, col("attempted_at")))
                    for condition in trigger_conditions
                )
            ).alias("locked_at"),
        )
    )
    successes = logs.filter(succeeded()).select("user_id", "attempted_at")
    locked_user_successes = lookup_join(
        successes, accounts.select("user_id", "locked_at"), "user_id", "inner"
    )
    policy_metrics = [
        struct(
            lit(threshold).alias("threshold"),
            lit(minutes).alias("window_minutes"),
            zeroifnull(F.sum(col("triggers")[index])).alias("triggers"),
            count_if(col("triggers")[index] > 0).alias("locked_users"),
            count_if(col("attempted_at") > col("locked_at")[index]).alias(
                "later_successes"
            ),
        )
        for index, (threshold, minutes) in enumerate(policies)
    ]
    return (
        union_all([accounts, locked_user_successes])
        .agg(array(*policy_metrics).alias("lines"))
        .select(inline("lines"))
    )


def detect_distributed_guessing(
    logs: DataFrame, min_distinct_ips: int, window: timedelta
) -> DataFrame:
    """Return each failure at which its account has failures from at least ``min_distinct_ips`` IPs within ``window``.

    Each failure opens an interval that lasts until the window ends or the same IP fails on the account again. An IP's
    intervals never overlap, so counting the intervals that cover a timestamp gives the exact distinct IP count.
    """
    projected = materialize(
        logs.filter(failed()).select("log_id", "user_id", "attempted_at", "ip_address")
    )
    failures = projected.withColumn("start", epoch_micros("attempted_at"))
    with_next_failure = prefix_scan(
        failures, ["user_id", "ip_address"], LOG_ORDER, again=lead(col("start"))
    )
    window_end = col("start") + to_micros(window) + 1
    interval_ends = {
        "failures_in_window": window_end,
        "distinct_ips": least(window_end, "again"),
    }
    intervals = (
        materialize(with_next_failure.select("user_id", "log_id", "start", "again"))
        .withColumns(interval_ends)
        .drop("again")
    )
    points = failures.select("log_id", "user_id", "attempted_at")
    window_counts = count_covering_intervals(
        points,
        epoch_micros("attempted_at"),
        intervals,
        ["user_id"],
        list(interval_ends),
    )
    return window_counts.filter(col("distinct_ips") >= min_distinct_ips)


def get_first_successful_logins(logs: DataFrame) -> DataFrame:
    """Return ``(log_id, user_id, ip_address, attempted_at)`` for the first successful login per account and IP."""
    first_logins = (
        logs.filter(succeeded())
        .groupBy("user_id", "ip_address")
        .agg(F.min(struct(*LOG_ORDER)).alias("first"))
    )
    return first_logins.select(
        "first.log_id", "user_id", "ip_address", "first.attempted_at"
    )


def detect_takeover_suspects(
    logs: DataFrame, changes: DataFrame, min_failures: int, window: timedelta
) -> DataFrame:
    """Return first successful logins from an IP that follow at least ``min_failures`` failures on the account.

    ``failures_before`` counts failures in ``[t - window, t)`` from any IP. ``changes_after`` counts
    contact changes in ``[t, t + window]``, which an attacker makes to retain control of the account.
    """
    attempt_micros = epoch_micros("attempted_at")
    window_end = col("start") + to_micros(window)
    failures = logs.filter(failed()).select(
        "user_id", "log_id", (attempt_micros + 1).alias("start")
    )
    contact_changes = (
        changes.dropna(subset=["user_id", "changed_at"])
        .select(
            "user_id",
            "change_id",
            (epoch_micros("changed_at") - to_micros(window)).alias("start"),
        )
        .distinct()
    )
    intervals = union_all(
        [
            failures.withColumn("failures_before", window_end),
            materialize(contact_changes).withColumn("changes_after", window_end + 1),
        ]
    )
    first_logins = materialize(get_first_successful_logins(logs))
    window_counts = count_covering_intervals(
        first_logins,
        attempt_micros,
        intervals,
        ["user_id"],
        ["failures_before", "changes_after"],
    )
    return window_counts.filter(col("failures_before") >= min_failures)
