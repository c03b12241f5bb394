"""Anomaly scoring of successful logins against each account's history."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count_if,
    greatest,
    hour,
    least,
    lit,
    log2,
    try_divide,
    zeroifnull,
)

from gatebook.functions.states import succeeded
from gatebook.functions.times import epoch_micros, to_micros
from gatebook.models.history import with_history
from gatebook.plans.ordered import running_count, running_max, running_min

DAY_PART_HOURS = 3

# Smoothing prior: pseudo-logins, PRIOR_GAP apart, that follow the global hour distribution and the account's own IPs.
PRIOR_LOGINS = 4
PRIOR_GAP = timedelta(days=1)

_DAY_PARTS = 24 // DAY_PART_HOURS
_MIN_GAP_MICROS = to_micros(timedelta(hours=1))


def login_anomaly_scores(logs: DataFrame, users: DataFrame) -> DataFrame:
    """Return each successful login's hour, address and pace surprisal in bits, and their sum as ``anomaly_score``.

    An account's baseline uses only its prior successful logins, so an intruder's later logins cannot make the first
    look normal. An account's first login is treated as coming from a new address and has zero pace surprisal.

    * Hour: the share of the account's logins in this time-of-day bucket, smoothed towards the global share.
    * Address: the share of its logins from this IP address. A new address scores higher after more prior logins.
    * Pace: how far the time since its last login falls in either tail, given its login rate since creation.
      Logins are bursty, so the distribution is heavy-tailed: one gap in ``n + 1`` is at least ``n`` times the typical gap.
    """
    day_part = (hour("attempted_at") / DAY_PART_HOURS).cast("int")
    successes = (
        logs.filter(succeeded())
        .drop("email", "is_success")
        .withColumn("day_part", day_part)
    )
    global_counts = successes.agg(
        *(count_if(col("day_part") == part) + 1 for part in range(_DAY_PARTS))
    ).first()
    global_share = lit([count / sum(global_counts) for count in global_counts])[
        col("day_part")
    ]
    history = with_history(
        successes,
        users.select("user_id", "created_at"),
        {
            "account": ["user_id"],
            "part": ["user_id", "day_part"],
            "device": ["user_id", "ip_address"],
        },
        logins=running_count(),
        last=running_max(col("at")),
        first=running_min(col("at")),
    )
    login_count = col("account_logins")
    account_age = col("account_last") - least(
        epoch_micros("created_at"), "account_first"
    )
    gap = col("at") - col("account_last") + _MIN_GAP_MICROS
    smoothed_count = login_count.cast("double") + PRIOR_LOGINS
    gap_ratio = (
        gap
        * smoothed_count
        / (
            account_age
            + login_count * float(_MIN_GAP_MICROS)
            + PRIOR_LOGINS * to_micros(PRIOR_GAP)
        )
    )
    smoothed_address_count = (
        zeroifnull(try_divide("device_logins", login_count)) * smoothed_count
    )
    short_gap_bits = log2(1 + 1 / gap_ratio)
    long_gap_bits = log2(1 + gap_ratio)
    surprisals = {
        "hour_surprise": log2(
            smoothed_count / (col("part_logins") + PRIOR_LOGINS * global_share)
        ),
        "address_surprise": log2((smoothed_count + 1) / (smoothed_address_count + 1)),
        "pace_surprise": zeroifnull(greatest(short_gap_bits, long_gap_bits) - 1),
    }
    return (
        history.withColumns(surprisals)
        .select("log_id", "user_id", "ip_address", "attempted_at", *surprisals)
        .withColumn("anomaly_score", sum(col(name) for name in surprisals))
    )
