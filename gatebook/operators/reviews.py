"""Access reviews that compare account state with actual usage to find accounts that need action."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lit,
    struct,
    when,
)

from gatebook.functions.states import (
    LOG_ORDER,
    failed,
    flag,
    outcome_counts,
    succeeded,
    sum_outcome_counts,
)
from gatebook.functions.text import concat_matching_labels, parse_text, normalize_text
from gatebook.functions.times import in_period, time_literal, truncate_to_week
from gatebook.plans.joins import lookup_join, with_skewed_match_flag
from gatebook.plans.scratch import materialize
from gatebook.schema import ADMIN_ROLE, Kind


def find_attempts_outside_validity(users: DataFrame, logs: DataFrame) -> DataFrame:
    """Return attempts outside ``[created_at, valid_to)``, labelled ``before_creation`` or ``after_expiry``."""
    attempted_at = col("attempted_at")
    reason = when(attempted_at < col("created_at"), "before_creation").when(
        attempted_at >= col("valid_to"), "after_expiry"
    )
    joined = lookup_join(
        logs, users.select("user_id", "created_at", "valid_to"), "user_id", "inner"
    )
    return joined.select(
        "log_id", "user_id", "is_success", reason.alias("reason")
    ).dropna(subset="reason")


def dormant_accounts(
    users: DataFrame, logs: DataFrame, idle: timedelta, as_of: datetime
) -> DataFrame:
    """Return ``(user_id, email)`` for active accounts with no successful login in ``[as_of - idle, as_of)``."""
    recent_logins = logs.filter(
        succeeded() & in_period("attempted_at", as_of - idle, as_of)
    ).select("user_id")
    return (
        users.filter("is_active")
        .select("user_id", "email")
        .join(recent_logins.distinct(), "user_id", "left_anti")
    )


def audit_admin_access(
    users: DataFrame, logs: DataFrame, role: str = ADMIN_ROLE
) -> DataFrame:
    """Summarize outcomes, logins after expiry, IP addresses and the last success for each account with ``role``.

    ``shared_ips`` counts the IPs from which both this account and another one logged in successfully.
    """
    # Materialize so Spark knows how small this table is and can broadcast it instead of shuffling the log.
    admins = materialize(
        users.filter(col("role") == role).select("user_id", "valid_to")
    )
    is_success_after_expiry = succeeded() & (col("attempted_at") >= col("valid_to"))
    usage_by_ip = (
        lookup_join(logs, admins, "user_id", "inner")
        .groupBy("user_id", "ip_address")
        .agg(
            *outcome_counts(),
            count_if(is_success_after_expiry).alias("late"),
            F.max(when(succeeded(), struct(*LOG_ORDER, "ip_address"))).alias("last"),
        )
    )
    shared_ips = (
        logs.filter(succeeded())
        .groupBy("ip_address")
        .agg((F.min("user_id") < F.max("user_id")).alias("shared"))
        .filter("shared")
    )
    has_success = col("successes") > 0
    usage = (
        lookup_join(usage_by_ip, shared_ips, "ip_address")
        .groupBy("user_id")
        .agg(
            *sum_outcome_counts(),
            F.sum("late").alias("successes_after_expiry"),
            count_if(has_success).alias("success_ips"),
            count_if(has_success & col("shared")).alias("shared_ips"),
            F.max("last")["attempted_at"].alias("last_success_at"),
            F.max("last")["ip_address"].alias("last_success_ip"),
        )
    )
    return admins.join(usage, "user_id", "left").drop("valid_to", "attempts").fillna(0)


def find_ineligible_logins(users: DataFrame, logs: DataFrame) -> DataFrame:
    """Count successful logins by accounts that were ``locked``, ``inactive`` or ``unverified``.

    Only logins after ``updated_at`` count, because the account's state may have been different before then; a null
    ``updated_at`` is treated as oldest. Each row indicates a check that the front end failed to enforce.
    """
    state_conditions = {
        "locked": flag("is_locked_out"),
        "inactive": ~flag("is_active"),
        "unverified": ~flag("is_verified"),
    }
    ineligible_users = users.select(
        "user_id",
        "updated_at",
        concat_matching_labels(state_conditions).alias("states"),
    ).filter(col("states") != "")
    return (
        lookup_join(logs.filter(succeeded()), ineligible_users, "user_id", "inner")
        .filter(col("updated_at").isNull() | (col("attempted_at") > col("updated_at")))
        .groupBy("user_id", "states")
        .agg(
            count("*").alias("successes"),
            F.max("attempted_at").alias("last_success_at"),
        )
    )


def find_expiring_accounts(
    users: DataFrame, logs: DataFrame, notice_period: timedelta, as_of: datetime
) -> DataFrame:
    """Return active accounts expiring within ``notice_period``, with success counts for that span before ``as_of``."""
    expires_soon = (col("valid_to") > time_literal(as_of)) & (
        col("valid_to") <= time_literal(as_of + notice_period)
    )
    recent_successes = (
        logs.filter(
            succeeded() & in_period("attempted_at", as_of - notice_period, as_of)
        )
        .groupBy("user_id")
        .agg(count("*").alias("recent_successes"))
    )
    expiring_users = users.filter(flag("is_active") & expires_soon).select(
        "user_id", "email", "valid_to"
    )
    return expiring_users.join(recent_successes, "user_id", "left").fillna(0)


def unlock_candidates(
    users: DataFrame, logs: DataFrame, quiet: timedelta, as_of: datetime
) -> DataFrame:
    """Return ``(user_id, email)`` for locked accounts with no failed login in ``[as_of - quiet, as_of)``."""
    recent_failures = logs.filter(
        failed() & in_period("attempted_at", as_of - quiet, as_of)
    ).select("user_id")
    return (
        users.filter("is_locked_out")
        .select("user_id", "email")
        .join(recent_failures.distinct(), "user_id", "left_anti")
    )


def summarize_token_submissions(users: DataFrame, submissions: DataFrame) -> DataFrame:
    """Count verification token submissions by week and outcome, checked against the currently stored tokens.

    Many ``too_late`` submissions suggest the token lifetime is too short; ``other_account`` means a leaked or shared
    link. Verification consumes the token, so a well-formed token submitted for a verified account with no stored
    token is ``already_verified``.
    """
    stored_token = normalize_text("verification_token").alias("held")
    user_tokens = users.select(
        "user_id", "is_verified", stored_token, "verification_token_expiry"
    )
    attempts = submissions.withColumn("token", normalize_text("token"))
    attempts = lookup_join(
        attempts, user_tokens.withColumn("known", lit(True)), "user_id"
    )
    is_own_token = col("token") == col("held")
    is_already_verified = (
        flag("is_verified")
        & col("held").isNull()
        & parse_text("token", Kind.TOKEN).isNotNull()
    )
    outcome = (
        when(
            col("user_id").isNull()
            | col("token").isNull()
            | col("submitted_at").isNull(),
            "incomplete",
        )
        .when(~flag("known"), "unknown_account")
        .when(
            is_own_token & (col("submitted_at") < col("verification_token_expiry")),
            "in_time",
        )
        .when(is_own_token, "too_late")
        .when(col("is_held"), "other_account")
        .when(is_already_verified, "already_verified")
        .otherwise("unknown_token")
    )
    return (
        with_skewed_match_flag(
            attempts,
            user_tokens.select(col("held").alias("token")).distinct(),
            "token",
            "is_held",
        )
        .groupBy(
            truncate_to_week("submitted_at").alias("week_start"),
            outcome.alias("outcome"),
        )
        .agg(
            count("*").alias("submissions"),
            count_distinct("user_id").alias("distinct_users"),
        )
    )
