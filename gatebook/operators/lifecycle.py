"""Account verification, token maintenance, expiry and lockout. Each is idempotent and returns the updated accounts."""

from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, when

from gatebook.functions.states import failed, flag, has_valid_token, is_expired
from gatebook.functions.text import concat_matching_labels, normalize_text
from gatebook.functions.times import time_literal
from gatebook.plans.joins import lookup_join

STATE_COLUMNS = (
    "user_id",
    "is_verified",
    "verification_token",
    "verification_token_expiry",
    "is_active",
    "is_locked_out",
    "updated_at",
    "valid_to",
)
"""The columns these operators read or update. Other columns pass through and do not need to be shuffled."""


class _ConditionalUpdate(NamedTuple):
    """An update that sets ``values`` on rows matching ``where``. All expressions use the pre-update row."""

    where: Column
    values: dict[str, Column | bool | None]

    def apply(self, users: DataFrame, updated_at: Column) -> DataFrame:
        values = {**self.values, "updated_at": updated_at}
        return users.withColumns(
            {
                name: when(self.where, value).otherwise(col(name))
                for name, value in values.items()
            }
        )


_CLEARED_TOKEN_VALUES = {"verification_token": None, "verification_token_expiry": None}


def _build_verification_update() -> _ConditionalUpdate:
    return _ConditionalUpdate(
        col("_verified_at").isNotNull(),
        {"is_verified": True, "is_active": True, **_CLEARED_TOKEN_VALUES},
    )


def _build_token_cleanup_update(as_of: datetime) -> _ConditionalUpdate:
    return _ConditionalUpdate(
        col("verification_token").isNotNull() & ~has_valid_token(as_of),
        _CLEARED_TOKEN_VALUES,
    )


def _build_expiry_update(as_of: datetime) -> _ConditionalUpdate:
    return _ConditionalUpdate(
        flag("is_active") & is_expired(as_of), {"is_active": False}
    )


def _build_lockout_update() -> _ConditionalUpdate:
    return _ConditionalUpdate(
        flag("_triggered") & ~flag("is_locked_out"), {"is_locked_out": True}
    )


def issue_tokens(
    users: DataFrame, token: Column, ttl: timedelta, as_of: datetime
) -> DataFrame:
    """Assign ``token`` to each unverified account without a valid token, and add ``token_issued``.

    The caller supplies the token expression; :func:`gatebook.functions.keyed.random_tokens` is a secure choice.
    """
    token_update = _ConditionalUpdate(
        col("token_issued"),
        {
            "verification_token": token,
            "verification_token_expiry": time_literal(as_of + ttl),
        },
    )
    flagged = users.withColumn(
        "token_issued", ~flag("is_verified") & ~has_valid_token(as_of)
    )
    return token_update.apply(flagged, time_literal(as_of))


def verify_accounts(users: DataFrame, submissions: DataFrame) -> DataFrame:
    """Verify and activate accounts that submitted their own token before it expired, and clear the token.

    ``updated_at`` advances to the time of the first valid submission and never decreases.
    """
    verified = _build_verification_update().apply(
        _with_verified_at(users, submissions), greatest("updated_at", "_verified_at")
    )
    return verified.select(users.columns)


def clear_expired_tokens(users: DataFrame, as_of: datetime) -> DataFrame:
    """Clear tokens that are no longer valid, along with their expiry timestamps."""
    return _build_token_cleanup_update(as_of).apply(users, time_literal(as_of))


def expire_accounts(users: DataFrame, as_of: datetime) -> DataFrame:
    """Deactivate active accounts that have expired."""
    return _build_expiry_update(as_of).apply(users, time_literal(as_of))


def apply_lockouts(users: DataFrame, lockouts: DataFrame, as_of: datetime) -> DataFrame:
    """Lock accounts that have a row in ``lockouts`` at or before ``as_of``. Never unlocks an account."""
    return (
        _build_lockout_update()
        .apply(_with_lockout_trigger(users, lockouts, as_of), time_literal(as_of))
        .select(users.columns)
    )


def find_unlock_candidates(
    users: DataFrame, logs: DataFrame, cooldown: timedelta, as_of: datetime
) -> DataFrame:
    """Return ``(user_id, released_at)`` for locked accounts with no failed login in ``[as_of - cooldown, as_of]``."""
    is_recent = col("attempted_at").between(
        time_literal(as_of - cooldown), time_literal(as_of)
    )
    recently_failed = logs.filter(failed() & is_recent).select("user_id").distinct()
    locked = users.filter("is_locked_out").select(
        "user_id", time_literal(as_of).alias("released_at")
    )
    return locked.join(recently_failed, "user_id", "left_anti")


def filter_attempts_since_unlock(logs: DataFrame, unlocks: DataFrame) -> DataFrame:
    """Return attempts after each account's latest unlock, adding its time as ``released_at`` (null if never unlocked)."""
    latest_unlocks = unlocks.groupBy("user_id").agg(
        F.max("released_at").alias("released_at")
    )
    return lookup_join(logs, latest_unlocks, "user_id").filter(
        ~(col("attempted_at") <= col("released_at")).eqNullSafe(True)
    )


def maintain_accounts(
    users: DataFrame, submissions: DataFrame, lockouts: DataFrame, as_of: datetime
) -> DataFrame:
    """Apply verification, token cleanup, expiry and lockout in one pass, each on the previous step's output.

    Adds ``actions``, listing the steps that changed the account. Events after ``as_of`` are deferred to a later run.
    """
    as_of_time = time_literal(as_of)
    steps = {
        "verify": _build_verification_update(),
        "clear": _build_token_cleanup_update(as_of),
        "expire": _build_expiry_update(as_of),
        "lock": _build_lockout_update(),
    }
    accounts = _with_verified_at(
        users, submissions.filter(col("submitted_at") <= as_of_time)
    )
    accounts = _with_lockout_trigger(accounts, lockouts, as_of)
    for name, step in steps.items():
        accounts = step.apply(
            accounts.withColumn(f"_did_{name}", step.where), as_of_time
        )
    actions = concat_matching_labels({name: col(f"_did_{name}") for name in steps})
    return accounts.select(*users.columns, actions.alias("actions"))


def _with_verified_at(users: DataFrame, submissions: DataFrame) -> DataFrame:
    unverified = users.filter(~flag("is_verified")).select(
        "user_id",
        normalize_text("verification_token").alias("token"),
        "verification_token_expiry",
    )
    first_submissions = submissions.groupBy(
        "user_id", normalize_text("token").alias("token")
    ).agg(F.min("submitted_at").alias("_verified_at"))
    valid_submissions = lookup_join(
        first_submissions, unverified, ["user_id", "token"], "inner"
    ).filter(col("_verified_at") < col("verification_token_expiry"))
    return users.join(
        valid_submissions.select("user_id", "_verified_at"), "user_id", "left"
    )


def _with_lockout_trigger(
    users: DataFrame, lockouts: DataFrame, as_of: datetime
) -> DataFrame:
    effective_lockouts = lockouts.filter(col("attempted_at") <= time_literal(as_of))
    return users.join(
        effective_lockouts.select("user_id", lit(True).alias("_triggered")).distinct(),
        "user_id",
        "left",
    )
