"""Predicates and aggregates for account state and login outcomes. The predicates never evaluate to null."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from gatebook.functions.times import time_literal

LOG_ORDER = ("attempted_at", "log_id")
"""Sort key for login attempts. Ids alone are not enough, because rows can arrive late."""


def flag(column: str) -> Column:
    """Return the boolean ``column``, treating null as false."""
    return col(column).eqNullSafe(True)


def is_expired(as_of: datetime) -> Column:
    """Return whether the account has expired. An account with a null ``valid_to`` never expires."""
    return (col("valid_to") <= time_literal(as_of)).eqNullSafe(True)


def has_valid_token(as_of: datetime) -> Column:
    """Return whether the account has an unexpired verification token. A token with a null expiry is invalid."""
    unexpired = (col("verification_token_expiry") > time_literal(as_of)).eqNullSafe(
        True
    )
    return col("verification_token").isNotNull() & unexpired


def succeeded() -> Column:
    """Return whether the login attempt succeeded."""
    return col("is_success")


def failed() -> Column:
    """Return whether the login attempt failed."""
    return ~col("is_success")


def outcome_counts() -> list[Column]:
    """Return the ``attempts``, ``successes`` and ``failures`` aggregates over log rows."""
    return [
        count("*").alias("attempts"),
        count_if(succeeded()).alias("successes"),
        count_if(failed()).alias("failures"),
    ]


def sum_outcome_counts() -> list[Column]:
    """Return aggregates that roll up :func:`outcome_counts` to a coarser grain."""
    return [
        F.sum(column).alias(column) for column in ("attempts", "successes", "failures")
    ]
