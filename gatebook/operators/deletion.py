"""Account deletion with ON DELETE RESTRICT semantics: accounts referenced by the login log are retained."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, lit, when

from gatebook.functions.times import time_literal
from gatebook.plans.joins import with_match_flag


def classify_deletions(
    users: DataFrame, logs: DataFrame, requests: DataFrame
) -> DataFrame:
    """Add ``outcome`` to ``users``: ``deleted``, ``blocked`` by a login attempt, or ``kept`` if not requested."""
    referenced_ids = logs.select("user_id", lit(True).alias("_referenced")).distinct()
    accounts = users.join(referenced_ids, "user_id", "left")
    return _with_outcome(accounts, requests, col("_referenced")).drop("_referenced")


def restrict_delete(
    users: DataFrame, logs: DataFrame, requests: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Delete the requested accounts and return ``(remaining, blocked)``. ``remaining`` includes blocked accounts."""
    outcomes = classify_deletions(users, logs, requests)
    remaining = outcomes.filter(col("outcome") != "deleted")
    return remaining.drop("outcome"), remaining.filter(
        col("outcome") == "blocked"
    ).drop("outcome")


def compute_purge_outcomes(
    users: DataFrame, logs: DataFrame, requests: DataFrame, cutoff: datetime
) -> DataFrame:
    """Return ``(user_id, purged_rows, remaining_rows, outcome)`` assuming attempts before ``cutoff`` are purged first."""
    is_purged = col("attempted_at") < time_literal(cutoff)
    counts = logs.groupBy("user_id").agg(
        count_if(is_purged).alias("purged_rows"),
        count_if(~is_purged).alias("remaining_rows"),
    )
    accounts = users.select("user_id").join(counts, "user_id", "left").fillna(0)
    return _with_outcome(accounts, requests, col("remaining_rows") > 0)


def _with_outcome(
    accounts: DataFrame, requests: DataFrame, is_referenced: Column
) -> DataFrame:
    flagged = with_match_flag(
        accounts, requests.select("user_id").distinct(), "user_id", "_requested"
    )
    outcome = (
        when(~col("_requested"), "kept")
        .when(is_referenced, "blocked")
        .otherwise("deleted")
    )
    return flagged.withColumn("outcome", outcome).drop("_requested")
