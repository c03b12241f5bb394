"""Reports on the account table. Password hashes and salts are never exposed."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    grouping,
    inline,
    length,
    lit,
    struct,
    when,
)

from gatebook.functions.states import flag, is_expired
from gatebook.functions.times import truncate_to_date, truncate_to_month
from gatebook.operators.constraints import find_duplicate_keys
from gatebook.plans.frames import explode_labels, union_all
from gatebook.plans.joins import lookup_join
from gatebook.plans.ordered import running_sum, prefix_scan
from gatebook.plans.scratch import materialize

HASH_LENGTH = 128


def account_status(users: DataFrame, as_of: datetime) -> DataFrame:
    """Return ``(user_id, status, days_left)``. Status precedence: locked, expired, unverified, inactive, active."""
    status = (
        when(flag("is_locked_out"), "locked")
        .when(is_expired(as_of), "expired")
        .when(~flag("is_verified"), "unverified")
        .when(~flag("is_active"), "inactive")
        .otherwise("active")
    )
    days_left = datediff(truncate_to_date("valid_to"), lit(as_of.date()))
    return users.select("user_id", status.alias("status"), days_left.alias("days_left"))


def state_conflicts(users: DataFrame) -> DataFrame:
    """Return ``(user_id, conflict)`` for inconsistent account states not covered by a declared constraint."""
    has_token = col("verification_token").isNotNull()
    conflicts = {
        "active_unverified": flag("is_active") & ~flag("is_verified"),
        "verified_with_token": flag("is_verified") & has_token,
        "token_without_expiry": has_token & col("verification_token_expiry").isNull(),
        "updated_before_created": col("updated_at") < col("created_at"),
    }
    return explode_labels(users, ["user_id"], "conflict", conflicts)


def credential_audit(users: DataFrame, hash_length: int = HASH_LENGTH) -> DataFrame:
    """Return ``(user_id, finding)`` for duplicate salts, duplicate hashes and hashes of unexpected length."""

    def find_duplicates(column: str) -> DataFrame:
        keyed = users.select("user_id", col(column).alias("key"))
        return lookup_join(keyed, find_duplicate_keys(keyed), "key", "left_semi")

    findings = {
        "shared_salt": find_duplicates("salt"),
        "shared_hash": find_duplicates("password_hash"),
        "unexpected_hash_length": users.filter(length("password_hash") != hash_length),
    }
    return union_all(
        df.select("user_id", lit(name).alias("finding"))
        for name, df in findings.items()
    )


def geo_rollup(users: DataFrame) -> DataFrame:
    """Count accounts by ``city``, ``country`` and ``total``. ``level`` distinguishes subtotals from null locations."""
    counts = [
        count("*").alias("users"),
        count_if("is_verified").alias("verified"),
        count_if("is_active").alias("active"),
    ]
    level = when(grouping("city") == 0, "city").otherwise("country").alias("level")
    by_location = users.groupingSets(
        [["country", "city"], ["country"]], "country", "city"
    ).agg(level, *counts)
    # A rollup returns no total row for an empty table; a global aggregate always returns one.
    return union_all([by_location, users.agg(lit("total").alias("level"), *counts)])


def signup_cohorts(users: DataFrame, as_of: datetime) -> DataFrame:
    """Count accounts by signup month and role, with each state counted independently."""
    return users.groupBy(
        truncate_to_month("created_at").alias("cohort_month"), "role"
    ).agg(
        count("*").alias("users"),
        count_if("is_verified").alias("verified"),
        count_if("is_active").alias("active"),
        count_if("is_locked_out").alias("locked"),
        count_if(is_expired(as_of)).alias("expired"),
    )


def valid_accounts_daily(users: DataFrame) -> DataFrame:
    """Count accounts ``created``, ``expired`` and ``valid_at_close`` per date.

    Covers every date with a creation or an expiry, including future dates.
    """
    valid_intervals = users.filter(
        col("created_at") <= coalesce("valid_to", "created_at")
    )
    events = [
        struct(
            truncate_to_date(column).alias("calendar_date"),
            lit(is_start).alias("begins"),
        )
        for column, is_start in (("created_at", True), ("valid_to", False))
    ]
    daily = (
        valid_intervals.select(inline(array(*events)))
        .dropna(subset="calendar_date")
        .groupBy("calendar_date")
        .agg(
            count_if("begins").alias("created"),
            count_if(~col("begins")).alias("expired"),
        )
    )
    running_total = running_sum(col("created") - col("expired"))
    return prefix_scan(
        materialize(daily), [], ["calendar_date"], valid_at_close=running_total
    )
