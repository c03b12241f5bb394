"""Engagement analytics: active accounts, cohort retention, signup funnels and account timelines."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    explode,
    get,
    lag,
    lead,
    least,
    lit,
    months_between,
    sequence,
    when,
)

from gatebook.functions.states import (
    flag,
    outcome_counts,
    succeeded,
    sum_outcome_counts,
)
from gatebook.functions.times import (
    MICROS_PER_SECOND,
    truncate_to_date,
    micros_between,
    truncate_to_month,
    truncate_to_week,
)
from gatebook.operators.contacts import change_version, filter_well_formed_changes
from gatebook.plans.frames import union_all
from gatebook.plans.joins import lookup_join
from gatebook.plans.ordered import running_count, running_max, prefix_scan
from gatebook.plans.scratch import materialize

ACTIVITY_WINDOW_DAYS = (1, 7, 30)

# Timeline event types, in tie-breaking order.
EVENT_TYPES = (
    "created",
    "token_submitted",
    "login_failed",
    "login_succeeded",
    "profile_changed",
    "deletion_requested",
)


def count_daily_active_accounts(logs: DataFrame) -> DataFrame:
    """Return exact daily counts of first-time accounts and accounts that logged in within the last 1, 7 and 30 days.

    Each active day covers the dates until the account's next active day, so no account is double-counted. Intervals
    with the same start and length are pre-aggregated before being exploded into the dates they cover.
    """
    max_window_days = max(ACTIVITY_WINDOW_DAYS)
    successes = logs.filter(succeeded()).select(
        "user_id", truncate_to_date("attempted_at").alias("day")
    )
    # Each window partition has at most one row per calendar day, even for high-volume accounts.
    account_window = Window.partitionBy("user_id").orderBy("day")
    interval_days = least(
        datediff(lead("day").over(account_window), "day"), lit(max_window_days)
    )
    interval_counts = (
        successes.distinct()
        .select(
            "day",
            interval_days.alias("days"),
            lag("day").over(account_window).isNull().alias("is_first"),
        )
        .groupBy("day", "days", "is_first")
        .count()
    )
    age = col("age")
    conditions = {"first_time": col("is_first") & (age == 0)}
    conditions.update(
        {
            f"active_{window_days}d": age < window_days
            for window_days in ACTIVITY_WINDOW_DAYS
        }
    )
    return (
        interval_counts.withColumn("age", explode(sequence(lit(0), col("days") - 1)))
        .groupBy(date_add("day", age).alias("activity_date"))
        .agg(
            *(
                F.sum(when(condition, col("count")).otherwise(0)).alias(name)
                for name, condition in conditions.items()
            )
        )
        .filter(col("activity_date") <= successes.agg(F.max("day")).scalar())
    )


def compute_cohort_retention(users: DataFrame, logs: DataFrame) -> DataFrame:
    """Return the fraction of each monthly signup cohort that logs in ``month_offset`` calendar months later."""
    cohort_month = truncate_to_month("created_at")
    month_offset = months_between("month", cohort_month).cast("int")
    cohort_sizes = users.groupBy(cohort_month.alias("cohort_month")).agg(
        count("*").alias("cohort_users")
    )
    active_months = (
        logs.filter(succeeded())
        .groupBy("user_id", truncate_to_month("attempted_at").alias("month"))
        .agg(F.max("attempted_at").alias("last_at"))
    )
    return (
        lookup_join(
            active_months, users.select("user_id", "created_at"), "user_id", "inner"
        )
        .filter(col("last_at") >= col("created_at"))
        .groupBy(cohort_month.alias("cohort_month"), month_offset.alias("month_offset"))
        .agg(count("*").alias("retained_users"))
        .join(cohort_sizes, "cohort_month")
        .select("cohort_month", "month_offset", "cohort_users", "retained_users")
        .withColumn("retention", col("retained_users") / col("cohort_users"))
    )


def build_signup_funnel(users: DataFrame, logs: DataFrame) -> DataFrame:
    """Count the accounts per signup week that were ``verified``, ``logged_in`` and ``returned`` on a later date.

    ``median_wait_seconds`` is the exact median time to first login. It is computed by rank, because Spark's
    exact percentile would collect a whole week's values in one task.
    """
    verified = users.filter("is_verified").select("user_id", "created_at")
    login_times = (
        lookup_join(logs.filter(succeeded()), verified, "user_id", "inner")
        .filter(col("attempted_at") >= col("created_at"))
        .groupBy("user_id")
        .agg(
            F.min("attempted_at").alias("first_at"),
            F.max("attempted_at").alias("last_at"),
        )
    )
    accounts = materialize(
        users.dropna(subset="created_at")
        .join(login_times, "user_id", "left")
        .select(
            truncate_to_week("created_at").alias("signup_week"),
            "user_id",
            "is_verified",
            micros_between(col("created_at"), col("first_at")).alias("wait"),
            (truncate_to_date("last_at") > truncate_to_date("first_at")).alias(
                "came_back"
            ),
        )
    )
    stage_counts = accounts.groupBy("signup_week").agg(
        count("*").alias("users"),
        count_if("is_verified").alias("verified"),
        count("wait").alias("logged_in"),
        count_if("came_back").alias("returned"),
    )
    ranked = prefix_scan(
        accounts.dropna(subset="wait"),
        ["signup_week"],
        ["wait", "user_id"],
        rank=running_count(),
    )
    is_median_rank = (2 * col("rank") - col("logged_in")).between(0, 2)
    # Safe to broadcast: one row per calendar week, regardless of the number of accounts.
    weekly_counts = broadcast(stage_counts.select("signup_week", "logged_in"))
    medians = (
        ranked.join(weekly_counts, "signup_week")
        .filter(is_median_rank)
        .groupBy("signup_week")
        .agg((avg("wait") / MICROS_PER_SECOND).alias("median_wait_seconds"))
    )
    return stage_counts.join(medians, "signup_week", "left")


def count_logins_by_country_as_of(
    users: DataFrame, logs: DataFrame, changes: DataFrame
) -> DataFrame:
    """Count monthly attempts by country, using the latest change as of each attempt or else the stored country.

    The as-of join scans changes and attempts in one sequence per account, avoiding a many-to-many join.
    """
    country_changes = (
        filter_well_formed_changes(changes)
        .filter(col("field") == "country")
        .select(
            "user_id",
            col("changed_at").alias("attempted_at"),
            "change_id",
            change_version().alias("move"),
        )
    )
    # Changes have a null log_id, so they sort before attempts with the same timestamp.
    events = union_all(
        [
            logs.select("user_id", "attempted_at", "log_id", "is_success"),
            country_changes,
        ]
    )
    with_latest_change = prefix_scan(
        events,
        ["user_id"],
        ["attempted_at", "log_id", "change_id"],
        latest=running_max(col("move")),
    )
    account_counts = (
        with_latest_change.dropna(subset="log_id")
        .groupBy(
            "user_id",
            truncate_to_month("attempted_at").alias("month_start"),
            col("latest").isNotNull().alias("moved"),
            col("latest.value").alias("moved_to"),
        )
        .agg(*outcome_counts())
    )
    country = when(col("moved"), col("moved_to")).otherwise(col("country"))
    return (
        lookup_join(
            account_counts, users.select("user_id", "country"), "user_id", "inner"
        )
        .groupBy("month_start", country.alias("country"))
        .agg(*sum_outcome_counts(), count_distinct("user_id").alias("distinct_users"))
    )


def build_account_timeline(
    users: DataFrame,
    logs: DataFrame,
    changes: DataFrame,
    submissions: DataFrame,
    requests: DataFrame,
) -> DataFrame:
    """Return each account's deduplicated events, numbered from 1 in chronological order."""
    type_ordinals = {
        event_type: lit(index) for index, event_type in enumerate(EVENT_TYPES)
    }

    def to_events(
        df: DataFrame,
        time_column: str,
        type_ordinal: Column,
        id_column: str | None = None,
    ) -> DataFrame:
        source_id = col(id_column) if id_column else lit(None).cast("bigint")
        return df.select(
            "user_id",
            col(time_column).alias("event_at"),
            type_ordinal.alias("place"),
            source_id.alias("source_id"),
        )

    events_to_deduplicate = union_all(
        [
            to_events(submissions, "submitted_at", type_ordinals["token_submitted"]),
            to_events(
                changes, "changed_at", type_ordinals["profile_changed"], "change_id"
            ),
            to_events(requests, "requested_at", type_ordinals["deletion_requested"]),
        ]
    )
    login_ordinal = when(succeeded(), type_ordinals["login_succeeded"]).otherwise(
        type_ordinals["login_failed"]
    )
    # Add a sentinel row with a null timestamp per account. It sorts first and marks subsequent events as
    # belonging to an existing account, which avoids joining the whole timeline with the account table.
    timeline = union_all(
        [
            to_events(logs, "attempted_at", login_ordinal, "log_id"),
            to_events(
                users.dropna(subset="created_at"),
                "created_at",
                type_ordinals["created"],
            ),
            materialize(
                events_to_deduplicate.dropna(subset=["user_id", "event_at"]).distinct()
            ),
            users.select("user_id", lit(True).alias("is_account")),
        ]
    )
    is_event = ~flag("is_account")
    numbered = prefix_scan(
        timeline,
        ["user_id"],
        ["event_at", "place", "source_id"],
        event_no=running_count(is_event),
        exists=running_max(col("is_account")),
    )
    event_type = get(lit(list(EVENT_TYPES)), col("place")).alias("kind")
    return numbered.filter(is_event & col("exists")).select(
        "user_id", "event_no", "event_at", event_type, "source_id"
    )
