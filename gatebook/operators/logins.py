"""Login activity by account, IP address and time. IP addresses are compared as exact strings."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    bool_or,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    desc,
    lag,
    lit,
    row_number,
    when,
)

from gatebook.functions.states import (
    LOG_ORDER,
    failed,
    outcome_counts,
    succeeded,
    sum_outcome_counts,
)
from gatebook.functions.text import normalize_text
from gatebook.functions.times import format_duration, epoch_micros
from gatebook.plans.frames import union_all
from gatebook.plans.joins import lookup_join
from gatebook.plans.ordered import previous, running_count, prefix_scan


def user_login_summary(users: DataFrame, logs: DataFrame) -> DataFrame:
    """Return each account's attempt counts by outcome, distinct IP count, and last success and failure times."""
    activity = logs.groupBy("user_id").agg(
        *outcome_counts(),
        count_distinct("ip_address").alias("distinct_ips"),
        F.max(when(succeeded(), col("attempted_at"))).alias("last_success_at"),
        F.max(when(failed(), col("attempted_at"))).alias("last_failure_at"),
    )
    full_name = concat_ws(" ", "first_name", "last_name").alias("full_name")
    return (
        users.select("user_id", "email", full_name, "role")
        .join(activity, "user_id", "left")
        .fillna(0)
    )


def join_user_logins(
    users: DataFrame, logs: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join each attempt to its account's name, role and email; ``how="left"`` includes accounts without attempts.

    Spark cannot split a skewed key on the nullable side of an outer join, so the left join is implemented as an
    inner join unioned with the unmatched accounts.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"how must be 'inner' or 'left', got {how!r}")
    accounts = users.select("user_id", "email", "first_name", "last_name", "role")
    attempts = logs.withColumnRenamed("email", "attempt_email")
    joined = lookup_join(attempts, accounts, "user_id", "inner").select(
        *accounts.columns,
        "log_id",
        "ip_address",
        "attempt_email",
        "attempted_at",
        "is_success",
    )
    if how == "inner":
        return joined
    return union_all(
        [
            joined,
            accounts.join(logs.select("user_id").distinct(), "user_id", "left_anti"),
        ]
    )


def summarize_ip_logins(logs: DataFrame) -> DataFrame:
    """Return each IP's outcome counts, failure rate, distinct account count, and first and last attempt times."""
    return logs.groupBy("ip_address").agg(
        *outcome_counts(),
        (count_if(failed()) / count("*")).alias("failure_rate"),
        count_distinct("user_id").alias("distinct_users"),
        F.min("attempted_at").alias("first_at"),
        F.max("attempted_at").alias("last_at"),
    )


def build_login_timeseries(
    logs: DataFrame, window_size: timedelta, slide: timedelta | None = None
) -> DataFrame:
    """Count attempts by outcome in each non-empty, epoch-aligned window ``[window_start, window_end)``.

    Also supports streaming DataFrames. Uses tumbling windows when ``slide`` is omitted.
    """
    window = F.window(
        "attempted_at",
        format_duration(window_size),
        format_duration(slide or window_size),
    )
    return (
        logs.groupBy(window)
        .agg(*outcome_counts())
        .select(
            col("window.start").alias("window_start"),
            col("window.end").alias("window_end"),
            "*",
        )
        .drop("window")
    )


def compute_running_ip_totals(logs: DataFrame) -> DataFrame:
    """Return each attempt with the running totals and previous attempt time for its IP address."""
    totals = prefix_scan(
        logs.select("log_id", "ip_address", "attempted_at", "is_success"),
        ["ip_address"],
        LOG_ORDER,
        attempts=running_count(),
        successes=running_count(succeeded()),
        failures=running_count(failed()),
        previous_at=previous(col("attempted_at")),
    )
    return totals.drop("is_success")


def get_recent_attempts(logs: DataFrame, n: int) -> DataFrame:
    """Return each account's last ``n`` attempts, with ``recency`` 1 for the latest.

    Spark's window group limit keeps only ``n`` rows per account in each task before the shuffle, so skewed accounts
    are safe. That optimization does not apply to a very large ``n``, where rows are ranked with a prefix scan instead.
    """
    if n <= int(
        logs.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        recency_window = Window.partitionBy("user_id").orderBy(
            *(desc(name) for name in LOG_ORDER)
        )
        ranked = logs.withColumn("recency", row_number().over(recency_window))
    else:
        descending_keys = {
            "_age": -epoch_micros("attempted_at"),
            "_id": bitwise_not("log_id"),
        }
        numbered = prefix_scan(
            logs.withColumns(descending_keys),
            ["user_id"],
            list(descending_keys),
            recency=running_count(),
        )
        ranked = numbered.filter(col("recency") <= n).select(
            *logs.columns, col("recency").cast("int")
        )
    return ranked.filter(col("recency") <= n)


def find_failure_streaks(logs: DataFrame, min_length: int) -> DataFrame:
    """Find each account's streaks of at least ``min_length`` consecutive failures. Only a success ends a streak."""
    ordered = prefix_scan(
        logs.select("user_id", *LOG_ORDER, "is_success"),
        ["user_id"],
        LOG_ORDER,
        successes=running_count(succeeded()),
        after_failure=previous(failed()),
    )
    # Rows with the same number of prior successes form one failure streak plus the success that ends it.
    streak_id = col("successes") - succeeded().cast("int")
    is_streak_start = ~col("after_failure").eqNullSafe(True)
    return (
        ordered.filter(failed() | col("after_failure"))
        .groupBy("user_id", streak_id.alias("run"))
        .agg(
            F.min(when(is_streak_start, col("log_id"))).alias("first_log_id"),
            F.min("attempted_at").alias("started_at"),
            F.max(when(failed(), col("attempted_at"))).alias("ended_at"),
            count_if(failed()).alias("failures"),
            bool_or(succeeded()).alias("ended_by_success"),
        )
        .filter(col("failures") >= min_length)
        .drop("run")
    )


def sessionize_logins(logs: DataFrame, gap: timedelta) -> DataFrame:
    """Group each account's attempts into sessions in which consecutive attempts are at most ``gap`` apart.

    ``entered_at`` is the time of the session's first success, or null if there was none. Attempts in the same
    ``gap``-sized time bucket always share a session, so they are pre-aggregated. Window partition size is then
    bounded by the time range, regardless of how many attempts an account has.
    """
    attempted_at = col("attempted_at")
    time_buckets = logs.groupBy(
        "user_id", F.window(attempted_at, format_duration(gap))
    ).agg(
        F.min(attempted_at).alias("started_at"),
        F.max(attempted_at).alias("ended_at"),
        *outcome_counts(),
        F.min(when(succeeded(), attempted_at)).alias("entered_at"),
    )
    account_window = Window.partitionBy("user_id").orderBy("started_at")
    exceeds_gap = col("started_at") - lag("ended_at").over(account_window) > lit(gap)
    return (
        time_buckets.withColumn("after_pause", exceeds_gap)
        .withColumn("visit_no", count_if("after_pause").over(account_window) + 1)
        .groupBy("user_id", "visit_no")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            *sum_outcome_counts(),
            F.min("entered_at").alias("entered_at"),
        )
    )


def detect_email_drift(users: DataFrame, logs: DataFrame) -> DataFrame:
    """Return attempts whose email differs from the account's current one, ignoring case and surrounding spaces."""
    attempts = logs.select("log_id", "user_id", col("email").alias("attempt_email"))
    # Compare the raw strings first: this short-circuits nearly every row and avoids the cost of case conversion.
    email_differs = (col("attempt_email") != col("email")) & (
        normalize_text("attempt_email") != normalize_text("email")
    )
    return lookup_join(
        attempts, users.select("user_id", "email"), "user_id", "inner"
    ).filter(email_differs)
