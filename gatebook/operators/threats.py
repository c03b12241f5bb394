"""Attack detection by IP address, network and hour."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    floor,
    hour,
    row_number,
    sqrt,
    unix_date,
    when,
    zeroifnull,
)

from gatebook.functions.networks import with_network
from gatebook.functions.states import failed, outcome_counts, sum_outcome_counts
from gatebook.functions.text import normalize_text
from gatebook.functions.times import truncate_to_date, truncate_to_hour
from gatebook.plans.joins import with_skewed_match_flag

HOURS_PER_WEEK = 168


def top_failing_ips(logs: DataFrame, k: int, min_users: int = 1) -> DataFrame:
    """Return the top ``k`` IPs by failure count, among those with failures on at least ``min_users`` accounts."""
    sort_order = [desc("failures"), asc("ip_address")]
    return (
        logs.filter(failed())
        .groupBy("ip_address")
        .agg(
            count("*").alias("failures"),
            count_distinct("user_id").alias("failed_users"),
        )
        .filter(col("failed_users") >= min_users)
        .orderBy(sort_order)
        .limit(k)
        .withColumn("rank", row_number().over(Window.orderBy(sort_order)))
    )


def detect_password_spraying(
    logs: DataFrame, min_users: int, min_failure_percent: int
) -> DataFrame:
    """Find (IP, hour) pairs that reach ``min_failure_percent`` and have failures on at least ``min_users`` accounts.

    ``entered_users`` counts the accounts with a successful login from that IP during that hour.
    """
    hour_start = truncate_to_hour("attempted_at").alias("hour_start")
    return (
        logs.groupBy("ip_address", hour_start, "user_id")
        .agg(*outcome_counts())
        .groupBy("ip_address", "hour_start")
        .agg(
            *sum_outcome_counts(),
            count_if(col("failures") > 0).alias("failed_users"),
            count_if(col("successes") > 0).alias("entered_users"),
        )
        .filter(col("failed_users") >= min_users)
        .filter(100 * col("failures") >= min_failure_percent * col("attempts"))
        .drop("successes")
    )


def detect_email_enumeration(
    attempts: DataFrame, users: DataFrame, min_unknown_emails: int
) -> DataFrame:
    """Find IPs that tried at least ``min_unknown_emails`` emails that match no account.

    Takes raw front-end attempts, because the stored log only contains attempts that match an account.
    """
    email_key = normalize_text("email").alias("key")
    attempt_counts = (
        attempts.dropna(subset=["ip_address", "email"])
        .groupBy("ip_address", email_key)
        .count()
    )
    is_unknown = ~col("known")
    return (
        with_skewed_match_flag(
            attempt_counts, users.select(email_key).distinct(), "key", "known"
        )
        .groupBy("ip_address")
        .agg(
            F.sum("count").alias("attempts"),
            F.sum(when(is_unknown, col("count")).otherwise(0)).alias(
                "unknown_attempts"
            ),
            count_if(is_unknown).alias("unknown_emails"),
            count_if("known").alias("known_emails"),
        )
        .filter(col("unknown_emails") >= min_unknown_emails)
    )


def summarize_network_failures(logs: DataFrame) -> DataFrame:
    """Count attempts, failures, distinct IPs and accounts with failures per /24 or /64 network.

    The log is pre-aggregated by IP and account, so that far fewer addresses need to be parsed.
    """
    ip_user_counts = logs.groupBy("ip_address", "user_id").agg(*outcome_counts())
    return (
        with_network(ip_user_counts)
        .groupBy("network")
        .agg(
            *sum_outcome_counts(),
            count_distinct("ip_address").alias("distinct_ips"),
            count_distinct(when(col("failures") > 0, col("user_id"))).alias(
                "failed_users"
            ),
        )
        .drop("successes")
    )


def detect_failure_spikes(
    logs: DataFrame, deviations: int, baseline_hours: int = HOURS_PER_WEEK
) -> DataFrame:
    """Compare each hour's failures with the preceding ``baseline_hours``, counting hours without failures as zero.

    ``is_spike`` flags counts more than ``deviations`` standard deviations above the mean. It uses exact integer
    arithmetic, so rounding cannot affect borderline cases. Hours without a full baseline are excluded.
    """
    epoch_hour = unix_date(truncate_to_date("attempted_at")) * 24 + hour("attempted_at")
    first_hour = (
        logs.agg(F.min("attempted_at").alias("attempted_at"))
        .select(epoch_hour)
        .scalar()
    )
    hourly_failures = (
        logs.filter(failed())
        .groupBy(truncate_to_hour("attempted_at").alias("attempted_at"))
        .agg(count("*").alias("failures"))
        .withColumn("hour", epoch_hour)
    )
    # Partition hours into baseline-sized blocks. Replicate each hour to the next block, which needs it for lookback.
    block_id = floor(col("hour") / baseline_hours)
    replicated_df = hourly_failures.withColumn(
        "block", explode(array(block_id, block_id + 1))
    )
    baseline_window = (
        Window.partitionBy("block").orderBy("hour").rangeBetween(-baseline_hours, -1)
    )
    failures = col("failures").cast("decimal(18,0)")
    total, sum_sq = (
        zeroifnull(F.sum(value).over(baseline_window))
        for value in (failures, failures * failures)
    )
    scaled_diff = baseline_hours * failures - col("total")
    scaled_variance = baseline_hours * col("squares") - col("total") * col("total")
    return (
        replicated_df.withColumns({"total": total, "squares": sum_sq})
        .filter(
            (col("block") == block_id) & (col("hour") >= first_hour + baseline_hours)
        )
        .select(
            col("attempted_at").alias("hour_start"),
            "failures",
            (col("total").cast("double") / baseline_hours).alias("baseline_mean"),
            (sqrt(scaled_variance) / baseline_hours).alias("baseline_stddev"),
            (
                (scaled_diff > 0)
                & (scaled_diff * scaled_diff > deviations**2 * scaled_variance)
            ).alias("is_spike"),
        )
    )
