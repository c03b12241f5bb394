"""Forecast hourly successful logins as a weekly level scaled by day-of-week and hour-of-day shares."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    floor,
    hour,
    lit,
    weekday,
    when,
    zeroifnull,
)

from gatebook.functions.states import succeeded
from gatebook.functions.times import truncate_to_hour, in_period, time_literal
from gatebook.plans.scratch import materialize

HOURS_PER_DAY = 24
DAYS_PER_WEEK = 7
HOURS_PER_WEEK = HOURS_PER_DAY * DAYS_PER_WEEK

# Holt's damped trend method on weekly totals: the level and trend smoothing factors, and the damping factor.
LEVEL_GAIN = 0.5
TREND_GAIN = 0.2
TREND_DAMPING = 0.7


def login_volume_forecast(logs: DataFrame, cutoff: datetime, hours: int) -> DataFrame:
    """Return ``(hour_start, successes, forecast)`` for the ``hours`` starting at ``cutoff``, fitted on earlier data."""
    if cutoff != cutoff.replace(minute=0, second=0, microsecond=0):
        raise ValueError(f"the cutoff must be a whole hour, got {cutoff}")
    start = time_literal(cutoff)
    one_hour = lit(timedelta(hours=1))
    hour_offset = col("hour")
    hourly_counts = materialize(
        logs.filter(
            succeeded()
            & in_period("attempted_at", None, cutoff + timedelta(hours=hours))
        )
        .groupBy(truncate_to_hour("attempted_at").alias("hour_start"))
        .agg(count("*").alias("successes"))
        .select(
            (col("hour_start") - start)
            .cast("interval hour")
            .cast("bigint")
            .alias("hour"),
            "successes",
        )
    )
    # Align weeks to the cutoff so that the last week before it is always complete.
    week_offset = floor(hour_offset / HOURS_PER_WEEK).cast("int")
    hour_start = start + one_hour * hour_offset
    training_df = hourly_counts.filter(hour_offset < 0)
    # Safe to collect: there is one row per week, regardless of log volume.
    totals_by_week = dict(training_df.groupBy(week_offset).sum("successes").collect())
    weekly_series = [
        totals_by_week.get(week, 0)
        for week in range(min(totals_by_week, default=-1), 0)
    ]
    totals_by_weekday, totals_by_hour = training_df.agg(
        _bucket_totals(weekday(hour_start.cast("date")), DAYS_PER_WEEK),
        _bucket_totals(hour(hour_start), HOURS_PER_DAY),
    ).first()
    levels = lit(_forecast_weekly_totals(weekly_series, hours // HOURS_PER_WEEK + 1))
    forecast = (
        levels[week_offset]
        * _smoothed_shares(totals_by_weekday)[weekday(hour_start.cast("date"))]
        * _smoothed_shares(totals_by_hour)[hour(hour_start)]
    )
    return (
        logs.sparkSession.range(hours)
        .toDF("hour")
        .join(hourly_counts.filter(hour_offset >= 0), "hour", "left")
        .select(
            hour_start.alias("hour_start"),
            zeroifnull("successes").alias("successes"),
            forecast.alias("forecast"),
        )
    )


def _bucket_totals(bucket: Column, num_buckets: int) -> Column:
    return array(
        *(
            zeroifnull(F.sum(when(bucket == index, col("successes"))))
            for index in range(num_buckets)
        )
    )


def _smoothed_shares(totals: list[int]) -> Column:
    """Return each bucket's share, with Laplace smoothing so that empty buckets get a non-zero share."""
    return lit([(total + 1) / (sum(totals) + len(totals)) for total in totals])


def _forecast_weekly_totals(totals: list[int], num_weeks: int) -> list[float]:
    """Forecast the next ``num_weeks`` weekly totals from ``totals``, which starts at the first week with a login."""
    level, trend = float(totals[0]), 0.0
    for total in totals[1:]:
        error = total - (level + TREND_DAMPING * trend)
        level += TREND_DAMPING * trend + LEVEL_GAIN * error
        trend = TREND_DAMPING * trend + TREND_GAIN * error
    levels = []
    for _ in range(num_weeks):
        trend *= TREND_DAMPING
        level += trend
        levels.append(max(level, 0.0))
    return levels
