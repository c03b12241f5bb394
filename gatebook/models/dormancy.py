"""Predict which accounts will stop logging in."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    log1p,
    when,
)

from gatebook.functions.states import failed, succeeded
from gatebook.functions.times import (
    truncate_to_date,
    days_between,
    in_period,
    time_literal,
)
from gatebook.models.classifier import (
    feature_array,
    fit_classifier,
    log_odds,
    predict_probability,
)
from gatebook.plans.scratch import materialize
from gatebook.schema import ADMIN_ROLE

RECENT_DAYS = (7, 14, 30, 60)


def dormancy_risk(
    users: DataFrame, logs: DataFrame, cutoff: datetime, horizon: timedelta
) -> DataFrame:
    """Return ``(user_id, went_dormant, dormancy_score)`` for accounts with a successful login before ``cutoff``.

    The score is the probability of no successful login within ``horizon`` after ``cutoff``. The model is trained on a
    snapshot one horizon earlier, so it uses no data from ``cutoff`` onwards. ``went_dormant`` is the observed outcome.
    """
    features = _build_features(horizon)
    enriched_df = _aggregate_login_history(logs, cutoff, horizon).join(
        users.select("user_id", "role", "valid_to"), "user_id"
    )
    examples = materialize(
        enriched_df.select(
            "user_id", "asked_at", "went_dormant", feature_array(features)
        )
    )
    is_current = col("asked_at") == time_literal(cutoff)
    model = fit_classifier(examples.filter(~is_current), "went_dormant", len(features))
    return examples.filter(is_current).select(
        "user_id", "went_dormant", predict_probability(model).alias("dormancy_score")
    )


def _aggregate_login_history(
    logs: DataFrame, cutoff: datetime, horizon: timedelta
) -> DataFrame:
    """Aggregate prior logins per account and snapshot time (``asked_at``), with a label from the next ``horizon``."""
    attempted_at = col("attempted_at")
    as_of = col("asked_at")
    is_prior = attempted_at < as_of
    is_prior_success = is_prior & succeeded()
    lookback_filters = {
        days: is_prior_success & (attempted_at >= as_of - lit(timedelta(days=days)))
        for days in RECENT_DAYS
    }
    return (
        logs.filter(in_period("attempted_at", None, cutoff + horizon))
        .withColumn(
            "asked_at",
            explode(array(time_literal(cutoff - horizon), time_literal(cutoff))),
        )
        .filter(attempted_at < as_of + lit(horizon))
        .groupBy("user_id", "asked_at")
        .agg(
            (count_if(succeeded() & ~is_prior) == 0).alias("went_dormant"),
            count_if(is_prior).alias("attempts"),
            count_if(is_prior_success).alias("successes"),
            F.min(when(is_prior_success, attempted_at)).alias("first_success"),
            F.max(when(is_prior_success, attempted_at)).alias("last_success"),
            F.max(when(is_prior & failed(), attempted_at)).alias("last_failure"),
            *(
                count_if(condition).alias(f"successes_{days}")
                for days, condition in lookback_filters.items()
            ),
        )
        .filter(col("successes") > 0)
    )


def _build_features(horizon: timedelta) -> list[Column]:
    as_of = col("asked_at")
    horizons_to_expiry = days_between(as_of, col("valid_to")) / (
        horizon / timedelta(days=1)
    )
    return [
        col("role") == ADMIN_ROLE,
        col("valid_to") <= as_of,
        greatest(least(horizons_to_expiry, lit(1)), lit(0)),
        log1p("successes"),
        log_odds(col("successes"), col("attempts")),
        truncate_to_date("last_failure") > truncate_to_date("last_success"),
        *(
            log1p(days_between(col(name), as_of))
            for name in ("first_success", "last_success")
        ),
        *(log1p(f"successes_{days}") for days in RECENT_DAYS),
    ]
