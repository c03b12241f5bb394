"""Estimate account lockout risk from login history."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    greatest,
    lit,
    log1p,
    when,
    window,
)

from gatebook.functions.states import flag, outcome_counts, sum_outcome_counts
from gatebook.functions.times import days_between, format_duration
from gatebook.models.classifier import feature_array, out_of_fold_probability
from gatebook.plans.scratch import materialize
from gatebook.schema import ADMIN_ROLE

FOLDS = 3

# Failures are counted in tumbling windows of this length. Features record how many windows reach each burst size.
BURST_WINDOW = timedelta(minutes=15)
BURST_SIZES = (2, 3, 5)
SEVERE_BURST_SIZE = 3


def lockout_risk(users: DataFrame, logs: DataFrame) -> DataFrame:
    """Return ``(user_id, locked, risk_score)``, scoring how closely each login history resembles a locked account's.

    Scores are out-of-fold, so no account is scored by a model trained on its own label. A high score on an unlocked
    account is therefore worth investigating and is not a result of memorisation.
    """
    features = _build_features()
    enriched_df = users.join(_aggregate_login_history(logs), "user_id", "left")
    examples = materialize(
        enriched_df.select(
            "user_id", flag("is_locked_out").alias("locked"), feature_array(features)
        )
    )
    score = out_of_fold_probability(examples, "locked", len(features), "user_id", FOLDS)
    return examples.select("user_id", "locked", score.alias("risk_score"))


def _aggregate_login_history(logs: DataFrame) -> DataFrame:
    failures = col("failures")
    window_start = col("window.start")
    return (
        logs.groupBy("user_id", window("attempted_at", format_duration(BURST_WINDOW)))
        .agg(*outcome_counts())
        .groupBy("user_id")
        .agg(
            *sum_outcome_counts(),
            F.max(failures).alias("largest_burst"),
            *(
                count_if(failures >= size).alias(f"bursts_of_{size}")
                for size in BURST_SIZES
            ),
            F.max(when(failures > 0, window_start)).alias("last_failure"),
            F.max(when(failures >= SEVERE_BURST_SIZE, window_start)).alias(
                "last_burst"
            ),
            F.max(when(col("successes") > 0, window_start)).alias("last_success"),
        )
    )


def _build_features() -> list[Column]:
    last_success_or_creation = coalesce("last_success", "created_at")
    days_without_success = greatest(
        days_between(last_success_or_creation, col("last_failure")), lit(0)
    )
    return [
        col("role") == ADMIN_ROLE,
        col("attempts").isNull(),
        col("last_success").isNull(),
        *(log1p(name) for name in ("successes", "failures", "largest_burst")),
        *(log1p(f"bursts_of_{size}") for size in BURST_SIZES),
        *(col(f"bursts_of_{size}") > 0 for size in BURST_SIZES),
        col("last_burst") > last_success_or_creation,
        log1p(days_without_success),
    ]
