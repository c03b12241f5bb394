"""Predict the probability that a login attempt fails from the history of its account and IP address."""

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from gatebook.functions.states import failed, succeeded
from gatebook.functions.times import MICROS_PER_SECOND
from gatebook.models.classifier import (
    feature_array,
    fit_classifier,
    log_odds,
    predict_probability,
)
from gatebook.models.history import history_totals, with_history
from gatebook.plans.ordered import RunningAggregate, running_count, running_max
from gatebook.schema import ADMIN_ROLE

SCOPES = {
    "account": ["user_id"],
    "address": ["ip_address"],
    "device": ["user_id", "ip_address"],
}

# The recency weight of a failure decays to one half after this many seconds.
RETRY_SECONDS = 300


def failure_examples(
    logs: DataFrame, users: DataFrame, earlier: DataFrame | None = None
) -> DataFrame:
    """Return ``(log_id, attempted_at, failed, features)`` per attempt. Features use strictly earlier attempts only.

    ``earlier`` optionally provides the :func:`failure_totals` of the attempts that precede ``logs``.
    """
    accounts = users.select("user_id", "role", "created_at", "valid_to")
    enriched_df = with_history(
        logs.drop("email"), accounts, SCOPES, earlier, **_running_aggregates()
    )
    return enriched_df.select(
        "log_id",
        "attempted_at",
        failed().alias("failed"),
        feature_array(_build_features()),
    )


def failure_totals(logs: DataFrame, earlier: DataFrame | None = None) -> DataFrame:
    """Merge ``logs`` into the ``earlier`` totals per account and IP address, for computing features incrementally."""
    return history_totals(logs, SCOPES["device"], earlier, **_running_aggregates())


def _running_aggregates() -> dict[str, RunningAggregate]:
    return {
        "attempts": running_count(),
        "failures": running_count(failed()),
        "last_failure": running_max(when(failed(), col("at"))),
        "last_success": running_max(when(succeeded(), col("at"))),
    }


def _build_features() -> list[Column]:
    features = [
        col("role") == ADMIN_ROLE,
        col("attempted_at") < col("created_at"),
        col("attempted_at") >= col("valid_to"),
    ]
    for scope in SCOPES:
        attempts = col(f"{scope}_attempts")
        failures = col(f"{scope}_failures")
        last_failure = col(f"{scope}_last_failure")
        last_success = col(f"{scope}_last_success")
        features += [
            attempts == 0,
            log_odds(failures, attempts),
            last_success.isNotNull(),
            last_failure > last_success,
            1 / (1 + (col("at") - last_failure) / (RETRY_SECONDS * MICROS_PER_SECOND)),
        ]
    return features


def train_failure_model(examples: DataFrame, path: str) -> None:
    """Train a model on the output of :func:`failure_examples` and save it to ``path``, which must not exist yet."""
    fit_classifier(examples, "failed", len(_build_features())).save(path)


def score_failures(examples: DataFrame, path: str) -> DataFrame:
    """Return ``(log_id, failed, failure_score)`` using the model saved at ``path``."""
    score = predict_probability(LogisticRegressionModel.load(path))
    return examples.select("log_id", "failed", score.alias("failure_score"))
