"""Account takeover scoring for successful logins, trained on the few logins that account owners have reviewed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, log1p, struct

from gatebook.functions.states import outcome_counts, sum_outcome_counts
from gatebook.functions.times import days_between
from gatebook.models.anomalies import login_anomaly_scores
from gatebook.models.classifier import feature_array, out_of_fold_probability, log_odds
from gatebook.operators.labels import build_login_labels
from gatebook.plans.joins import lookup_join
from gatebook.plans.scratch import materialize

FOLDS = 3

_DEVICE_KEYS = ["user_id", "ip_address"]


def takeover_risk(logs: DataFrame, users: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return ``(log_id, user_id, disowned, takeover_score)`` per successful login; ``disowned`` is null if unlabelled.

    Features are computed over the whole log, so they include an IP address's activity after the login. Reviews are
    never used as features, and each login is scored by a model trained without its account's labels. Owners report
    bad logins more often than good ones, so the score is suitable for ranking but overestimates the probability.
    """
    features = _build_features()
    enriched = _with_address_stats(login_anomaly_scores(logs, users), logs).join(
        build_login_labels(reviews), "log_id", "left"
    )
    examples = materialize(
        enriched.select("log_id", "user_id", "disowned", feature_array(features))
    )
    labelled = materialize(examples.dropna(subset="disowned"))
    score = out_of_fold_probability(
        labelled, "disowned", len(features), "user_id", FOLDS
    )
    return examples.select(
        "log_id", "user_id", "disowned", score.alias("takeover_score")
    )


def _with_address_stats(logins: DataFrame, logs: DataFrame) -> DataFrame:
    """Add activity stats for the login's IP address as structs: ``device`` (this account) and ``address`` (all)."""
    days_in_use = days_between(F.min("attempted_at"), F.max("attempted_at")).alias(
        "days"
    )
    device_stats = materialize(
        logs.groupBy(_DEVICE_KEYS).agg(*outcome_counts(), days_in_use)
    )
    devices = device_stats.select(
        *_DEVICE_KEYS,
        struct("attempts", "successes", "failures", "days").alias("device"),
    )
    addresses = device_stats.groupBy("ip_address").agg(
        struct(*sum_outcome_counts(), count("*").alias("users")).alias("address")
    )
    return lookup_join(
        lookup_join(logins, devices, _DEVICE_KEYS), addresses, "ip_address"
    )


def _build_features() -> list[Column]:
    return [
        *(col(f"{signal}_surprise") for signal in ("hour", "address", "pace")),
        *(
            log1p(name)
            for name in (
                "device.successes",
                "device.failures",
                "device.days",
                "address.users",
            )
        ),
        *(
            log_odds(col(f"{scope}.failures"), col(f"{scope}.attempts"))
            for scope in ("device", "address")
        ),
    ]
