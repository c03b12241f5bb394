"""Build labels from staff reviews of possible duplicate accounts and owner reviews of their own logins.

An item can be reviewed several times. The latest review is used, ordered by timestamp and then ``review_id``, with null
timestamps sorting oldest. Null answers are ignored, so they do not override an earlier answer.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    struct,
    try_divide,
)

from gatebook.functions.states import succeeded
from gatebook.plans.joins import lookup_join

PAIR_KEYS = ["user_a", "user_b"]


def build_person_labels(reviews: DataFrame, users: DataFrame) -> DataFrame:
    """Return ``(user_a, user_b, same_person, answers, disputed)`` per reviewed pair of existing accounts, lower id first."""
    ordered_ids = {"user_a": least(*PAIR_KEYS), "user_b": greatest(*PAIR_KEYS)}
    pairs = reviews.filter(col("user_a") != col("user_b")).withColumns(ordered_ids)
    labels = _get_latest_reviews(pairs, PAIR_KEYS, "same_person")
    for join_key in PAIR_KEYS:
        labels = lookup_join(
            labels, users.select(col("user_id").alias(join_key)), join_key, "left_semi"
        )
    return labels


def build_login_labels(reviews: DataFrame) -> DataFrame:
    """Return ``(log_id, disowned)`` for each login reviewed by the account owner."""
    return _get_latest_reviews(reviews, ["log_id"], "disowned").select(
        "log_id", "disowned"
    )


def _get_latest_reviews(
    reviews: DataFrame, keys: Sequence[str], label_column: str
) -> DataFrame:
    return (
        reviews.dropna(subset=[*keys, label_column])
        .groupBy(*keys)
        .agg(
            F.max(struct("reviewed_at", "review_id", label_column))[label_column].alias(
                label_column
            ),
            count("*").alias("answers"),
            (F.min(label_column) != F.max(label_column)).alias("disputed"),
        )
    )


def find_disowned_address_exposure(logs: DataFrame, reviews: DataFrame) -> DataFrame:
    """Find accounts accessed from an IP address that more owners disowned than confirmed, one row per account and IP.

    An owner disowns an IP by disowning any login from it. Owners who have already reviewed a login from the IP
    are excluded, leaving the owners to contact next.
    """
    account_ip_logins = (
        logs.filter(succeeded())
        .join(build_login_labels(reviews), "log_id", "left")
        .groupBy("user_id", "ip_address")
        .agg(
            count("*").alias("successes"),
            F.min("attempted_at").alias("first_success"),
            F.max("attempted_at").alias("last_success"),
            bool_or("disowned").alias("disowned"),
        )
    )
    is_disowned = col("disowned")
    suspicious_ips = (
        account_ip_logins.dropna(subset="disowned")
        .groupBy("ip_address")
        .agg(
            count_if(is_disowned).alias("disowning_accounts"),
            count_if(~is_disowned).alias("confirming_accounts"),
        )
        .filter(col("disowning_accounts") > col("confirming_accounts"))
    )
    return lookup_join(
        account_ip_logins.filter(is_disowned.isNull()).drop("disowned"),
        suspicious_ips,
        "ip_address",
        "inner",
    )


def evaluate_match_quality(
    matches: DataFrame, labels: DataFrame, thresholds: Sequence[float]
) -> DataFrame:
    """Compute precision and recall of ``matches`` against :func:`build_person_labels` per ``match_probability`` threshold.

    Labelled pairs missing from ``matches`` count as unmatched. Ratios with a zero denominator are null, and empty
    ``labels`` produce no rows.
    """
    exploded_thresholds = explode(lit(sorted({*map(float, thresholds)})))
    is_same_person = col("same_person")
    is_match = (col("match_probability") >= col("threshold")).eqNullSafe(True)
    true_positives = count_if(is_same_person & is_match)
    return (
        labels.join(matches, PAIR_KEYS, "left")
        .withColumn("threshold", exploded_thresholds)
        .groupBy("threshold")
        .agg(
            count("*").alias("labelled_pairs"),
            true_positives.alias("right_matches"),
            count_if(~is_same_person & is_match).alias("wrong_matches"),
            count_if(is_same_person & ~is_match).alias("missed_matches"),
            try_divide(true_positives, count_if(is_match)).alias("precision"),
            try_divide(true_positives, count_if(is_same_person)).alias("recall"),
        )
    )
