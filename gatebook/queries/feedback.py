"""Reports and a model based on review labels from staff and account owners."""

from pyspark.sql import DataFrame, SparkSession

from gatebook.models import people, takeovers
from gatebook.operators import labels
from gatebook.queries.tables import read_reviews, read_logs, users


def labelled_person_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest staff label for each candidate duplicate account pair, and whether its labels conflicted."""
    return labels.build_person_labels(
        read_reviews(spark, data_dir, "person_reviews"), users(spark, data_dir)
    )


def person_match_quality(
    spark: SparkSession,
    data_dir: str,
    thresholds: tuple[float, ...] = (0.1, 0.5, 0.9, 0.99),
) -> DataFrame:
    """Evaluate fuzzy person matching against staff labels at each threshold, to choose one before merging accounts."""
    matches = people.fuzzy_person_matching(users(spark, data_dir), min(thresholds))
    return labels.evaluate_match_quality(
        matches, labelled_person_pairs(spark, data_dir), thresholds
    )


def disowned_address_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts with no owner response that were accessed from an IP other owners reported as unauthorized."""
    return labels.find_disowned_address_exposure(
        read_logs(spark, data_dir), read_reviews(spark, data_dir, "login_reviews")
    )


def takeover_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each successful login for account takeover risk, based on logins that owners reported as unauthorized."""
    login_reviews = read_reviews(spark, data_dir, "login_reviews")
    return takeovers.takeover_risk(
        read_logs(spark, data_dir), users(spark, data_dir), login_reviews
    )
