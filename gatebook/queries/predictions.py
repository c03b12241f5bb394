"""Scoring, clustering and forecasting queries using models trained on the users table and login log."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from gatebook.functions.times import in_period
from gatebook.models import (
    addresses,
    anomalies,
    dormancy,
    failures,
    forecast,
    lockouts,
    people,
)
from gatebook.plans.scratch import materialize, allocate_scratch_folder
from gatebook.queries.settings import AS_OF, IDLE_PERIOD
from gatebook.queries.tables import read_logs, users


def login_failure_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = datetime(2024, 1, 1)
) -> DataFrame:
    """Train and save a model on attempts before ``cutoff``, then predict failure probability from it onward."""
    examples = materialize(
        failures.failure_examples(read_logs(spark, data_dir), users(spark, data_dir))
    )
    model_path = allocate_scratch_folder(spark, "model").path
    failures.train_failure_model(
        examples.filter(in_period("attempted_at", None, cutoff)), model_path
    )
    return failures.score_failures(
        examples.filter(in_period("attempted_at", cutoff, None)), model_path
    )


def lockout_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each account by how closely its login history resembles that of a locked account."""
    return lockouts.lockout_risk(users(spark, data_dir), read_logs(spark, data_dir))


def dormancy_model(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = AS_OF - IDLE_PERIOD,
    horizon: timedelta = IDLE_PERIOD,
) -> DataFrame:
    """Return each account's probability of no login within ``horizon`` after ``cutoff``, and the actual outcome."""
    return dormancy.dormancy_risk(
        users(spark, data_dir), read_logs(spark, data_dir), cutoff, horizon
    )


def address_behaviour_clusters(
    spark: SparkSession, data_dir: str, clusters: int = 5
) -> DataFrame:
    """Cluster IP addresses by behaviour into groups such as residential, gateway and attack hosts."""
    return addresses.address_behaviour_clusters(read_logs(spark, data_dir), clusters)


def login_volume_forecast(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = datetime(2024, 1, 18),
    hours: int = 336,
) -> DataFrame:
    """Return forecast and actual successful login counts for each hour after ``cutoff``."""
    return forecast.login_volume_forecast(read_logs(spark, data_dir), cutoff, hours)


def login_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each successful login by how anomalous its hour, IP address and frequency are for the account."""
    return anomalies.login_anomaly_scores(
        read_logs(spark, data_dir), users(spark, data_dir)
    )


def fuzzy_person_matching(
    spark: SparkSession, data_dir: str, min_probability: float = 0.5
) -> DataFrame:
    """Fuzzy-match account pairs that likely belong to the same person, with a predicted match probability."""
    return people.fuzzy_person_matching(users(spark, data_dir), min_probability)


def fuzzy_person_clusters(
    spark: SparkSession, data_dir: str, min_probability: float = 0.9
) -> DataFrame:
    """Group accounts linked by high-confidence fuzzy matches into one cluster per person."""
    return people.fuzzy_person_clusters(users(spark, data_dir), min_probability)
