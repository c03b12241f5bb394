"""Tests for model accuracy on held-out data and for leakage of future data into scores."""

import random
import string
from datetime import datetime, timedelta
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from gatebook import Warehouse
from gatebook.functions.times import time_literal
from gatebook.jobs import scoring
from gatebook.models import anomalies, dormancy, failures, forecast, lockouts, people
from gatebook.queries import feedback, predictions
from tests.builders import attempt, at_minute, collect_records, make_df, user, values
from tests.compare import fetch_sql_rows
from tests.patterned_tables import write_patterned_tables

NEW_YEAR = datetime(2024, 1, 1)
MINUTES_PER_DAY = 1440


@pytest.fixture(scope="module")
def patterned_dir(tmp_path_factory) -> str:
    return write_patterned_tables(tmp_path_factory.mktemp("patterned"))


@pytest.fixture(params=["patterned_dir", "sample_dir"])
def learnable_dir(request) -> str:
    return request.getfixturevalue(request.param)


def compute_roc_auc(labels, scores) -> float:
    labels = np.array(labels)
    n_pos, n_neg = labels.sum(), (~labels).sum()
    return (pd.Series(scores).rank()[labels].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * n_neg
    )


def flip_future_outcomes(logs_df, cutoff: datetime):
    return logs_df.withColumn(
        "is_success", col("is_success") == (col("attempted_at") < time_literal(cutoff))
    )


CLASSIFIERS = {
    "login_failure_model": (
        0.75,
        "SELECT log_id, NOT is_success FROM login_logs WHERE attempted_at >= '2024-01-01'",
    ),
    "lockout_risk_model": (0.65, "SELECT user_id, is_locked_out IS TRUE FROM users"),
    "dormancy_model": (
        0.80,
        """SELECT user_id, NOT bool_or(attempted_at >= '2024-01-01' AND attempted_at < '2024-01-31')
           FROM login_logs SEMI JOIN users USING (user_id)
           WHERE is_success GROUP BY user_id HAVING min(attempted_at) < '2024-01-01'""",
    ),
}


@pytest.mark.parametrize("name", CLASSIFIERS)
@pytest.mark.parametrize("data", ["patterned_dir", "sample_dir", "odd_dir"])
def test_classifier_scores_all_rows_and_meets_min_holdout_auc(
    spark, request, name, data
):
    data_dir, (min_auc, labels_sql) = request.getfixturevalue(data), CLASSIFIERS[name]
    keys, labels, scores = zip(*values(getattr(predictions, name)(spark, data_dir)))
    assert list(zip(keys, labels)) == fetch_sql_rows(data_dir, labels_sql)
    assert all(0 <= score <= 1 for score in scores)
    # Skip the AUC check for the edge-case tables, which are random and have no signal to learn.
    assert data == "odd_dir" or compute_roc_auc(labels, scores) >= min_auc


def test_failure_features_exclude_same_timestamp_and_future_outcomes(odd_table):
    logs_df = odd_table("login_logs")
    users_df = odd_table("users")
    at_or_before_cutoff = col("attempted_at") <= time_literal(NEW_YEAR)
    baseline, perturbed = (
        values(
            failures.failure_examples(df, users_df).filter(at_or_before_cutoff),
            "log_id",
            "features",
        )
        for df in (logs_df, flip_future_outcomes(logs_df, NEW_YEAR))
    )
    assert logs_df.filter(col("attempted_at") == time_literal(NEW_YEAR)).count() > 10
    assert baseline == perturbed


def test_saved_failure_model_scores_new_dataset(
    spark, sample_dir, odd_dir, odd_table, tmp_path
):
    model_path = str(tmp_path / "model")
    scoring.train_failure_model(Warehouse(spark, sample_dir), model_path, NEW_YEAR)
    scores_df = scoring.score_attempts(
        Warehouse(spark, odd_dir),
        model_path,
        str(tmp_path / "scores"),
        since=datetime.min,
    )
    assert values(
        scores_df.filter("failure_score BETWEEN 0 AND 1"), "log_id"
    ) == values(odd_table("login_logs"), "log_id")


def test_incremental_scores_match_full_recompute(
    spark, odd_dir, odd_table, tmp_path, monkeypatch
):
    warehouse = Warehouse(spark, odd_dir)
    model_path = str(tmp_path / "model")
    totals_path = str(tmp_path / "totals")
    scoring.train_failure_model(warehouse, model_path, NEW_YEAR)
    examples_df = failures.failure_examples(odd_table("login_logs"), odd_table("users"))
    expected_df = failures.score_failures(
        examples_df.filter(col("attempted_at") >= time_literal(at_minute(0))),
        model_path,
    )
    scoring.score_attempts(
        warehouse, model_path, str(tmp_path / "first"), NEW_YEAR, totals_path
    )

    start_times = []
    original_read = warehouse.login_logs
    monkeypatch.setattr(
        warehouse,
        "login_logs",
        lambda start, end=None: start_times.append(start) or original_read(start, end),
    )
    scores_df = scoring.score_attempts(
        warehouse, model_path, str(tmp_path / "second"), at_minute(0), totals_path
    )
    assert values(scores_df) == values(expected_df) != []
    assert min(start_times) == NEW_YEAR


def test_lockout_risk_is_independent_of_own_label(odd_table):
    users_df = odd_table("users")
    logs_df = odd_table("login_logs")
    is_target = col("user_id") == 3
    locked_scores, unlocked_scores = (
        values(
            lockouts.lockout_risk(
                users_df.withColumn("is_locked_out", label), logs_df
            ).filter(is_target),
            "risk_score",
        )
        for label in (
            col("is_locked_out") | is_target,
            col("is_locked_out") & ~is_target,
        )
    )
    assert locked_scores == pytest.approx(unlocked_scores)


def test_dormancy_score_ignores_future_outcomes(odd_table):
    users_df = odd_table("users")
    logs_df = odd_table("login_logs")
    baseline, perturbed = (
        dict(
            values(
                dormancy.dormancy_risk(users_df, df, NEW_YEAR, timedelta(days=30)),
                "user_id",
                "dormancy_score",
            )
        )
        for df in (logs_df, flip_future_outcomes(logs_df, NEW_YEAR))
    )
    assert baseline == pytest.approx(perturbed)


def test_address_clusters_are_compact(spark, learnable_dir):
    rows = values(predictions.address_behaviour_clusters(spark, learnable_dir))
    assert [row[:-1] for row in rows] == fetch_sql_rows(
        learnable_dir,
        """SELECT ip_address, count(*), count(DISTINCT user_id), count(DISTINCT attempted_at::DATE),
                  count(*) FILTER (NOT is_success) / count(*) FROM login_logs GROUP BY ALL""",
    )
    points = np.array([[*np.log(row[1:4]), row[4]] for row in rows])
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    clusters = np.array([row[-1] for row in rows])
    distances = np.array(
        [
            ((points - points[clusters == c].mean(axis=0)) ** 2).sum(axis=1)
            for c in range(5)
        ]
    )
    assert (distances.argmin(axis=0) == clusters).mean() >= 0.95
    assert distances[clusters, np.arange(len(rows))].sum() <= 0.5 * (points**2).sum()


def test_forecast_beats_mean_baseline_without_data_leakage(spark, learnable_dir):
    cutoff = datetime(2024, 1, 18)
    logs_df = Warehouse(spark, learnable_dir).login_logs()
    hourly_sql = "SELECT date_trunc('hour', attempted_at), count(*) FROM login_logs WHERE is_success GROUP BY 1"
    hourly_counts = dict(fetch_sql_rows(learnable_dir, hourly_sql))
    hours, actual, predicted = zip(
        *values(forecast.login_volume_forecast(logs_df, cutoff, 336))
    )
    mean_baseline = (
        sum(
            hourly_counts.get(cutoff - timedelta(hours=lag), 0) for lag in range(1, 673)
        )
        / 672
    )

    assert list(hours) == [cutoff + timedelta(hours=offset) for offset in range(336)]
    assert list(actual) == [hourly_counts.get(hour, 0) for hour in hours]
    assert (
        np.abs(np.subtract(actual, predicted)).sum()
        <= 0.8 * np.abs(np.subtract(actual, mean_baseline)).sum()
    )
    perturbed_df = forecast.login_volume_forecast(
        flip_future_outcomes(logs_df, cutoff), cutoff, 336
    )
    assert values(perturbed_df, "hour_start", "forecast") == list(zip(hours, predicted))


def test_forecast_is_zero_without_prior_successful_logins(spark):
    logs_df = make_df(spark, "login_logs", [attempt(1, -5), attempt(2, 5, True)])
    assert values(forecast.login_volume_forecast(logs_df, at_minute(0), 2)) == [
        (at_minute(0), 1, 0.0),
        (at_minute(60), 0, 0.0),
    ]


def test_anomalous_login_scores_highest_on_deviating_feature(spark):
    normal_logins = [attempt(day, day * MINUTES_PER_DAY, True) for day in range(30)]
    hour_outlier = attempt(100, 20.7 * MINUTES_PER_DAY, True)
    address_outlier = attempt(101, 30 * MINUTES_PER_DAY, True, ip_address="203.0.113.9")
    gap_outlier = attempt(102, 130 * MINUTES_PER_DAY, True)
    logs_df = make_df(
        spark,
        "login_logs",
        [*normal_logins, hour_outlier, address_outlier, gap_outlier, attempt(103)],
    )
    scores = collect_records(
        anomalies.login_anomaly_scores(logs_df, make_df(spark, "users", [user(1)]))
    )

    def get_top_log_ids(column: str, count: int = 1) -> set[int]:
        return {
            row["log_id"]
            for row in sorted(scores, key=lambda row: -row[column])[:count]
        }

    assert len(scores) == 33
    assert [
        get_top_log_ids(f"{feature}_surprise")
        for feature in ("hour", "address", "pace")
    ] == [{100}, {101}, {102}]
    assert get_top_log_ids("anomaly_score", 3) == {100, 101, 102}


def test_forecast_uses_full_history(spark):
    logs_df = make_df(
        spark,
        "login_logs",
        [attempt(1, -30 * 7 * MINUTES_PER_DAY, True), attempt(2, -5, True)],
    )
    # After the weeks with no logins, one login raises the level to 0.5 and the trend to 0.2, damped by 0.7.
    forecast_df = forecast.login_volume_forecast(logs_df, datetime(2024, 1, 11), 168)
    assert sum(values(forecast_df, "forecast")) == pytest.approx(0.64, abs=0.001)


def test_new_address_scores_higher_than_rare_address_on_high_volume_account(spark):
    rows = [
        attempt(
            n,
            n,
            True,
            ip_address={9: "rare", 5000: "rare", 5001: "new"}.get(n, "usual"),
        )
        for n in range(5002)
    ]
    scores_df = anomalies.login_anomaly_scores(
        make_df(spark, "login_logs", rows), make_df(spark, "users", [user(1)])
    )
    (_, rare_score), (_, new_score) = values(
        scores_df.filter("log_id >= 5000"), "log_id", "address_surprise"
    )
    assert new_score == pytest.approx(rare_score + 1, abs=0.01)


def test_two_logins_establish_gap_and_address_baselines(spark):
    rows = [
        attempt(0, 0, True),
        attempt(1, MINUTES_PER_DAY, True),
        attempt(2, 61 * MINUTES_PER_DAY, True, ip_address="new"),
    ]
    scores_df = anomalies.login_anomaly_scores(
        make_df(spark, "login_logs", rows), make_df(spark, "users", [user(1)])
    )
    first_row, normal_row, anomalous_row = values(
        scores_df, "log_id", "address_surprise", "pace_surprise"
    )
    assert first_row == pytest.approx((0, np.log2(5), 0))
    # Gaps are padded by one hour: 25 hours vs. a total of 97 over five logins, then 1441 vs. 122 over six.
    assert normal_row == pytest.approx((1, 0, np.log2(1 + 25 * 5 / 97) - 1))
    assert anomalous_row == pytest.approx(
        (2, np.log2(7), np.log2(1 + 1441 * 6 / 122) - 1)
    )


def test_disowned_logins_rank_above_confirmed_logins(spark, sample_dir):
    labeled_df = feedback.takeover_model(spark, sample_dir).dropna(subset="disowned")
    scores_df = labeled_df.join(
        predictions.login_anomaly_scores(spark, sample_dir), "log_id"
    )
    labels, takeover_scores, anomaly_scores = zip(
        *values(scores_df, "disowned", "takeover_score", "anomaly_score")
    )
    assert compute_roc_auc(labels, takeover_scores) >= 0.85
    assert compute_roc_auc(labels, anomaly_scores) >= 0.7


def test_anomaly_scores_are_finite_on_edge_case_rows(odd_table):
    logs_df = odd_table("login_logs")
    scores_df = anomalies.login_anomaly_scores(logs_df, odd_table("users")).filter(
        "anomaly_score BETWEEN 0 AND 30"
    )
    assert values(scores_df, "log_id") == values(logs_df.filter("is_success"), "log_id")


def test_fuzzy_matching_finds_duplicates_and_excludes_relatives_and_name_collisions(
    spark,
):
    rng = random.Random(5)

    def generate_string(alphabet: str = string.ascii_lowercase) -> str:
        return "".join(rng.choices(alphabet, k=8))

    first_names, last_names = (
        [generate_string() for _ in range(count)] for count in (60, 200)
    )

    def generate_person() -> dict:
        names = dict(
            first_name=rng.choice(first_names), last_name=rng.choice(last_names)
        )
        return dict(
            names,
            phone_number=generate_string(string.digits),
            address=generate_string(),
            email=f"{generate_string()}@shop.example",
        )

    originals = [generate_person() for _ in range(1500)]
    duplicates = []
    for person in originals[:150]:
        name_col, contact_col = rng.choice(["first_name", "last_name"]), rng.choice(
            ["phone_number", "address"]
        )
        pos = rng.randrange(8)
        misspelt = (
            person[name_col][:pos]
            + rng.choice(["", "x", person[name_col][pos]])
            + person[name_col][pos + 1 :]
        )
        new_contact_fields = {
            key: generate_person()[key] for key in (contact_col, "email")
        }
        duplicates.append({**person, name_col: misspelt.upper(), **new_contact_fields})
    relatives = [
        {**person, "first_name": generate_string(), "email": generate_string()}
        for person in originals[75:225] * 3
    ]
    users_df = make_df(
        spark,
        "users",
        [user(n, **row) for n, row in enumerate(originals + duplicates + relatives)],
    )

    matches_df = people.fuzzy_person_matching(users_df)
    actual_pairs = set(values(matches_df, "user_a", "user_b"))
    expected_pairs = {(n, n + 1500) for n in range(150)}
    assert len(actual_pairs & expected_pairs) >= 0.95 * max(
        len(expected_pairs), len(actual_pairs)
    )
    assert set(values(people.fuzzy_person_clusters(users_df, 0.5), "user_id")) == {
        n for pair in actual_pairs for n in pair
    }


def test_fuzzy_matching_finds_all_alias_pairs_and_limits_shared_phone_candidates(
    spark, monkeypatch
):
    rng = random.Random(6)

    def generate_string(alphabet: str = string.ascii_lowercase) -> str:
        return "".join(rng.choices(alphabet, k=8))

    phones = [
        generate_string(string.digits) if n % 3 else "5550100" for n in range(3000)
    ]
    originals = [
        dict(
            first_name=generate_string(),
            last_name=generate_string(),
            address=generate_string(),
            phone_number=phone,
        )
        for phone in phones
    ]
    relocated = [
        {**row, "address": generate_string(), "last_name": row["last_name"][n % 2 :]}
        for n, row in enumerate(originals[1:60])
    ]
    name = originals[0]["first_name"]
    aliases = [
        {**originals[0], "first_name": spelling}
        for spelling in (name, name[1:], name + "x", name[:-1])
    ]
    users_df = make_df(
        spark,
        "users",
        [user(n, **row) for n, row in enumerate(originals + aliases + relocated)],
    )
    pair_counts = []
    original_compare = people._compared
    monkeypatch.setattr(
        people,
        "_compared",
        lambda pairs, records: pair_counts.append(pairs.count())
        or original_compare(pairs, records),
    )

    same_person_ids = [0, 3000, 3001, 3002, 3003]
    assert set(combinations(same_person_ids, 2)) <= set(
        values(people.fuzzy_person_matching(users_df), "user_a", "user_b")
    )
    assert (
        values(
            people.fuzzy_person_clusters(users_df).filter("cluster_id = 0"), "user_id"
        )
        == same_person_ids
    )
    assert max(pair_counts) < 2 * len(originals)
