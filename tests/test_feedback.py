"""Tests for labels built from staff and owner reviews, and the metrics and models that use them. All data is synthetic."""

from pyspark.sql.functions import col

from gatebook.models.takeovers import takeover_risk
from gatebook.operators import labels
from tests.builders import attempt, at_minute, make_df, user, values


def create_match_reviews(spark, *rows):
    """Build a DataFrame of ``(user_a, user_b, minute, same_person)`` reviews with sequential IDs."""
    return _create_reviews(
        spark,
        "person_reviews",
        ("user_a", "user_b", "reviewed_at", "same_person"),
        rows,
    )


def create_login_reviews(spark, *rows):
    """Build a DataFrame of ``(log_id, minute, disowned)`` reviews with sequential IDs."""
    return _create_reviews(
        spark, "login_reviews", ("log_id", "reviewed_at", "disowned"), rows
    )


def _create_reviews(spark, table_name, columns, rows):
    timestamped_rows = (
        (*keys, None if minute is None else at_minute(minute), label)
        for *keys, minute, label in rows
    )
    return make_df(
        spark,
        table_name,
        (
            {"review_id": i, **dict(zip(columns, row))}
            for i, row in enumerate(timestamped_rows)
        ),
    )


def test_person_labels_use_latest_non_null_review_per_valid_pair(spark):
    latest_by_time = [(2, 1, 9, False), (1, 2, 5, True)]
    latest_by_id = [(1, 3, 5, True), (1, 3, 5, False)]
    null_time_or_label = [(2, 3, 0, True), (2, 3, None, False), (3, 2, 9, None)]
    consistent = [(4, 1, None, True), (1, 4, None, True)]
    invalid = [
        (1, 1, 0, True),
        (1, None, 0, True),
        (1, 99, 0, True),
        (-9, 1, 0, True),
        (3, 4, 0, None),
    ]
    reviews_df = create_match_reviews(
        spark,
        *latest_by_time,
        *latest_by_id,
        *null_time_or_label,
        *consistent,
        *invalid,
    )
    assert values(
        labels.build_person_labels(
            reviews_df, make_df(spark, "users", map(user, range(1, 5)))
        )
    ) == [
        (1, 2, False, 2, True),
        (1, 3, False, 2, True),
        (1, 4, True, 2, False),
        (2, 3, True, 2, True),
    ]


def test_match_quality_uses_inclusive_threshold_and_treats_unscored_pairs_as_non_matches(
    spark,
):
    labels_df = create_match_reviews(
        spark, (1, 2, 0, True), (1, 3, 0, False), (1, 4, 0, True), (1, 5, 0, False)
    )
    scored_pairs = [(1, 2, 0.9), (1, 3, 0.5), (7, 8, 1.0)]
    matches_df = spark.createDataFrame(
        scored_pairs, "user_a long, user_b long, match_probability double"
    )
    assert values(
        labels.evaluate_match_quality(matches_df, labels_df, (0.5, 0.9, 0.9, 1))
    ) == [
        (0.5, 4, 1, 1, 1, 0.5, 0.5),
        (0.9, 4, 1, 0, 1, 1.0, 0.5),
        (1.0, 4, 0, 0, 2, None, 0.0),
    ]


def test_exposure_flags_non_responders_only_when_most_responders_disown_address(spark):
    logins = [
        (1, "bad"),
        (1, "bad"),
        (2, "bad"),
        (2, "bad"),
        (1, "cafe"),
        (1, "cafe"),
        (2, "cafe"),
        (3, "cafe"),
    ]
    logs = [
        attempt(n, n, ok=True, user_id=user_id, ip_address=address)
        for n, (user_id, address) in enumerate(logins)
    ]
    logs = make_df(
        spark, "login_logs", [*logs, attempt(8, user_id=3, ip_address="bad")]
    )
    disowned_by_log_id = {
        0: True,
        1: False,
        2: None,
        4: True,
        5: True,
        6: False,
        8: False,
        99: True,
        None: True,
    }
    reviews_df = create_login_reviews(
        spark,
        *((log_id, 0, disowned) for log_id, disowned in disowned_by_log_id.items()),
    )
    assert values(labels.find_disowned_address_exposure(logs, reviews_df)) == [
        (2, "bad", 2, at_minute(2), at_minute(3), 1, 0)
    ]


def test_unreported_takeovers_rank_highest_among_unlabeled_logins(spark):
    logs, takeover_ids, reviews = [], set(), []
    for user_id in range(60):
        is_victim, new_address = user_id % 2 == 0, f"203.0.113.{user_id}"
        events = [(day * 1440, True, f"192.0.2.{user_id}") for day in range(6)]
        events += [
            (9000 + offset, False, new_address) for offset in range(4 * is_victim)
        ] + [(9010, True, new_address)]
        for minute, is_success, address in events:
            logs.append(
                attempt(
                    len(logs), minute, is_success, user_id=user_id, ip_address=address
                )
            )
        takeover_ids |= {len(logs) - 1} if is_victim else set()
        reviews += (
            [(len(logs) - 1, 0, is_victim), (len(logs) - len(events) + 4, 0, False)]
            if user_id < 40
            else []
        )
    users_df = make_df(spark, "users", map(user, range(60)))
    scores_df = takeover_risk(
        make_df(spark, "login_logs", logs),
        users_df,
        create_login_reviews(spark, *reviews),
    )

    assert values(scores_df, "log_id") == [
        row["log_id"] for row in logs if row["is_success"]
    ]
    ranked = values(
        scores_df.filter(col("disowned").isNull()), "takeover_score", "log_id"
    )
    assert {log_id for _, log_id in ranked[-10:]} <= takeover_ids
