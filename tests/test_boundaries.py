"""Operator boundary tests with hand-computed results and a row on each side of every documented boundary."""

import random
from datetime import date, datetime, timedelta
from fractions import Fraction

import pytest

from gatebook import LOGIN_LOGS, USERS
from gatebook.operators import (
    accounts,
    constraints,
    ingest,
    logins,
    quality,
    reviews,
    similarity,
)
from gatebook.plans.joins import filter_by_key_ranges
from gatebook.session import overriding
from tests.builders import (
    AS_OF,
    BASE_TIME,
    ONE_MICROSECOND,
    TOKEN,
    attempt,
    make_df,
    user,
    values,
)

DAY, HOUR = timedelta(days=1), timedelta(hours=1)


def at(log_id: int, time: datetime, ok: bool = True, **columns) -> dict:
    """Build a login attempt at the given time, with user_id defaulting to log_id."""
    return attempt(
        log_id, ok=ok, **{"user_id": log_id, "attempted_at": time, **columns}
    )


def test_rejected_rows_do_not_reserve_unique_keys(spark):
    keys = [
        (7, "taken"),
        (7, "a"),
        (8, "a"),
        (8, "b"),
        (7, "c"),
        (9, "c"),
        (1, "d"),
        (10, "d"),
        (10, "b"),
    ]
    batch_df = make_df(
        spark, "user_imports", [user(user_id, email=email) for user_id, email in keys]
    )
    accepted_df, rejected_df = ingest.validated_append(
        batch_df, make_df(spark, "users", [user(1, email="TAKEN")]), USERS, AS_OF
    )
    assert values(accepted_df, "user_id", "email") == [
        (7, "a"),
        (8, "b"),
        (9, "c"),
        (10, "d"),
    ]
    dup_id = "primary_key:user_id"
    dup_email = "unique:email"
    assert values(rejected_df, "row_ref", "reasons") == [
        (1, dup_email),
        (3, dup_email),
        (5, dup_id),
        (7, dup_id),
        (9, dup_id),
    ]


def test_constraint_checks_report_violations(spark):
    import_rows = [
        user(1),
        user(1, email=None),
        user(None, email=" USER1@shop.example"),
        user(4),
    ]
    imports_df = make_df(spark, "user_imports", import_rows)
    feed_df = make_df(
        spark,
        "login_feed",
        [attempt(1), attempt(2, user_id=None), attempt(3, user_id=4)],
    )
    existing_df = make_df(spark, "users", [user(4)])
    assert values(
        constraints.check_not_null(imports_df, USERS), "row_ref", "column_name"
    ) == [(2, "email")]
    assert values(constraints.check_primary_key(imports_df, USERS), "row_ref") == [
        1,
        2,
        3,
    ]
    assert values(constraints.check_unique(imports_df, USERS), "row_ref") == [1, 3]
    assert values(
        constraints.check_unique(imports_df, USERS, existing_df), "row_ref"
    ) == [1, 3, 4]
    assert values(constraints.check_foreign_key(feed_df, existing_df), "row_ref") == [1]
    assert values(
        constraints.check_cardinality(
            make_df(spark, "users", [user(1), user(2)]), feed_df
        ),
        "user_id",
    ) == [2]


def test_account_status_precedence(spark):
    active_fields = {
        "is_verified": True,
        "is_active": True,
        "valid_to": AS_OF + ONE_MICROSECOND,
    }
    overrides = [
        {"is_locked_out": True, "valid_to": AS_OF},
        {"valid_to": AS_OF, "is_verified": False},
    ]
    overrides += [
        {"is_verified": None, "is_active": False},
        {"is_active": None},
        {},
        {"valid_to": None},
    ]
    users_df = make_df(
        spark,
        "users",
        [user(n, **active_fields | override) for n, override in enumerate(overrides)],
    )
    actual = [
        status
        for _, status in values(
            accounts.account_status(users_df, AS_OF), "user_id", "status"
        )
    ]
    assert actual == ["locked", "expired", "unverified", "inactive", "active", "active"]


def test_conflicting_states_and_weak_credentials(spark):
    users_df = make_df(
        spark,
        "users",
        [
            user(1, is_active=True, created_at=AS_OF, updated_at=AS_OF, salt="same"),
            user(2, is_verified=True, verification_token=TOKEN, salt="same"),
            user(
                3,
                created_at=AS_OF,
                updated_at=AS_OF - ONE_MICROSECOND,
                salt="SAME",
                password_hash="h" * 127,
            ),
        ],
    )
    assert values(accounts.state_conflicts(users_df), "user_id", "conflict") == [
        (1, "active_unverified"),
        (2, "token_without_expiry"),
        (2, "verified_with_token"),
        (3, "updated_before_created"),
    ]
    actual = values(accounts.credential_audit(users_df), "user_id", "finding")
    assert actual == [
        (1, "shared_salt"),
        (2, "shared_salt"),
        (3, "unexpected_hash_length"),
    ]


def test_signup_cohorts_and_geo_rollup(spark):
    new_year = datetime(2024, 1, 1)
    december_user = user(
        1, created_at=new_year - ONE_MICROSECOND, valid_to=AS_OF, country="X"
    )
    users_df = make_df(
        spark,
        "users",
        [december_user, user(2, created_at=new_year, valid_to=AS_OF + ONE_MICROSECOND)],
    )
    cohorts = values(
        accounts.signup_cohorts(users_df, AS_OF), "cohort_month", "expired"
    )
    assert cohorts == [(date(2023, 12, 1), 1), (date(2024, 1, 1), 0)]
    rollup = values(accounts.geo_rollup(users_df), "country", "city", "users")
    assert rollup == [
        (None, None, 1),
        (None, None, 1),
        (None, None, 2),
        ("X", None, 1),
        ("X", None, 1),
    ]


def test_windows_and_running_totals(spark):
    rows = [
        at(3, BASE_TIME, False),
        at(2, BASE_TIME),
        at(1, BASE_TIME + HOUR),
        at(4, BASE_TIME - ONE_MICROSECOND),
    ]
    logs_df = make_df(spark, "login_logs", rows)
    windows = values(
        logins.build_login_timeseries(logs_df, HOUR), "window_start", "attempts"
    )
    assert windows == [(BASE_TIME - HOUR, 1), (BASE_TIME, 2), (BASE_TIME + HOUR, 1)]
    assert values(
        logins.compute_running_ip_totals(logs_df),
        "log_id",
        "attempts",
        "failures",
        "previous_at",
    ) == [
        (1, 4, 1, BASE_TIME),
        (2, 2, 0, BASE_TIME - ONE_MICROSECOND),
        (3, 3, 1, BASE_TIME),
        (4, 1, 0, None),
    ]
    summary = values(
        logins.summarize_ip_logins(logs_df),
        "failure_rate",
        "distinct_users",
        "first_at",
        "last_at",
    )
    assert summary == [(0.25, 4, BASE_TIME - ONE_MICROSECOND, BASE_TIME + HOUR)]


def test_recent_attempts_match_above_and_below_window_group_limit(spark, odd_table):
    logs_df = odd_table("login_logs")
    with overriding(spark, {"spark.sql.optimizer.windowGroupLimitThreshold": "2"}):
        sliced_df = logins.get_recent_attempts(logs_df, 7)
    assert (values(sliced_df), sliced_df.dtypes) == (
        values(direct_df := logins.get_recent_attempts(logs_df, 7)),
        direct_df.dtypes,
    )


def test_sessionization_and_double_submits(spark):
    times = [
        BASE_TIME,
        BASE_TIME,
        BASE_TIME + HOUR,
        BASE_TIME + 2 * HOUR + ONE_MICROSECOND,
    ]
    logs_df = make_df(
        spark, "login_logs", [at(n, time, user_id=1) for n, time in enumerate(times)]
    )
    assert values(logins.sessionize_logins(logs_df, HOUR), "visit_no", "attempts") == [
        (1, 3),
        (2, 1),
    ]
    assert values(quality.find_double_submits(logs_df), "log_id") == [1]


def test_validity_period_includes_start_and_excludes_end(spark):
    users_df = make_df(
        spark,
        "users",
        [user(n, created_at=BASE_TIME, valid_to=AS_OF) for n in range(4)],
    )
    logs_df = make_df(
        spark,
        "login_logs",
        map(
            at,
            range(4),
            [BASE_TIME - ONE_MICROSECOND, BASE_TIME, AS_OF - ONE_MICROSECOND, AS_OF],
        ),
    )
    actual = values(
        reviews.find_attempts_outside_validity(users_df, logs_df), "log_id", "reason"
    )
    assert actual == [(0, "before_creation"), (3, "after_expiry")]


@pytest.mark.parametrize(
    ("report", "ok"),
    [(reviews.dormant_accounts, True), (reviews.unlock_candidates, False)],
)
def test_inactivity_period_includes_start_and_excludes_end(spark, report, ok):
    users_df = make_df(
        spark, "users", [user(n, is_active=True, is_locked_out=True) for n in range(4)]
    )
    times = [AS_OF - DAY - ONE_MICROSECOND, AS_OF - DAY, AS_OF - ONE_MICROSECOND, AS_OF]
    logs_df = make_df(
        spark, "login_logs", [at(n, time, ok) for n, time in enumerate(times)]
    )
    assert values(report(users_df, logs_df, DAY, AS_OF), "user_id") == [0, 3]


def test_notice_period_excludes_start_and_includes_end(spark):
    expiry_times = [
        AS_OF,
        AS_OF + ONE_MICROSECOND,
        AS_OF + DAY,
        AS_OF + DAY + ONE_MICROSECOND,
    ]
    users_df = make_df(
        spark,
        "users",
        [user(n, is_active=True, valid_to=time) for n, time in enumerate(expiry_times)],
    )
    logs_df = make_df(spark, "login_logs", [at(1, AS_OF - DAY), at(2, AS_OF)])
    assert values(
        reviews.find_expiring_accounts(users_df, logs_df, DAY, AS_OF),
        "user_id",
        "recent_successes",
    ) == [(1, 1), (2, 0)]


def test_ineligible_account_with_null_updated_at_is_reported(spark):
    users_df = make_df(
        spark,
        "users",
        [
            user(n, updated_at=time)
            for n, time in enumerate([None, BASE_TIME - ONE_MICROSECOND, BASE_TIME])
        ],
    )
    logs_df = make_df(spark, "login_logs", [at(n, BASE_TIME) for n in range(3)])
    assert values(reviews.find_ineligible_logins(users_df, logs_df), "user_id") == [
        0,
        1,
    ]


@pytest.mark.parametrize(
    ("user_id", "token", "time", "outcome"),
    [
        (1, TOKEN.upper(), BASE_TIME - ONE_MICROSECOND, "in_time"),
        (1, TOKEN, BASE_TIME, "too_late"),
        (2, TOKEN, BASE_TIME, "other_account"),
        (2, TOKEN.replace("a", "b"), BASE_TIME, "already_verified"),
        (2, "cut", BASE_TIME, "unknown_token"),
        (3, TOKEN.replace("a", "b"), BASE_TIME, "unknown_token"),
    ],
)
def test_token_outcomes_distinguish_used_from_invalid_tokens(
    spark, user_id, token, time, outcome
):
    users = [
        user(1, verification_token=TOKEN, verification_token_expiry=BASE_TIME),
        user(2, is_verified=True),
        user(3),
    ]
    submissions_df = make_df(
        spark,
        "token_submissions",
        [{"user_id": user_id, "token": token, "submitted_at": time}],
    )
    assert values(
        reviews.summarize_token_submissions(
            make_df(spark, "users", users), submissions_df
        ),
        "outcome",
    ) == [outcome]


def test_outlier_id_does_not_widen_key_range_filter(spark):
    batch_df = spark.createDataFrame(
        [(3,), (None,), (2**63 - 1,), *((n,) for n in range(900, 950))], "id long"
    )
    assert values(filter_by_key_ranges(spark.range(1000), batch_df, "id"), "id") == [
        3,
        *range(900, 950),
    ]


def test_similarity_join_prunes_candidates_with_low_cardinality_targets(
    spark, monkeypatch
):
    rng = random.Random(7)
    target_lists = [rng.sample(range(200), 10) for _ in range(4000)]
    target_lists += [
        targets[:7] + rng.sample(range(200), 3) for targets in target_lists[:200]
    ]
    rows = [
        attempt(None, user_id=target, ip_address=f"{n:04d}")
        for n, targets in enumerate(target_lists)
        for target in targets
    ]
    captured = []
    find_candidates = similarity._candidate_lists
    monkeypatch.setattr(
        similarity,
        "_candidate_lists",
        lambda *args: captured.append(find_candidates(*args)) or captured[-1],
    )
    pairs_df = similarity.similar_attack_addresses(
        make_df(spark, LOGIN_LOGS.name, rows), 5, 0.5
    )

    masks = [sum(1 << target for target in set(targets)) for targets in target_lists]
    expected = [
        (f"{a:04d}", f"{b:04d}")
        for a, mask_a in enumerate(masks)
        for b, mask_b in enumerate(masks[a + 1 :], start=a + 1)
        if 2 * (mask_a & mask_b).bit_count() >= (mask_a | mask_b).bit_count()
    ]
    assert values(pairs_df, "ip_a", "ip_b") == expected
    assert captured[0].count() < Fraction(1, 100) * len(target_lists) ** 2 / 2
