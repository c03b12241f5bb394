"""Hand-computed test cases for behaviour that the declared rules leave unspecified."""

import re
from datetime import datetime, timedelta

import pytest

from gatebook import LOGIN_LOGS, USERS
from gatebook.functions.keyed import random_tokens
from gatebook.operators import (
    conform,
    constraints,
    contacts,
    ingest,
    lifecycle,
    lockouts,
    logins,
    matching,
    quality,
)
from gatebook.operators.deletion import restrict_delete
from gatebook.operators.erasure import find_erasable_accounts, without_erased
from gatebook.operators.similarity import similar_attack_addresses
from gatebook.operators.threats import detect_failure_spikes
from gatebook.plans.scratch import materialize
from gatebook.session import overriding
from tests.builders import (
    AS_OF,
    BASE_TIME,
    ONE_MICROSECOND,
    TOKEN,
    attempt,
    at_minute,
    collect_records,
    make_df,
    user,
    values,
)

QUARTER_HOUR = timedelta(minutes=15)
MAX_ID = 2**63 - 1


def test_defaults_fill_missing_columns_but_not_explicit_nulls(spark):
    explicit_nulls_df = make_df(spark, "users", [user(1, role=None)])
    missing_columns_df = explicit_nulls_df.drop(
        "role", "is_active", "created_at", "city"
    )
    columns = ("role", "is_active", "created_at", "city")
    assert values(conform.conform(explicit_nulls_df, USERS, AS_OF), *columns) == [
        (None, None, None, None)
    ]
    assert values(conform.conform(missing_columns_df, USERS, AS_OF), *columns) == [
        ("C", False, AS_OF, None)
    ]


def test_default_insert_timestamp_is_constant_across_rows_and_actions(spark):
    timestamped_df = conform.fill_insert_timestamps(spark.range(3), LOGIN_LOGS)
    assert (
        len(
            {
                *values(timestamped_df, "attempted_at"),
                *values(timestamped_df, "attempted_at"),
            }
        )
        == 1
    )


def test_valid_to_is_clamped_to_month_end(spark):
    expected = {
        datetime(2023, 8, 31, 13, 45): datetime(2024, 2, 29, 13, 45),
        datetime(2024, 8, 31): datetime(2025, 2, 28),
        datetime(2024, 2, 29, 8): datetime(2024, 8, 29, 8),
        None: None,
    }
    users = make_df(
        spark, "users", [user(1, created_at=created) for created in expected]
    )
    assert (
        dict(values(conform.derive_valid_to(users), "created_at", "valid_to"))
        == expected
    )


def test_assign_identity_reaches_max_id_then_raises_on_overflow(spark):
    df = spark.range(2)
    assert values(conform.assign_identity(df, "n", ["id"], MAX_ID - 2), "n") == [
        MAX_ID - 1,
        MAX_ID,
    ]
    with pytest.raises(Exception, match="identity overflow"):
        conform.assign_identity(df, "n", ["id"], MAX_ID - 1).collect()


def test_invalid_rows_are_excluded_from_email_uniqueness_check(spark):
    batch = make_df(
        spark,
        "user_imports",
        [user(7, role="X"), user(7), user(7, email=" USER7@shop.example"), user(3)],
    )
    accepted, rejected = ingest.validated_append(
        batch.drop("user_id"), make_df(spark, "users", [user(3)]), USERS, AS_OF
    )
    assert values(accepted, "row_ref", "user_id") == [(2, 4)]
    assert values(rejected, "row_ref", "reasons") == [
        (1, "domain:role"),
        (3, "unique:email"),
        (4, "unique:email"),
    ]


def test_validated_append_assigns_timestamps_and_ids_and_enforces_foreign_key(spark):
    batch = make_df(
        spark, "login_feed", [attempt(None), attempt(None, user_id=9)]
    ).drop("log_id", "attempted_at")
    existing_logs = make_df(spark, "login_logs", [])
    users = make_df(spark, "users", [user(1)])
    accepted, rejected = ingest.validated_append(
        batch, existing_logs, LOGIN_LOGS, AS_OF, parent=users, last_id=40
    )
    assert values(accepted, "log_id", "attempted_at") == [(41, AS_OF)]
    assert values(rejected, "reasons") == ["foreign_key:user_id"]
    with pytest.raises(ValueError, match="parent"):
        ingest.validated_append(batch, existing_logs, LOGIN_LOGS, AS_OF)


def test_length_counts_code_points(spark):
    df = make_df(
        spark,
        "user_imports",
        [user(1, first_name="🙂" * 50), user(2, first_name="x" * 50 + " ")],
    )
    assert values(constraints.check_length(df, USERS)) == [(2, "length", "first_name")]


def test_table_without_domain_rule_has_no_domain_violations(spark):
    assert (
        values(
            constraints.check_domain(
                make_df(spark, "login_feed", [attempt(1)]), LOGIN_LOGS
            )
        )
        == []
    )


def test_restrict_delete_blocks_referenced_accounts(spark):
    users = make_df(spark, "users", map(user, (1, 2, 3)))
    logs = make_df(spark, "login_logs", [attempt(1)])
    requests = make_df(
        spark,
        "deletion_requests",
        [{"user_id": user_id} for user_id in (1, 2, 2, None, 9)],
    )
    remaining, blocked = restrict_delete(users, logs, requests)
    assert (values(remaining, "user_id"), values(blocked, "user_id")) == ([1, 3], [1])
    assert remaining.columns == USERS.names
    assert values(logins.join_user_logins(users, logs), "user_id") == [1]


def test_verification_requires_matching_unexpired_token(spark):
    pending = {"verification_token": TOKEN, "verification_token_expiry": BASE_TIME}
    users = make_df(spark, "users", [user(1, **pending), user(2, **pending), user(3)])
    rows = [
        (1, f" {TOKEN.upper()}", BASE_TIME - ONE_MICROSECOND),
        (2, TOKEN, BASE_TIME),
        (3, TOKEN, BASE_TIME - ONE_MICROSECOND),
    ]
    submissions = make_df(
        spark,
        "token_submissions",
        [
            dict(user_id=user_id, token=token, submitted_at=ts)
            for user_id, token, ts in rows
        ],
    )
    assert values(
        lifecycle.verify_accounts(users, submissions).filter("is_verified"), "user_id"
    ) == [1]


def test_tokens_are_issued_only_to_unverified_accounts_without_valid_token(spark):
    rows = [
        user(1),
        user(2, is_verified=False, verification_token=TOKEN),
        user(3, verification_token=TOKEN, verification_token_expiry=AS_OF),
        user(4, verification_token_expiry=AS_OF + ONE_MICROSECOND),
        user(
            5,
            verification_token=TOKEN,
            verification_token_expiry=AS_OF + ONE_MICROSECOND,
        ),
        user(6, is_verified=True),
    ]
    users = make_df(spark, "users", rows)
    token_ttl = timedelta(days=7)
    updated_df = lifecycle.issue_tokens(users, random_tokens(spark), token_ttl, AS_OF)
    issued_df = updated_df.filter("token_issued")
    tokens = values(issued_df, "verification_token")

    assert values(issued_df, "user_id", "verification_token_expiry", "updated_at") == [
        (user_id, AS_OF + token_ttl, AS_OF) for user_id in (1, 2, 3, 4)
    ]
    assert all(
        re.fullmatch(r"[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}", token)
        for token in tokens
    )
    assert len({*tokens, TOKEN}) == 5
    assert values(issued_df, "verification_token") == tokens
    assert (
        collect_records(updated_df.select(USERS.names))[4:]
        == collect_records(users)[4:]
    )
    assert (
        lifecycle.issue_tokens(updated_df, random_tokens(spark), token_ttl, AS_OF)
        .filter("token_issued")
        .isEmpty()
    )
    assert not set(tokens) & set(
        values(users.select(random_tokens(spark).alias("token")), "token")
    )


@pytest.mark.parametrize(
    "update", ["changes", "verify", "clear", "expire", "lock", "nightly"]
)
def test_updates_are_idempotent(spark, odd_table, update):
    submissions = odd_table("token_submissions")
    failures = odd_table("login_logs").filter("not is_success")
    update_fn, *inputs = {
        "changes": (contacts.apply_changes, odd_table("profile_changes")),
        "verify": (lifecycle.verify_accounts, submissions),
        "clear": (lifecycle.clear_expired_tokens, AS_OF),
        "expire": (lifecycle.expire_accounts, AS_OF),
        "lock": (lifecycle.apply_lockouts, failures, AS_OF),
        "nightly": (lifecycle.maintain_accounts, submissions, failures, AS_OF),
    }[update]
    updated_df = make_df(
        spark, "users", collect_records(update_fn(odd_table("users"), *inputs))
    )
    assert values(updated_df) != values(odd_table("users"))
    assert values(update_fn(updated_df, *inputs), *USERS.names) == values(updated_df)


def test_lockout_window_is_inclusive_and_ignores_successes(spark):
    rows = [attempt(1, 0), attempt(2, 5), attempt(3, 10, True), attempt(4, 15)]
    rows.append(attempt(5, attempted_at=at_minute(20) + ONE_MICROSECOND))
    lockouts_df = lockouts.detect_lockouts(
        make_df(spark, "login_logs", rows), 3, QUARTER_HOUR
    )
    assert values(lockouts_df) == [(1, 4, at_minute(15), 3)]


def test_failure_streak_ends_at_success_or_end_of_log(spark):
    logs = make_df(
        spark,
        "login_logs",
        [attempt(n, n, outcome == "S") for n, outcome in enumerate("FFSFSSFFF")],
    )
    actual = values(
        logins.find_failure_streaks(logs, 2),
        "first_log_id",
        "failures",
        "ended_by_success",
    )
    assert actual == [(0, 2, True), (6, 3, False)]


def test_recent_attempts_applies_group_limit_before_shuffle(spark):
    recent_df = logins.get_recent_attempts(
        make_df(spark, "login_logs", [attempt(1), attempt(2)]), 1
    )
    assert values(recent_df, "log_id") == [2]
    assert re.search(
        "WindowGroupLimit.*Partial",
        recent_df._jdf.queryExecution().executedPlan().toString(),
    )


def test_erasure_shuffles_email_digest_with_log_rows_only_once(spark, capsys):
    users = make_df(spark, "users", [user(1), user(2), user(2)])
    requests = make_df(spark, "deletion_requests", [user(2)])
    erased_accounts = materialize(
        find_erasable_accounts(users, make_df(spark, "login_logs", []), requests)
    )
    retained_rows = [
        attempt(1),
        attempt(1),
        attempt(2, user_id=None, email=None),
        attempt(3, email=""),
    ]
    erased_rows = [
        attempt(4, user_id=2, email=None),
        attempt(5, user_id=None, email=" USER2@shop.example"),
    ]
    with overriding(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        filtered_df = without_erased(
            make_df(spark, "login_logs", retained_rows + erased_rows), erased_accounts
        )
        filtered_df.explain("formatted")
        assert values(filtered_df) == values(
            make_df(spark, "login_logs", retained_rows)
        )
    plan = capsys.readouterr().out
    exchange_inputs = re.findall(r"\) Exchange\nInput .*log_id.*", plan)
    assert ["_email" in columns for columns in exchange_inputs] == [True, False]
    assert "Aggregate" not in plan


def test_hourly_count_equal_to_threshold_is_not_a_spike(spark):
    hourly_counts = [1, 3, 4, 0, 7]
    rows = [
        attempt(10 * hour + n, 60 * hour)
        for hour, count in enumerate(hourly_counts)
        for n in range(count)
    ]
    result_df = detect_failure_spikes(
        make_df(spark, "login_logs", rows), deviations=2, baseline_hours=2
    )
    assert values(result_df) == [
        (at_minute(120), 4, 2.0, 1.0, False),
        (at_minute(240), 7, 2.0, 2.0, True),
    ]


def test_identity_gaps_cover_full_bigint_range(spark):
    users = make_df(spark, "users", map(user, (-MAX_ID - 1, -1, 0, 63, 64, MAX_ID)))
    actual = values(
        quality.find_identity_gaps(users, "user_id"), "gap_start", "gap_end"
    )
    assert actual == [(-MAX_ID, -2), (1, 62), (65, MAX_ID - 1)]


def test_email_typo_matching_allows_one_code_point_edit_but_no_transposition(spark):
    users = make_df(
        spark,
        "users",
        [user(1, email="ab🙂@x"), user(2, email="a"), user(3, email="ac🙂@x")],
    )
    typed_emails = ["ab@x", "AB@X ", "ba🙂@x", "a🙂@x", "ab🙂@xy", "", "ab🙂@x", None]
    matches = matching.match_mistyped_emails(
        make_df(spark, "login_attempts", [{"email": e} for e in typed_emails]), users
    )
    assert values(matches) == [
        ("", 2, 1),
        ("ab@x", 1, 2),
        ("ab🙂@xy", 1, 1),
        ("a🙂@x", 1, 1),
        ("a🙂@x", 3, 1),
    ]


@pytest.mark.parametrize("least", [0.3, 0.5, 1.0])
def test_similar_addresses_match_brute_force_jaccard(spark, least):
    targets = {f"ip{n:02}": {0, *range(n % 17, n % 17 + 2 + n % 5)} for n in range(100)}
    rows = [
        attempt(0, ip_address=address, user_id=target)
        for address in targets
        for target in targets[address]
    ]
    expected = [
        (a, b, len(x & y), len(x & y) / len(x | y))
        for a, x in targets.items()
        for b, y in targets.items()
        if a < b and min(len(x), len(y)) >= 4 and len(x & y) / len(x | y) >= least
    ]
    assert (
        values(similar_attack_addresses(make_df(spark, "login_logs", rows), 4, least))
        == expected
        != []
    )


def test_similar_addresses_handle_target_lists_with_different_chunk_counts(spark):
    targets = {"a": range(1000), "b": range(100, 1700), "c": range(1500, 3000)}
    rows = [
        attempt(0, ip_address=address, user_id=target)
        for address in targets
        for target in targets[address]
    ]
    assert values(
        similar_attack_addresses(make_df(spark, "login_logs", rows), 5, 0.5)
    ) == [("a", "b", 900, 900 / 1700)]
