"""Filesystem integration tests for jobs: persisted output and idempotent retries after an interruption."""

import re
from datetime import timedelta
from pathlib import Path

import pytest

from gatebook import LOGIN_LOGS, USERS, Warehouse, queries
from gatebook.jobs import accounts, compaction, erasure, exports, logs, summaries
from gatebook.sources.warehouse import UnfinishedRunError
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
    write_tables,
)
from tests.compare import assert_matches_sql

QUARTER_HOUR = timedelta(minutes=15)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    data_dir = write_tables(
        tmp_path,
        users=[
            user(1),
            user(2, verification_token=TOKEN, verification_token_expiry=AS_OF),
            user(5),
        ],
        login_logs=[
            attempt(1, 0),
            attempt(2, 1),
            attempt(3, 2),
            attempt(4, -5000, user_id=2),
        ],
        signups=[user(6), user(1), user(7, is_active="maybe"), user(8)],
        user_imports=[
            user(1, city="Newtown", updated_at=AS_OF),
            user(20),
            user(21, role=None),
        ],
        login_attempts=[
            attempt(None, 9),
            attempt(None, 3000),
            attempt(None, email="nobody"),
            attempt(None, ok=None),
        ],
        login_feed=[
            attempt(1),
            attempt(2, ip_address="other"),
            attempt(10, 3000),
            attempt(10, 3000),
            attempt(None),
        ],
        log_export_lines=[
            {"line_text": "30\t1\t::1\tkim\t2024-01-01 00:00:00\t1"},
            {"line_text": "cut\tshort"},
        ],
        token_submissions=[{"user_id": 2, "token": TOKEN, "submitted_at": BASE_TIME}],
        deletion_requests=[{"user_id": user_id} for user_id in (1, 2, 5)],
    )
    return Warehouse(spark, data_dir)


def path(warehouse: Warehouse, table_name: str) -> str:
    return f"{warehouse.root.path}/{table_name}.parquet"


def record(warehouse: Warehouse, output_name: str):
    return warehouse.spark.read.parquet(
        f"{warehouse.root.path}/runs/*-first/{output_name}"
    )


def list_snapshots(warehouse: Warehouse) -> list[str]:
    return (warehouse.root / "users").names("[!_]*")


@pytest.mark.parametrize("stop", ["*/users/000001-*", "*/finished/*"])
def test_load_accounts_retry_inserts_each_account_once(warehouse, stopped_before, stop):
    with stopped_before(stop):
        accounts.load_accounts(warehouse, "first", path(warehouse, "signups"), AS_OF)
    decisions_df = accounts.load_accounts(
        warehouse, "first", path(warehouse, "signups"), AS_OF
    )

    assert values(decisions_df, "row_ref", "user_id") == [
        (1, 6),
        (2, None),
        (3, None),
        (4, 7),
    ]
    assert values(warehouse.users(), "user_id") == [1, 2, 5, 6, 7]
    assert (list_snapshots(warehouse), warehouse.last_id(USERS)) == (
        ["000001-load_accounts-first"],
        7,
    )
    quarantined = values(record(warehouse, "quarantine"), "is_active", "reasons")
    assert quarantined == [(None, "unique:email"), ("maybe", "type:is_active")]


def test_jobs_initialize_warehouse_in_empty_directory(warehouse, tmp_path):
    (tmp_path / "new").mkdir()
    new_warehouse = Warehouse(warehouse.spark, tmp_path / "new")
    accounts.load_accounts(new_warehouse, "signups", path(warehouse, "signups"), AS_OF)
    logs.record_login_attempts(
        new_warehouse, "attempts", path(warehouse, "login_attempts"), AS_OF
    )
    assert values(new_warehouse.users(), "user_id") == [1, 2, 3]
    assert values(new_warehouse.login_logs(), "log_id", "user_id") == [(1, 2), (2, 2)]


def test_unfinished_run_blocks_new_run(warehouse, stopped_before):
    with stopped_before("*/finished/*"):
        accounts.verify_accounts(
            warehouse, "first", path(warehouse, "token_submissions")
        )
    with stopped_before("*/runs/*-second/quarantine"):
        logs.record_login_attempts(
            warehouse, "second", path(warehouse, "login_attempts"), AS_OF
        )
    with pytest.raises(UnfinishedRunError, match="second"):
        logs.record_login_attempts(
            warehouse, "third", path(warehouse, "login_attempts"), AS_OF
        )


def test_upsert_accounts_publishes_snapshot_and_quarantines_invalid_rows(warehouse):
    for _ in range(2):
        merged_df = accounts.upsert_accounts(
            warehouse, "first", path(warehouse, "user_imports")
        )
        assert values(merged_df, "user_id", "action") == [
            (1, "updated"),
            (2, "kept"),
            (5, "kept"),
            (20, "inserted"),
        ]
    assert values(record(warehouse, "quarantine"), "user_id", "reasons") == [
        (21, "not_null:role")
    ]
    assert (list_snapshots(warehouse), warehouse.last_id(USERS)) == (
        ["000001-upsert_accounts-first"],
        20,
    )


def test_nightly_snapshot_is_published_atomically(warehouse, stopped_before):
    job_args = (
        warehouse,
        "first",
        path(warehouse, "token_submissions"),
        AS_OF,
        3,
        QUARTER_HOUR,
    )
    users_before = values(warehouse.users())
    with stopped_before("*/_last_id.*"):
        accounts.nightly_account_maintenance(*job_args)
    assert values(warehouse.users()) == users_before

    result_df = accounts.nightly_account_maintenance(*job_args)
    assert values(result_df, "user_id", "actions") == [
        (1, "lock"),
        (2, "verify"),
        (5, ""),
    ]
    assert values(accounts.nightly_account_maintenance(*job_args)) == values(result_df)
    assert values(warehouse.users()) == values(result_df.drop("actions"))


@pytest.mark.parametrize(("since", "locked"), [(2, [1]), (3, [])])
def test_incremental_lockouts_count_failures_in_lookback_window(
    warehouse, since, locked
):
    users_df = accounts.apply_lockouts(
        warehouse, "first", AS_OF, 3, QUARTER_HOUR, since=at_minute(since)
    )
    assert values(users_df.filter("is_locked_out"), "user_id") == locked


def test_unlocked_account_is_relocked_only_by_new_failure_burst(
    warehouse, stopped_before
):
    def get_locked_user_ids() -> list[int]:
        return values(warehouse.users().filter("is_locked_out"), "user_id")

    accounts.apply_lockouts(warehouse, "first", at_minute(2), 3, QUARTER_HOUR)
    accounts.unlock_accounts(
        warehouse, "early", at_minute(3), quiet=timedelta(minutes=1)
    )
    assert get_locked_user_ids() == [1]
    with stopped_before("*/finished/*"):
        accounts.unlock_accounts(
            warehouse,
            "first",
            at_minute(3),
            quiet=timedelta(minutes=1) - ONE_MICROSECOND,
        )
    accounts.unlock_accounts(
        warehouse, "first", at_minute(3), quiet=timedelta(minutes=1) - ONE_MICROSECOND
    )
    assert (get_locked_user_ids(), values(warehouse.releases())) == (
        [],
        [(1, at_minute(3))],
    )

    warehouse.append_logs(
        make_df(
            warehouse.spark, "login_logs", [attempt(10 + n, n) for n in (3, 4, 5, 6)]
        )
    )
    submissions_path = path(warehouse, "token_submissions")
    accounts.nightly_account_maintenance(
        warehouse, "first", submissions_path, at_minute(5), 3, QUARTER_HOUR
    )
    assert get_locked_user_ids() == []
    relocked_df = accounts.relock_accounts(
        warehouse, "first", at_minute(6), 3, QUARTER_HOUR
    )
    assert values(relocked_df.filter("is_locked_out"), "user_id", "updated_at") == [
        (1, at_minute(6))
    ]


def test_change_credentials_applies_updates_and_enforces_unique_emails(spark, tmp_path):
    existing_users = [
        user(n, is_verified=True, verification_token=TOKEN, updated_at=at_minute(0))
        for n in range(1, 6)
    ]
    imports = [
        user(
            1,
            email="new@shop.example",
            password_hash="new",
            salt=None,
            updated_at=at_minute(1),
        ),
        user(
            2,
            email="NEW@shop.example ",
            password_hash="new",
            salt="new",
            updated_at=at_minute(2),
        ),
        user(3, email="user1@shop.example", updated_at=at_minute(3)),
        user(4, email="USER4@shop.example", updated_at=at_minute(4)),
        user(5, email="stale@shop.example", updated_at=at_minute(0)),
    ]
    warehouse = Warehouse(
        spark, write_tables(tmp_path, users=existing_users, user_imports=imports)
    )
    for _ in range(2):
        result_df = accounts.change_credentials(
            warehouse, "first", path(warehouse, "user_imports")
        )
        assert values(
            result_df,
            "user_id",
            "email",
            "salt",
            "verification_token",
            "updated_at",
            "changed",
        ) == [
            (1, "new@shop.example", "salt1", None, at_minute(1), "email"),
            (2, "user2@shop.example", "new", TOKEN, at_minute(2), "password"),
            (3, "user3@shop.example", "salt3", TOKEN, at_minute(0), ""),
            (4, "USER4@shop.example", "salt4", TOKEN, at_minute(4), "email"),
            (5, "user5@shop.example", "salt5", TOKEN, at_minute(0), ""),
        ]
    rejected_df = record(warehouse, "refused")
    assert values(rejected_df, "user_id", "reasons") == [
        (1, "not_null:salt"),
        (2, "unique:email"),
        (3, "unique:email"),
    ]
    assert not {"password_hash", "salt"} & set(rejected_df.columns)


def test_merge_reassigns_attempts_before_deleting_duplicate_account(
    spark, tmp_path, stopped_before
):
    shared_fields = {"last_name": "Same", "phone_number": "555 0100"}
    users = [
        user(1, **shared_fields, city="Old"),
        user(2),
        user(9, **shared_fields, role="A", address="New St", updated_at=AS_OF),
    ]
    warehouse = Warehouse(
        spark,
        write_tables(
            tmp_path, users=users, login_logs=[attempt(1), attempt(2, user_id=9)]
        ),
    )
    with stopped_before("*/users/000001-*"):
        accounts.merge_duplicate_accounts(warehouse, "first")
    assert (
        values(warehouse.login_logs(), "user_id"),
        values(warehouse.users(), "user_id"),
    ) == ([1, 1], [1, 2, 9])

    assert values(accounts.merge_duplicate_accounts(warehouse, "first")) == [(9, 1)]
    assert values(warehouse.users(), "user_id", "role", "address", "city")[0] == (
        1,
        "C",
        "New St",
        None,
    )
    assert (warehouse.users().count(), warehouse.last_id(USERS)) == (2, 9)


def test_erasure_scrubs_all_copies_and_reports_affected_directories(
    spark, tmp_path, stopped_before
):
    tables = {
        "users": [user(1), user(2), user(3, email="USER1@shop.example")],
        "login_logs": [attempt(1), attempt(2, -1, user_id=2)],
        "signups": [user(2), user(1)],
        "log_export_lines": [
            {"line_text": "7	 +3	::1	User2@shop.example"},
            {"line_text": None},
        ],
        "deletion_requests": [{"user_id": user_id} for user_id in (1, 2, 3)],
    }
    warehouse = Warehouse(spark, write_tables(tmp_path, **tables))
    accounts.load_accounts(warehouse, "old", path(warehouse, "signups"), AS_OF)
    with stopped_before("*/users/000002-*"):
        erasure.complete_erasure(warehouse, "first", str(tmp_path), BASE_TIME)
    assert values(
        erasure.complete_erasure(warehouse, "first", str(tmp_path), BASE_TIME)
    ) == [
        ("log_export_lines", 2, 1, 1),
        ("log_export_lines", 3, 1, 1),
        ("login_logs", 2, 1, 1),
        ("signups", 2, 1, 1),
        ("users", 2, 1, 1),
        ("users", 3, 1, 1),
    ]
    copies_by_dir = {
        directory.removeprefix(f"{tmp_path}/"): copy
        for directory, copy in values(record(warehouse, "holders"))
    }
    assert [directory for directory, copy in copies_by_dir.items() if copy is None] == [
        "login_logs.parquet",
        "users.parquet",
        "users/000001-load_accounts-old",
    ]
    assert values(
        record(warehouse, copies_by_dir["runs/load_accounts-old/quarantine"]), "email"
    ) == ["user1@shop.example"]


def test_erasure_counts_scrubs_and_verifies_each_table_once(
    spark, tmp_path, written_frames
):
    tables = {
        "users": [user(1), user(2)],
        "signups": [user(1), user(2)],
        "deletion_requests": [{"user_id": 2}],
    }
    erasure.complete_erasure(
        Warehouse(spark, write_tables(tmp_path, **tables)),
        "first",
        str(tmp_path),
        BASE_TIME,
    )

    def count_scans(directory: str) -> int:
        return sum(
            any(directory in file for file in df.inputFiles()) for df in written_frames
        )

    assert count_scans(f"{tmp_path}/signups.parquet") == 2
    assert count_scans(f"swept/{tmp_path.name}/signups.parquet") == 1


@pytest.mark.parametrize("log", ["appended", "rewritten"])
def test_erasure_counts_edge_case_rows_once_regardless_of_log_layout(
    spark, tmp_path, log
):
    expired = attempt(2, -1, user_id=2, email="user2@shop.example")
    email_match = attempt(3, email=" USER2@shop.example")
    tables = {
        "users": [
            user(1),
            user(2),
            user(3, email=None),
            user(3, email=None),
            user(None),
        ],
        "login_logs": [attempt(1), expired],
        "login_feed": [
            expired,
            expired,
            email_match,
            attempt(None, user_id=None, email=None),
            {**expired, "user_id": None},
        ],
        "token_submissions": [{"user_id": 2}],
        "deletion_requests": [{"user_id": user_id} for user_id in (2, 2, 3, None)],
    }
    base_warehouse = Warehouse(spark, write_tables(tmp_path, **tables))
    base_warehouse.append_logs(make_df(spark, "login_logs", [email_match]))
    if log == "rewritten":
        logs.compact_log(base_warehouse, "old")
    warehouse = base_warehouse.sandbox()
    warehouse.append_logs(make_df(spark, "login_logs", [{**expired, "log_id": 4}]))
    assert values(
        erasure.complete_erasure(warehouse, "first", str(tmp_path), BASE_TIME)
    ) == [
        ("login_feed", 2, 4, 1),
        ("login_logs", 2, 3, 1),
        ("token_submissions", 2, 1, 0),
        ("users", 2, 1, 2),
        ("users", 3, 4, 2),
    ]


def test_erasure_fails_if_scrubbed_table_still_contains_account(
    spark, tmp_path, monkeypatch
):
    tables = {
        "users": [user(2)],
        "signups": [user(1), user(2)],
        "deletion_requests": [{"user_id": 2}],
    }
    original_scrub = erasure.without_erased

    def scrub_only_tables_with_user_id(df, erased):
        return original_scrub(df, erased) if "user_id" in df.columns else df

    monkeypatch.setattr(erasure, "without_erased", scrub_only_tables_with_user_id)
    with pytest.raises(
        erasure.IncompleteErasureError, match="signups still holds rows of account 2"
    ):
        erasure.complete_erasure(
            Warehouse(spark, write_tables(tmp_path, **tables)),
            "first",
            str(tmp_path),
            BASE_TIME,
        )


def test_issue_tokens_is_idempotent(warehouse):
    first_run, rerun = (
        values(accounts.issue_tokens(warehouse, "first", AS_OF, QUARTER_HOUR))
        for _ in range(2)
    )
    assert (
        first_run
        == rerun
        == values(warehouse.users().dropna(subset="verification_token"))
    )


def test_deleted_account_id_is_not_reused(warehouse):
    accounts.delete_accounts(warehouse, "first", path(warehouse, "deletion_requests"))
    assert (
        values(record(warehouse, "blocked"), "user_id")
        == values(warehouse.users(), "user_id")
        == [1, 2]
    )
    accounts.load_accounts(warehouse, "first", path(warehouse, "signups"), AS_OF)
    assert values(warehouse.users(), "user_id") == [1, 2, 6, 7]
    assert list_snapshots(warehouse) == [
        "000001-delete_accounts-first",
        "000002-load_accounts-first",
    ]


def test_purge_publishes_log_before_accounts(warehouse, stopped_before):
    job_args = (warehouse, "first", path(warehouse, "deletion_requests"), BASE_TIME)
    with stopped_before("*/users/000001-*"):
        accounts.purge_and_erase(*job_args)
    assert (
        values(warehouse.login_logs(), "log_id"),
        values(warehouse.users(), "user_id"),
    ) == ([1, 2, 3], [1, 2, 5])

    outcomes_df = accounts.purge_and_erase(*job_args)
    assert values(outcomes_df) == [
        (1, 0, 3, "blocked"),
        (2, 1, 0, "deleted"),
        (5, 0, 0, "deleted"),
    ]
    assert (values(warehouse.users(), "user_id"), warehouse.last_id(LOGIN_LOGS)) == (
        [1],
        4,
    )


def test_last_id_scans_initial_log_once(warehouse, monkeypatch):
    reads = []
    original_read = Warehouse._starting_table
    monkeypatch.setattr(
        Warehouse,
        "_starting_table",
        lambda self, spec: reads.append(spec) or original_read(self, spec),
    )
    sandbox = warehouse.sandbox()
    assert sandbox.last_id(LOGIN_LOGS) == 4
    logs.record_login_attempts(
        sandbox, "first", path(warehouse, "login_attempts"), AS_OF
    )
    assert (
        sandbox.last_id(LOGIN_LOGS),
        sandbox.last_id(USERS),
        reads.count(LOGIN_LOGS),
    ) == (6, 5, 1)


def test_last_id_refreshes_when_initial_table_is_replaced(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    assert warehouse.last_id(LOGIN_LOGS) == 0
    for log_ids, expected in (
        ([3], 3),
        ([4], 4),
        ([], 0),
        ([7, None, 7], 7),
        ([None], 0),
        ([-9, -2], -2),
    ):
        write_tables(tmp_path, login_logs=map(attempt, log_ids))
        assert warehouse.last_id(LOGIN_LOGS) == expected


def test_retry_completes_append_interrupted_between_partitions(
    warehouse, stopped_before, monkeypatch
):
    job_args = (warehouse, "first", path(warehouse, "login_attempts"), AS_OF)
    original_append = warehouse.append_logs
    with stopped_before("*/finished/*"), monkeypatch.context() as patch:
        patch.setattr(
            warehouse,
            "append_logs",
            lambda df: original_append(df.filter("log_id = 6")),
        )
        logs.record_login_attempts(*job_args)
    logs.record_login_attempts(*job_args)

    assert values(warehouse.login_logs(), "log_id") == [1, 2, 3, 4, 5, 6]
    assert values(record(warehouse, "unresolved"), "email") == ["nobody"]
    assert values(record(warehouse, "quarantine"), "reasons") == ["not_null:is_success"]


def test_imports_and_backfills_leave_other_partitions_unchanged(
    warehouse, stopped_before
):
    import_args = (warehouse, "first", path(warehouse, "log_export_lines"))
    with stopped_before("*/finished/*"):
        logs.import_log_export(*import_args)
    logs.import_log_export(*import_args)
    assert values(record(warehouse, "quarantine")) == [(2, "cut\tshort", "malformed")]
    files_before = set(warehouse.login_logs().inputFiles())

    first_df, second_df = (
        logs.merge_feed_into_log(warehouse, run, path(warehouse, "login_feed"))
        for run in ("a", "b")
    )
    assert values(first_df, "outcome") == [
        "conflict",
        "duplicate",
        "duplicate",
        "inserted",
        "invalid",
    ]
    assert "inserted" not in values(second_df, "outcome")
    assert values(warehouse.login_logs(), "log_id") == [1, 2, 3, 4, 10, 30]
    changed_files = files_before ^ set(warehouse.login_logs().inputFiles())
    assert [Path(file).parent.name for file in changed_files] == [
        "attempt_date=2024-01-12"
    ]


def test_compact_log_preserves_rows_and_writes_one_file_per_partition(warehouse):
    logs.record_login_attempts(
        warehouse, "first", path(warehouse, "login_attempts"), AS_OF
    )
    rows_before = values(warehouse.login_logs())
    logs.compact_log(warehouse, "second")
    assert values(warehouse.login_logs()) == rows_before
    assert len(warehouse.login_logs().inputFiles()) == 3


def test_compaction_rewrites_only_partitions_with_too_many_files(
    spark, tmp_path, stopped_before
):
    warehouse = Warehouse(spark, tmp_path)
    for rows in ([attempt(1), attempt(2, 3000)], [attempt(3, 1)], [attempt(4, 2)]):
        warehouse.append_logs(make_df(spark, "login_logs", rows))
    rows_before = values(warehouse.login_logs())
    with stopped_before("*/batch=2.1"):
        compaction.compact_login_log(warehouse)
    assert values(
        compaction.compact_login_log(warehouse), "files_before", "files_after"
    ) == [(1, 1), (3, 1)]
    assert values(
        compaction.compact_login_log(warehouse), "files_before", "files_after"
    ) == [(1, 1), (1, 1)]
    assert values(warehouse.login_logs()) == rows_before
    assert sorted(
        Path(file).parts[-3] for file in warehouse.login_logs().inputFiles()
    ) == ["batch=0", "batch=2.1"]
    assert len(warehouse.stored_log().superseded()) == 3


def test_compaction_report_matches_sql_with_one_file_per_partition(spark, odd_dir):
    partition_stats = queries.loading.compact_login_log(spark, odd_dir).toArrow()
    expected_sql = """
        SELECT attempted_at::DATE AS attempt_date, count(*) AS attempts, count(*) FILTER (NOT is_success) AS failures,
               min(log_id) AS first_log_id, max(log_id) AS last_log_id, 1::BIGINT AS files_after
        FROM login_logs GROUP BY ALL"""
    assert_matches_sql(
        partition_stats.drop_columns("files_before"), odd_dir, expected_sql
    )
    assert max(partition_stats["files_before"].to_pylist()) > 1


def test_daily_summary_load_writes_only_affected_partition(spark, tmp_path):
    summary = summaries.DailySummary(spark, tmp_path)
    for day in range(30):
        summary.load(make_df(spark, "login_logs", [attempt(day, day * 1440)]))
    assert [
        len(list(batch_dir.glob("attempt_date=*")))
        for batch_dir in tmp_path.glob("batch=*")
    ] == [1] * 30
    assert values(summary.read(), "attempts") == [1] * 30


@pytest.mark.parametrize("loads", [1, 2])
def test_daily_summary_load_shuffles_once_by_ip_and_once_by_user(
    warehouse, tmp_path, written_frames, loads
):
    summary = summaries.DailySummary(warehouse.spark, tmp_path / "summary")
    for batch_index in range(loads):
        summary.load(warehouse.login_logs().filter(f"log_id = {batch_index + 1}"))
    written_frames[-1].collect()
    plan = (
        written_frames[-1]
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("Initial Plan")[0]
    )
    last_shuffle_keys = re.findall(
        r"- Exchange hashpartitioning\(.*?(\w+)#\w+, \d+\)", plan
    )
    assert sorted(last_shuffle_keys) == ["attempt_date", "ip_address", "user_id"]
    assert "Expand" not in plan


def test_daily_summary_counts_duplicates_and_nulls_across_batches(spark, tmp_path):
    summary = summaries.DailySummary(spark, tmp_path)
    initial_rows = [
        attempt(1),
        attempt(1),
        attempt(2, user_id=None),
        attempt(3, ok=None),
        attempt(4, user_id=2),
    ]
    late_rows = [
        attempt(5, -1, True),
        attempt(6, 1, ip_address=""),
        attempt(7, 2, user_id=None),
    ]
    for rows in (
        initial_rows,
        [],
        [*late_rows, attempt(8, user_id=3, ip_address=None)],
    ):
        summary.load(make_df(spark, "login_logs", rows))
    assert values(summary.read().drop("attempt_date")) == [
        (None, 2, 0, 2, 1, at_minute(2)),
        (1, 5, 1, 3, 2, at_minute(1)),
        (2, 1, 0, 1, 1, at_minute(0)),
        # The log schema disallows null IP addresses. The partial aggregate for one looks like a second total row.
        *[(3, 1, 0, 1, 1, at_minute(0))] * 2,
    ]


def test_named_query_does_not_modify_data_directory(warehouse, tmp_path):
    paths_before = sorted(tmp_path.rglob("*"))
    queries.upkeep.purge_and_erase(warehouse.spark, warehouse.root.path)
    assert sorted(tmp_path.rglob("*")) == paths_before


def test_daily_summary_is_independent_of_batch_boundaries(
    spark, odd_dir, odd_table, tmp_path, stopped_before
):
    logs_df = odd_table("login_logs")
    for max_log_id in (-50, 700, 700, 2038):
        summaries.DailySummary(spark, tmp_path).load(
            logs_df.filter(f"log_id <= {max_log_id}")
        )
    with stopped_before("*/batch=2039"):
        summaries.DailySummary(spark, tmp_path).load(logs_df)
    summary_df = summaries.update_daily_summary(
        Warehouse(spark, odd_dir), str(tmp_path)
    )

    assert_matches_sql(
        summary_df.toArrow(),
        odd_dir,
        queries.load_sql_statements()["incremental_daily_summary"],
    )
    assert len(list((tmp_path / "batch=2039").glob("attempt_date=*"))) == 1


def test_pseudonyms_are_one_to_one_and_depend_on_secret(
    spark, odd_dir, odd_table, tmp_path
):
    # These are dummy secrets for testing.
    export_df, same_secret_df, other_secret_df = (
        exports.export_pseudonymised_log(
            Warehouse(spark, odd_dir), str(tmp_path / name), secret
        )
        for name, secret in (("first", b"one"), ("same", b"one"), ("other", b"two"))
    )
    joined_rows = collect_records(
        export_df.join(
            odd_table("login_logs"), ["log_id", "attempted_at", "is_success"]
        )
    )
    pairs = {(row["user_id"], row["account_alias"]) for row in joined_rows}
    pairs |= {(row["ip_address"], row["address_alias"]) for row in joined_rows}
    originals, aliases = map(set, zip(*pairs))

    assert len(joined_rows) == odd_table("login_logs").count()
    assert len(pairs) == len(originals) == len(aliases)
    assert values(export_df) == values(same_secret_df)
    assert not aliases & {
        *values(other_secret_df, "account_alias"),
        *values(other_secret_df, "address_alias"),
    }
    assert not {"email", "user_id", "ip_address"} & set(
        spark.read.parquet(str(tmp_path / "first")).columns
    )
