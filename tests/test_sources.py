import itertools
from datetime import datetime

import pytest

from gatebook import LOGIN_LOGS, USERS, Warehouse
from gatebook.sources.batches import AppendTable, UpsertTable, partition_by_id_range
from gatebook.sources.files import FORMATS, scan_login_logs, scan_users, write_table
from gatebook.sources.folders import Folder
from gatebook.sources.warehouse import LogConflictError
from tests.builders import attempt, make_df, user, values

# Synthetic edge cases for CSV and JSON writers: every combination of up to three of these fragments.
TEXT_FRAGMENTS = [
    "",
    "a",
    " ",
    ",",
    '"',
    "\\",
    "\n",
    "\r",
    "\t",
    "\0",
    "#",
    "\ufeff",
    "\u2028",
    "🙂",
]
EDGE_CASE_STRINGS = [
    None,
    "NULL",
    "null",
    "\\N",
    "007",
    *map("".join, itertools.product(TEXT_FRAGMENTS, repeat=3)),
]
EDGE_CASE_TIMESTAMPS = [
    None,
    datetime.min,
    datetime.max,
    datetime(1582, 10, 10),
    datetime(2023, 3, 12, 2, 30, 0, 1),
]
MINUTES_PER_DAY = 1440


@pytest.mark.parametrize("file_format", FORMATS)
def test_snapshot_round_trip_preserves_all_values(spark, tmp_path, file_format):
    rows = [
        user(
            n,
            address=text,
            valid_to=EDGE_CASE_TIMESTAMPS[n % len(EDGE_CASE_TIMESTAMPS)],
        )
        for n, text in enumerate(EDGE_CASE_STRINGS)
    ]
    users = make_df(spark, "users", rows)
    write_table(users, USERS, str(tmp_path / "users"), file_format)
    assert values(scan_users(spark, str(tmp_path / "users"), file_format)) == values(
        users
    )


def test_snapshot_write_fails_if_path_exists(spark, tmp_path):
    with pytest.raises(Exception, match="already exists"):
        write_table(make_df(spark, "users", []), USERS, str(tmp_path))


@pytest.mark.parametrize(
    ("file_format", "record"),
    [("csv", "1,cut short"), ("csv", "x" + "," * 19), ("json", '{"user_id": "x"}')],
)
def test_read_fails_on_malformed_record(spark, tmp_path, file_format, record):
    header = ",".join(USERS.names) + "\n" if file_format == "csv" else ""
    (tmp_path / "part").write_text(f"{header}{record}\n")
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        scan_users(spark, str(tmp_path), file_format).collect()


@pytest.mark.parametrize("file_format", FORMATS)
def test_logs_append_to_date_partitions_and_range_scan_prunes_partitions(
    spark, tmp_path, file_format
):
    initial_rows = [attempt(day, day * MINUTES_PER_DAY) for day in range(4)]
    late_rows = [attempt(9, MINUTES_PER_DAY + 1, ip_address="")]
    for rows in (initial_rows, late_rows):
        write_table(
            make_df(spark, "login_logs", rows), LOGIN_LOGS, str(tmp_path), file_format
        )
    for pruned_date in ("2024-01-10", "2024-01-13"):
        (tmp_path / f"attempt_date={pruned_date}" / "part-corrupt").write_text(
            "made up to fail\nif it is opened\n"
        )

    result_df = scan_login_logs(
        spark, str(tmp_path), file_format, datetime(2024, 1, 11), datetime(2024, 1, 13)
    )
    assert values(result_df, *LOGIN_LOGS.names) == values(
        make_df(spark, "login_logs", initial_rows[1:3] + late_rows)
    )


def test_append_does_not_commit_orphaned_files_from_killed_job(spark, tmp_path):
    logs = make_df(spark, "login_logs", [attempt(1)])
    write_table(
        logs, LOGIN_LOGS, str(tmp_path / "_temporary" / "0" / "task_of_a_killed_job")
    )
    write_table(logs, LOGIN_LOGS, str(tmp_path))
    assert values(scan_login_logs(spark, str(tmp_path)), "log_id") == [1]


def test_folder_publish_is_atomic(spark, tmp_path):
    root = Folder(spark, str(tmp_path))
    with pytest.raises(KeyError), root.publishing("result") as staging:
        staging.mark("half")
        raise KeyError
    assert root.names("[!_]*") == []
    with root.publishing("result") as staging:
        staging.mark("whole")
    assert (root / "result").names() == ["whole"]
    with pytest.raises(FileExistsError), root.publishing("result"):
        pass


def test_writes_are_idempotent_per_batch_id(spark, tmp_path):
    table = AppendTable(spark, tmp_path, "id bigint")
    for batch_id, df in (
        (9, spark.range(1)),
        (10, spark.range(1, 3)),
        (10, spark.range(50)),
    ):
        table.write(df, batch_id)
    assert values(table.read(), "id") == [0, 1, 2]
    assert values(table.read(before=10), "id") == [0]


def test_upserts_keep_the_latest_version_across_compactions(spark, tmp_path):
    table = UpsertTable(spark, tmp_path, "id bigint, version int", keys=["id"])
    for batch_id in range(6):
        table.write(
            spark.range(batch_id, batch_id + 2).selectExpr(
                "id", f"{batch_id} AS version"
            ),
            batch_id,
        )
        assert table.read_batch(batch_id).count() == 2
        if batch_id in (2, 4):
            table.compact()
    assert values(table.read()) == [(n, min(n, 5)) for n in range(7)]
    assert values(table.read(before=4)) == [(n, min(n, 3)) for n in range(5)]
    assert {file.split("/")[-2] for file in table.read().inputFiles()} == {
        "batch=4.1",
        "batch=5",
    }


def test_batch_overwrites_only_specified_partitions(spark, tmp_path):
    table = AppendTable(
        spark, tmp_path, "id bigint", partition_by_id_range("id", bits=2)
    )
    table.write(spark.range(12), 0)
    table.write(spark.range(5, 6), 1, replacing=["1", "2"])
    assert values(table.read(), "id") == [0, 1, 2, 3, 5]
    assert values(
        table.read(before=1, only=table.segments_of(spark.range(9, 10))), "id"
    ) == [8, 9, 10, 11]
    assert table.superseded() == [
        f"{tmp_path}/batch=0/id_range={partition}" for partition in (1, 2)
    ]


def test_compaction_preserves_concurrently_written_batch(spark, tmp_path, monkeypatch):
    table = AppendTable(spark, tmp_path, "id bigint")
    original_file_sizes = AppendTable.file_sizes
    table.write(spark.range(4), 0)

    def list_sizes_then_append(self: AppendTable):
        file_sizes = original_file_sizes(self)
        table.write(spark.range(4, 6), 1)
        return file_sizes

    monkeypatch.setattr(AppendTable, "file_sizes", list_sizes_then_append)
    assert table.compact()
    assert values(table.read(), "id") == list(range(6))


def test_append_logs_rejects_conflicting_record_for_existing_id(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    for rows in ([attempt(1)], [attempt(1), attempt(2)]):
        warehouse.append_logs(make_df(spark, "login_logs", rows))
    with pytest.raises(LogConflictError, match="id 2"):
        warehouse.append_logs(
            make_df(spark, "login_logs", [attempt(2, ok=True), attempt(3)])
        )
    assert values(warehouse.login_logs(), "log_id", "is_success") == [
        (1, False),
        (2, False),
    ]


def test_warehouse_raises_on_missing_path(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Warehouse(spark, tmp_path / "missing")
