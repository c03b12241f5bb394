"""Test streaming results against batch results with out-of-order input, mid-batch failures and restarts."""

from datetime import timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from gatebook import Warehouse, queries
from gatebook.jobs import compaction, logs
from gatebook.sources.batches import AppendTable
from gatebook.sources.warehouse import UnfinishedRunError
from gatebook.streaming import activity, alerts, ingest, upserts
from gatebook.streaming.replay import Replay
from gatebook.streaming.runner import Destination, read_stream, run_stream
from gatebook.streaming.settling import FINAL_BATCH_ID
from tests.builders import (
    AS_OF,
    SCHEMAS,
    make_arrow_table,
    attempt,
    at_minute,
    user,
    values,
    write_tables,
)

QUARTER_HOUR, HALF_HOUR, HOUR = (timedelta(minutes=minutes) for minutes in (15, 30, 60))
DELAY = timedelta(hours=1)
OVERLAP = timedelta(days=30)
MINUTES_PER_DAY = 1440


class FileStreamSource:
    """A streaming source directory for one table, populated one Parquet file at a time."""

    def __init__(self, spark, base_dir: Path, name: str):
        self._name, self._folder = name, base_dir / name
        self._folder.mkdir()
        self.stream = read_stream(spark, str(self._folder), SCHEMAS[name])

    def deliver(self, rows: pa.Table | list[dict]) -> None:
        table = (
            rows if isinstance(rows, pa.Table) else make_arrow_table(self._name, rows)
        )
        pq.write_table(
            table, self._folder / f"part-{len(list(self._folder.iterdir()))}.parquet"
        )


def create_destination(base_dir: Path, **options) -> Destination:
    return Destination(
        str(base_dir / "output"), str(base_dir / "checkpoint"), **options
    )


def split_into_two_batches(data_dir: str, name: str) -> list[pa.Table]:
    """Split a table into two input batches.

    ``login_feed`` is split in row order. For other tables, the batches overlap in event time by far
    more than ``DELAY``.
    """
    table = pq.read_table(f"{data_dir}/{name}.parquet")
    if name == "login_feed":
        return [table[:150], table[150:]]
    event_times = table[
        "attempted_at" if name == "login_logs" else "changed_at"
    ].to_pylist()
    early_mask = [
        ts is None or ts < at_minute(0) - OVERLAP * (i % 2)
        for i, ts in enumerate(event_times)
    ]
    return [
        table.filter([is_early == select_early for is_early in early_mask])
        for select_early in (True, False)
    ]


STREAMS = {
    "stream_ingest_logins": (ingest.stream_ingest_logins, ["login_feed"], [Warehouse]),
    "stream_contact_upserts": (
        upserts.stream_contact_upserts,
        ["profile_changes"],
        [Warehouse],
    ),
    "stream_account_login_state": (
        upserts.stream_account_login_state,
        ["login_logs"],
        [],
    ),
    "stream_login_counts": (
        activity.stream_login_counts,
        ["login_logs"],
        [HOUR, HALF_HOUR],
    ),
    "stream_failure_bursts": (
        activity.stream_failure_bursts,
        ["login_logs"],
        [HALF_HOUR, DELAY],
    ),
    "stream_lockouts": (
        alerts.stream_lockouts,
        ["login_logs"],
        [3, QUARTER_HOUR, DELAY],
    ),
    "stream_new_address_alerts": (
        alerts.stream_new_address_alerts,
        ["login_logs"],
        [DELAY],
    ),
    "stream_changes_without_login": (
        alerts.stream_changes_without_login,
        ["profile_changes", "login_logs"],
        [HALF_HOUR, DELAY],
    ),
}


def test_ingest_deduplicates_valid_rows_and_quarantines_conflicts_and_rejects(
    spark, odd_dir, tmp_path
):
    warehouse = Warehouse(spark, odd_dir).sandbox()
    source = FileStreamSource(spark, tmp_path, "login_feed")
    for rows in (
        [attempt(5000), attempt(5001, ok=None), attempt(2000)],
        [attempt(5000, 9), attempt(5001)],
    ):
        source.deliver(rows)
        ingest.stream_ingest_logins(
            source.stream, create_destination(tmp_path), warehouse
        )
    inserted_df = warehouse.login_logs().exceptAll(
        Warehouse(spark, odd_dir).login_logs()
    )
    assert values(inserted_df, "log_id", "attempted_at") == [(5000, at_minute(0))]
    quarantine_df = spark.read.parquet(str(tmp_path / "output" / "quarantine"))
    actual = values(quarantine_df, "log_id", "outcome", "reasons")
    assert actual == [(2000, "conflict", ""), (5001, "rejected", "not_null:is_success")]


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    tables = {
        "users": [user(1)],
        "login_logs": [attempt(1)],
        "login_attempts": [attempt(None, 7)],
    }
    return Warehouse(spark, write_tables(tmp_path / "data", **tables))


def record_attempts(warehouse: Warehouse):
    return logs.record_login_attempts(
        warehouse, "first", f"{warehouse.root.path}/login_attempts.parquet", AS_OF
    )


def test_stream_cannot_reuse_id_reserved_by_interrupted_job(
    spark, warehouse, tmp_path, stopped_before
):
    source = FileStreamSource(spark, tmp_path, "login_feed")
    source.deliver([attempt(2, 9)])
    with stopped_before("*/unresolved"):
        record_attempts(warehouse)
    with pytest.raises(Exception, match="repeat run 'record_login_attempts-first'"):
        ingest.stream_ingest_logins(
            source.stream, create_destination(tmp_path), warehouse
        )
    record_attempts(warehouse)
    deliveries_df = ingest.stream_ingest_logins(
        source.stream, create_destination(tmp_path), warehouse
    )
    assert values(deliveries_df, "outcome") == ["conflict"]
    assert values(warehouse.login_logs(), "log_id", "attempted_at") == [
        (1, at_minute(0)),
        (2, at_minute(7)),
    ]


def test_job_cannot_reuse_id_reserved_by_interrupted_stream(
    spark, warehouse, tmp_path, stopped_before
):
    source = FileStreamSource(spark, tmp_path, "login_feed")

    def run() -> list[tuple]:
        result_df = ingest.stream_renumber_logins(
            source.stream, create_destination(tmp_path), warehouse, shared_through=1
        )
        return values(result_df, "sender_log_id", "log_id")

    source.deliver([attempt(1), attempt(70, 9)])
    with stopped_before("*/login_logs/*/batch=0"):
        run()
    with pytest.raises(UnfinishedRunError):
        record_attempts(warehouse)
    assert run() == [(70, 2)]
    assert values(record_attempts(warehouse), "log_id") == [3]
    source.deliver([attempt(70, 9), attempt(70, 10), attempt(3, 11)])
    assert run() == [(3, 4), (70, 2)]
    assert values(warehouse.login_logs(), "log_id") == [1, 2, 3, 4]
    assert values(
        spark.read.parquet(f"{tmp_path}/output/quarantine"), "log_id", "outcome"
    ) == [(70, "conflict")]


def test_consolidation_excludes_stored_rows_from_join(spark, tmp_path):
    tables = {
        "users": [user(1)],
        "login_logs": [attempt(1), attempt(1), attempt(None, email=None)],
        "login_attempts": [attempt(None, 7), attempt(None, email=None)],
        "login_feed": [attempt(70, 9)],
    }
    log_df = queries.streams.consolidate_login_log(
        spark, write_tables(tmp_path, **tables)
    )
    assert log_df.columns == [
        *SCHEMAS["login_logs"].names,
        "origin",
        "source_ref",
        "sender_log_id",
    ]
    assert values(log_df, "log_id", "origin", "source_ref", "sender_log_id") == [
        (None, "stored", None, None),
        (1, "stored", None, None),
        (1, "stored", None, None),
        (2, "front_end", 1, None),
        (3, "feed", 1, 70),
    ]
    plan = log_df._jdf.queryExecution().optimizedPlan()
    assert (
        plan.nodeName() == "Union" and "Join" not in plan.children().last().toString()
    )


def test_lockouts_wait_for_delay_evict_inactive_accounts_and_process_late_rows(
    spark, tmp_path
):
    source = FileStreamSource(spark, tmp_path, "login_logs")
    far_future_minute = 100 * MINUTES_PER_DAY

    def run(*rows: dict, window: timedelta = QUARTER_HOUR) -> list[tuple]:
        source.deliver(list(rows))
        lockouts_df = alerts.stream_lockouts(
            source.stream, create_destination(tmp_path), 3, window, delay=QUARTER_HOUR
        )
        return values(lockouts_df, "log_id", "failures_in_window")

    assert run(attempt(3, 15)) == []
    assert run(
        attempt(2, 5), attempt(1, 0), attempt(4, far_future_minute, user_id=2)
    ) == [(3, 3)]
    assert values(spark.read.parquet(f"{tmp_path}/output/held/batch=1"), "user_id") == [
        2
    ]
    compaction.compact_stream_tables(spark, create_destination(tmp_path).output)
    assert run(attempt(5, 1)) == [(2, 3), (3, 4)]
    with pytest.raises(ValueError, match="another rule"):
        run(window=HOUR)


def test_very_late_rows_correct_previously_written_results(spark, tmp_path):
    logins = FileStreamSource(spark, tmp_path, "login_logs")
    changes = FileStreamSource(spark, tmp_path, "profile_changes")
    burst_sink, address_sink, change_sink = (
        create_destination(tmp_path / name) for name in "abc"
    )
    far_future_minute = 100 * MINUTES_PER_DAY

    def run() -> list[list]:
        bursts_df = activity.stream_failure_bursts(
            logins.stream, burst_sink, HALF_HOUR, DELAY
        )
        new_ips_df = alerts.stream_new_address_alerts(
            logins.stream, address_sink, DELAY
        )
        unmatched_df = alerts.stream_changes_without_login(
            changes.stream, logins.stream, change_sink, HALF_HOUR, DELAY
        )
        return [
            values(bursts_df, "failures"),
            values(new_ips_df, "log_id", "known_ips"),
            values(unmatched_df, "change_id"),
        ]

    logins.deliver(
        [
            attempt(1, 0),
            attempt(2, 60),
            attempt(3, 100, True),
            attempt(4, 200, True, ip_address="b"),
        ]
    )
    logins.deliver([attempt(5, far_future_minute), attempt(6, far_future_minute, True)])
    changes.deliver(
        [
            {"change_id": n, "user_id": 1, "changed_at": at_minute(m)}
            for n, m in ((1, 80), (2, far_future_minute))
        ]
    )
    assert run() == [[1, 1], [(4, 1)], [1]]
    logins.deliver([attempt(7, 30), attempt(8, 50, True, ip_address="b")])
    assert run() == [[3], [(3, 1)], []]


def test_most_alerts_are_written_before_final_batch(spark, sample_dir):
    files = queries.streams.stream_lockouts(spark, sample_dir).inputFiles()
    non_final_files = [file for file in files if f"batch={FINAL_BATCH_ID}" not in file]
    assert (
        spark.read.parquet(*non_final_files).count()
        > 0.95 * spark.read.parquet(*files).count()
    )


@pytest.mark.parametrize("name", ["stream_ingest_logins", "stream_account_login_state"])
def test_directory_reads_per_micro_batch_stay_bounded(
    spark, warehouse, tmp_path, monkeypatch, name
):
    job, (table,), settings = STREAMS[name]
    source = FileStreamSource(spark, tmp_path, table)
    dir_counts = []
    original_load = AppendTable._load
    monkeypatch.setattr(ingest, "LOG_RANGE_BITS", 1)
    monkeypatch.setattr(
        AppendTable,
        "_load",
        lambda *args: dir_counts.append(len(args[2])) or original_load(*args),
    )
    for batch_id in range(12):
        source.deliver(
            [attempt(batch_id + 2, batch_id * MINUTES_PER_DAY, ok=batch_id % 2 == 1)]
        )
    stream_df = read_stream(
        spark, str(tmp_path / table), SCHEMAS[table], files_per_batch=1
    )
    job(stream_df, create_destination(tmp_path), *[warehouse] * len(settings))
    *batch_dir_counts, _ = dir_counts
    assert len(batch_dir_counts) >= 12 and max(batch_dir_counts) == 1


def test_replay_splits_batches_by_byte_size_and_delivers_in_order(spark, tmp_path):
    replay = Replay(
        spark.range(1000).orderBy("id", ascending=False), "id", batch_bytes=1600
    )
    batches = []
    while replay.pending:
        replay.deliver()
        run_stream(
            replay.stream,
            create_destination(tmp_path),
            lambda df, _: batches.append(values(df, "id")),
        )
    assert sum(batches, []) == list(range(1000))
    assert [len(batch) for batch in batches] == pytest.approx([200] * 5, abs=5)


def test_late_failure_merges_two_bursts_and_final_run_closes_stream(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path, "login_logs")

    def run(final: bool) -> list[tuple]:
        sink = create_destination(tmp_path, final=final)
        return values(
            activity.stream_failure_bursts(
                source.stream, sink, gap=HALF_HOUR, delay=HALF_HOUR
            )
        )

    source.deliver([attempt(1, 0), attempt(2, 60)])
    assert run(final=False) == []
    source.deliver([attempt(3, 30)])
    assert (
        run(final=True)
        == run(final=True)
        == [("192.0.2.1", at_minute(0), at_minute(60), 3)]
    )
    with pytest.raises(RuntimeError, match="final run"):
        run(final=False)


def test_new_checkpoint_cannot_write_to_existing_tables(spark, tmp_path):
    (tmp_path / "output" / "login_counts" / "batch=0").mkdir(parents=True)
    with pytest.raises(FileExistsError):
        activity.stream_login_counts(
            FileStreamSource(spark, tmp_path, "login_logs").stream,
            create_destination(tmp_path),
            HOUR,
        )
