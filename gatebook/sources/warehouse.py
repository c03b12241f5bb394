"""Warehouse storage for account snapshots, the login log and the records of each job run.

::

    users.parquet, login_logs.parquet                  optional seed tables, read in place
    users/000001-<run>/                                account snapshots; the highest version is current
    users/000001-<run>/_releases/                      full unlock history, in snapshots that unlocked accounts
    login_logs/000000-start/batch=N/attempt_date=.../  the log, by batch and date; a purge starts a new version
    runs/<run>/<record>/                               a run's results and quarantined rows
    latest_run, finished/<run>                         the last run to persist results, and completion markers

``<run>`` combines the job name and the run name. Each streaming micro-batch that writes to the log is also a run.

Only one writer is supported at a time. New versions and log appends are committed atomically.
"""

import logging
import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct
from pyspark.sql.types import LongType, StructType, TimestampNTZType

from gatebook.functions.times import in_period
from gatebook.plans.frames import create_empty_df
from gatebook.plans.joins import filter_by_key_ranges
from gatebook.plans.scratch import materialize, allocate_scratch_folder, scratch_scope
from gatebook.schema import LOGIN_LOGS, USERS, TableSpec
from gatebook.sources.batches import AppendTable, partition_by_day
from gatebook.sources.files import read_files, scan_users, write_table
from gatebook.sources.folders import Folder

logger = logging.getLogger(__name__)

_INITIAL_LOG_VERSION = "000000-start"
_LAST_ID_PREFIX = "_last_id."
_LATEST_RUN = "latest_run"
_RELEASES = "_releases"
_RELEASE_SCHEMA = (
    StructType().add("user_id", LongType()).add("released_at", TimestampNTZType())
)
_TIMESTAMP_RESOLUTION = timedelta(microseconds=1)
_RUN_NAME_PATTERN = re.compile(r"[A-Za-z0-9._-]+")


class UnfinishedRunError(RuntimeError):
    """A previous run is incomplete. Modifying the tables would make its IDs and recorded results stale."""


class LogConflictError(RuntimeError):
    """A login attempt cannot be appended because the log contains a different row with the same ID."""


class Warehouse:
    """The tables stored under ``root``. An empty folder is a valid, empty warehouse.

    If ``base`` is given, that warehouse supplies the initial tables and is never modified.
    """

    def __init__(self, spark: SparkSession, root: str, base: "Warehouse | None" = None):
        self.spark = spark
        self.root = Folder(spark, str(root))
        self._base = base
        self._starting_last_ids: dict[tuple, int] = {}
        if not self.root.exists():
            raise FileNotFoundError(f"no warehouse at {root}")

    def sandbox(self) -> "Warehouse":
        """Create a scratch warehouse on top of this one, for dry runs that leave it unchanged."""
        root = allocate_scratch_folder(self.spark, "warehouse")
        root.create()
        return Warehouse(self.spark, root.path, base=self)

    def users(self) -> DataFrame:
        """Read the current account snapshot."""
        current_folder = self._current(USERS)
        if current_folder:
            return scan_users(self.spark, current_folder.path)
        return self._base.users() if self._base else self._starting_table(USERS)

    def login_logs(
        self, start: datetime | None = None, end: datetime | None = None
    ) -> DataFrame:
        """Read the login attempts, optionally filtered to ``[start, end)``."""
        current_folder = self._current(LOGIN_LOGS)
        if current_folder is None:
            return self._starting_logs(start, end)
        log_table = _log_table(current_folder)
        min_time = start or datetime.min
        max_time = (
            max(end, datetime.min + _TIMESTAMP_RESOLUTION) - _TIMESTAMP_RESOLUTION
            if end
            else datetime.max
        )
        partitions = [
            day
            for day in log_table.segments()
            if min_time.date().isoformat() <= day <= max_time.date().isoformat()
        ]
        logs_df = log_table.read(only=partitions if start or end else None).filter(
            in_period("attempted_at", start, end)
        )
        is_initial_version = (
            current_folder == self.root / LOGIN_LOGS.name / _INITIAL_LOG_VERSION
        )
        return (
            logs_df.unionByName(self._starting_logs(start, end))
            if is_initial_version
            else logs_df
        )

    def logs_near(self, df: DataFrame) -> DataFrame:
        """Return the stored login attempts in the ID ranges of ``df``. Skip the log scan if all its IDs are new."""
        overlapping_df = df.filter(col("log_id") <= self.last_id(LOGIN_LOGS))
        if overlapping_df.isEmpty():
            return create_empty_df(self.spark, LOGIN_LOGS.schema)
        return filter_by_key_ranges(self.login_logs(), overlapping_df, "log_id")

    def stored_log(self) -> AppendTable:
        """Return the table backing the current log version, excluding any seed table."""
        return _log_table(
            self._current(LOGIN_LOGS)
            or self.root / LOGIN_LOGS.name / _INITIAL_LOG_VERSION
        )

    def releases(self) -> DataFrame:
        """Return ``(user_id, released_at)`` for every account unlock."""
        for version in reversed(self._versions(USERS)):
            if (
                releases_folder := self.root / USERS.name / version / _RELEASES
            ).exists():
                return read_files(
                    self.spark, (releases_folder / "rows").path, _RELEASE_SCHEMA
                )
        return (
            self._base.releases()
            if self._base
            else create_empty_df(self.spark, _RELEASE_SCHEMA)
        )

    def versions(self) -> Iterator[tuple[str, DataFrame]]:
        """Yield the path and DataFrame of every version of both tables, including seed tables."""
        if self._base:
            yield from self._base.versions()
        for spec in (USERS, LOGIN_LOGS):
            if (seed_folder := self.root / f"{spec.name}.parquet").exists():
                yield seed_folder.path, self._starting_table(spec)
            for version_folder in (
                self.root / spec.name / name for name in self._versions(spec)
            ):
                df = (
                    _log_table(version_folder).read()
                    if spec == LOGIN_LOGS
                    else scan_users(self.spark, version_folder.path)
                )
                yield version_folder.path, df

    def current_folders(self, spec: TableSpec) -> list[str]:
        """Return the paths from :meth:`versions` that make up the current table."""
        current_folder = self._current(spec)
        current_paths = [current_folder.path] if current_folder else []
        if (
            current_folder
            and current_folder != self.root / LOGIN_LOGS.name / _INITIAL_LOG_VERSION
        ):
            return current_paths
        if self._base:
            return self._base.current_folders(spec) + current_paths
        seed_folder = self.root / f"{spec.name}.parquet"
        return (
            [seed_folder.path, *current_paths]
            if seed_folder.exists()
            else current_paths
        )

    def last_id(self, spec: TableSpec) -> int:
        """Return the table's ID high-water mark, including deleted rows, or 0 if it has never had any rows."""
        current_folder = self._current(spec)
        markers = current_folder.names(f"{_LAST_ID_PREFIX}*") if current_folder else []
        if markers:
            return max(int(marker.removeprefix(_LAST_ID_PREFIX)) for marker in markers)
        if self._base:
            return self._base.last_id(spec)
        return self._starting_last_id(spec)

    def append_logs(self, df: DataFrame) -> None:
        """Append ``df`` to the log idempotently, skipping rows that are already stored.

        If an ID already exists with different values, append nothing and raise :class:`LogConflictError`.
        """
        min_id, max_id = df.agg(F.min("log_id"), F.max("log_id")).first()
        if min_id is None:
            return
        log_table = self.stored_log()
        last_id = self.last_id(LOGIN_LOGS)
        with scratch_scope():
            new_df = (
                df
                if min_id > last_id
                else self._not_stored(df.select(LOGIN_LOGS.names))
            )
            log_table.folder.mark(f"{_LAST_ID_PREFIX}{max(last_id, max_id)}")
            log_table.write(new_df, max(log_table.batches(), default=-1) + 1)
        logger.info(
            "appended the new ids from %d to %d to %s",
            min_id,
            max_id,
            log_table.folder.path,
        )

    def publish(
        self,
        spec: TableSpec,
        df: DataFrame,
        run_id: str,
        max_new_id: int | None = None,
        releases: DataFrame | None = None,
    ) -> Folder:
        """Write ``df`` as the table's next version, keeping older ones. No-op if ``run_id`` already published one.

        If given, ``releases`` replaces the unlock history (see :meth:`releases`) in the same commit.
        """
        table_folder = self.root / spec.name
        versions = self._versions(spec)
        for version in versions:
            if version.partition("-")[2] == run_id:
                return table_folder / version
        next_version = int(versions[-1].partition("-")[0]) + 1 if versions else 1
        last_id = self.last_id(spec)
        with table_folder.publishing(f"{next_version:06d}-{run_id}") as staging:
            if spec == LOGIN_LOGS:
                _log_table(staging).write(df, 0)
            else:
                write_table(df, spec, staging.path)
            if releases is not None:
                releases.write.parquet((staging / _RELEASES / "rows").path)
            staging.mark(
                f"{_LAST_ID_PREFIX}{last_id if max_new_id is None else max(last_id, max_new_id)}"
            )
        return table_folder / f"{next_version:06d}-{run_id}"

    @contextmanager
    def run(self, job_name: str, run_name: str) -> Iterator["Run"]:
        """Start or resume a run of ``job_name``. Each batch of a job needs a unique ``run_name``."""
        if not _RUN_NAME_PATTERN.fullmatch(run_name):
            raise ValueError(
                f"a run name takes letters, digits, '.', '_' and '-', got {run_name!r}"
            )
        run_id = f"{job_name}-{run_name}"
        finished_folder = self.root / "finished"
        latest_run_id = self.root.read_note(_LATEST_RUN)
        if (
            latest_run_id
            and latest_run_id != run_id
            and not (finished_folder / latest_run_id).exists()
        ):
            raise UnfinishedRunError(
                f"repeat run {latest_run_id!r} to its end before starting {run_id!r}"
            )
        if has_finished := (finished_folder / run_id).exists():
            logger.warning("run %s has finished before and stores nothing new", run_id)
        yield Run(self, run_id, has_finished)
        finished_folder.mark(run_id)

    def _not_stored(self, df: DataFrame) -> DataFrame:
        row_struct = struct(*LOGIN_LOGS.names)
        existing_df = self.logs_near(df).select("log_id", row_struct.alias("stored"))
        joined_df = materialize(df.join(existing_df, "log_id", "left"))
        if (
            conflict := joined_df.filter(row_struct != col("stored"))
            .select("log_id")
            .first()
        ):
            raise LogConflictError(
                f"the log holds another attempt under id {conflict.log_id}"
            )
        return joined_df.filter(col("stored").isNull())

    def _versions(self, spec: TableSpec) -> list[str]:
        return sorted(
            (self.root / spec.name).names("[0-9]*-*"),
            key=lambda name: int(name.partition("-")[0]),
        )

    def _current(self, spec: TableSpec) -> Folder | None:
        versions = self._versions(spec)
        return self.root / spec.name / versions[-1] if versions else None

    def _starting_table(self, spec: TableSpec) -> DataFrame:
        seed_folder = self.root / f"{spec.name}.parquet"
        if seed_folder.exists():
            return read_files(self.spark, seed_folder.path, spec.schema)
        return create_empty_df(self.spark, spec.schema)

    def _starting_last_id(self, spec: TableSpec) -> int:
        """Return the seed table's maximum ID. This needs a full scan, so it is cached until the table is replaced."""
        cache_key = (spec.name, (self.root / f"{spec.name}.parquet").stamp())
        if cache_key not in self._starting_last_ids:
            self._starting_last_ids[cache_key] = (
                self._starting_table(spec).agg(F.max(spec.identity)).first()[0] or 0
            )
        return self._starting_last_ids[cache_key]

    def _starting_logs(self, start: datetime | None, end: datetime | None) -> DataFrame:
        if self._base:
            return self._base.login_logs(start, end)
        return self._starting_table(LOGIN_LOGS).filter(
            in_period("attempted_at", start, end)
        )


def _log_table(version_folder: Folder) -> AppendTable:
    return AppendTable(
        version_folder.spark,
        version_folder.path,
        LOGIN_LOGS.schema.toDDL(),
        partition_by_day(),
    )


class Run:
    """Idempotent writes for one job run. Each is applied once, even if the run is retried."""

    def __init__(self, warehouse: Warehouse, name: str, has_finished: bool):
        self._warehouse = warehouse
        self.name = name
        self._finished = has_finished

    def claim(self) -> None:
        """Block other runs until this one finishes. Call this before persisting results anywhere else."""
        if (
            not self._finished
            and self._warehouse.root.read_note(_LATEST_RUN) != self.name
        ):
            self._warehouse.root.write_note(_LATEST_RUN, self.name)

    def record(self, label: str, build_fn: Callable[[], DataFrame]) -> DataFrame:
        """Persist the result of ``build_fn`` in the run's folder and return it.

        A retry reads the stored rows instead of calling ``build_fn``, because the run's own writes may have
        changed the source tables by then.
        """
        runs_folder = self._warehouse.root / "runs"
        record_folder = runs_folder / self.name / label
        reader = self._warehouse.spark.read
        if not record_folder.exists():
            with scratch_scope(), runs_folder.publishing(
                f"{self.name}/{label}"
            ) as staging:
                df = build_fn()
                df.write.parquet(staging.path)
                self.claim()
            reader = reader.schema(df.schema)
        return reader.parquet(record_folder.path)

    def publish_users(
        self,
        users_df: DataFrame,
        max_new_id: int | None = None,
        releases: DataFrame | None = None,
    ) -> DataFrame:
        """Write the next account snapshot and return it as read back from storage."""
        snapshot = self._warehouse.publish(
            USERS, users_df, self.name, max_new_id, releases
        )
        return scan_users(self._warehouse.spark, snapshot.path)

    def publish_logs(self, logs_df: DataFrame) -> None:
        """Publish ``logs_df`` as a new version that replaces the entire log."""
        self._warehouse.publish(LOGIN_LOGS, logs_df, self.name)

    def append_logs(self, df: DataFrame) -> None:
        """Append ``df`` to the log. No-op for a finished run, so a rerun cannot restore purged rows."""
        if not self._finished:
            self._warehouse.append_logs(df)
