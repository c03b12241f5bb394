"""Complete a data erasure by removing the erased accounts from every directory that still contains their rows."""

from collections.abc import Iterator
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, lit, substring_index, when

from gatebook.operators.erasure import (
    find_erasable_accounts,
    count_erased_rows,
    has_account_key,
    without_erased,
)
from gatebook.schema import INPUT_SCHEMAS, LOGIN_LOGS, USERS
from gatebook.sources.files import read_input
from gatebook.sources.folders import Folder
from gatebook.sources.warehouse import Warehouse

# Deletion requests are retained as an audit trail of why the accounts were erased.
ERASURE_INPUTS = tuple(name for name in INPUT_SCHEMAS if name != "deletion_requests")

_JOB = "complete_erasure"


class IncompleteErasureError(RuntimeError):
    """Raised when a scrubbed table still contains rows of an erased account when read back."""


def complete_erasure(
    warehouse: Warehouse, run_name: str, inputs_dir: str, cutoff: datetime
) -> DataFrame:
    """Erase requested accounts with no login attempts at or after ``cutoff``, wherever their id or email appears.

    ``inputs_dir`` contains the raw inputs as ``<name>.parquet``. For each input or earlier run record with matching
    rows, a scrubbed copy is written under the run's ``swept`` directory. The log is then republished, followed by the
    accounts, so an interruption leaves no orphaned attempts. All of these are read back and verified.

    The library never deletes stored data. The run's ``holders`` record lists each directory that still has matching
    rows, with its ``replacement`` if it needs one. The erasure is complete once an operator deletes those directories.

    Returns ``(table_name, user_id, erased_rows, remaining_rows)`` for the account table, the log and the inputs.
    """
    spark = warehouse.spark
    inputs = Folder(warehouse.spark, inputs_dir)
    input_names = {
        folder.path: name
        for name in ERASURE_INPUTS
        if (folder := inputs / f"{name}.parquet").exists()
    }
    requests = read_input(
        spark, "deletion_requests", (inputs / "deletion_requests.parquet").path
    )
    with warehouse.run(_JOB, run_name) as run:
        users = warehouse.users()
        logs = warehouse.login_logs()
        datasets = {
            path: read_input(spark, name, path) for path, name in input_names.items()
        } | dict(_iter_run_records(warehouse))
        tables = {name: datasets[path] for path, name in input_names.items()} | {
            LOGIN_LOGS.name: logs,
            USERS.name: users,
        }
        erased = run.record(
            "accounts",
            lambda: find_erasable_accounts(
                users, warehouse.login_logs(start=cutoff), requests
            ),
        )
        counts = run.record(
            "counts",
            lambda: _count_erased_by_folder(warehouse, datasets, input_names, erased),
        )
        table_counts = run.record("found", lambda: _count_erased_by_table(counts))
        affected_folders = run.record(
            "holders", lambda: _get_folder_replacements(counts)
        )

        for path, replacement in affected_folders.dropna().collect():
            tables[input_names.get(path, path)] = run.record(
                replacement, partial(without_erased, datasets[path], erased)
            )
        run.publish_logs(without_erased(logs, erased))
        run.publish_users(
            without_erased(users, erased),
            releases=without_erased(warehouse.releases(), erased),
        )

        tables |= {
            LOGIN_LOGS.name: warehouse.login_logs(),
            USERS.name: warehouse.users(),
        }
        remaining_rows = _map_values(
            "table_name", _verify_erasure_and_count(tables, erased)
        ).cast("long")
        return run.record(
            "report",
            lambda: table_counts.withColumn("remaining_rows", remaining_rows).fillna(0),
        )


def _iter_run_records(warehouse: Warehouse) -> Iterator[tuple[str, DataFrame]]:
    """Yield the path and DataFrame of each run record from other jobs that has an account key column."""
    runs_dir = warehouse.root / "runs"
    for run_dir in (
        runs_dir / name
        for name in runs_dir.names("[!_.]*")
        if not name.startswith(f"{_JOB}-")
    ):
        for record_dir in (run_dir / label for label in run_dir.names("[!_.]*")):
            if has_account_key(df := warehouse.spark.read.parquet(record_dir.path)):
                yield record_dir.path, df


def _count_erased_by_folder(
    warehouse: Warehouse,
    datasets: dict[str, DataFrame],
    input_names: dict[str, str],
    erased: DataFrame,
) -> DataFrame:
    """Count erased rows per ``folder`` and account. ``table_name`` is null for older versions and run records."""
    versions = dict(warehouse.versions())
    current_names = {
        path: spec.name
        for spec in (LOGIN_LOGS, USERS)
        for path in warehouse.current_folders(spec)
    }
    counts = count_erased_rows(versions | datasets, erased).withColumnRenamed(
        "table_name", "folder"
    )
    table_name = _map_values("folder", input_names | current_names).cast("string")
    return counts.withColumns(
        {"table_name": table_name, "is_version": col("folder").isin(*versions)}
    )


def _count_erased_by_table(counts: DataFrame) -> DataFrame:
    """Return ``(table_name, user_id, erased_rows)``, summed over the directories of each current table."""
    current_counts = counts.dropna(subset="table_name")
    return current_counts.groupBy("table_name", "user_id").agg(
        F.sum("erased_rows").alias("erased_rows")
    )


def _get_folder_replacements(counts: DataFrame) -> DataFrame:
    """Return ``(folder, replacement)``. Account and log versions get a null replacement, as new ones supersede them."""
    replacement = concat(lit("swept/"), substring_index("folder", "/", -2))
    return counts.select(
        "folder", when(~col("is_version"), replacement).alias("replacement")
    ).distinct()


def _verify_erasure_and_count(
    tables: dict[str, DataFrame], erased: DataFrame
) -> dict[str, int]:
    """Read back the scrubbed tables and return their row counts. Raise if any row belongs to an erased account."""
    counts = count_erased_rows(tables, erased, with_rest=True)
    table_stats = (
        counts.groupBy("table_name")
        .agg(F.sum("erased_rows"), F.min("user_id"))
        .collect()
    )
    for name, _, user_id in table_stats:
        if user_id is not None:
            raise IncompleteErasureError(
                f"{name} still holds rows of account {user_id}"
            )
    return {name: row_count for name, row_count, _ in table_stats}


def _map_values(column: str, values: dict[str, str] | dict[str, int]) -> Column:
    """Map ``column`` through the ``values`` dictionary, returning null for missing keys."""
    return coalesce(
        *(when(col(column) == key, value) for key, value in values.items()), lit(None)
    )
