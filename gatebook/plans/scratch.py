"""Intermediate tables stored in the cluster's shared checkpoint directory, so they survive executor loss."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from gatebook.session import overriding
from gatebook.sources.folders import Folder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Shuffle files are not read again once a table is written. By default, Spark keeps them until garbage collection.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_PROCESS_FOLDER = f"gatebook-{uuid.uuid4().hex}"

_scope: ContextVar[list[Folder] | None] = ContextVar("scratch_scope", default=None)


def allocate_scratch_folder(spark: SparkSession, label: str) -> Folder:
    """Allocate a folder on shared storage without creating it. It is deleted when its scope or the process exits."""
    checkpoint_dir = spark.conf.get(
        CHECKPOINT_DIR_KEY, None
    ) or _fallback_checkpoint_dir(spark)
    process_folder = Folder(spark, checkpoint_dir) / _PROCESS_FOLDER
    process_folder.create()
    process_folder.remove_on_exit()
    folder = process_folder / f"{label}-{uuid.uuid4().hex}"
    if (scoped_folders := _scope.get()) is not None:
        scoped_folders.append(folder)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders allocated in this context on exit. DataFrames backed by them become unreadable."""
    scoped_folders: list[Folder] = []
    token = _scope.set(scoped_folders)
    try:
        yield
    finally:
        _scope.reset(token)
        for folder in scoped_folders:
            folder.remove()


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch table and return a DataFrame that reads from it.

    This truncates the lineage like ``checkpoint()``. Storing it as Parquet also enables column pruning and gives
    the optimizer accurate size statistics.
    """
    return ScratchTable(rows).rows


def materialize_result(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` and drop any intermediate scratch tables it created."""
    folder = allocate_scratch_folder(spark, "table")
    with scratch_scope():
        return _stored(compute(), folder)


class ScratchTable:
    """A materialized DataFrame, exposed as ``rows``, that can be dropped or replaced when no longer needed."""

    def __init__(self, rows: DataFrame):
        self._store(rows)

    def replace(self, rows: DataFrame) -> None:
        """Write ``rows``, which may depend on the current data, then delete the old data."""
        old_folder = self._folder
        self._store(rows)
        old_folder.remove()

    def drop(self) -> None:
        self._folder.remove()

    def _store(self, rows: DataFrame) -> None:
        self._folder = allocate_scratch_folder(rows.sparkSession, "table")
        self.rows = _stored(rows, self._folder)


def _stored(rows: DataFrame, folder: Folder) -> DataFrame:
    with overriding(rows.sparkSession, _SHUFFLE_CLEANUP_SETTINGS):
        rows.write.parquet(folder.path)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder.path)


def _fallback_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        temp_dir = tempfile.mkdtemp(prefix="gatebook-")
        atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
        sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()
