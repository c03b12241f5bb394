"""Run streaming queries and pass their micro-batches to a batch writer."""

import uuid
from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gatebook.functions.times import format_duration
from gatebook.plans.scratch import scratch_scope
from gatebook.session import overriding
from gatebook.sources.batches import BATCH_COLUMN, AppendTable
from gatebook.sources.folders import Folder

BatchWriter = Callable[[DataFrame, int], None]

_STREAM_ID = "stream_id"

# Used unless the session sets them.
_STREAM_DEFAULTS = {
    # Keep state on executor disks instead of the heap, and checkpoint only each batch's changes.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state store's row count costs a read before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class Destination:
    """A stream's output path, checkpoint path and run settings. Neither path may be shared with another stream.

    By default the stream stops once the available input is processed; with ``poll`` it keeps polling at that interval.
    ``final`` marks the end of the input, so results buffered for late data are flushed too.
    ``partitions`` is the number of state store partitions for a stateful stream; by default, one per core.
    """

    output: str
    checkpoint: str
    poll: timedelta | None = None
    final: bool = False
    partitions: int | None = None

    def table_path(self, name: str) -> str:
        return f"{self.output.rstrip('/')}/{name}"


def read_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the Parquet files arriving in ``path``, oldest first. Files are never skipped because of their age."""
    options = {} if files_per_batch is None else {"maxFilesPerTrigger": files_per_batch}
    return (
        spark.readStream.schema(schema)
        .options(maxFileAge="36500d", **options)
        .parquet(path)
    )


def get_stream_id(spark: SparkSession, destination: Destination) -> str:
    """Return a unique stream id that is stable for the lifetime of the checkpoint."""
    checkpoint = Folder(spark, destination.checkpoint)
    if not checkpoint.read_note(_STREAM_ID):
        checkpoint.write_note(_STREAM_ID, uuid.uuid4().hex)
    return checkpoint.read_note(_STREAM_ID)


def run_stream(
    stream: DataFrame,
    destination: Destination,
    batch_writer: BatchWriter,
    mode: str = "append",
) -> None:
    """Call ``batch_writer(batch_df, batch_id)`` for each micro-batch. After a restart, the last call may be repeated.

    Evaluating a batch is what commits an aggregation's state, so its writer must evaluate it exactly once, even if
    the batch is already stored. :func:`make_table_writer` creates such a writer.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            batch_writer(batch_df, batch_id)

    _check_output_ownership(stream.sparkSession, destination)
    stream_writer = stream.writeStream.outputMode(mode).option(
        "checkpointLocation", destination.checkpoint
    )
    if destination.poll is None:
        stream_writer = stream_writer.trigger(availableNow=True)
    else:
        stream_writer = stream_writer.trigger(
            processingTime=format_duration(destination.poll)
        )
    with overriding(
        stream.sparkSession, _build_stream_settings(stream.sparkSession, destination)
    ):
        query = stream_writer.foreachBatch(write_batch).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def _build_stream_settings(
    spark: SparkSession, destination: Destination
) -> dict[str, str]:
    settings = {
        name: spark.conf.get(name, default)
        for name, default in _STREAM_DEFAULTS.items()
    }
    if destination.partitions:
        settings["spark.sql.shuffle.partitions"] = str(destination.partitions)
    return settings


def _check_output_ownership(spark: SparkSession, destination: Destination) -> None:
    """Reject a new checkpoint over existing output: batch ids restart at 0 and would be skipped as already stored."""
    if not (Folder(spark, destination.checkpoint) / "offsets").names():
        output = Folder(spark, destination.output)
        if any((output / table).names(f"{BATCH_COLUMN}=*") for table in output.names()):
            raise FileExistsError(
                f"{destination.output} holds the tables of a stream with another checkpoint"
            )


def make_table_writer(table: AppendTable) -> BatchWriter:
    """Return an idempotent writer that appends each micro-batch to ``table`` unchanged."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.has(batch_id):
            batch_df.write.format("noop").mode("append").save()
        else:
            table.write(batch_df, batch_id)

    return write_batch
