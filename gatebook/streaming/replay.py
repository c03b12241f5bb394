"""Replay stored tables through a streaming job, for backfills or for testing against historical data."""

import math
from collections.abc import Callable

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, zeroifnull

from gatebook.plans.scratch import allocate_scratch_folder
from gatebook.streaming.runner import Destination, read_stream

BATCH_BYTES = 64 << 30
MIN_BATCHES = 3

_DELIVERY_COLUMN = "delivery"
_NUMBER_BYTES = 8


class Replay:
    """Expose all rows of ``df``, unchanged, as a ``stream`` of batches ordered by ``arrival_column``.

    Rows are copied without a shuffle into batches of about ``batch_bytes``, so select only the columns the job reads.
    Batches are moved into the stream's input folder one at a time, so ordering does not depend on file timestamps.
    """

    def __init__(
        self, df: DataFrame, arrival_column: str, batch_bytes: int = BATCH_BYTES
    ):
        self._folder = allocate_scratch_folder(df.sparkSession, "replay")
        self._waiting, self._inbox = self._folder / "waiting", self._folder / "inbox"
        _with_delivery(df, arrival_column, batch_bytes).write.partitionBy(
            _DELIVERY_COLUMN
        ).parquet(self._waiting.path)
        self.pending = sorted(
            int(name.partition("=")[2])
            for name in self._waiting.names(f"{_DELIVERY_COLUMN}=*")
        )
        (self._inbox / "start").create()
        self.stream = read_stream(df.sparkSession, (self._inbox / "*").path, df.schema)

    def deliver(self) -> None:
        """Move the next pending batch, if any, into the stream's input folder."""
        if self.pending:
            delivery_id = self.pending.pop(0)
            (self._waiting / f"{_DELIVERY_COLUMN}={delivery_id}").move_to(
                self._inbox / str(delivery_id)
            )

    def drop(self) -> None:
        """Delete the staged copy of the data."""
        self._folder.remove()


def run_replay(
    job: Callable[..., DataFrame], *replays: Replay, **job_kwargs
) -> DataFrame:
    """Run a streaming ``job`` on each batch of ``replays`` in order, writing to scratch tables; return its result."""
    spark = replays[0].stream.sparkSession
    folder = allocate_scratch_folder(spark, "stream")
    while True:
        for replay in replays:
            replay.deliver()
        is_last = not any(replay.pending for replay in replays)
        destination = Destination(
            (folder / "output").path, (folder / "checkpoint").path, final=is_last
        )
        result = job(*(replay.stream for replay in replays), destination, **job_kwargs)
        if is_last:
            break
    for replay in replays:
        replay.drop()
    return result


def _with_delivery(df: DataFrame, arrival_column: str, batch_bytes: int) -> DataFrame:
    sizes = (
        zeroifnull(octet_length(name)) if dtype == "string" else _NUMBER_BYTES
        for name, dtype in df.dtypes
    )
    total_bytes = df.agg(F.sum(sum(sizes, lit(0)))).first()[0] or 0
    num_batches = max(MIN_BATCHES, math.ceil(total_bytes / batch_bytes))
    quantiles = df.approxQuantile(
        arrival_column,
        [i / num_batches for i in range(1, num_batches)],
        0.01 / num_batches,
    )
    splits = [-math.inf, *sorted(set(quantiles) or {0}), math.inf]
    bucketed_df = Bucketizer(
        splits=splits, inputCol=arrival_column, outputCol=_DELIVERY_COLUMN
    ).transform(df)
    return bucketed_df.withColumn(_DELIVERY_COLUMN, col(_DELIVERY_COLUMN).cast("int"))
