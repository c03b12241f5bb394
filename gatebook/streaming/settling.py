"""Holding a stream's rows back for a delay, without ever dropping one.

A result can depend on rows before it in time that arrive after it. So rows wait until the stream has moved on by the
delay, and results within it are written once and for all. A watermark would do that too, but would discard the rows
that come later still. Here those are passed on at once, and the job revises the results that they touch.

Only the rows within the delay are held, in a table that each batch replaces. Nothing is held for a quiet account.
"""

import logging
from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from gatebook.plans.frames import union_all
from gatebook.plans.scratch import materialize, scratch_scope
from gatebook.sources.batches import UNPARTITIONED, AppendTable
from gatebook.sources.folders import Folder
from gatebook.streaming.runner import BatchWriter, Destination, run_stream

logger = logging.getLogger(__name__)

FINAL_BATCH_ID = 2**62
INPUT = "input"

_CLOSED = "closed"
_RULE = "rule"


def run_with_watermark(
    streams: Sequence[DataFrame],
    time: str,
    delay: timedelta,
    destination: Destination,
    write: BatchWriter,
    rule: str = "",
    combine: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> None:
    """Call ``write(rows, batch)`` with the rows whose ``time`` is more than ``delay`` behind the newest of each stream.

    ``combine`` may merge the waiting rows before they are tested. On a ``final`` run, all that still wait are written
    as a last batch, and the stream takes no more input. ``rule`` states the settings that shape the results, which
    must not change on the way.
    """
    events = union_all(
        stream.withColumn(INPUT, lit(number)) for number, stream in enumerate(streams)
    )
    held = AppendTable(
        events.sparkSession,
        destination.table_path("held"),
        events.schema.toNullable().toDDL(),
    )
    checkpoint = Folder(events.sparkSession, destination.checkpoint)
    _store_or_validate_rule(checkpoint, rule)

    def release(rows: DataFrame, batch: int) -> None:
        waiting = materialize(combine(rows.unionByName(held.read(before=batch))))
        newest = (
            waiting.groupBy(INPUT).agg(F.max(time).cast("string").alias("at")).collect()
        )
        slowest = min(row.at for row in newest) if len(newest) == len(streams) else None
        is_due = (
            col(time) < lit(slowest).cast("timestamp_ntz") - lit(delay)
        ).eqNullSafe(True)
        held.write(waiting.filter(~is_due), batch, replacing=[UNPARTITIONED])
        write(waiting.filter(is_due), batch)

    if not (checkpoint / _CLOSED).exists():
        run_stream(events, destination, release)
    elif destination.final:
        logger.warning(
            "the stream at %s is closed and reads no new input", destination.checkpoint
        )
    else:
        raise RuntimeError(
            f"the stream at {destination.checkpoint} has had its final run"
        )
    if destination.final:
        checkpoint.mark(_CLOSED)
        with scratch_scope():
            write(held.read(), FINAL_BATCH_ID)


def _store_or_validate_rule(checkpoint: Folder, rule: str) -> None:
    pinned = checkpoint.read_note(_RULE)
    if not pinned:
        checkpoint.write_note(_RULE, rule)
    elif pinned != rule:
        raise ValueError(
            f"the stream at {checkpoint.path} was started with another rule: {pinned}"
        )
