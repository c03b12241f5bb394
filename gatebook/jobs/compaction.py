"""Jobs that compact small files from frequent and late appends. Safe to run alongside writers, at any interval."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gatebook.plans.scratch import materialize
from gatebook.sources.batches import TARGET_FILE_BYTES, AppendTable
from gatebook.sources.files import DATE_PARTITION_COLUMN
from gatebook.sources.warehouse import Warehouse
from gatebook.streaming import activity, alerts, ingest, upserts

logger = logging.getLogger(__name__)

# Tables whose segments keep accumulating files while their stream runs.
_STREAM_TABLES = (
    ingest.deliveries_table,
    ingest.sender_ids_table,
    upserts.contacts_table,
    activity.login_counts_table,
    activity.failure_bursts_table,
    alerts.lockout_alerts_table,
    alerts.unexplained_changes_table,
    alerts.new_address_alerts_table,
    alerts.known_addresses_table,
)


def compact_login_log(
    warehouse: Warehouse, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact the log's date partitions that have more files than their size requires, without changing any rows.

    Returns ``files_before`` and ``files_after`` for each stored partition. A second run rewrites nothing.
    """
    log_table = warehouse.stored_log()

    def count_files(alias: str) -> DataFrame:
        return log_table.file_sizes().select(
            col("segment").cast("date").alias(DATE_PARTITION_COLUMN),
            col("files").alias(alias),
        )

    counts_before = materialize(count_files("files_before"))
    _compact(log_table, target_bytes)
    return counts_before.join(count_files("files_after"), DATE_PARTITION_COLUMN)


def compact_stream_tables(
    spark: SparkSession, output: str, target_bytes: int = TARGET_FILE_BYTES
) -> None:
    """Compact small files in the streaming tables under ``output``, dropping outdated rows."""
    for table_factory in _STREAM_TABLES:
        _compact(table_factory(spark, output), target_bytes)


def _compact(table: AppendTable, target_bytes: int) -> None:
    if segments := table.compact(target_bytes):
        logger.info(
            "compacted %d segments of %s; its superseded() folders can go",
            len(segments),
            table.folder.path,
        )
