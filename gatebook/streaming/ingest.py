"""Streaming ingestion of login attempts into the warehouse's login log.

Each micro-batch is a warehouse run. An interrupted micro-batch therefore blocks batch jobs until it is resumed, and an
interrupted batch job blocks the stream, so an id allocated by one is never reused by another.

The feed must arrive in ``row_ref`` order. Delivered records are partitioned by id range, and a micro-batch reads only
the partitions covering its ids, so redeliveries are detected even months later without the cost growing over time.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gatebook.operators.conform import assign_identity
from gatebook.operators.merging import (
    classify_feed,
    classify_deduplicated_feed,
    deduplicate_feed,
)
from gatebook.plans.scratch import materialize
from gatebook.schema import LOGIN_LOGS, ROW_REF
from gatebook.sources.batches import LOG_RANGE_BITS, AppendTable, partition_by_id_range
from gatebook.sources.warehouse import Warehouse
from gatebook.streaming.runner import Destination, run_stream, get_stream_id


def deliveries_table(spark: SparkSession, output: str) -> AppendTable:
    """Return the table that :func:`stream_ingest_logins` maintains under ``output``."""
    return AppendTable(
        spark,
        f"{output}/deliveries",
        _decision_schema(),
        partition_by_id_range("log_id", LOG_RANGE_BITS),
    )


def sender_ids_table(spark: SparkSession, output: str) -> AppendTable:
    """Return the table that :func:`stream_renumber_logins` maintains under ``output``."""
    schema = f"row_ref bigint, sender_log_id bigint, {LOGIN_LOGS.schema.toDDL()}"
    return AppendTable(
        spark,
        f"{output}/sender_ids",
        schema,
        partition_by_id_range("sender_log_id", LOG_RANGE_BITS),
    )


def stream_ingest_logins(
    feed: DataFrame, destination: Destination, warehouse: Warehouse
) -> DataFrame:
    """Deduplicate ``feed`` and append its valid records to the login log, preserving their ids.

    Returns the ``deliveries`` table: the first delivery of each record with its ``reasons`` and ``outcome``. Records
    that are ``rejected``, or in ``conflict`` with the stored row for their id, are also written to ``quarantine``.
    """
    deliveries = deliveries_table(warehouse.spark, destination.output)
    quarantine = AppendTable(
        warehouse.spark, destination.table_path("quarantine"), _decision_schema()
    )
    stream_id = get_stream_id(warehouse.spark, destination)
    outcome = col("outcome")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with warehouse.run("stream_ingest_logins", f"{stream_id}-{batch_id}") as run:
            run.claim()
            delivered_df = deliveries.read(
                before=batch_id, only=deliveries.segments_of(batch_df)
            )
            new_df = materialize(deduplicate_feed(batch_df, delivered_df))
            deliveries.write(
                classify_deduplicated_feed(
                    new_df, warehouse.logs_near(new_df), warehouse.users()
                ),
                batch_id,
            )
            classified_df = deliveries.read_batch(batch_id)
            quarantine.write(
                classified_df.filter(outcome.isin("rejected", "conflict")), batch_id
            )
            run.append_logs(classified_df.filter(outcome == "appended"))

    run_stream(feed, destination, write_batch)
    return deliveries.read()


def stream_renumber_logins(
    feed: DataFrame, destination: Destination, warehouse: Warehouse, shared_through: int
) -> DataFrame:
    """Append a feed with sender-assigned ids, giving each new record the next id in the login log.

    Ids up to ``shared_through`` identify the same attempt in the log and at the sender. For any other id, the first
    valid delivery is inserted. Returns the ``sender_ids`` table, which maps sender ids to their assigned ``log_id``.
    Invalid rows and duplicate ids with conflicting content are written to ``quarantine``.
    """
    id_mapping = sender_ids_table(warehouse.spark, destination.output)
    quarantine = AppendTable(
        warehouse.spark, destination.table_path("quarantine"), _decision_schema()
    )
    stream_id = get_stream_id(warehouse.spark, destination)
    outcome = col("outcome")
    is_shared = col("log_id") <= shared_through

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with warehouse.run("stream_renumber_logins", f"{stream_id}-{batch_id}") as run:
            run.claim()
            incoming_df = batch_df.withColumn("sender_log_id", col("log_id"))
            mapped_df = id_mapping.read(
                before=batch_id, only=id_mapping.segments_of(incoming_df)
            )
            shared_df = warehouse.logs_near(batch_df.filter(is_shared)).filter(
                is_shared
            )
            existing_df = shared_df.union(
                mapped_df.withColumn("log_id", col("sender_log_id")).select(
                    shared_df.columns
                )
            )
            classified_df = materialize(
                classify_feed(incoming_df, existing_df, warehouse.users())
            )
            quarantine.write(
                classified_df.filter(outcome.isin("invalid", "conflict")), batch_id
            )
            new_df = classified_df.filter(outcome == "inserted")
            id_mapping.write(
                assign_identity(
                    new_df, "log_id", [ROW_REF], warehouse.last_id(LOGIN_LOGS)
                ),
                batch_id,
            )
            run.append_logs(id_mapping.read_batch(batch_id))

    run_stream(feed, destination, write_batch)
    return id_mapping.read()


def _decision_schema() -> str:
    return (
        f"row_ref bigint, {LOGIN_LOGS.schema.toDDL()}, reasons string, outcome string"
    )
