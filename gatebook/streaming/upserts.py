"""Streaming upserts into stored tables. They need no watermark and accept arbitrarily late data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when

from gatebook.functions.states import LOG_ORDER, failed, succeeded
from gatebook.operators.constraints import is_valid
from gatebook.operators.contacts import (
    CHANGE_ORDER,
    validate_changes,
    get_latest_changes,
)
from gatebook.plans.joins import lookup_join
from gatebook.plans.scratch import materialize
from gatebook.sources.batches import (
    ACCOUNT_RANGE_BITS,
    AppendTable,
    UpsertTable,
    partition_by_id_range,
)
from gatebook.sources.warehouse import Warehouse
from gatebook.streaming.runner import Destination, run_stream

_CHANGE_SCHEMA = "user_id bigint, field string, value string, changed_at timestamp_ntz, change_id bigint"


def contacts_table(spark: SparkSession, output: str) -> UpsertTable:
    """Return the table that :func:`stream_contact_upserts` maintains under ``output``."""
    return UpsertTable(
        spark,
        f"{output}/contacts",
        _CHANGE_SCHEMA,
        keys=["user_id", "field"],
        newest=CHANGE_ORDER,
    )


def login_state_table(spark: SparkSession, output: str) -> AppendTable:
    """Return the :func:`stream_account_login_state` table under ``output``; ``success`` holds the latest success."""
    schema = (
        "user_id bigint, attempts bigint, last_attempt_at timestamp_ntz, failures_since_success bigint,"
        " success struct<attempted_at: timestamp_ntz, log_id: bigint, ip_address: string>"
    )
    return AppendTable(
        spark,
        f"{output}/login_state",
        schema,
        partition_by_id_range("user_id", ACCOUNT_RANGE_BITS),
    )


def stream_contact_upserts(
    changes: DataFrame, destination: Destination, warehouse: Warehouse
) -> DataFrame:
    """Upsert the latest change per account and field into ``contacts``, and write invalid changes to ``quarantine``.

    Versions are ordered by change time, so a late-arriving older change never overwrites a newer one.
    """
    contacts = contacts_table(warehouse.spark, destination.output)
    quarantine = AppendTable(
        warehouse.spark,
        destination.table_path("quarantine"),
        f"{_CHANGE_SCHEMA}, reasons string",
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        validated_df = materialize(validate_changes(batch_df, warehouse.users()))
        contacts.write(get_latest_changes(validated_df.filter(is_valid())), batch_id)
        quarantine.write(validated_df.filter(~is_valid()), batch_id)

    run_stream(changes, destination, write_batch)
    return contacts.read()


def stream_account_login_state(logs: DataFrame, destination: Destination) -> DataFrame:
    """Maintain each account's attempt count, last success and failures since then in the ``login_state`` table.

    A late-arriving success can fall between failures that were already counted. Failures with no subsequent
    success are therefore stored in ``open_failures``, so the count can be recomputed.

    Both tables are partitioned by account id range, and a batch overwrites the partitions it touches. Each account thus
    has one stored row, failures before its last success are pruned, and batch cost does not grow with stream history.
    """
    login_state = login_state_table(logs.sparkSession, destination.output)
    open_failures = AppendTable(
        logs.sparkSession,
        destination.table_path("open_failures"),
        "user_id bigint, attempted_at timestamp_ntz, log_id bigint",
        partition_by_id_range("user_id", ACCOUNT_RANGE_BITS),
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        partitions = login_state.segments_of(batch_df)
        merged_df = materialize(
            _merge_login_state(
                batch_df, login_state.read(before=batch_id, only=partitions)
            )
        )
        failures_df = batch_df.filter(failed()).select("user_id", *LOG_ORDER)
        candidates_df = failures_df.union(
            open_failures.read(before=batch_id, only=partitions)
        )
        open_failures.write(
            _filter_after_last_success(candidates_df, merged_df),
            batch_id,
            replacing=partitions,
        )
        counts_df = (
            open_failures.read_batch(batch_id)
            .groupBy("user_id")
            .agg(count("*").alias("failures_since_success"))
        )
        login_state.write(
            merged_df.join(counts_df, "user_id", "left").fillna(0),
            batch_id,
            replacing=partitions,
        )

    run_stream(logs, destination, write_batch)
    return login_state.read().select(
        "user_id",
        "attempts",
        "last_attempt_at",
        col("success.attempted_at").alias("last_success_at"),
        col("success.ip_address").alias("last_success_ip"),
        "failures_since_success",
    )


def _merge_login_state(batch_df: DataFrame, state_df: DataFrame) -> DataFrame:
    """Merge new login attempts into each account's stored aggregates."""
    success = when(succeeded(), struct(*LOG_ORDER, "ip_address"))
    updates_df = batch_df.select("user_id", lit(1), "attempted_at", success)
    return (
        state_df.select("user_id", "attempts", "last_attempt_at", "success")
        .union(updates_df)
        .groupBy("user_id")
        .agg(
            F.sum("attempts").alias("attempts"),
            *(F.max(name).alias(name) for name in ("last_attempt_at", "success")),
        )
    )


def _filter_after_last_success(
    failures_df: DataFrame, state_df: DataFrame
) -> DataFrame:
    is_after_success = struct(*LOG_ORDER) > col("success").dropFields("ip_address")
    joined_df = lookup_join(
        failures_df, state_df.select("user_id", "success"), "user_id", "inner"
    )
    return joined_df.filter(col("success").isNull() | is_after_success).select(
        failures_df.columns
    )
