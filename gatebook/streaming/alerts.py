"""Streaming alerts on the login log.

An alert is emitted once, when the watermark passes it (see :mod:`gatebook.streaming.settling`). Late rows, however
late, revise only the alerts they affect, so each table always matches the equivalent batch result.
"""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, struct

from gatebook.functions.states import LOG_ORDER, failed, succeeded
from gatebook.functions.times import dates_between, time_bucket_index
from gatebook.operators.lockouts import detect_lockouts
from gatebook.plans.joins import lookup_join
from gatebook.plans.ordered import running_count, prefix_scan
from gatebook.plans.scratch import materialize
from gatebook.sources.batches import (
    ACCOUNT_RANGE_BITS,
    AppendTable,
    ChangelogTable,
    partition_by_id_range,
    partition_by_week,
)
from gatebook.streaming.runner import BatchWriter, Destination
from gatebook.streaming.settling import run_with_watermark

_ADDRESS_SCHEMA = "log_id bigint, user_id bigint, ip_address string, attempted_at timestamp_ntz, known_ips bigint"


def lockout_alerts_table(spark: SparkSession, output: str) -> ChangelogTable:
    """Return the table that :func:`stream_lockouts` maintains under ``output``."""
    schema = "user_id bigint, log_id bigint, attempted_at timestamp_ntz, failures_in_window bigint"
    return ChangelogTable(
        spark, f"{output}/lockout_alerts", schema, partition_by_week("attempted_at")
    )


def unexplained_changes_table(spark: SparkSession, output: str) -> ChangelogTable:
    """Return the table that :func:`stream_changes_without_login` maintains under ``output``."""
    schema = "change_id bigint, user_id bigint, changed_at timestamp_ntz, field string"
    return ChangelogTable(
        spark, f"{output}/unexplained_changes", schema, partition_by_week("changed_at")
    )


def new_address_alerts_table(spark: SparkSession, output: str) -> ChangelogTable:
    """Return the alerts table that :func:`stream_new_address_alerts` maintains under ``output``."""
    return ChangelogTable(spark, f"{output}/new_address_alerts", _ADDRESS_SCHEMA)


def known_addresses_table(spark: SparkSession, output: str) -> ChangelogTable:
    """Return the :func:`stream_new_address_alerts` table of first successful logins per account and IP address."""
    return ChangelogTable(
        spark,
        f"{output}/known_addresses",
        _ADDRESS_SCHEMA,
        partition_by_id_range("user_id", ACCOUNT_RANGE_BITS),
    )


def stream_lockouts(
    logs: DataFrame,
    destination: Destination,
    threshold: int,
    window: timedelta,
    delay: timedelta,
) -> DataFrame:
    """Write to ``lockout_alerts`` each attempt that brings its account to ``threshold`` failures within ``window``."""
    alerts_table = lockout_alerts_table(logs.sparkSession, destination.output)
    failures_df = logs.filter(failed()).select("user_id", "log_id", "attempted_at")

    def detect_alerts(events_df: DataFrame) -> DataFrame:
        return detect_lockouts(
            events_df.withColumn("is_success", lit(False)), threshold, window
        )

    write_batch = _make_lookback_writer(
        alerts_table,
        destination,
        failures_df.schema.toDDL(),
        "attempted_at",
        window,
        detect_alerts,
    )
    run_with_watermark(
        [failures_df],
        "attempted_at",
        delay,
        destination,
        write_batch,
        rule=f"{threshold} failures in {window}",
    )
    return alerts_table.results()


def stream_changes_without_login(
    changes: DataFrame,
    logs: DataFrame,
    destination: Destination,
    window: timedelta,
    delay: timedelta,
) -> DataFrame:
    """Write account changes with no successful login in the preceding ``window`` to ``unexplained_changes``.

    With ``window``-sized time buckets, each change is checked against only two successful logins: the first in its
    own bucket and the last in the previous bucket. This avoids joining each change to every login.
    """
    alerts_table = unexplained_changes_table(logs.sparkSession, destination.output)
    valid_changes_df = changes.dropna(subset=["user_id", "changed_at"]).select(
        "change_id", "user_id", "changed_at", "field"
    )
    successes_df = logs.filter(succeeded()).select(
        "user_id", col("attempted_at").alias("changed_at")
    )
    event_time = col("changed_at")
    is_login = col("change_id").isNull()
    join_keys = ["user_id", "slot"]

    def detect_alerts(events_df: DataFrame) -> DataFrame:
        login_bounds_df = (
            events_df.filter(is_login)
            .groupBy(join_keys)
            .agg(F.min(event_time).alias("first"), F.max(event_time).alias("last"))
        )
        joined_df = lookup_join(
            events_df.filter(~is_login).distinct(),
            login_bounds_df.drop("last"),
            join_keys,
        )
        joined_df = lookup_join(
            joined_df,
            login_bounds_df.drop("first").withColumn("slot", col("slot") + 1),
            join_keys,
        )
        has_recent_login = (col("first") <= event_time) | (
            col("last") >= event_time - lit(window)
        )
        return joined_df.filter(~has_recent_login.eqNullSafe(True))

    write_batch = _make_lookback_writer(
        alerts_table,
        destination,
        valid_changes_df.schema.toDDL(),
        "changed_at",
        window,
        detect_alerts,
    )
    run_with_watermark(
        [valid_changes_df, successes_df],
        "changed_at",
        delay,
        destination,
        write_batch,
        rule=f"a login within {window}",
    )
    return alerts_table.results()


def _make_lookback_writer(
    alerts_table: ChangelogTable,
    destination: Destination,
    schema: str,
    time_column: str,
    window: timedelta,
    detect_alerts: Callable[[DataFrame], DataFrame],
) -> BatchWriter:
    """Create a batch writer for alerts that depend on an account's events in the preceding ``window``.

    Events are partitioned by week. An event can affect alerts in its own time bucket (the ``slot`` column) and the
    next, and those alerts look back one bucket. Only those buckets are read and re-evaluated for the account.
    """
    events_table = AppendTable(
        alerts_table.spark,
        destination.table_path("events"),
        schema,
        partition_by_week(time_column),
    )
    bucket = time_bucket_index(time_column, window)
    scan_margin = lit(2 * window)
    scan_dates = explode(
        dates_between(col(time_column) - scan_margin, col(time_column) + scan_margin)
    ).alias(time_column)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        def filter_to_buckets(df: DataFrame, *offsets: int) -> DataFrame:
            buckets_df = batch_df.select(
                "user_id",
                explode(array(*(bucket + offset for offset in offsets))).alias("slot"),
            )
            return lookup_join(
                df.withColumn("slot", bucket),
                buckets_df.distinct(),
                ["user_id", "slot"],
                "left_semi",
            )

        events_table.write(batch_df, batch_id)
        weeks = events_table.segments_of(batch_df.select(scan_dates))
        alerts_df = detect_alerts(
            filter_to_buckets(
                events_table.read(before=batch_id + 1, only=weeks), -1, 0, 1
            )
        )
        alerts_table.revise(
            filter_to_buckets(alerts_table.results(before=batch_id, only=weeks), 0, 1),
            filter_to_buckets(alerts_df, 0, 1),
            batch_id,
        )

    return write_batch


def stream_new_address_alerts(
    logs: DataFrame, destination: Destination, delay: timedelta
) -> DataFrame:
    """Write successful logins from a new IP address to ``new_address_alerts``, excluding each account's first login.

    ``known_ips`` counts the account's previously seen addresses. Addresses never expire, so they are stored in the
    ``known_addresses`` table, and each batch reads only the user ID range partitions it affects.
    """
    addresses_table = known_addresses_table(logs.sparkSession, destination.output)
    alerts_table = new_address_alerts_table(logs.sparkSession, destination.output)
    key_columns = ["user_id", "ip_address"]
    sort_key = struct(*LOG_ORDER)

    def get_first_logins(successes_df: DataFrame) -> DataFrame:
        return (
            successes_df.groupBy(key_columns)
            .agg(F.min(sort_key).alias("first"))
            .select(*key_columns, "first.*")
        )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        existing_df = addresses_table.results(
            before=batch_id, only=addresses_table.segments_of(batch_df)
        )
        joined_df = get_first_logins(batch_df).join(
            existing_df.select(*key_columns, sort_key.alias("stored")),
            key_columns,
            "left",
        )
        upserts_df = materialize(
            joined_df.filter(col("stored").isNull() | (sort_key < col("stored"))).drop(
                "stored"
            )
        )
        affected_df = lookup_join(
            existing_df, upserts_df.select("user_id").distinct(), "user_id", "left_semi"
        )
        merged_df = materialize(
            get_first_logins(upserts_df.union(affected_df.select(upserts_df.columns)))
        )
        ranked_df = prefix_scan(merged_df, ["user_id"], LOG_ORDER, rank=running_count())
        addresses_table.revise(
            affected_df, ranked_df.withColumn("known_ips", col("rank") - 1), batch_id
        )
        alerts_table.write(
            addresses_table.read_batch(batch_id).filter(col("known_ips") > 0), batch_id
        )

    run_with_watermark(
        [logs.filter(succeeded()).select(*key_columns, *LOG_ORDER)],
        "attempted_at",
        delay,
        destination,
        write_batch,
    )
    return alerts_table.results()
