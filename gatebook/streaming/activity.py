"""Streaming aggregations of login counts and failure bursts."""

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode, lit, when

from gatebook.functions.states import failed
from gatebook.functions.times import dates_between, time_bucket_index, truncate_to_week
from gatebook.operators.logins import build_login_timeseries
from gatebook.sources.batches import ChangelogTable, PartitionSpec, UpsertTable
from gatebook.streaming.runner import Destination, make_table_writer, run_stream
from gatebook.streaming.settling import INPUT, run_with_watermark

_MULTI_WEEK_PARTITION = "several"
_BURST_AGGREGATES = {"first_at": F.min, "last_at": F.max, "failures": F.sum}


def login_counts_table(spark: SparkSession, output: str) -> UpsertTable:
    """Return the table that :func:`stream_login_counts` maintains under ``output``."""
    schema = "window_start timestamp_ntz, window_end timestamp_ntz, attempts bigint, successes bigint, failures bigint"
    return UpsertTable(spark, f"{output}/login_counts", schema, keys=["window_start"])


def failure_bursts_table(spark: SparkSession, output: str) -> ChangelogTable:
    """Return the table that :func:`stream_failure_bursts` maintains under ``output``.

    It is partitioned by week, with a separate partition for bursts that span multiple weeks.
    """
    week = when(
        truncate_to_week("first_at") == truncate_to_week("last_at"),
        truncate_to_week("first_at").cast("string"),
    )
    schema = "ip_address string, first_at timestamp_ntz, last_at timestamp_ntz, failures bigint"
    return ChangelogTable(
        spark,
        f"{output}/failure_bursts",
        schema,
        PartitionSpec("week", week.otherwise(_MULTI_WEEK_PARTITION)),
    )


def stream_login_counts(
    logs: DataFrame,
    destination: Destination,
    size: timedelta,
    slide: timedelta | None = None,
) -> DataFrame:
    """Upsert windowed counts of login attempts by outcome into ``login_counts``.

    The state is one small row per window, regardless of input volume. No watermark is needed, so late rows
    always update their windows.
    """
    counts_table = login_counts_table(logs.sparkSession, destination.output)
    num_partitions = (
        destination.partitions or logs.sparkSession.sparkContext.defaultParallelism
    )
    run_stream(
        build_login_timeseries(logs, size, slide),
        replace(destination, partitions=num_partitions),
        make_table_writer(counts_table),
        "update",
    )
    return counts_table.read()


def stream_failure_bursts(
    logs: DataFrame, destination: Destination, gap: timedelta, delay: timedelta
) -> DataFrame:
    """Sessionize failed logins at most ``gap`` apart by IP address and write them to ``failure_bursts``.

    A burst is emitted once no row arriving within ``delay`` can extend it or merge it with another. Later rows are
    merged with the adjacent stored bursts, which are then revised.
    """
    bursts_table = failure_bursts_table(logs.sparkSession, destination.output)
    event_time = col("attempted_at")
    failures_df = logs.filter(failed()).select(
        "ip_address",
        event_time.alias("first_at"),
        event_time.alias("last_at"),
        lit(1).cast("long").alias("failures"),
    )

    def merge_pending(pending_df: DataFrame) -> DataFrame:
        return _merge_bursts(pending_df, gap).withColumn(INPUT, lit(0))

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        affected_dates = explode(
            dates_between(col("first_at") - lit(gap), col("last_at") + lit(gap))
        )
        weeks = bursts_table.segments_of(
            batch_df.select(affected_dates.alias("first_at")).withColumn(
                "last_at", col("first_at")
            )
        )
        existing_df = bursts_table.results(
            before=batch_id, only=[*weeks, _MULTI_WEEK_PARTITION]
        )
        affected_df = existing_df.join(
            batch_df.select("ip_address").distinct(), "ip_address", "left_semi"
        )
        bursts_table.revise(
            affected_df,
            _merge_bursts(affected_df.union(batch_df.select(affected_df.columns)), gap),
            batch_id,
        )

    run_with_watermark(
        [failures_df],
        "last_at",
        delay + gap,
        destination,
        write_batch,
        f"a gap of {gap}",
        merge_pending,
    )
    return bursts_table.results()


def _merge_bursts(bursts_df: DataFrame, gap: timedelta) -> DataFrame:
    """Merge bursts from the same IP address that are at most ``gap`` apart.

    Bursts that start in the same ``gap``-sized time bucket always merge, so they are pre-aggregated. This bounds each
    window partition by the number of time buckets, even for a hot IP address.
    """
    agg_exprs = [agg_fn(name).alias(name) for name, agg_fn in _BURST_AGGREGATES.items()]
    ip_window = Window.partitionBy("ip_address").orderBy("first_at")
    max_previous_end = F.max("last_at").over(
        ip_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        bursts_df.groupBy("ip_address", time_bucket_index("first_at", gap))
        .agg(*agg_exprs)
        .withColumn("after_pause", col("first_at") > max_previous_end + lit(gap))
        .withColumn("burst", count_if("after_pause").over(ip_window))
        .groupBy("ip_address", "burst")
        .agg(*agg_exprs)
        .drop("burst")
    )
