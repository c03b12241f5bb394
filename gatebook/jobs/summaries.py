"""Jobs that write tables derived from the login logs and users to caller-specified paths."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, zeroifnull

from gatebook.functions.states import outcome_counts, sum_outcome_counts
from gatebook.functions.times import truncate_to_date
from gatebook.operators.sketches import (
    build_daily_sketches,
    roll_up_distinct_counts,
    build_email_bloom_filter,
)
from gatebook.plans.frames import union_all
from gatebook.sources.batches import AppendTable, partition_by_day
from gatebook.sources.files import DATE_PARTITION_COLUMN, read_files
from gatebook.sources.warehouse import Warehouse


class _IncrementalTable(ABC):
    """A table loaded incrementally from the login logs, using ``log_id`` as the high-water mark.

    Each load uses its maximum log id as the batch id, so the watermark and the rows are committed atomically and
    loads are idempotent. Rows backfilled below the watermark require rebuilding the table.
    """

    def __init__(self, table: AppendTable):
        self._table = table

    @property
    def last_log_id(self) -> int | None:
        """The highest log id processed so far, or ``None`` before the first load."""
        return max(self._table.batches(), default=None)

    def load(self, logs: DataFrame) -> None:
        """Load the rows of ``logs`` whose id is greater than :attr:`last_log_id`."""
        watermark = self.last_log_id
        new_logs = logs if watermark is None else logs.filter(col("log_id") > watermark)
        max_log_id = new_logs.agg(F.max("log_id")).first()[0]
        if max_log_id is not None:
            self._store(max_log_id, new_logs)

    @abstractmethod
    def _store(self, batch_id: int, new_logs: DataFrame) -> None:
        """Aggregate ``new_logs`` and write the result as batch ``batch_id``."""


class DailySummary(_IncrementalTable):
    """Logins per day and user. Each day has one current version, and a load overwrites only the affected partitions.

    The table stores per-IP subtotals alongside each total, so ``distinct_ips`` stays exact when a late-arriving row
    repeats an IP address. Totals are the rows with a null ``ip_address``.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = (
            "attempt_date date, user_id bigint, ip_address string, attempts bigint, successes bigint,"
            " failures bigint, distinct_ips bigint, last_at timestamp_ntz"
        )
        super().__init__(
            AppendTable(spark, path, schema, partition_by_day(DATE_PARTITION_COLUMN))
        )

    def read(self) -> DataFrame:
        """Return attempt counts by outcome, the distinct IP count and the latest attempt time per day and user."""
        return self._table.read().filter(col("ip_address").isNull()).drop("ip_address")

    def _store(self, batch_id: int, new_logs: DataFrame) -> None:
        dated_logs = new_logs.withColumn(
            DATE_PARTITION_COLUMN, truncate_to_date("attempted_at")
        )
        grain = [DATE_PARTITION_COLUMN, "user_id", "ip_address"]
        affected_days = self._table.segments_of(dated_logs)
        incoming = dated_logs.select(
            *grain, "is_success", col("attempted_at").alias("last_at")
        )
        # Existing subtotals are aggregated with the new rows, where each counts as one extra attempt, so subtract 1.
        existing = (
            self._table.read(only=affected_days)
            .dropna(subset="ip_address")
            .withColumn("attempts", col("attempts") - 1)
        )
        counts = [
            (new + zeroifnull(old)).alias(name)
            for name, new, old in zip(
                ("attempts", "successes", "failures"),
                outcome_counts(),
                sum_outcome_counts(),
            )
        ]
        last_at = F.max("last_at").alias("last_at")
        subtotals = (
            union_all([incoming, existing])
            .groupBy(grain)
            .agg(*counts, last_at, lit(1).alias("distinct_ips"))
        )
        totals = subtotals.groupBy(DATE_PARTITION_COLUMN, "user_id").agg(
            *sum_outcome_counts(), last_at, count("*").alias("distinct_ips")
        )
        self._table.write(
            union_all([subtotals, totals]), batch_id, replacing=affected_days
        )


class DailySketches(_IncrementalTable):
    """Daily sketches of distinct users and IPs. Late-arriving rows append a sketch that is merged on read."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(
            AppendTable(
                spark, path, "day date, attempts bigint, users binary, ips binary"
            )
        )

    def rollup(self) -> DataFrame:
        """Estimate distinct counts per day, week, month and overall, using only the stored sketches."""
        return roll_up_distinct_counts(self._table.read())

    def _store(self, batch_id: int, new_logs: DataFrame) -> None:
        self._table.write(build_daily_sketches(new_logs), batch_id)


def update_daily_summary(warehouse: Warehouse, output: str) -> DataFrame:
    """Incrementally update the table of logins per day and user at ``output`` and return it."""
    summary = DailySummary(warehouse.spark, output)
    summary.load(warehouse.login_logs())
    return summary.read()


def update_daily_sketches(warehouse: Warehouse, output: str) -> DataFrame:
    """Incrementally update the daily sketches at ``output`` and return their distinct count estimates."""
    sketches = DailySketches(warehouse.spark, output)
    sketches.load(warehouse.login_logs())
    return sketches.rollup()


def store_email_filter(warehouse: Warehouse, output: str) -> DataFrame:
    """Write a Bloom filter of user emails to the new directory ``output`` and return the stored filter."""
    bloom_filter = build_email_bloom_filter(warehouse.users())
    bloom_filter.sortWithinPartitions("word").write.parquet(output)
    return read_files(warehouse.spark, output, bloom_filter.schema)
