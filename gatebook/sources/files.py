"""Read and write tables and raw inputs as Parquet, CSV or JSON. Reads always use an explicit schema."""

import secrets
import uuid
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import DateType, StructType

from gatebook.functions.times import truncate_to_date, in_period
from gatebook.schema import INPUT_SCHEMAS, LOGIN_LOGS, USERS, TableSpec
from gatebook.session import overriding

FORMATS = ("parquet", "csv", "json")
DATE_PARTITION_COLUMN = "attempt_date"

_TIME_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}

# RFC 4180 quoting. Null is an empty field and an empty string is a pair of quotes.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    # Defaults to the NUL character, which would then be dropped from quoted strings.
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_WRITE_OPTIONS = {
    "parquet": {},
    "csv": {**_CSV_OPTIONS, **_TIME_OPTIONS},
    "json": _TIME_OPTIONS,
}

_READ_OPTIONS = {
    "parquet": {},
    "csv": {
        **_CSV_OPTIONS,
        "mode": "FAILFAST",
        "multiLine": "true",
        "enforceSchema": "false",
        "unescapedQuoteHandling": "RAISE_ERROR",
        # Empty fields are null regardless of this option. The default would also read quoted empty strings as null.
        "nullValue": uuid.uuid4().hex,
    },
    "json": {"mode": "FAILFAST"},
}


def read_files(
    spark: SparkSession, path: str, schema: StructType, file_format: str = "parquet"
) -> DataFrame:
    """Read ``path`` with ``schema``. A malformed CSV or JSON record fails the job instead of producing nulls."""
    options = _READ_OPTIONS[_validate_format(file_format)]
    return spark.read.format(file_format).schema(schema).options(**options).load(path)


def read_input(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Read the raw Parquet input at ``path`` with the schema ``INPUT_SCHEMAS[name]``."""
    return read_files(spark, path, INPUT_SCHEMAS[name])


def scan_users(
    spark: SparkSession, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Read a snapshot of the account table."""
    return read_files(spark, path, USERS.schema, file_format)


def scan_login_logs(
    spark: SparkSession,
    path: str,
    file_format: str = "parquet",
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Read the login attempts in ``[start, end)`` from a date-partitioned log, using partition pruning."""
    logs_df = read_files(
        spark,
        path,
        LOGIN_LOGS.schema.add(DATE_PARTITION_COLUMN, DateType()),
        file_format,
    )
    if start is not None:
        logs_df = logs_df.filter(col(DATE_PARTITION_COLUMN) >= start.date())
    if end is not None:
        logs_df = logs_df.filter(
            col(DATE_PARTITION_COLUMN) <= (end - timedelta(microseconds=1)).date()
        )
    return logs_df.filter(in_period("attempted_at", start, end))


def write_table(
    df: DataFrame, spec: TableSpec, path: str, file_format: str = "parquet"
) -> None:
    """Append login attempts to a date-partitioned log, or write any other table as a snapshot to a new folder."""
    projected_df = df.select(spec.names)
    if spec == LOGIN_LOGS:
        write_by_day(projected_df, path, file_format, mode="append")
    else:
        projected_df.write.format(file_format).options(
            **_WRITE_OPTIONS[_validate_format(file_format)]
        ).save(path)


def write_by_day(
    df: DataFrame, path: str, file_format: str = "parquet", mode: str = "error"
) -> None:
    """Write ``df`` partitioned by ``attempt_date``, which is derived from ``attempted_at`` if absent."""
    dated_df = (
        df
        if DATE_PARTITION_COLUMN in df.columns
        else df.withColumn(DATE_PARTITION_COLUMN, truncate_to_date("attempted_at"))
    )
    write_partitioned(dated_df, DATE_PARTITION_COLUMN, path, file_format, mode)


def write_partitioned(
    df: DataFrame,
    partition_column: str,
    path: str,
    file_format: str = "parquet",
    mode: str = "error",
) -> None:
    """Write ``df`` partitioned by ``partition_column``.

    Rebalancing writes a small partition as one file and splits a skewed one across many tasks. A small batch with many
    partitions is also spread across all cores, because opening the files dominates its cost.
    """
    writer = (
        df.hint("rebalance", partition_column)
        .write.partitionBy(partition_column)
        .mode(mode)
    )
    # Jobs with the same attempt ID share a staging folder, so one could commit files left behind by a killed job.
    writer = writer.option("mapreduce.job.application.attempt.id", secrets.randbits(31))
    with overriding(
        df.sparkSession,
        {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1b"},
    ):
        writer.format(file_format).options(
            **_WRITE_OPTIONS[_validate_format(file_format)]
        ).save(path)


def _validate_format(file_format: str) -> str:
    if file_format not in FORMATS:
        raise ValueError(
            f"unknown format {file_format!r}; choose one of {', '.join(FORMATS)}"
        )
    return file_format
