"""Jobs that export a stored table to a new directory. Each reads the exported files back and returns the DataFrame."""

from pyspark.sql import DataFrame

from gatebook.operators.privacy import pseudonymise_logs
from gatebook.schema import USERS
from gatebook.sources.files import (
    read_files,
    scan_login_logs,
    scan_users,
    write_by_day,
    write_table,
)
from gatebook.sources.warehouse import Warehouse


def export_users(
    warehouse: Warehouse, output: str, file_format: str = "parquet"
) -> DataFrame:
    """Export the account table, including credentials, as Parquet, CSV or JSON."""
    write_table(warehouse.users(), USERS, output, file_format)
    return scan_users(warehouse.spark, output, file_format)


def export_login_logs(
    warehouse: Warehouse, output: str, file_format: str = "parquet"
) -> DataFrame:
    """Export the log, partitioned by attempt date, as Parquet, CSV or JSON."""
    write_by_day(warehouse.login_logs(), output, file_format)
    return scan_login_logs(warehouse.spark, output, file_format)


def export_pseudonymised_log(
    warehouse: Warehouse, output: str, secret: bytes
) -> DataFrame:
    """Export the log, partitioned by attempt date, with accounts and IP addresses pseudonymised and emails removed."""
    pseudonymised = pseudonymise_logs(warehouse.login_logs(), secret)
    write_by_day(pseudonymised, output)
    return read_files(warehouse.spark, output, pseudonymised.schema).select(
        pseudonymised.columns
    )
