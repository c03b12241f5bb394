"""Builders for small test tables. All people, addresses and credentials in the tests are fictitious."""

from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from gatebook.schema import REVIEW_SCHEMAS, INPUT_SCHEMAS, LOGIN_LOGS, USERS

SCHEMAS = {
    USERS.name: USERS.schema,
    LOGIN_LOGS.name: LOGIN_LOGS.schema,
    **INPUT_SCHEMAS,
    **REVIEW_SCHEMAS,
}

AS_OF = datetime(2024, 1, 31)
BASE_TIME = datetime(2024, 1, 10, 10)
ONE_MICROSECOND = timedelta(microseconds=1)
TOKEN = "0a1b2c3d-0000-4000-8000-00000000abcd"


def at_minute(minutes: float) -> datetime:
    return BASE_TIME + timedelta(minutes=minutes)


def user(user_id: int | None, **values) -> dict:
    """Build a valid user record."""
    return {
        "user_id": user_id,
        "email": f"user{user_id}@shop.example",
        "password_hash": f"{user_id}".ljust(128, "h"),
        "salt": f"salt{user_id}",
        "first_name": "Kim",
        "last_name": f"Test{user_id}",
        "role": "C",
        **values,
    }


def attempt(
    log_id: int | None, minute: float = 0, ok: bool | None = False, **values
) -> dict:
    """Build a valid login attempt for user 1, ``minute`` minutes after ``BASE_TIME``."""
    return {
        "log_id": log_id,
        "user_id": 1,
        "ip_address": "192.0.2.1",
        "email": "user1@shop.example",
        "attempted_at": at_minute(minute),
        "is_success": ok,
        **values,
    }


def make_arrow_table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build the table ``name``. Missing values are null, and ``row_ref`` defaults to the 1-based row number."""
    records = [
        {"row_ref": row_number, "received_at": AS_OF, **row}
        for row_number, row in enumerate(rows, start=1)
    ]
    return pa.Table.from_pylist(records, schema=to_arrow_schema(SCHEMAS[name]))


def make_df(spark: SparkSession, name: str, rows: Iterable[Mapping]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows), SCHEMAS[name])


def write_tables(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write every table to ``folder`` as Parquet and return its path. Tables not provided are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def collect_records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def values(df: DataFrame, *columns: str) -> list:
    """Collect sorted values for one column, or sorted tuples for several. Defaults to all columns."""
    rows = sorted_rows(df.select(*columns or df.columns).toArrow())
    return [row[0] for row in rows] if len(columns) == 1 else rows


def sorted_rows(table: pa.Table) -> list[tuple]:
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
