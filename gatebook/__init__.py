"""Bulk loading, maintenance and analysis of user accounts and their login log on Apache Spark."""

from gatebook.schema import LOGIN_LOGS, USERS, ColumnSpec, Kind, TableSpec
from gatebook.session import build_session
from gatebook.sources.warehouse import Warehouse

__all__ = [
    "LOGIN_LOGS",
    "USERS",
    "ColumnSpec",
    "Kind",
    "TableSpec",
    "Warehouse",
    "build_session",
]
