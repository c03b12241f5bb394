"""Named queries: every report, job and stream as a function of ``(spark, data_dir)``.

``data_dir`` holds a warehouse and its raw inputs (see :mod:`gatebook.queries.tables`). It is treated as
read-only: a query that runs a job does so in a scratch copy and returns the job's result.

Queries that can be expressed in plain SQL have a DuckDB equivalent in ``sql/<name>.sql`` as an independent check.
"""

import inspect
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame

from gatebook.queries import (
    accounts,
    checks,
    feedback,
    loading,
    logins,
    predictions,
    streams,
    threats,
    upkeep,
)

TOPICS = (
    loading,
    checks,
    upkeep,
    accounts,
    logins,
    threats,
    streams,
    predictions,
    feedback,
)

_SQL = resources.files(__name__) / "sql"


def get_catalogue() -> dict[str, Callable[..., DataFrame]]:
    """Return all queries by name. Every public function defined in a topic module is a query."""
    return {
        name: query
        for module in TOPICS
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and query.__module__ == module.__name__
        and not name.startswith("_")
    }


def load_sql_statements() -> dict[str, str]:
    """Load the available SQL statements by query name. They read from views named after the tables."""
    sql_files = sorted(
        (file for file in _SQL.iterdir() if file.name.endswith(".sql")),
        key=lambda file: file.name,
    )
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in sql_files
    }
