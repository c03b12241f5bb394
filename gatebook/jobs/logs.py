"""Login log jobs. Those that append attempts write new files only to the affected date partitions."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from gatebook.operators.constraints import REASONS, is_valid
from gatebook.operators.ingest import classify_attempts, parse_export_lines
from gatebook.operators.merging import classify_feed
from gatebook.schema import LOGIN_LOGS
from gatebook.sources.files import read_input
from gatebook.sources.warehouse import Warehouse


def record_login_attempts(
    warehouse: Warehouse, run_name: str, attempts_path: str, as_of: datetime
) -> DataFrame:
    """Assign ids to front-end login attempts, append them to the log, and return the outcome of each.

    Attempts with an unknown email are written to the run's ``unresolved`` record, invalid ones to its ``quarantine``.
    """
    attempts = read_input(warehouse.spark, "login_attempts", attempts_path)
    outcome = col("outcome")
    with warehouse.run("record_login_attempts", run_name) as run:
        decisions = run.record(
            "decisions",
            lambda: classify_attempts(
                attempts, warehouse.users(), as_of, warehouse.last_id(LOGIN_LOGS)
            ),
        )
        run.record(
            "unresolved",
            lambda: decisions.filter(outcome == "unresolved").select(attempts.columns),
        )
        run.record(
            "quarantine",
            lambda: decisions.filter(outcome == "rejected").select(
                *attempts.columns, REASONS
            ),
        )
        run.append_logs(decisions.filter(outcome == "recorded"))
    return decisions


def import_log_export(
    warehouse: Warehouse, run_name: str, lines_path: str
) -> DataFrame:
    """Import another server's log export, preserving its ids, and return each line's validation result.

    Rejected lines are written to the run's ``quarantine`` with their raw text and rejection reasons.
    """
    lines = read_input(warehouse.spark, "log_export_lines", lines_path)
    with warehouse.run("import_log_export", run_name) as run:
        decisions = run.record(
            "decisions",
            lambda: parse_export_lines(
                lines, warehouse.login_logs(), warehouse.users()
            ),
        )
        run.record(
            "quarantine",
            lambda: decisions.filter(~is_valid()).select(*lines.columns, REASONS),
        )
        run.append_logs(decisions.filter(is_valid()))
    return decisions.drop("line_text")


def merge_feed_into_log(
    warehouse: Warehouse, run_name: str, feed_path: str
) -> DataFrame:
    """Backfill the log from a replayed feed, and return the outcome of each feed row.

    Invalid rows, and rows that conflict with another row with the same id, are written to the run's ``quarantine``.
    """
    feed = read_input(warehouse.spark, "login_feed", feed_path)
    outcome = col("outcome")
    with warehouse.run("merge_feed_into_log", run_name) as run:
        decisions = run.record(
            "decisions",
            lambda: classify_feed(feed, warehouse.login_logs(), warehouse.users()),
        )
        run.record(
            "quarantine", lambda: decisions.filter(outcome.isin("invalid", "conflict"))
        )
        run.append_logs(decisions.filter(outcome == "inserted"))
    return decisions


def compact_log(warehouse: Warehouse, run_name: str) -> None:
    """Rewrite the entire log partitioned by date, merging the base table with the small files left by appends."""
    with warehouse.run("compact_log", run_name) as run:
        run.publish_logs(warehouse.login_logs())
