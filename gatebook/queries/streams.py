"""Queries that replay stored tables through a streaming job in arrival order and return its final result."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from gatebook.functions.states import failed, succeeded
from gatebook.jobs.logs import record_login_attempts
from gatebook.plans.frames import union_all
from gatebook.queries.settings import (
    AS_OF,
    LOCKOUT_THRESHOLD,
    LOCKOUT_WINDOW,
    WATERMARK_DELAY,
)
from gatebook.queries.tables import (
    TRIAL_RUN,
    get_input_path,
    read_logs,
    read_raw_input,
    sandbox,
)
from gatebook.schema import LOGIN_LOGS, ROW_REF
from gatebook.sources.warehouse import Warehouse
from gatebook.streaming import activity, alerts, ingest, upserts
from gatebook.streaming.replay import Replay, run_replay


def _build_log_replay(
    spark: SparkSession, data_dir: str, *columns: str, only: Column | None = None
) -> Replay:
    logs = read_logs(spark, data_dir).select(
        "log_id", "attempted_at", "is_success", *columns
    )
    return Replay(logs if only is None else logs.filter(only), "log_id")


def _build_feed_replay(spark: SparkSession, data_dir: str) -> Replay:
    return Replay(
        read_raw_input(spark, data_dir, "login_feed").drop("received_at"), ROW_REF
    )


def stream_ingest_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the login feed and return deduplicated records with their constraint violations and outcomes."""
    return run_replay(
        ingest.stream_ingest_logins,
        _build_feed_replay(spark, data_dir),
        warehouse=sandbox(spark, data_dir),
    )


def consolidate_login_log(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Append the front-end batch and then the feed using a single ID sequence, and return the full log."""
    warehouse = sandbox(spark, data_dir)
    source_ref = col(ROW_REF).alias("source_ref")
    feed_replay = _build_feed_replay(spark, data_dir)
    last_shared_id = warehouse.last_id(LOGIN_LOGS)
    existing = warehouse.login_logs()
    recorded = record_login_attempts(
        warehouse, TRIAL_RUN, get_input_path(data_dir, "login_attempts"), as_of
    )
    streamed = run_replay(
        ingest.stream_renumber_logins,
        feed_replay,
        warehouse=warehouse,
        shared_through=last_shared_id,
    )
    origins = [
        recorded.dropna(subset="log_id").select(
            "log_id", lit("front_end").alias("origin"), source_ref
        ),
        streamed.select(
            "log_id", lit("feed").alias("origin"), source_ref, "sender_log_id"
        ),
    ]
    # The sandbox's own files contain exactly the appended rows, and only those need an origin lookup.
    appended = warehouse.stored_log().read().join(union_all(origins), "log_id", "left")
    return union_all([appended, existing]).fillna({"origin": "stored"})


def stream_contact_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each account's latest contact details from the profile change stream."""
    changes_replay = Replay(
        read_raw_input(spark, data_dir, "profile_changes"), "change_id"
    )
    return run_replay(
        upserts.stream_contact_upserts,
        changes_replay,
        warehouse=Warehouse(spark, data_dir),
    )


def stream_account_login_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each account's last login and subsequent failures from the login stream."""
    return run_replay(
        upserts.stream_account_login_state,
        _build_log_replay(spark, data_dir, "user_id", "ip_address"),
    )


def stream_login_counts(
    spark: SparkSession,
    data_dir: str,
    size: timedelta = timedelta(hours=1),
    slide: timedelta = timedelta(minutes=30),
) -> DataFrame:
    """Count attempts and outcomes per sliding window over the login stream."""
    return run_replay(
        activity.stream_login_counts,
        _build_log_replay(spark, data_dir),
        size=size,
        slide=slide,
    )


def stream_failure_bursts(
    spark: SparkSession,
    data_dir: str,
    gap: timedelta = timedelta(minutes=30),
    delay: timedelta = WATERMARK_DELAY,
) -> DataFrame:
    """Group failures in the login stream into bursts per IP address."""
    log_replay = _build_log_replay(spark, data_dir, "ip_address", only=failed())
    return run_replay(activity.stream_failure_bursts, log_replay, gap=gap, delay=delay)


def stream_lockouts(
    spark: SparkSession,
    data_dir: str,
    threshold: int = LOCKOUT_THRESHOLD,
    window: timedelta = LOCKOUT_WINDOW,
    delay: timedelta = WATERMARK_DELAY,
) -> DataFrame:
    """Emit an alert for each failure in the login stream that brings its account to the lockout threshold."""
    log_replay = _build_log_replay(spark, data_dir, "user_id", only=failed())
    return run_replay(
        alerts.stream_lockouts,
        log_replay,
        threshold=threshold,
        window=window,
        delay=delay,
    )


def stream_new_address_alerts(
    spark: SparkSession, data_dir: str, delay: timedelta = WATERMARK_DELAY
) -> DataFrame:
    """Emit an alert when an account with a previous successful login logs in from a new IP address."""
    log_replay = _build_log_replay(
        spark, data_dir, "user_id", "ip_address", only=succeeded()
    )
    return run_replay(alerts.stream_new_address_alerts, log_replay, delay=delay)


def stream_changes_without_login(
    spark: SparkSession,
    data_dir: str,
    window: timedelta = timedelta(minutes=30),
    delay: timedelta = WATERMARK_DELAY,
) -> DataFrame:
    """Correlate the change and login streams to alert on contact changes with no recent successful login."""
    changes_replay = Replay(
        read_raw_input(spark, data_dir, "profile_changes").drop("value"), "change_id"
    )
    log_replay = _build_log_replay(spark, data_dir, "user_id", only=succeeded())
    return run_replay(
        alerts.stream_changes_without_login,
        changes_replay,
        log_replay,
        window=window,
        delay=delay,
    )
