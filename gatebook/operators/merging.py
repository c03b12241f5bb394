"""Deduplication, conflict resolution and upserts for rows that share an id."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, min_by, struct, when

from gatebook.functions.text import normalize_text
from gatebook.operators.conform import derive_valid_to
from gatebook.operators.constraints import validate_keyed_rows, is_valid
from gatebook.plans.joins import lookup_join, filter_by_key_ranges
from gatebook.plans.scratch import materialize
from gatebook.schema import LOGIN_LOGS, ROW_REF, USERS


def classify_feed(feed: DataFrame, logs: DataFrame, users: DataFrame) -> DataFrame:
    """Compare a replayed feed with the log, adding ``reasons`` and an ``outcome`` to each row.

    For each id, the stored row takes precedence; if there is none, the first valid row is ``inserted``. Any other
    valid row is a ``duplicate`` of that row or in ``conflict`` with it. The rest are ``invalid``.
    """
    payload = struct(*(name for name in LOGIN_LOGS.names if name != "log_id"))
    validated = materialize(validate_keyed_rows(feed, LOGIN_LOGS, users))
    valid_rows = validated.filter(is_valid())
    stored = filter_by_key_ranges(logs, valid_rows, "log_id").select(
        "log_id", payload.alias("_stored")
    )
    canonical_rows = (
        valid_rows.groupBy("log_id")
        .agg(
            F.min(ROW_REF).alias("_first_ref"), min_by(payload, ROW_REF).alias("_first")
        )
        .join(stored, "log_id", "left")
    )
    outcome = (
        when(~is_valid(), "invalid")
        .when(col("_stored").isNull() & (col(ROW_REF) == col("_first_ref")), "inserted")
        .when(payload == coalesce("_stored", "_first"), "duplicate")
        .otherwise("conflict")
    )
    return lookup_join(validated, canonical_rows, "log_id").select(
        *validated.columns, outcome.alias("outcome")
    )


def deduplicate_feed(feed: DataFrame, seen: DataFrame) -> DataFrame:
    """Deduplicate ``feed`` by ``log_id``, keeping the lowest ``row_ref`` and dropping ids already in ``seen``.

    A row with a null id or timestamp cannot be deduplicated, so it is always kept and never counts as seen.
    """
    has_id_and_time = col("log_id").isNotNull() & col("attempted_at").isNotNull()
    candidates = feed.filter(has_id_and_time)
    seen_ids = filter_by_key_ranges(
        seen.filter(has_id_and_time), candidates, "log_id"
    ).select("log_id")
    first_rows = candidates.groupBy("log_id").agg(
        min_by(struct(*feed.columns), ROW_REF).alias("_row")
    )
    return (
        first_rows.join(seen_ids, "log_id", "left_anti")
        .select("_row.*")
        .union(feed.filter(~has_id_and_time))
    )


def classify_deduplicated_feed(
    deduplicated_feed: DataFrame, logs: DataFrame, users: DataFrame
) -> DataFrame:
    """Add ``reasons`` and an ``outcome`` to the output of :func:`deduplicate_feed`.

    Invalid rows are ``rejected``, and rows with a new id are ``appended``. Any other row is ``already_stored`` if it
    equals the stored row, and a ``conflict`` otherwise.
    """
    payload = struct(*LOGIN_LOGS.names)
    validated = validate_keyed_rows(deduplicated_feed, LOGIN_LOGS, users)
    outcome = (
        when(~is_valid(), "rejected")
        .when(col("_stored").isNull(), "appended")
        .when(payload == col("_stored"), "already_stored")
        .otherwise("conflict")
    )
    joined = lookup_join(
        validated, logs.select("log_id", payload.alias("_stored")), "log_id"
    )
    return joined.select(*validated.columns, outcome.alias("outcome"))


def get_import_upserts(imports: DataFrame, users: DataFrame) -> DataFrame:
    """Return the imported accounts to upsert into ``users``, with ``action`` set to ``updated`` or ``inserted``.

    Each account's latest valid version, by ``updated_at`` then ``row_ref``, is applied only if it is newer than any
    stored version; null timestamps sort oldest. Its email must not belong to another stored account, and if several
    candidates share an email, the one with the lowest ``row_ref`` is kept.
    """
    valid_rows = validate_keyed_rows(imports, USERS).filter(is_valid())
    version = struct("updated_at", ROW_REF, normalize_text("email").alias("key"))
    latest_versions = (
        valid_rows.groupBy("user_id")
        .agg(F.max(version).alias("version"))
        .select("user_id", "version.*")
    )
    # Inside a struct, a null timestamp compares as oldest instead of making the comparison null.
    stored = users.select("user_id", struct("updated_at").alias("stored"))
    is_new = col("stored").isNull()
    candidates = latest_versions.join(stored, "user_id", "left").filter(
        is_new | (struct("updated_at") > col("stored"))
    )

    email_owners = users.groupBy(normalize_text("email").alias("key")).agg(
        F.min("user_id").alias("owner"), count("*").alias("owners")
    )
    is_email_available = col("owner").isNull() | (
        (col("owner") == col("user_id")) & (col("owners") == 1)
    )
    upserts = (
        lookup_join(candidates, email_owners, "key")
        .filter(is_email_available)
        .groupBy("key")
        .agg(F.min(ROW_REF).alias(ROW_REF), min_by(is_new, ROW_REF).alias("is_new"))
        .select(
            ROW_REF,
            when(col("is_new"), "inserted").otherwise("updated").alias("action"),
        )
    )
    return derive_valid_to(imports.join(upserts, ROW_REF)).select(
        *USERS.names, "action"
    )
