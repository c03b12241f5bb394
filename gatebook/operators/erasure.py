"""Find erased accounts' rows in any table that references accounts by id, by email or in an exported log line."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, lit, sha2, split, unhex, when

from gatebook.functions.text import parse_text, normalize_text
from gatebook.operators.deletion import classify_deletions
from gatebook.plans.frames import union_all
from gatebook.plans.joins import lookup_join
from gatebook.plans.scratch import materialize
from gatebook.schema import LOGIN_LOGS, Kind

_ACCOUNT_KEYS = ("user_id", "email")


def find_erasable_accounts(
    users: DataFrame, retained_logs: DataFrame, requests: DataFrame
) -> DataFrame:
    """Return ``(user_id, email_digest)`` for requested accounts that no retained login attempt references.

    The digest replaces the email, which must not be retained after erasure. It is null if a remaining account shares it.
    """
    account_keys = users.select(
        "user_id", _hash_email(normalize_text("email")).alias("email_digest")
    )
    outcomes = materialize(classify_deletions(account_keys, retained_logs, requests))
    is_erased = col("outcome") == "deleted"
    retained_digests = (
        outcomes.filter(~is_erased)
        .select("email_digest", lit(True).alias("shared"))
        .distinct()
    )
    unshared_digest = when(col("shared").isNull(), col("email_digest")).alias(
        "email_digest"
    )
    return lookup_join(
        outcomes.filter(is_erased), retained_digests, "email_digest"
    ).select("user_id", unshared_digest)


def has_account_key(rows: DataFrame) -> bool:
    """Return whether the table has a column that can identify an account."""
    return not {*_ACCOUNT_KEYS, "line_text"}.isdisjoint(rows.columns)


def without_erased(rows: DataFrame, erased: DataFrame) -> DataFrame:
    """Filter out rows that belong to an erased account, leaving the others unchanged."""
    return _join_erased_accounts(_with_account_keys(rows), erased, "left_anti").select(
        rows.columns
    )


def count_erased_rows(
    tables: Mapping[str, DataFrame], erased: DataFrame, with_rest: bool = False
) -> DataFrame:
    """Return ``(table_name, user_id, erased_rows)``, counting each row once per erased account it matches.

    ``with_rest`` also counts each table's unmatched rows in the same pass, under a null ``user_id``.
    """
    account_keys = union_all(
        _with_account_keys(rows).select(
            lit(name).alias("table_name"), "_user_id", "_email"
        )
        for name, rows in tables.items()
    )
    matched = _join_erased_accounts(
        account_keys.groupBy(account_keys.columns).count(), erased
    )
    match_counts = materialize(
        matched.groupBy("table_name", "_by_id", "_by_email").agg(
            F.sum("count").alias("count")
        )
    )
    should_include = col("_by_id").isNotNull() | (
        lit(with_rest) & col("_by_email").isNull()
    )
    by_id = match_counts.filter(should_include).select(
        "table_name", col("_by_id").alias("user_id"), "count"
    )
    by_email = lookup_join(
        match_counts,
        erased.withColumnRenamed("email_digest", "_by_email"),
        "_by_email",
        "inner",
    )
    by_email_only = by_email.filter(~col("_by_id").eqNullSafe(col("user_id"))).select(
        by_id.columns
    )
    return (
        by_id.union(by_email_only)
        .groupBy("table_name", "user_id")
        .agg(F.sum("count").alias("erased_rows"))
    )


def _with_account_keys(rows: DataFrame) -> DataFrame:
    """Add the join keys ``_user_id`` and ``_email``, using null for any key the table lacks."""
    if "line_text" in rows.columns:
        fields = {
            f"_{name}": get(split("line_text", "\t"), LOGIN_LOGS.names.index(name))
            for name in _ACCOUNT_KEYS
        }
        return rows.withColumns(fields).withColumn(
            "_user_id", parse_text("_user_id", Kind.ID)
        )
    values = {
        name: col(name) if name in rows.columns else lit(None) for name in _ACCOUNT_KEYS
    }
    return rows.withColumns(
        {
            f"_{name}": value.cast(LOGIN_LOGS.types[name])
            for name, value in values.items()
        }
    )


def _join_erased_accounts(
    keyed_rows: DataFrame, erased: DataFrame, how: str = "left"
) -> DataFrame:
    """Add the row's user id as ``_by_id`` and email digest as ``_by_email`` where each matches an erased account.

    With ``how="left_anti"``, return rows that match neither instead. Digests do not compress, so they are joined first
    and as binary, at half the size of hex text. By then Spark also knows whether the ids are few enough to broadcast.
    """
    erased_ids = erased.select("user_id", "user_id").toDF("_user_id", "_by_id")
    erased_digests = erased.select(unhex("email_digest"), "email_digest").toDF(
        "_email", "_by_email"
    )
    hashed_rows = keyed_rows.withColumn(
        "_email", unhex(_hash_email(normalize_text("_email")))
    )
    by_email = lookup_join(
        hashed_rows,
        erased_digests.distinct() if how == "left" else erased_digests,
        "_email",
        how,
    )
    return lookup_join(by_email, erased_ids, "_user_id", how)


def _hash_email(email_key: Column) -> Column:
    return sha2(email_key, 256)
