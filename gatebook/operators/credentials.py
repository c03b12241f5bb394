"""Validate and apply email and password changes to existing accounts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, max_by, struct, when

from gatebook.functions.text import concat_matching_labels, normalize_text
from gatebook.operators.constraints import (
    REASONS,
    is_valid,
    row_rules,
    with_rejection_reasons,
)
from gatebook.plans.frames import union_all
from gatebook.plans.joins import lookup_join
from gatebook.plans.scratch import materialize
from gatebook.schema import ROW_REF, USERS

_CREDENTIAL_COLUMNS = {"email": ("email",), "password": ("password_hash", "salt")}
_UNVERIFIED_STATE = {
    "is_verified": False,
    "verification_token": None,
    "verification_token_expiry": None,
}


def validate_credential_changes(users: DataFrame, imports: DataFrame) -> DataFrame:
    """Return ``(row_ref, user_id, requested_at, credential, reasons)`` for each request's email and password.

    A request is an imported row that is newer than its existing account; null timestamps sort oldest. For each account,
    the latest valid password and the latest valid email are accepted independently. An email owned by another account
    is invalid, and if several accounts would get the same email, only the earliest of those requests is accepted.
    ``reasons`` is empty for accepted changes. Password hashes and salts are never returned.
    """
    existing = users.select("user_id", col("updated_at").alias("stored_at"))
    is_newer = col("stored_at").isNull() | (col("updated_at") > col("stored_at"))
    requests = lookup_join(
        imports.dropna(subset="updated_at"), existing, "user_id", "inner"
    ).filter(is_newer)
    validated = union_all(
        with_rejection_reasons(
            requests,
            [rule for rule in row_rules(requests, USERS) if rule.column in columns],
        ).select(
            ROW_REF,
            "user_id",
            col("updated_at").alias("requested_at"),
            lit(credential).alias("credential"),
            REASONS,
            when(lit(credential == "email"), normalize_text("email")).alias("key"),
        )
        for credential, columns in _CREDENTIAL_COLUMNS.items()
    )
    email_owners = users.groupBy(normalize_text("email").alias("key")).agg(
        F.min("user_id").alias("low"), F.max("user_id").alias("high")
    )
    is_email_taken = (col("low") != col("user_id")) | (col("high") != col("user_id"))
    candidates = materialize(
        _reject_where(
            lookup_join(validated, email_owners, "key"), is_email_taken, "unique:email"
        ).drop("low", "high")
    )

    sort_key = struct("requested_at", ROW_REF)
    group_keys = ["user_id", "credential"]
    latest_requests = (
        candidates.filter(is_valid())
        .groupBy(group_keys)
        .agg(F.max(sort_key).alias("last"), max_by("key", sort_key).alias("key"))
    )
    earliest_per_email = latest_requests.groupBy("key").agg(
        F.min("last").alias("first")
    )
    decisions = _reject_where(
        lookup_join(candidates, latest_requests.drop("key"), group_keys),
        sort_key < col("last"),
        "superseded",
    )
    return _reject_where(
        lookup_join(decisions, earliest_per_email, "key"),
        sort_key > col("first"),
        "unique:email",
    ).drop("key", "last", "first")


def get_credential_updates(
    users: DataFrame, imports: DataFrame, decisions: DataFrame
) -> DataFrame:
    """Return the accounts updated by the accepted ``decisions``, with ``changed`` listing the modified credentials.

    A password hash and its salt are updated together. Changing an email, ignoring case and surrounding spaces, marks
    the account unverified and clears its token. ``updated_at`` is set to the latest request time among actual changes.
    """

    def accepted_request(credential: str) -> Column:
        request = struct(
            "requested_at", struct(*_CREDENTIAL_COLUMNS[credential]).alias("to")
        )
        return F.max(when(col("credential") == credential, request)).alias(
            f"new_{credential}"
        )

    accepted = decisions.filter(is_valid()).join(imports.drop("user_id"), ROW_REF)
    is_changed = {
        name: col(f"new_{name}.to") != struct(*columns)
        for name, columns in _CREDENTIAL_COLUMNS.items()
    }
    updates = {
        "updated_at": greatest(
            *(
                when(is_changed[name], col(f"new_{name}.requested_at"))
                for name in _CREDENTIAL_COLUMNS
            )
        ),
        "changed": concat_matching_labels(is_changed),
    }
    for name, columns in _CREDENTIAL_COLUMNS.items():
        updates |= {
            column: coalesce(f"new_{name}.to.{column}", column) for column in columns
        }
    has_new_email = normalize_text("new_email.to.email") != normalize_text("email")
    updates |= {
        column: when(has_new_email, value).otherwise(col(column))
        for column, value in _UNVERIFIED_STATE.items()
    }
    updated = users.join(
        accepted.groupBy("user_id").agg(*map(accepted_request, _CREDENTIAL_COLUMNS)),
        "user_id",
    ).withColumns(updates)
    return updated.filter(col("changed") != "").select(*users.columns, "changed")


def _reject_where(requests: DataFrame, condition: Column, reason: str) -> DataFrame:
    return requests.withColumn(
        REASONS, when(is_valid() & condition, reason).otherwise(col(REASONS))
    )
