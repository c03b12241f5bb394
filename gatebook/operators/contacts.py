"""Process the contact change feed: validate changes, apply the latest values and build their history."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    create_map,
    greatest,
    length,
    lit,
    max_by,
    struct,
    try_element_at,
    when,
)

from gatebook.operators.constraints import (
    REASONS,
    Rule,
    is_valid,
    with_rejection_reasons,
)
from gatebook.plans.joins import lookup_join
from gatebook.plans.ordered import lead, previous, running_count, prefix_scan
from gatebook.plans.scratch import materialize
from gatebook.schema import CONTACT_COLUMNS, USERS

CHANGE_ORDER = ("changed_at", "change_id")


def validate_changes(changes: DataFrame, users: DataFrame | None = None) -> DataFrame:
    """Add ``reasons``. A change needs an account, a timestamp, a contact column and a value within its length limit."""
    max_lengths = create_map(
        *(
            lit(v)
            for name in CONTACT_COLUMNS
            for v in (name, USERS.column(name).max_length)
        )
    )
    rules = [
        *(
            Rule("not_null", name, col(name).isNull())
            for name in ("user_id", "changed_at", "field")
        ),
        Rule("domain", "field", ~col("field").isin(*CONTACT_COLUMNS)),
        Rule("length", "value", length("value") > try_element_at(max_lengths, "field")),
    ]
    return with_rejection_reasons(changes, rules, users)


def filter_well_formed_changes(changes: DataFrame) -> DataFrame:
    """Return the changes that pass :func:`validate_changes`, without checking that their account exists."""
    return validate_changes(changes).filter(is_valid()).drop(REASONS)


def change_version() -> Column:
    """Return a change as a struct that sorts in the order changes are applied."""
    return struct(*CHANGE_ORDER, "value")


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change for each account and field, by ``changed_at`` and then ``change_id``."""
    latest = changes.groupBy("user_id", "field").agg(
        F.max(change_version()).alias("latest")
    )
    return latest.select(
        "user_id", "field", "latest.value", "latest.changed_at", "latest.change_id"
    )


def apply_changes(users: DataFrame, changes: DataFrame) -> DataFrame:
    """Return ``users`` with the latest change applied to each contact column. A null value clears the column.

    Changes at or before the account's ``updated_at`` are stale and ignored. ``updated_at`` advances to the
    latest applied change, so replaying the same feed is idempotent.
    """
    change_cols = {name: f"_edit_{name}" for name in CONTACT_COLUMNS}
    latest = (
        filter_well_formed_changes(changes)
        .groupBy("user_id")
        .agg(
            *(
                F.max(when(col("field") == name, change_version())).alias(c)
                for name, c in change_cols.items()
            )
        )
    )
    updates = {
        "updated_at": greatest(
            "updated_at", *(f"{change}.changed_at" for change in change_cols.values())
        )
    }
    for name, change in change_cols.items():
        is_newer = col("updated_at").isNull() | (
            col(f"{change}.changed_at") > col("updated_at")
        )
        updates[name] = when(
            col(change).isNotNull() & is_newer, col(f"{change}.value")
        ).otherwise(col(name))
    return (
        users.join(latest, "user_id", "left").withColumns(updates).select(users.columns)
    )


def build_profile_history(changes: DataFrame, users: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history per account and field, with each ``version`` valid on ``[valid_from, valid_until)``.

    Timestamp ties are resolved by the highest ``change_id``. A change that repeats the previous value does not
    create a new version.
    """
    keys = ["user_id", "field"]
    deduped = (
        filter_well_formed_changes(changes)
        .groupBy(*keys, col("changed_at").alias("valid_from"))
        .agg(max_by("value", "change_id").alias("value"))
    )
    matched = materialize(
        lookup_join(deduped, users.select("user_id"), "user_id", "left_semi")
    )
    with_previous = prefix_scan(
        matched, keys, ["valid_from"], before=previous(struct("value"))
    )
    versions = materialize(
        with_previous.filter(~col("before").eqNullSafe(struct("value"))).drop("before")
    )
    history = prefix_scan(
        versions,
        keys,
        ["valid_from"],
        version=running_count(),
        valid_until=lead(col("valid_from")),
    )
    return history.select(*keys, "version", "value", "valid_from", "valid_until")
