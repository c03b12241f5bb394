"""Jobs that publish a new snapshot of the account table without overwriting the previous one."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from gatebook.functions.keyed import random_tokens
from gatebook.functions.times import in_period
from gatebook.operators import contacts, lifecycle
from gatebook.operators.constraints import REASONS, validate_keyed_rows, is_valid
from gatebook.operators.credentials import (
    get_credential_updates,
    validate_credential_changes,
)
from gatebook.operators.deletion import classify_deletions, compute_purge_outcomes
from gatebook.operators.ingest import validate_batch
from gatebook.operators.lockouts import detect_lockouts
from gatebook.operators.matching import (
    cluster_duplicate_accounts,
    merge_account_clusters,
)
from gatebook.operators.merging import get_import_upserts
from gatebook.plans.joins import lookup_join, upsert_rows, update_rows
from gatebook.plans.scratch import materialize
from gatebook.schema import ROW_REF, USERS
from gatebook.sources.files import read_input
from gatebook.sources.warehouse import Warehouse


def load_accounts(
    warehouse: Warehouse, run_name: str, signups_path: str, as_of: datetime
) -> DataFrame:
    """Load a batch of sign-ups, enforcing all declared constraints, and return each row's validation result.

    Rejected rows are written unchanged to the run's ``quarantine``, with their rejection reasons.
    """
    signups = read_input(warehouse.spark, "signups", signups_path)
    with warehouse.run("load_accounts", run_name) as run:
        users = warehouse.users()
        decisions = run.record(
            "decisions",
            lambda: validate_batch(
                signups, users, USERS, as_of, last_id=warehouse.last_id(USERS)
            ),
        )
        rejected = decisions.filter(~is_valid()).select(ROW_REF, REASONS)
        run.record("quarantine", lambda: signups.join(rejected, ROW_REF))
        accepted = decisions.filter(is_valid()).select(USERS.names)
        run.publish_users(users.union(accepted), _max_user_id(accepted))
    return decisions


def upsert_accounts(
    warehouse: Warehouse, run_name: str, imports_path: str
) -> DataFrame:
    """Upsert accounts from another system by id, and return the snapshot with each account's ``action``.

    Rows that violate a constraint are written to the run's ``quarantine`` with their rejection reasons.
    """
    imports = read_input(warehouse.spark, "user_imports", imports_path)
    with warehouse.run("upsert_accounts", run_name) as run:
        users = warehouse.users()
        upserts = run.record("changes", lambda: get_import_upserts(imports, users))
        run.record(
            "quarantine",
            lambda: validate_keyed_rows(imports, USERS).filter(~is_valid()),
        )
        snapshot = run.publish_users(
            upsert_rows(users, upserts, "user_id"), _max_user_id(upserts)
        )
    return snapshot.join(upserts.select("user_id", "action"), "user_id", "left").fillna(
        {"action": "kept"}
    )


def apply_changes(warehouse: Warehouse, run_name: str, changes_path: str) -> DataFrame:
    """Apply a change feed of contact updates, and return the new snapshot."""
    changes = read_input(warehouse.spark, "profile_changes", changes_path)
    with warehouse.run("apply_changes", run_name) as run:
        return run.publish_users(contacts.apply_changes(warehouse.users(), changes))


def change_credentials(
    warehouse: Warehouse, run_name: str, imports_path: str
) -> DataFrame:
    """Apply newer emails and passwords from imported accounts, and return the snapshot with a ``changed`` column.

    The run's ``refused`` record lists the rejected requests with their reasons, and omits hashes and salts.
    """
    imports = read_input(warehouse.spark, "user_imports", imports_path)
    with warehouse.run("change_credentials", run_name) as run:
        users = warehouse.users()
        decisions = run.record(
            "decisions", lambda: validate_credential_changes(users, imports)
        )
        run.record("refused", lambda: decisions.filter(~is_valid()))
        updates = materialize(get_credential_updates(users, imports, decisions))
        changed_fields = run.record(
            "changes", lambda: updates.select("user_id", "changed")
        )
        snapshot = run.publish_users(upsert_rows(users, updates, "user_id"))
    return snapshot.join(changed_fields, "user_id", "left").fillna({"changed": ""})


def merge_duplicate_accounts(warehouse: Warehouse, run_name: str) -> DataFrame:
    """Merge duplicates into each person's first account, and return each removed id with its ``survivor_id``.

    The mapping is stored in the run's ``merges`` record. The log, with its attempts reassigned, is published before
    the accounts, so an interruption in between leaves no orphaned attempts. Removed ids are never reused.
    """
    with warehouse.run("merge_duplicate_accounts", run_name) as run:
        users = warehouse.users()
        clusters = run.record("clusters", lambda: cluster_duplicate_accounts(users))
        duplicates = clusters.filter(col("user_id") != col("cluster_id"))
        merges = run.record(
            "merges",
            lambda: duplicates.select(
                "user_id", col("cluster_id").alias("survivor_id")
            ),
        )
        logs_with_survivor = lookup_join(warehouse.login_logs(), merges, "user_id")
        run.publish_logs(
            logs_with_survivor.withColumn("user_id", coalesce("survivor_id", "user_id"))
        )
        run.publish_users(merge_account_clusters(users, clusters))
    return merges


def issue_tokens(
    warehouse: Warehouse,
    run_name: str,
    as_of: datetime,
    ttl: timedelta,
    token: Column | None = None,
) -> DataFrame:
    """Issue a token to every unverified account without a valid one, and return the new snapshot.

    ``token`` is the column expression that generates the values. Defaults to random tokens.
    """
    token_expr = random_tokens(warehouse.spark) if token is None else token
    with warehouse.run("issue_tokens", run_name) as run:
        return run.publish_users(
            lifecycle.issue_tokens(warehouse.users(), token_expr, ttl, as_of)
        )


def verify_accounts(
    warehouse: Warehouse, run_name: str, submissions_path: str
) -> DataFrame:
    """Verify the accounts that submitted their token before it expired, and return the new snapshot."""
    submissions = read_input(warehouse.spark, "token_submissions", submissions_path)
    with warehouse.run("verify_accounts", run_name) as run:
        return run.publish_users(
            lifecycle.verify_accounts(warehouse.users(), submissions)
        )


def apply_lockouts(
    warehouse: Warehouse,
    run_name: str,
    as_of: datetime,
    threshold: int,
    window: timedelta,
    since: datetime | None = None,
) -> DataFrame:
    """Lock the accounts with ``threshold`` failed logins within ``window``, and return the new snapshot.

    If ``since`` is set, only lockouts at or after it apply, and older log partitions are pruned.
    """
    with warehouse.run("apply_lockouts", run_name) as run:
        lockouts = _find_lockouts(warehouse, threshold, window, since)
        return run.publish_users(
            lifecycle.apply_lockouts(warehouse.users(), lockouts, as_of)
        )


def unlock_accounts(
    warehouse: Warehouse, run_name: str, as_of: datetime, quiet: timedelta
) -> DataFrame:
    """Unlock the accounts with no failed logins during the ``quiet`` period, and return the new snapshot.

    Unlock events are published with the snapshot. In every job, only failures after the unlock can relock an account.
    """
    with warehouse.run("unlock_accounts", run_name) as run:
        users = warehouse.users()
        recent_logs = warehouse.login_logs(start=as_of - quiet)
        unlocks = run.record(
            "releases",
            lambda: lifecycle.find_unlock_candidates(users, recent_logs, quiet, as_of),
        )
        updates = unlocks.withColumns(
            {"is_locked_out": lit(False), "updated_at": col("released_at")}
        )
        return run.publish_users(
            update_rows(users, updates, "user_id"),
            releases=warehouse.releases().union(unlocks),
        )


def relock_accounts(
    warehouse: Warehouse,
    run_name: str,
    as_of: datetime,
    threshold: int,
    window: timedelta,
) -> DataFrame:
    """Like :func:`apply_lockouts`, but only for previously unlocked accounts. Prunes days before the first unlock."""
    with warehouse.run("relock_accounts", run_name) as run:
        unlocks = warehouse.releases()
        first_unlock_at = unlocks.agg(F.min("released_at")).toArrow()[0][0].as_py()
        logs = lifecycle.filter_attempts_since_unlock(
            warehouse.login_logs(start=first_unlock_at or as_of), unlocks
        )
        lockouts = detect_lockouts(logs.dropna(subset="released_at"), threshold, window)
        return run.publish_users(
            lifecycle.apply_lockouts(warehouse.users(), lockouts, as_of)
        )


def nightly_account_maintenance(
    warehouse: Warehouse,
    run_name: str,
    submissions_path: str,
    as_of: datetime,
    threshold: int,
    window: timedelta,
    since: datetime | None = None,
) -> DataFrame:
    """Apply verification, token cleanup, expiry and lockouts in one snapshot, and return it with an ``actions`` column.

    If ``since`` is set, only lockouts at or after it apply, and older log partitions are pruned.
    """
    submissions = read_input(warehouse.spark, "token_submissions", submissions_path)

    def compute_updates() -> DataFrame:
        lockouts = _find_lockouts(warehouse, threshold, window, since)
        states = warehouse.users().select(*lifecycle.STATE_COLUMNS)
        return lifecycle.maintain_accounts(states, submissions, lockouts, as_of).filter(
            col("actions") != ""
        )

    with warehouse.run("nightly_account_maintenance", run_name) as run:
        updates = run.record("changes", compute_updates)
        snapshot = run.publish_users(update_rows(warehouse.users(), updates, "user_id"))
    return snapshot.join(
        updates.select("user_id", "actions"), "user_id", "left"
    ).fillna({"actions": ""})


def delete_accounts(
    warehouse: Warehouse, run_name: str, requests_path: str
) -> DataFrame:
    """Delete requested accounts with no login attempts, and return ``(user_id, outcome)`` per requested account.

    Accounts that have attempts are listed in the run's ``blocked`` record. Deleted ids are never reused.
    """
    requests = read_input(warehouse.spark, "deletion_requests", requests_path)
    with warehouse.run("delete_accounts", run_name) as run:
        users = warehouse.users()
        outcomes = classify_deletions(
            users.select("user_id"), warehouse.login_logs(), requests
        )
        decisions = run.record(
            "decisions", lambda: outcomes.filter(col("outcome") != "kept")
        )
        run.record(
            "blocked",
            lambda: decisions.filter(col("outcome") == "blocked").select("user_id"),
        )
        run.publish_users(_drop_deleted_users(users, decisions))
    return decisions


def purge_and_erase(
    warehouse: Warehouse, run_name: str, requests_path: str, cutoff: datetime
) -> DataFrame:
    """Purge login attempts before ``cutoff``, then delete the requested accounts that are left unreferenced.

    The log is published before the accounts, so an interruption in between leaves no orphaned attempts.
    Returns each account's purged and remaining attempt counts and its outcome.
    """
    requests = read_input(warehouse.spark, "deletion_requests", requests_path)
    with warehouse.run("purge_and_erase", run_name) as run:
        users = warehouse.users()
        decisions = run.record(
            "decisions",
            lambda: compute_purge_outcomes(
                users, warehouse.login_logs(), requests, cutoff
            ),
        )
        run.publish_logs(warehouse.login_logs(start=cutoff))
        run.publish_users(_drop_deleted_users(users, decisions))
    return decisions


def _find_lockouts(
    warehouse: Warehouse, threshold: int, window: timedelta, since: datetime | None
) -> DataFrame:
    logs = warehouse.login_logs(start=None if since is None else since - window)
    attempts_since_unlock = lifecycle.filter_attempts_since_unlock(
        logs, warehouse.releases()
    )
    return detect_lockouts(attempts_since_unlock, threshold, window).filter(
        in_period("attempted_at", since, None)
    )


def _drop_deleted_users(users: DataFrame, decisions: DataFrame) -> DataFrame:
    return users.join(
        decisions.filter(col("outcome") == "deleted"), "user_id", "left_anti"
    )


def _max_user_id(accounts: DataFrame) -> int | None:
    return accounts.agg(F.max("user_id")).first()[0]
