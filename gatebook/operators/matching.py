"""Fuzzy matching of mistyped emails and entity resolution for duplicate accounts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    explode,
    inline,
    least,
    left,
    length,
    levenshtein,
    lit,
    max_by,
    nullif,
    sequence,
    struct,
    substr,
    when,
    xxhash64,
)

from gatebook.functions.text import normalize_phone, normalize_text
from gatebook.plans.graphs import components_by_shared_key
from gatebook.plans.joins import lookup_join, update_rows, with_key_count
from gatebook.schema import CONTACT_COLUMNS


def match_mistyped_emails(attempts: DataFrame, users: DataFrame) -> DataFrame:
    """Return ``(typed_key, user_id, attempts)`` for unknown emails at edit distance 1 from an account's email.

    Each string is expanded into itself and every variant with one code point deleted, and the two sides are joined
    on the variant hash. At edit distance 1, either a full string matches a deletion variant, or both match after a
    deletion at the same position. This avoids skew on common domains and produces very few false candidates.
    """
    accounts = users.select("user_id", normalize_text("email").alias("account_key"))
    max_email_length = accounts.agg(F.max(length("account_key"))).first()[0] or 0
    unmatched_emails = (
        attempts.groupBy(normalize_text("email").alias("typed_key"))
        .agg(count("*").alias("attempts"))
        .filter(length("typed_key") <= max_email_length + 1)
        .join(accounts, col("typed_key") == col("account_key"), "left_anti")
    )
    account_variants = explode_deletion_variants(
        accounts, "account_key"
    ).withColumnRenamed("gap", "account_gap")
    # Force a sort-merge join: the optimizer underestimates the exploded row count and would broadcast the variants.
    candidates = (
        explode_deletion_variants(unmatched_emails, "typed_key")
        .join(account_variants.hint("merge"), "form")
        .filter((col("gap") == col("account_gap")) | (least("gap", "account_gap") == 0))
        .select("typed_key", "user_id", "attempts")
        .distinct()
    )
    is_one_edit_apart = levenshtein("typed_key", "account_key", 1) == 1
    return (
        lookup_join(candidates, accounts, "user_id", "inner")
        .filter(is_one_edit_apart)
        .drop("account_key")
    )


def explode_deletion_variants(df: DataFrame, column: str) -> DataFrame:
    """Emit one row per deleted position ``gap``, with the variant's hash in ``form``; gap 0 is the original string."""
    exploded = df.withColumn("gap", explode(sequence(lit(0), length(column))))
    position = col("gap")
    return exploded.withColumn(
        "form",
        xxhash64(concat(left(column, position - 1), substr(column, position + 1))),
    )


def cluster_duplicate_accounts(users: DataFrame) -> DataFrame:
    """Return ``(user_id, cluster_id, cluster_size)`` for accounts that belong to the same person.

    Two accounts are linked if they match on first and last name, and on either phone number or address and postal
    code. Each cluster is a connected component, identified by its lowest ``user_id``.
    """
    phone_key = struct(
        lit("").alias("postal_code"), normalize_phone("phone_number").alias("contact")
    )
    address_key = struct(
        _nonblank_text_key("postal_code").alias("postal_code"),
        _nonblank_text_key("address").alias("contact"),
    )
    name_keys = [
        _nonblank_text_key(column).alias(column)
        for column in ("first_name", "last_name")
    ]
    match_keys = users.select(
        "user_id", *name_keys, inline(array(phone_key, address_key))
    ).dropna()
    return with_cluster_sizes(
        components_by_shared_key(match_keys, "user_id", match_keys.columns[1:])
    )


def merge_account_clusters(users: DataFrame, clusters: DataFrame) -> DataFrame:
    """Deduplicate ``users``, keeping each cluster's first account and updating it with the latest contact details.

    The phone number comes from the most recently updated member that has one, and all address fields from the most
    recent with an address. Null timestamps sort oldest, and ties go to the higher id. Other columns are unchanged.
    """

    def latest_non_null(*columns: str) -> Column:
        is_survivor = col("user_id") == col("cluster_id")
        recency_key = when(col(columns[0]).isNotNull(), struct("updated_at", "user_id"))
        return max_by(struct(*columns), struct(recency_key, is_survivor))

    contacts = (
        users.join(clusters, "user_id")
        .groupBy("cluster_id")
        .agg(
            latest_non_null(*CONTACT_COLUMNS[:1]).alias("phone"),
            latest_non_null(*CONTACT_COLUMNS[1:]).alias("home"),
        )
    )
    survivors = users.join(
        clusters.filter(col("user_id") != col("cluster_id")), "user_id", "left_anti"
    )
    return update_rows(
        survivors,
        contacts.select(col("cluster_id").alias("user_id"), "phone.*", "home.*"),
        "user_id",
    )


def with_cluster_sizes(components: DataFrame) -> DataFrame:
    """Convert connected components of accounts to ``(user_id, cluster_id, cluster_size)``."""
    return with_key_count(
        components.toDF("user_id", "cluster_id"), "cluster_id", "cluster_size"
    )


def _nonblank_text_key(column: str) -> Column:
    return nullif(normalize_text(column), lit(""))
