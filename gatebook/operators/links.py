"""Analyze the bipartite graph of IP addresses and the accounts they attempted to log in to."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    monotonically_increasing_id,
)

from gatebook.functions.states import flag, succeeded
from gatebook.plans.graphs import bipartite_core, components_by_shared_key
from gatebook.plans.joins import lookup_join
from gatebook.plans.scratch import ScratchTable, materialize

_CHECKPOINT_INTERVAL = 5


def build_attack_edges(logs: DataFrame) -> DataFrame:
    """Return the ``(ip_address, user_id)`` pairs with failed attempts and no successful login."""
    pairs = logs.groupBy("ip_address", "user_id").agg(
        bool_or(succeeded()).alias("entered")
    )
    return pairs.filter(~col("entered")).drop("entered")


def find_attack_campaigns(logs: DataFrame) -> DataFrame:
    """Assign each attacking IP to a campaign: a connected component of attack edges, identified by its lowest user id."""
    edges = materialize(build_attack_edges(logs))
    components = components_by_shared_key(edges, "user_id", ["ip_address"]).toDF(
        "user_id", "component"
    )
    campaign_id = coalesce("component", "user_id").alias("campaign_id")
    min_user_per_ip = edges.groupBy("ip_address").agg(F.min("user_id").alias("user_id"))
    ip_campaigns = lookup_join(min_user_per_ip, components, "user_id").select(
        "ip_address", campaign_id
    )
    account_counts = components.groupBy(col("component").alias("campaign_id")).agg(
        count("*").alias("campaign_users")
    )
    campaign_sizes = (
        ip_campaigns.groupBy("campaign_id")
        .agg(count("*").alias("campaign_ips"))
        .join(account_counts, "campaign_id", "left")
        .fillna({"campaign_users": 1})
    )
    return lookup_join(ip_campaigns, campaign_sizes, "campaign_id")


def find_attack_core(logs: DataFrame, min_degree: int) -> DataFrame:
    """Return the edges of the attack graph's k-core, where every IP and account has at least ``min_degree`` edges."""
    core = bipartite_core(build_attack_edges(logs), "ip_address", "user_id", min_degree)
    return core.withColumnsRenamed(
        {"left_degree": "ip_links", "right_degree": "user_links"}
    )


def propagate_risk(
    users: DataFrame, logs: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Propagate risk from locked accounts through shared IP addresses and return ``(user_id, risk)``.

    Locked accounts have a base risk of 1 and others 0. Each iteration sets an IP's risk to the mean of its accounts,
    and an account's risk to ``damping`` times the mean of its IPs plus ``1 - damping`` times its base risk.
    """
    accounts = users.select(
        "user_id", flag("is_locked_out").cast("double").alias("base")
    )
    edges = _encode_ip_addresses(
        lookup_join(
            logs.select("user_id", "ip_address").distinct(),
            accounts,
            "user_id",
            "inner",
        )
    )
    account_risks = accounts.withColumnRenamed("base", "risk")
    for iteration in range(1, iterations + 1):
        ip_risks = (
            lookup_join(edges, account_risks, "user_id", "inner")
            .groupBy("address")
            .agg(avg("risk").alias("risk"))
        )
        account_risks = (
            lookup_join(edges, ip_risks, "address", "inner")
            .groupBy("user_id")
            .agg(((1 - damping) * F.max("base") + damping * avg("risk")).alias("risk"))
        )
        # Iterations within one query plan reuse the same two shuffles of the edges.
        if iteration % _CHECKPOINT_INTERVAL == 0:
            account_risks = materialize(account_risks)
    return accounts.join(account_risks, "user_id", "left").select(
        "user_id", coalesce("risk", "base").alias("risk")
    )


def _encode_ip_addresses(edges: DataFrame) -> DataFrame:
    """Replace ``ip_address`` with a numeric surrogate key, ``address``, to speed up each iteration's joins and grouping.

    The keys are materialized before use because a retried task could assign different values.
    """
    edge_table = ScratchTable(edges)
    ip_ids = ScratchTable(
        edge_table.rows.select("ip_address")
        .distinct()
        .withColumn("address", monotonically_increasing_id())
    )
    edge_table.replace(
        lookup_join(edge_table.rows, ip_ids.rows, "ip_address").drop("ip_address")
    )
    ip_ids.drop()
    return edge_table.rows
