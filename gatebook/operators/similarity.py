"""Exact set similarity join that finds IPs targeting nearly the same accounts without comparing all pairs."""

from fractions import Fraction
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bit_xor,
    ceil,
    col,
    collect_list,
    explode,
    floor,
    greatest,
    least,
    lit,
    log2,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from gatebook.functions.states import failed
from gatebook.plans.frames import union_all
from gatebook.plans.joins import join_many_to_many, lookup_join, with_key_count
from gatebook.plans.ordered import running_count, prefix_scan
from gatebook.plans.scratch import materialize

# Approximate maximum number of accounts collected into one array.
CHUNK_SIZE = 512


def similar_attack_addresses(
    logs: DataFrame, min_targets: int, min_similarity: float
) -> DataFrame:
    """Return every pair of IPs whose sets of failed-login accounts have at least the given Jaccard similarity.

    Identical target sets are deduplicated before the search, and prefix filtering avoids pairing all IPs that
    target a popular account: see :func:`_candidate_lists`.
    """
    if not 0 < min_similarity <= 1:
        raise ValueError(
            f"min_similarity must be above 0 and at most 1, got {min_similarity}"
        )
    ip_targets = materialize(
        logs.filter(failed()).select("ip_address", "user_id").distinct()
    )
    ip_to_set = materialize(_group_by_target_set(ip_targets, min_targets))
    target_sets = ip_to_set.filter(col("ip_address") == col("list"))
    entries = lookup_join(ip_targets, target_sets, "ip_address", "inner").select(
        "list", "size", "user_id"
    )
    entries = materialize(with_key_count(entries, "user_id", "popularity"))

    overlap = col("shared_users")
    similar_pairs = (
        _with_shared_users(
            _candidate_lists(entries, Fraction(str(min_similarity))), entries
        )
        .withColumn("similarity", overlap / (col("size_a") + col("size_b") - overlap))
        .filter(col("similarity") >= min_similarity)
        .select("list_a", "list_b", overlap, "similarity")
    )
    self_pairs = target_sets.filter(col("addresses") > 1).select(
        "list", "list", "size", lit(1.0)
    )
    return _expand_to_address_pairs(similar_pairs.union(self_pairs), ip_to_set)


def _group_by_target_set(ip_targets: DataFrame, min_targets: int) -> DataFrame:
    """Map each IP to its target set's id (``list``, the lowest IP sharing it), ``size`` and count of ``addresses``."""
    # The size and two independent 64-bit checksums form an order-independent fingerprint of the set.
    checksums = [
        bit_xor(xxhash64(lit(seed), "user_id")).alias(f"checksum_{seed}")
        for seed in (1, 2)
    ]
    fingerprints = (
        ip_targets.groupBy("ip_address")
        .agg(struct(F.count("*").alias("size"), *checksums).alias("targets"))
        .filter(col("targets.size") >= min_targets)
    )
    target_sets = fingerprints.groupBy("targets").agg(
        F.min("ip_address").alias("list"), F.count("*").alias("addresses")
    )
    return lookup_join(fingerprints, target_sets, "targets").select(
        "ip_address", "list", "addresses", "targets.size"
    )


def _candidate_lists(entries: DataFrame, threshold: Fraction) -> DataFrame:
    """Return candidate pairs of target sets that could reach ``threshold``, with the smaller set first.

    Uses prefix filtering: with each set sorted by ascending account frequency, two similar sets must share an
    account early enough for the remainder to reach the required overlap (Xiao et al., "Efficient Similarity Joins
    for Near Duplicate Detection", 2008). Popular accounts sort last and so are not used as join keys.
    """
    min_overlap_ratio = threshold / (1 + threshold)
    signatures = _generate_prefix_signatures(entries, threshold).select(
        "meeting", "crowd", "list", "size", "most"
    )
    index_signatures = signatures.filter(
        _meets_ratio_threshold(col("most"), col("size"), 2 * min_overlap_ratio)
    )
    side_a = index_signatures.withColumnsRenamed(
        {"list": "list_a", "size": "size_a", "most": "most_a"}
    )
    side_b = signatures.withColumnsRenamed(
        {"list": "list_b", "size": "size_b", "most": "most_b"}
    )
    size_a, size_b = col("size_a"), col("size_b")
    return (
        join_many_to_many(side_a, side_b, "meeting", size="crowd")
        .filter(
            (size_a < size_b) | ((size_a == size_b) & (col("list_a") < col("list_b")))
        )
        .filter(
            _meets_ratio_threshold(
                least("most_a", "most_b"), size_a + size_b, min_overlap_ratio
            )
        )
        .select("list_a", "size_a", "list_b", "size_b")
        .distinct()
    )


def _generate_prefix_signatures(entries: DataFrame, threshold: Fraction) -> DataFrame:
    """Generate each set's signatures (``meeting``): ordered hashes of the first accounts it could share with another.

    ``most`` is the maximum overlap that can start with those accounts, and ``crowd`` is the number of sets in the
    signature's block. A signature starts as one account. When many sets draw on one pool of accounts, as in a botnet,
    pairing a whole block would be quadratic, so it is repeatedly split by the next shared account while that is
    cheaper. No similar pair is lost, since each such pair in the block must share at least that many accounts.
    """
    ranked = prefix_scan(
        entries, ["list"], ["popularity", "user_id"], rank=running_count()
    )
    ranked = materialize(
        ranked.filter(col("popularity") > 1).select("list", "size", "rank", "user_id")
    )
    size, rank = col("size"), col("rank")
    max_unmatched = floor(
        size * (threshold.denominator - threshold.numerator) / threshold.denominator
    )
    pending = ranked.filter(rank <= max_unmatched + 1).select(
        xxhash64("user_id").alias("meeting"), "list", size, rank
    )
    finalized = []
    for num_shared in count(1):
        needs_more_overlap = ~_meets_ratio_threshold(
            lit(num_shared), F.min(size), 2 * threshold / (1 + threshold)
        )
        pair_count = F.pow(F.count("*"), 2) / 2
        rows_if_split = F.sum(max_unmatched + num_shared + 1 - rank)
        block_stats = pending.groupBy("meeting").agg(
            F.count("*").alias("crowd"),
            (needs_more_overlap & (pair_count > rows_if_split)).alias("split"),
        )
        flagged = materialize(
            lookup_join(
                pending, block_stats.filter(col("crowd") > 1), "meeting", "inner"
            )
        )
        finalized.append(
            flagged.filter(~col("split")).withColumn("most", size - rank + num_shared)
        )
        if flagged.filter("split").isEmpty():
            return union_all(finalized)
        next_ranks = flagged.filter("split").withColumn(
            "rank", explode(sequence(rank + 1, max_unmatched + num_shared + 1))
        )
        pending = next_ranks.join(ranked.drop("size"), ["list", "rank"]).select(
            xxhash64("meeting", "user_id").alias("meeting"), "list", size, rank
        )


def _meets_ratio_threshold(part: Column, total: Column, min_ratio: Fraction) -> Column:
    return part.cast("long") * min_ratio.denominator >= total * min_ratio.numerator


def _with_shared_users(candidates: DataFrame, entries: DataFrame) -> DataFrame:
    """Count each pair's overlap by intersecting arrays, which is far cheaper than joining one row per account.

    Each set is hash-partitioned into a power-of-two number of chunks, so array size does not grow with the set. Each
    chunk of the larger set can then match only one chunk of the smaller set.
    """

    def chunk_count(size_column: str) -> Column:
        return F.pow(2, ceil(log2(ceil(col(size_column) / CHUNK_SIZE)))).cast("bigint")

    chunk_id = pmod(xxhash64("user_id"), chunk_count("size")).alias("chunk")
    chunks = materialize(
        entries.groupBy("list", chunk_id).agg(collect_list("user_id").alias("users"))
    )
    return (
        candidates.join(chunks.toDF("list_b", "chunk_b", "users_b"), "list_b")
        .withColumn("chunk_a", pmod("chunk_b", chunk_count("size_a")))
        .join(chunks.toDF("list_a", "chunk_a", "users_a"), ["list_a", "chunk_a"])
        .groupBy(candidates.columns)
        .agg(F.sum(F.size(array_intersect("users_a", "users_b"))).alias("shared_users"))
    )


def _expand_to_address_pairs(set_pairs: DataFrame, ip_to_set: DataFrame) -> DataFrame:
    """Expand each pair of similar target sets into the corresponding pairs of IP addresses."""
    side_a = ip_to_set.select("ip_address", "list").toDF("a", "list_a")
    side_b = ip_to_set.select("ip_address", "list", "addresses").toDF(
        "b", "list_b", "addresses"
    )
    pairs_with_counts = lookup_join(
        set_pairs, side_b.filter(col("b") == col("list_b")).drop("b"), "list_b", "inner"
    )
    return (
        join_many_to_many(
            pairs_with_counts.join(side_a, "list_a"), side_b, "list_b", size="addresses"
        )
        .filter((col("list_a") != col("list_b")) | (col("a") < col("b")))
        .select(
            least("a", "b").alias("ip_a"),
            greatest("a", "b").alias("ip_b"),
            "shared_users",
            "similarity",
        )
    )
