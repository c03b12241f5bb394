"""Exact Jaccard similarity self-join on word shingles, using prefix filtering with multiple global orderings.

Given a global ordering of shingles, two sets that meet the similarity threshold must share a shingle in their prefixes.
This holds for any ordering, so a candidate pair is verified only if it passes the prefix filter for every ordering
(Rong et al., "Efficient and Scalable Processing of String Similarity Join", 2013). Each ordering sorts rare shingles
first, to keep boilerplate out of the prefixes, and uses its own seed to permute shingles of similar frequency.

The output is the connected components, so pairs already in the same component skip verification. This avoids a
quadratic number of comparisons in large clusters of near-duplicates.
"""

import math
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    arrays_overlap,
    coalesce,
    col,
    count,
    floor,
    forall,
    greatest,
    lit,
    monotonically_increasing_id,
    posexplode,
    shiftleft,
    shiftrightunsigned,
    sort_array,
    struct,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.types import StructType

from gatebook.llm.rows import (
    join_dedup_results,
    document_key,
    require_positive,
    text_or_empty,
)
from gatebook.llm.shingles import set_size, shingle_sets
from gatebook.plans.frames import create_empty_df
from gatebook.plans.graphs import connected_components
from gatebook.plans.joins import join_many_to_many, lookup_join
from gatebook.plans.scratch import materialize, materialize_result

# Run another hub round while unresolved pairs per posting exceed this and the last round at least halved the pair count.
_UNRESOLVED_PAIRS_PER_POSTING = 8


@dataclass(frozen=True)
class _Threshold:
    """Jaccard threshold as the fraction ``least / of``, with the integer filter bounds derived from it."""

    least: int
    of: int

    def is_met(self, overlap: Column, size_sum: Column) -> Column:
        return overlap * (self.of + self.least) >= size_sum * self.least

    def prefix_length(self, size: Column) -> Column:
        return floor(size * (self.of - self.least) / self.of) + 1

    def reach(self, size: Column, max_overlap: Column) -> Column:
        """Return the largest set size that can match a set of ``size`` with at most ``max_overlap`` shared shingles."""
        return floor(max_overlap * (self.of + self.least) / self.least) - size


def mark_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.75,
    shingle_words: int = 5,
    orders: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Cluster documents into connected components, linking pairs with Jaccard similarity of at least ``threshold``.

    Adds ``n_shingles``, ``component_id`` (the lowest id in the component, nulls last), ``component_size`` (document
    count) and ``kept``, which flags one row of the lowest-id document. Duplicate rows count as one document.

    Each document is represented by its distinct shingles of ``shingle_words`` words, with ASCII letters lowercased.
    Shorter text yields one shingle. Null or blank text yields none and never matches. No match is missed, regardless
    of the number of candidates. Shingles are compared by 64-bit hash.
    """
    require_positive(shingle_words=shingle_words, orders=orders)
    if not 0.001 <= threshold <= 1:
        raise ValueError(f"threshold must be from 0.001 to 1, got {threshold}")
    min_similarity = _Threshold(
        *Fraction(threshold).limit_denominator(10_000).as_integer_ratio()
    )
    key = document_key(id_col, text_col)
    texts = docs.select(key.alias("document"), text_or_empty(text_col).alias("text"))

    def cluster_documents() -> DataFrame:
        doc_sets, shared_shingles = shingle_sets(texts, shingle_words)
        sets = materialize(_with_prefixes(shared_shingles, min_similarity, orders))
        set_components = (
            sets.select("set", "node")
            .join(_find_components(sets, min_similarity), "node")
            .drop("node")
        )
        return _groups(doc_sets, set_components)

    return join_dedup_results(
        docs, key, materialize_result(docs.sparkSession, cluster_documents)
    )


def _with_prefixes(
    shared_shingles: DataFrame, min_similarity: _Threshold, orders: int
) -> DataFrame:
    """Return ``(node, set, size, shingles, prefixes)`` for candidate sets, with one prefix per ordering.

    Shingles unique to a set sort first in every ordering. They cannot match, so only their count matters, and a set
    whose prefix contains nothing else is dropped. Prefixes store the remaining shingles as that ordering's sort keys.
    """
    shared_prefix_length = min_similarity.prefix_length(col("size")) - (
        col("size") - F.size("shingles")
    )

    def build_prefix(seed: int) -> Column:
        def sort_key(shingle: Column, tier: Column) -> Column:
            return shiftleft(tier.cast("long"), 57) + shiftrightunsigned(
                xxhash64(lit(seed), shingle), 7
            )

        return F.slice(
            sort_array(zip_with("shingles", "tiers", sort_key)),
            1,
            shared_prefix_length.cast("int"),
        )

    prefixes = array(*map(build_prefix, range(orders))).alias("prefixes")
    candidate_sets = shared_shingles.withColumn("size", set_size(col("set"))).filter(
        shared_prefix_length > 0
    )
    return candidate_sets.select(
        monotonically_increasing_id().alias("node"), "set", "size", "shingles", prefixes
    )


def _find_components(sets: DataFrame, min_similarity: _Threshold) -> DataFrame:
    """Return ``(node, component)`` for sets with at least one match.

    Sets that share a prefix token in the first ordering are first compared with a single hub set, which takes linear
    time and connects most components. Any pairs still in different components are then compared exhaustively.
    """
    prefix_tokens = sets.select(
        "*", posexplode(col("prefixes")[0]).alias("position", "token")
    )
    max_match_size = min_similarity.reach(
        col("size"), F.size("shingles") - col("position")
    ).alias("reach")
    postings = materialize(
        _unresolved_postings(
            prefix_tokens.select(
                "token", "node", "size", max_match_size, col("node").alias("component")
            )
        )
    )
    components = checked_pairs = create_empty_df(
        sets.sparkSession, StructType.fromDDL("a long, b long")
    )
    prev_unresolved = math.inf
    while True:
        n_unresolved, n_postings = postings.agg(
            F.sum(when(col("outside"), col("crowd"))), count("*")
        ).first()
        if not n_unresolved:
            return components.toDF("node", "component")
        is_first = prev_unresolved == math.inf
        is_last = (
            not is_first
            and not _UNRESOLVED_PAIRS_PER_POSTING * n_postings
            < n_unresolved
            <= prev_unresolved / 2
        )
        pairs = (
            _unresolved_pairs(postings)
            if is_last
            else _hub_pairs(postings, from_outside=not is_first)
        )
        candidates = materialize(
            _passing_all_orders(
                pairs.join(checked_pairs, ["a", "b"], "left_anti"), sets
            )
        )
        components = connected_components(
            _verified(candidates, sets, min_similarity).union(components), "a", "b"
        )
        if is_last:
            return components
        labelled = lookup_join(
            postings.select("token", "node", "size", "reach"), components, "node"
        )
        postings = materialize(
            _unresolved_postings(
                labelled.withColumn("component", coalesce("component", "node"))
            )
        )
        checked_pairs = checked_pairs.union(candidates)
        prev_unresolved = n_unresolved


def _unresolved_postings(postings: DataFrame) -> DataFrame:
    """Return postings that could still merge two components, adding ``crowd`` (the token's posting count) and
    ``outside`` (whether the posting is outside the token's largest component).
    """
    materialized = materialize(postings)
    token_bounds = materialized.groupBy("token").agg(
        F.min("size").alias("smallest"),
        F.max("reach").alias("farthest"),
        (F.min("component") < F.max("component")).alias("is_divided"),
    )
    size_filtered = materialize(
        lookup_join(materialized, token_bounds.filter("is_divided"), "token", "inner")
        .filter((col("smallest") <= col("reach")) & (col("size") <= col("farthest")))
        .select(materialized.columns)
    )
    token_stats = (
        size_filtered.groupBy("token", "component")
        .count()
        .groupBy("token")
        .agg(
            F.sum("count").alias("crowd"),
            F.max(struct("count", "component")).alias("largest"),
        )
        .filter(col("crowd") > col("largest.count"))
    )
    is_outside = col("component") != col("largest.component")
    return (
        lookup_join(size_filtered, token_stats, "token", "inner")
        .withColumn("outside", is_outside)
        .drop("largest")
    )


def _hub_pairs(postings: DataFrame, from_outside: bool) -> DataFrame:
    """Pair each posting with its token's hub: the set with the lowest fraction of shingles sorted before the token."""
    eligible = postings.filter("outside") if from_outside else postings
    centrality = (col("reach") / col("size")).alias("centrality")
    hub = F.max(struct(centrality, "node", "size", "reach", "component"))
    return _filter_candidate_pairs(
        lookup_join(
            postings,
            eligible.groupBy("token").agg(hub.alias("other")),
            "token",
            "inner",
        )
    )


def _unresolved_pairs(postings: DataFrame) -> DataFrame:
    """Pair postings outside a token's largest component with its other postings. Hot tokens are joined in chunks."""
    others = postings.select(
        "token", "crowd", struct("node", "size", "reach", "component").alias("other")
    )
    return _filter_candidate_pairs(
        join_many_to_many(postings.filter("outside"), others, "token", "crowd")
    )


def _filter_candidate_pairs(posting_pairs: DataFrame) -> DataFrame:
    """Return distinct pairs ``(a, b)`` that are in different components and pass the positional filter."""
    can_match = (col("other.size") <= col("reach")) & (
        col("size") <= col("other.reach")
    )
    return (
        posting_pairs.filter(can_match & (col("component") != col("other.component")))
        .select(
            F.least("node", "other.node").alias("a"),
            greatest("node", "other.node").alias("b"),
        )
        .distinct()
    )


def _passing_all_orders(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Keep candidate pairs from the first ordering that also pass the prefix filter for every other ordering."""
    joined = _join_pair_values(
        pairs, sets.select("node", F.slice("prefixes", 2, F.size("prefixes")))
    )
    prefix_overlaps = zip_with("of_a", "of_b", arrays_overlap)
    return joined.filter(
        forall(prefix_overlaps, lambda has_overlap: has_overlap)
    ).select("a", "b")


def _verified(
    pairs: DataFrame, sets: DataFrame, min_similarity: _Threshold
) -> DataFrame:
    joined = _join_pair_values(pairs, sets.select("node", struct("size", "shingles")))
    overlap = F.size(array_intersect("of_a.shingles", "of_b.shingles")).cast("long")
    return joined.filter(
        min_similarity.is_met(overlap, col("of_a.size") + col("of_b.size"))
    ).select("a", "b")


def _join_pair_values(pairs: DataFrame, values: DataFrame) -> DataFrame:
    """Join a ``(node, value)`` lookup table to both sides of each pair, adding ``of_a`` and ``of_b``."""
    return lookup_join(
        lookup_join(pairs, values.toDF("a", "of_a"), "a", "inner"),
        values.toDF("b", "of_b"),
        "b",
        "inner",
    )


def _groups(documents: DataFrame, set_components: DataFrame) -> DataFrame:
    """Build the output columns. Unmatched documents are grouped by shingle set; those without shingles are singletons."""
    size = set_size(col("set"))
    group_key = struct(
        "component",
        when(col("component").isNull(), col("set")).alias("set"),
        when(size == 0, col("document")).alias("document"),
    )
    labelled = lookup_join(documents, set_components, "set")
    members = materialize(
        labelled.select(
            "document", "rows", size.alias("size"), group_key.alias("group")
        )
    )
    group_stats = members.groupBy("group").agg(
        F.min("document").alias("first"), count("*").alias("component_size")
    )
    return lookup_join(members, group_stats, "group").select(
        "document",
        "rows",
        col("size").alias("n_shingles"),
        col("first.id").alias("component_id"),
        "component_size",
        (col("first") == col("document")).alias("kept"),
    )
