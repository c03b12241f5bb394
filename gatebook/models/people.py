"""Probabilistic record linkage of user accounts, tolerant of misspelled names and changed contact details.

Implements the Fellegi-Sunter (1969) model, trained without labels. Each pair is described by its agreement level on
every match field and belongs to one of three classes: same person, same household, or non-match. The non-match
agreement rates (u probabilities) are estimated from random pairs, and the rest by expectation maximisation (EM).

Accounts with identical match fields are deduplicated into one record, and all record pairs sharing a block are scored.
Candidate pairs grow much faster than accounts, so they are compared in the task that holds their block, and only
likely matches are materialized. Training tracks the agreement patterns in each block, so scoring revisits only the
blocks that contain a likely match.
"""

from collections.abc import Mapping
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    arrays_overlap,
    bit_xor,
    bool_or,
    ceil,
    col,
    collect_set,
    concat,
    concat_ws,
    count_if,
    exp,
    explode,
    flatten,
    greatest,
    least,
    left,
    length,
    levenshtein,
    lit,
    log,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)

from gatebook.functions.text import normalize_phone, normalize_text
from gatebook.operators.matching import with_cluster_sizes
from gatebook.plans.frames import union_all
from gatebook.plans.graphs import connected_components
from gatebook.plans.joins import join_many_to_many, lookup_join, with_key_count
from gatebook.plans.ordered import previous, prefix_scan
from gatebook.plans.scratch import materialize

NAME_FIELDS = ("first_name", "last_name")
CONTACT_FIELDS = ("phone", "home")

# Fields to compare, each with the maximum edit distance for a near match.
MATCH_FIELDS = {**dict.fromkeys(NAME_FIELDS, 2), **dict.fromkeys(CONTACT_FIELDS, 1)}

# Blocks with more records than this are split on an additional field.
MAX_BLOCK = 64

# Target number of records per task when splitting a block.
RECORDS_PER_SPLIT = 10_000

# User-entered placeholders that are treated as null.
PLACEHOLDERS = ("", "-", "null")

# Agreement levels of a pair on a single field.
DIFFERENT, NEAR, EQUAL, UNKNOWN = range(4)

EM_ITERATIONS = 100

# Probability that two accounts of the same person have entirely different first names.
_FIRST_NAME_CHANGE_RATE = 0.001

_RARITIES = ("first_rarity", "last_rarity")


class _ScoredPairs(NamedTuple):
    """Likely matching record pairs ``(a, b)``, and ``(user_id, record, accounts)`` for their member accounts."""

    members: DataFrame
    pairs: DataFrame


class _Blocks(NamedTuple):
    """``(record, block)`` assignments. Small blocks are paired directly; large ones add ``size`` and are split first."""

    small: DataFrame
    large: DataFrame


def fuzzy_person_matching(users: DataFrame, min_probability: float = 0.5) -> DataFrame:
    """Return ``(user_a, user_b, match_probability)`` for each likely match, with the fields it agrees on."""
    members, pairs = _score_pairs(users, min_probability)
    side_a = members.toDF("one", "a", "accounts").drop("accounts")
    side_b = members.toDF("other", "b", "accounts")
    return (
        join_many_to_many(pairs.join(side_a, "a"), side_b, "b", size="accounts")
        .filter((col("a") != col("b")) | (col("one") < col("other")))
        .select(
            least("one", "other").alias("user_a"),
            greatest("one", "other").alias("user_b"),
            "match_probability",
            "agrees_on",
        )
    )


def fuzzy_person_clusters(users: DataFrame, min_probability: float = 0.9) -> DataFrame:
    """Return ``(user_id, cluster_id, cluster_size)`` for connected matches, without enumerating account pairs."""
    members, pairs = _score_pairs(users, min_probability)
    member_edges = members.select("user_id", "record")
    return with_cluster_sizes(
        connected_components(pairs.select("a", "b").union(member_edges), "a", "b")
    )


def _score_pairs(users: DataFrame, min_probability: float) -> _ScoredPairs:
    user_fields = _extract_match_fields(users)
    deduped = user_fields.groupBy("traits").agg(
        F.min("user_id").alias("record"), F.count("*").alias("accounts")
    )
    records = materialize(deduped.select("record", "accounts", "traits.*"))
    blocked_records, extra_pairs = _build_blocks(records)
    block_rows = _explode_blocks(blocked_records)

    comparisons = _compared(_pairs_in_small_blocks(block_rows), MATCH_FIELDS)
    block_patterns = materialize(
        comparisons.groupBy("block", *MATCH_FIELDS, *_RARITIES).count()
    )
    probability = _fit_match_probability(
        _count_agreement_patterns(
            block_patterns, extra_pairs, _random_pairs(blocked_records)
        ),
        records.count(),
    )

    match_blocks = materialize(
        block_patterns.filter(probability >= min_probability).select("block").distinct()
    )
    candidates = union_all(
        [
            _pairs_in_small_blocks(block_rows.join(match_blocks, "block", "left_semi")),
            extra_pairs,
        ]
    )
    agreeing_fields = concat_ws(
        ",", *(when(col(name).isin(NEAR, EQUAL), name) for name in MATCH_FIELDS)
    )
    # A plain filter would be pushed down into the block self-join, re-evaluating every comparison many times.
    thresholded_probability = explode(
        F.filter(array("chance"), lambda value: value >= min_probability)
    )
    matches = materialize(
        _compared(candidates, MATCH_FIELDS)
        .withColumn("chance", probability)
        .withColumn("match_probability", thresholded_probability)
        .select(
            "a",
            "b",
            "accounts",
            "match_probability",
            agreeing_fields.alias("agrees_on"),
        )
    )
    return _ScoredPairs(
        _filter_to_paired_records(_map_users_to_records(user_fields, records), matches),
        matches,
    )


def _map_users_to_records(user_fields: DataFrame, records: DataFrame) -> DataFrame:
    """Return ``(user_id, record, accounts)``. Single-account records reuse the user id, so they skip the lookup."""
    is_shared = col("accounts") > 1
    shared = materialize(records.filter(is_shared)).select(
        struct(*MATCH_FIELDS).alias("traits"), "record", "accounts"
    )
    singletons = records.filter(~is_shared).select(
        col("record").alias("user_id"), "record", "accounts"
    )
    return singletons.unionByName(
        lookup_join(user_fields, shared, "traits", "inner").drop("traits")
    )


def _filter_to_paired_records(df: DataFrame, pairs: DataFrame) -> DataFrame:
    """Keep only rows whose record appears in the materialized ``pairs``, to shrink downstream joins."""
    paired_ids = pairs.select(explode(array("a", "b")).alias("record")).distinct()
    return materialize(lookup_join(df, paired_ids, "record", "left_semi"))


def _extract_match_fields(users: DataFrame) -> DataFrame:
    def clean_text(column: str) -> Column:
        return when(~normalize_text(column).isin(*PLACEHOLDERS), normalize_text(column))

    names = (clean_text(name).alias(name) for name in NAME_FIELDS)
    fields = struct(
        *names,
        normalize_phone("phone_number").alias("phone"),
        clean_text("address").alias("home"),
    )
    return users.select("user_id", fields.alias("traits"))


def _build_blocks(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the records with name counts and small ``blocks``, plus the ``(of_a, of_b)`` pairs outside those blocks.

    Together they cover, exactly once, each pair sharing a phone, an address, or a full name within one edit.
    A large block, such as a call centre's number, is weak evidence on its own. It is split by similar first name and
    then by last name; a large full-name block is split by contact fields. Blocks are never truncated.
    A record with multiple accounts is also paired with itself.
    """

    def split(
        blocks: _Blocks, text: Column, max_edits: int, is_final: bool = False
    ) -> DataFrame:
        texts = blocks.large.join(records, "record").select(
            "record", "block", "size", text.alias("text")
        )
        return _split_blocks_by_variant(
            texts, _explode_variants_by_block(texts, max_edits), is_final
        )

    contact_key = explode(
        array_compact(
            array(*(concat(lit(f"{name}:"), name) for name in CONTACT_FIELDS))
        )
    )
    block_rows = records.select("record", contact_key.alias("key")).select(
        "record", xxhash64("key").alias("block")
    )
    sizes = _prevent_broadcast(
        block_rows.groupBy("block").count().filter(col("count") > 1)
    )
    by_contact = _split_blocks_by_size(
        lookup_join(block_rows, sizes, "block", "inner").withColumn(
            "is_large", col("count") > MAX_BLOCK
        )
    )
    by_first_name = _split_blocks_by_size(
        split(by_contact, col("first_name"), MATCH_FIELDS["first_name"])
    )
    full_names = records.select(
        "record", lit(0).alias("block"), _full_name(struct(*NAME_FIELDS)).alias("text")
    )
    by_full_name = _split_blocks_by_size(
        _split_blocks_by_variant(full_names, _explode_variants(full_names, 1))
    )

    contact_pairs = _all_pairs(
        split(by_first_name, col("last_name"), MATCH_FIELDS["last_name"], is_final=True)
    )
    contacts = explode(array(*CONTACT_FIELDS))
    name_pairs = _all_pairs(
        split(
            by_full_name,
            contacts,
            max(map(MATCH_FIELDS.get, CONTACT_FIELDS)),
            is_final=True,
        )
    )
    large_block_pairs = materialize(
        union_all(
            [
                contact_pairs.withColumn("housemates", lit(True)),
                name_pairs.withColumn("namesakes", lit(True)),
            ]
        )
        .groupBy("a", "b")
        .agg(*(bool_or(source).alias(source) for source in ("housemates", "namesakes")))
    )
    small_blocks = union_all(
        blocks.small for blocks in (by_contact, by_first_name, by_full_name)
    )
    block_ids = small_blocks.groupBy("record").agg(
        sort_array(collect_set("block")).alias("blocks")
    )
    blocked_records = materialize(
        _with_name_counts(records).join(_prevent_broadcast(block_ids), "record", "left")
    )
    self_pairs = blocked_records.filter(col("accounts") > 1).select(
        _record_struct("of_a"), _record_struct("of_b")
    )
    return blocked_records, self_pairs.union(
        materialize(
            _filter_large_block_pairs(
                large_block_pairs,
                _filter_to_paired_records(blocked_records, large_block_pairs),
            )
        )
    )


def _prevent_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join so that ``df``, with roughly one row per record, is not broadcast via the driver."""
    return df.hint("merge")


def _with_name_counts(records: DataFrame) -> DataFrame:
    """Add name frequencies. Materializing the counts tells Spark they are small, so the records are not shuffled."""
    result = records
    for part in ("first", "last"):
        counts = materialize(
            records.groupBy(f"{part}_name").agg(F.count("*").alias(f"{part}_count"))
        )
        result = lookup_join(result, counts, f"{part}_name")
    return result


def _split_blocks_by_size(blocks: DataFrame) -> _Blocks:
    materialized = materialize(blocks.select("record", "block", "is_large"))
    is_large = col("is_large")
    small, large = (
        materialized.filter(condition).drop("is_large")
        for condition in (~is_large, is_large)
    )
    return _Blocks(small, materialize(with_key_count(large, "block", "size")))


def _explode_variants(texts: DataFrame, max_edits: int) -> DataFrame:
    """Count records per ``block`` and ``text``, then explode each text's :func:`_deletion_variants` into ``form``."""
    text_counts = texts.dropna(subset="text").groupBy("block", "text").count()
    return text_counts.select(
        "*",
        lit(0).alias("piece"),
        explode(_deletion_variants(col("text"), max_edits)).alias("form"),
    )


def _explode_variants_by_block(texts: DataFrame, max_edits: int) -> DataFrame:
    """Like :func:`_explode_variants`, but repartition first to shuffle each text instead of its dozens of variants.

    Variants of a block with a large ``size`` are hashed into buckets (``piece``), and each text is replicated to the
    buckets of its variants.
    """
    variants = _deletion_variants(col("text"), max_edits)
    num_buckets = ceil(col("size") / RECORDS_PER_SPLIT)

    def get_bucket(variant: Column) -> Column:
        return pmod(xxhash64(variant), num_buckets)

    buckets = when(
        num_buckets > 1, array_distinct(transform(variants, get_bucket))
    ).otherwise(array(lit(0)))
    # Without an explicit partition count, AQE would coalesce partitions based on their size before the explode.
    num_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        texts.dropna(subset="text")
        .groupBy("block", "size", "text")
        .count()
        .withColumn("piece", explode(buckets))
        .repartition(num_partitions, "block", "piece")
        .withColumn("form", explode(variants))
        .filter(get_bucket(col("form")) == col("piece"))
    )


def _split_blocks_by_variant(
    texts: DataFrame, variants: DataFrame, is_final: bool = False
) -> DataFrame:
    """Split each ``block`` into sub-blocks of records whose ``text`` values share one of the ``variants``.

    Variants are generated from distinct spellings, so each has one row per spelling regardless of the record count.
    Variants with the same set of spellings produce one block of ``count`` records. Unless ``is_final`` is set, large
    sub-blocks with the same most frequent spelling are merged, so its records are split once instead of per variant.
    """
    spelling_hash = xxhash64("block", "text").alias("spelling")
    record_spellings = texts.dropna(subset="text").select("record", spelling_hash)
    variants = variants.select(
        xxhash64("form").alias("form"), "block", "piece", spelling_hash, "count"
    )
    variant_window = Window.partitionBy("form", "block", "piece")
    shared_variants = variants.select(
        "spelling",
        F.sum("count").over(variant_window).alias("count"),
        bit_xor("spelling").over(variant_window).alias("spellings"),
        F.max(struct("count", "spelling"))
        .over(variant_window)["spelling"]
        .alias("commonest"),
    ).filter(col("count") > 1)
    is_large = (col("count") > MAX_BLOCK) & lit(not is_final)
    blocks = shared_variants.select(
        "spelling",
        when(is_large, col("commonest")).otherwise(col("spellings")).alias("block"),
        when(~is_large, col("count")).alias("count"),
        is_large.alias("is_large"),
    )
    # A single-spelling block is redundant if that spelling is already paired in a wider block.
    pruned_blocks = (
        blocks.repartition("spelling")
        .distinct()
        .withColumn(
            "paired_in", count_if(~col("is_large")).over(Window.partitionBy("spelling"))
        )
        .filter(
            col("is_large")
            | (col("block") != col("spelling"))
            | (col("paired_in") == 1)
        )
    )
    return lookup_join(
        record_spellings, _prevent_broadcast(pruned_blocks), "spelling", "inner"
    ).drop("spelling", "paired_in")


def _all_pairs(blocks: DataFrame) -> DataFrame:
    """Return all record pairs ``(a, b)`` within the final ``blocks``, once per shared block."""
    blocks = materialize(blocks.drop("is_large"))
    side_a, side_b = (blocks.withColumnRenamed("record", side) for side in "ab")
    return (
        join_many_to_many(side_a, side_b, "block", size="count")
        .filter(col("a") < col("b"))
        .select("a", "b")
    )


def _explode_blocks(blocked_records: DataFrame) -> DataFrame:
    """Return one row per record and ``block``, with the record's lower block ids in ``lower``."""
    exploded = blocked_records.select("*", posexplode("blocks").alias("place", "block"))
    return exploded.select(
        "block",
        _record_struct("own"),
        F.slice("blocks", 1, col("place")).alias("lower"),
    )


def _pairs_in_small_blocks(block_rows: DataFrame) -> DataFrame:
    """Pair records only in their lowest shared ``block``, so the result needs no deduplication."""
    side_a, side_b = (
        block_rows.toDF("block", f"of_{side}", f"lower_{side}") for side in "ab"
    )
    is_lowest = ~arrays_overlap("lower_a", "lower_b")
    pairs = side_a.join(_prevent_broadcast(side_b), "block")
    return pairs.filter((col("of_a.record") < col("of_b.record")) & is_lowest).select(
        "block", "of_a", "of_b"
    )


def _filter_large_block_pairs(
    pairs: DataFrame, blocked_records: DataFrame
) -> DataFrame:
    """Drop large-block ``pairs`` that also share a small block or exist only because sub-blocks were merged."""
    for side in "ab":
        side_cols = (
            col("record").alias(side),
            _record_struct(f"of_{side}"),
            col("blocks").alias(f"blocks_{side}"),
        )
        pairs = pairs.join(blocked_records.select(*side_cols), side)
    sides = col("of_a"), col("of_b")
    near_first = arrays_overlap(
        *(
            _deletion_variants(side["first_name"], MATCH_FIELDS["first_name"])
            for side in sides
        )
    )
    near_full = arrays_overlap(
        *(_deletion_variants(_full_name(side), 1) for side in sides)
    )
    same_first, same_last = (sides[0][name] == sides[1][name] for name in NAME_FIELDS)
    is_contact_candidate = col("housemates") & (same_first | near_first)
    is_name_candidate = col("namesakes") & ((same_first & same_last) | near_full)
    is_new = ~arrays_overlap("blocks_a", "blocks_b").eqNullSafe(True)
    return pairs.filter(is_new & (is_contact_candidate | is_name_candidate)).select(
        *sides
    )


def _record_struct(name: str) -> Column:
    return struct(
        "record", "accounts", *MATCH_FIELDS, "first_count", "last_count"
    ).alias(name)


def _full_name(record: Column) -> Column:
    return concat(record["first_name"], lit(" "), record["last_name"])


def _deletion_variants(text: Column, max_edits: int) -> Column:
    """Return every variant of ``text`` with up to ``max_edits`` code points deleted.

    Strings within that edit distance share at least one variant.
    """

    def delete_one_char(variant: Column) -> Column:
        positions = sequence(lit(0), length(variant))
        return transform(
            positions,
            lambda pos: concat(left(variant, pos - 1), substr(variant, pos + 1)),
        )

    variants = array(text)
    for _ in range(max_edits):
        variants = array_distinct(flatten(transform(variants, delete_one_char)))
    return variants


def _random_pairs(records: DataFrame) -> DataFrame:
    """Sample non-matches by pairing each record with its predecessor in a pseudorandom order."""
    hashed = records.select(
        "record", xxhash64("record").alias("place"), _record_struct("of_a")
    )
    adjacent = prefix_scan(hashed, [], ["place", "record"], of_b=previous(col("of_a")))
    return adjacent.filter(col("of_b.record").isNotNull()).select("of_a", "of_b")


def _compared(pairs: DataFrame, traits: Mapping[str, int]) -> DataFrame:
    """Compute each pair's agreement level per field and, for equal names, the rarity ``-log(record count)``."""
    levels = {}
    for name, max_edits in traits.items():
        distance = levenshtein(f"of_a.{name}", f"of_b.{name}", max_edits)
        level = (
            when(distance == 0, EQUAL)
            .when(distance > 0, NEAR)
            .when(distance < 0, DIFFERENT)
        )
        levels[name] = level.otherwise(UNKNOWN)
    rarities = {}
    for part in ("first", "last"):
        # Equal names have equal counts. Reading both keeps the self-join sides identical, so Spark reuses the shuffle.
        count = least(f"of_a.{part}_count", f"of_b.{part}_count")
        rarities[f"{part}_rarity"] = when(
            col(f"{part}_name") == EQUAL, -log(count)
        ).otherwise(0)
    comparisons = pairs.withColumns(levels).withColumns(rarities)
    ids = (col(f"of_{side}.record").alias(side) for side in "ab")
    return comparisons.select("*", *ids, "of_b.accounts").drop("of_a", "of_b")


def _count_agreement_patterns(
    block_patterns: DataFrame, extra_pairs: DataFrame, random_pairs: DataFrame
) -> pd.DataFrame:
    """Count agreement patterns among candidates (``block_patterns`` and ``extra_pairs``) and among ``random_pairs``."""
    pairs = union_all(
        [
            extra_pairs.withColumn("random", lit(False)),
            random_pairs.withColumn("random", lit(True)),
        ]
    )
    count_dfs = [
        block_patterns.withColumn("random", lit(False)),
        _compared(pairs, MATCH_FIELDS).withColumn("count", lit(1)),
    ]
    # With few levels per field and rounded logarithms, only thousands of rows are collected regardless of table size.
    rarities = (F.round(name).alias(name) for name in _RARITIES)
    patterns = (
        union_all(count_dfs)
        .groupBy("random", *MATCH_FIELDS, *rarities)
        .agg(F.sum("count").alias("count"))
    )
    return patterns.toArrow().to_pandas()


def _fit_match_probability(patterns: pd.DataFrame, num_records: int) -> Column:
    """Fit the model to agreement pattern counts and return an expression for a pair's match probability.

    The person and household classes each get a table of log odds against non-matches, indexed by all four field levels.
    """
    indices = tuple(patterns[name].to_numpy() for name in MATCH_FIELDS)
    counts, is_random, first_rarity, last_rarity = (
        patterns[name].to_numpy()
        for name in ("count", "random", "first_rarity", "last_rarity")
    )

    def tabulate(weights: np.ndarray) -> np.ndarray:
        table = np.zeros((UNKNOWN + 1,) * len(MATCH_FIELDS))
        np.add.at(table, indices, weights)
        return table

    u_probs = np.array(
        [
            _smoothed_level_shares(tabulate(counts * is_random), axis)
            for axis in range(len(MATCH_FIELDS))
        ]
    )
    # A name agrees by chance with probability count / num_records; the rarity term supplies the count.
    u_probs[: len(NAME_FIELDS), EQUAL] = 1 / max(num_records, 1)
    candidate_counts = counts * ~is_random
    total_pairs = num_records * (num_records - 1) / 2
    first, last, phone, home = (np.isin(levels, (NEAR, EQUAL)) for levels in indices)
    class_counts = candidate_counts * (phone | home) * np.array([first & last, ~first])
    for _ in range(EM_ITERATIONS):
        person = _log_odds(
            tabulate(class_counts[0]), u_probs, total_pairs, is_household=False
        )
        household = _log_odds(
            tabulate(class_counts[1]), u_probs, total_pairs, is_household=True
        )
        odds = np.exp(
            [
                person[indices] + first_rarity + last_rarity,
                household[indices] + last_rarity,
            ]
        )
        class_counts = candidate_counts * odds / (1 + odds.sum(axis=0))

    flat_index = reduce(
        lambda acc, name: acc * (UNKNOWN + 1) + col(name), MATCH_FIELDS, lit(0)
    )
    person_logit, household_logit = (
        lit(table.ravel())[flat_index] + col("last_rarity")
        for table in (person, household)
    )
    person_logit += col("first_rarity")
    return 1 / (1 + exp(-person_logit) + exp(household_logit - person_logit))


def _log_odds(
    pairs: np.ndarray, u_probs: np.ndarray, total_pairs: float, is_household: bool
) -> np.ndarray:
    """Build the log-odds table for one class of ``pairs``.

    Unknown fields have zero weight, and the two contact fields are modelled jointly. Relatives share a phone, an
    address and a last name, but their first names agree no more often than for non-matches. This is what separates the
    household class from the person class, so the first-name change rate is fixed rather than learned.
    """
    ratios = (
        _smoothed_level_shares(pairs, axis) / u_prob
        for axis, u_prob in enumerate(u_probs)
    )
    first, last, phone, home = (np.append(np.log(ratio), 0) for ratio in ratios)
    first[DIFFERENT] = np.log(_FIRST_NAME_CHANGE_RATE)
    contact_weights = np.add.outer(phone, home)
    contact_weights[:UNKNOWN, :UNKNOWN] = np.log(
        _smoothed_level_shares(pairs, 2, 3) / np.outer(*u_probs[len(NAME_FIELDS) :])
    )
    name_weights = np.add.outer(np.zeros_like(first) if is_household else first, last)
    return np.log((pairs.sum() + 1) / (total_pairs + 1)) + np.add.outer(
        name_weights, contact_weights
    )


def _smoothed_level_shares(pairs: np.ndarray, *traits: int) -> np.ndarray:
    """Return the Laplace-smoothed distribution of agreement levels on the ``traits`` axes, excluding unknowns."""
    totals = (
        pairs.sum(axis=tuple(set(range(pairs.ndim)) - set(traits)))[
            (slice(UNKNOWN),) * len(traits)
        ]
        + 1
    )
    return totals / totals.sum()
