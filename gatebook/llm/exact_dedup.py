"""Exact text deduplication using deterministic block naming (Karp, Miller and Rosenberg, 1972).

Texts are split into fixed-size blocks, which are sorted to give equal blocks the same integer id (the ``name`` column).
Adjacent ids are then paired and assigned new ids, halving each document at every level until a single id represents it.
Hashes are used only for bucketing and sorting. Equality is checked on the values, so collisions cause no false matches.
"""

from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    dense_rank,
    greatest,
    lag,
    lead,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    replace,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from gatebook.llm.rows import (
    WHITESPACE,
    join_dedup_results,
    document_key,
    require_positive,
    shuffle_partitions,
    text_or_empty,
)
from gatebook.plans.frames import union_all
from gatebook.plans.joins import lookup_join
from gatebook.plans.scratch import materialize, materialize_result

_BUCKETS_PER_PARTITION = 16
_MIN_SUPPORT = 1e-4


def remove_whitespace(text: Column) -> Column:
    """Normalize ``text`` for comparison by removing all ASCII whitespace."""
    stripped = text
    for character in WHITESPACE:
        # contains() is several times faster than replace(), and most texts lack four of the six whitespace characters.
        stripped = replace(
            stripped, when(text.contains(character), character).otherwise("")
        )
    return stripped


def mark_exact_duplicates(
    docs: DataFrame,
    block_bytes: int = 1024,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Group rows with identical text, ignoring whitespace, and mark one row per group to keep.

    Adds ``keep_id``, ``group_size`` and ``kept``. The row with the most code points is kept, with ties broken by
    lowest id (nulls last). Null, empty and blank texts form one group. Duplicate rows all count towards the group
    size, but at most one is kept, so every group has exactly one kept row.

    The text is shuffled once, as blocks; later levels shuffle only integer ids.
    """
    require_positive(block_bytes=block_bytes)
    text = text_or_empty(text_col)
    sort_key = struct(
        (-length(text)).alias("shortness"), document_key(id_col, text_col).alias("key")
    )
    contents = docs.select(
        sort_key.alias("document"),
        remove_whitespace(text).cast("binary").alias("content"),
    )
    groups = materialize_result(
        docs.sparkSession,
        lambda: _resolve_duplicate_groups(
            _compute_content_ids(_split_into_blocks(contents, block_bytes))
        ),
    )
    return join_dedup_results(docs, sort_key, groups)


def _split_into_blocks(contents: DataFrame, block_bytes: int) -> DataFrame:
    """Return one ``(document, rows, position, value)`` row per block. Empty text produces a single empty block."""
    starts = sequence(lit(1), greatest(length("content"), lit(1)), lit(block_bytes))
    blocks = transform(starts, lambda start: substring("content", start, block_bytes))
    return contents.select(
        "document", lit(1).alias("rows"), posexplode(blocks).alias("position", "value")
    )


def _pair_adjacent_ids(documents: DataFrame) -> DataFrame:
    """Pair adjacent ids to form the next level's values. An unpaired last id becomes a single-element array."""
    starts = sequence(lit(1), size("names"), lit(2))
    pairs = transform(starts, lambda start: F.slice("names", start, 2))
    return documents.select(
        "document", "rows", posexplode(pairs).alias("position", "value")
    )


def _compute_content_ids(blocks: DataFrame) -> DataFrame:
    """Return ``(document, rows, level, name)``, where documents share ``(level, name)`` only if their texts are equal.

    A document is resolved once it is reduced to a single id or contains an id that occurs nowhere else, so only
    candidate duplicates continue past the first level.
    """
    content_id = when(size("names") == 1, col("names")[0]).otherwise(col("own_name"))
    assigned_ids = _assign_block_ids(blocks)
    resolved_by_level = []
    for level in count():
        documents = materialize(_group_by_document(assigned_ids))
        content_ids = documents.select(
            "document", "rows", lit(level).alias("level"), content_id.alias("name")
        )
        resolved_by_level.append(content_ids.dropna(subset="name"))
        unresolved = documents.filter(content_id.isNull())
        if unresolved.isEmpty():
            return union_all(resolved_by_level)
        assigned_ids = _assign_pair_ids(_pair_adjacent_ids(unresolved))


def _assign_block_ids(blocks: DataFrame) -> DataFrame:
    """Replace ``value`` with an integer id (``name``) and set ``alone`` for values known to occur only once.

    Values are sorted within hash buckets, and each id is derived from the bucket and rank. To avoid skew, frequent
    values are salted across all buckets and then mapped to the lowest id they were assigned.
    """
    num_partitions = shuffle_partitions(blocks)
    num_buckets = num_partitions * _BUCKETS_PER_PARTITION
    hashed = blocks.withColumn("hash", xxhash64("value"))
    (frequent_hashes,) = hashed.freqItems(
        ["hash"], max(0.25 / num_partitions, _MIN_SUPPORT)
    ).first()
    is_frequent = col("hash").isin(frequent_hashes)
    bucket = pmod(
        when(is_frequent, xxhash64("document", "position")).otherwise(col("hash")),
        lit(num_buckets),
    )

    bucket_window = Window.partitionBy("lane").orderBy("hash", "value")
    is_run_start = ~lag("value").over(bucket_window).eqNullSafe(col("value"))
    is_run_end = ~lead("value").over(bucket_window).eqNullSafe(col("value"))
    assigned_ids = materialize(
        hashed.withColumn("lane", bucket).select(
            "document",
            "rows",
            "position",
            (
                dense_rank().over(bucket_window).cast("long") * num_buckets
                + col("lane")
            ).alias("name"),
            (is_run_start & is_run_end & ~is_frequent).alias("alone"),
            when(is_run_start & is_frequent, col("value")).alias("dealt"),
        )
    )
    # At most one row per bucket and frequent value.
    salted_ids = assigned_ids.dropna(subset="dealt").select("dealt", "name")
    id_mapping = lookup_join(
        salted_ids,
        salted_ids.groupBy("dealt").agg(F.min("name").alias("lowest")),
        "dealt",
    ).drop("dealt")
    return lookup_join(assigned_ids.drop("dealt"), id_mapping, "name").withColumn(
        "name", coalesce("lowest", "name")
    )


def _assign_pair_ids(pairs: DataFrame) -> DataFrame:
    """Assign each pair an integer id (``name``) and set ``alone`` for pairs that occur only once.

    Pairs are small, so they are pre-aggregated before the shuffle and only distinct pairs are sorted. Each id is
    derived from the partition and the rank within it, so task retries produce the same ids.
    """
    distinct_pairs = (
        pairs.groupBy("value")
        .agg((F.count("*") == 1).alias("alone"))
        .sortWithinPartitions("value")
    )
    return lookup_join(
        pairs, distinct_pairs.withColumn("name", monotonically_increasing_id()), "value"
    )


def _group_by_document(assigned_ids: DataFrame) -> DataFrame:
    return assigned_ids.groupBy("document").agg(
        F.sum(when(col("position") == 0, col("rows"))).alias("rows"),
        sort_array(collect_set(struct("position", "name")))["name"].alias("names"),
        F.min(when(col("alone"), col("name"))).alias("own_name"),
    )


def _resolve_duplicate_groups(content_ids: DataFrame) -> DataFrame:
    """Compute each document's deduplication result. ``document`` sorts by priority, so each group keeps its minimum."""
    groups = content_ids.groupBy("level", "name").agg(
        F.min("document").alias("keeper"), F.sum("rows").alias("size")
    )
    return lookup_join(content_ids, groups, ["level", "name"]).select(
        "document",
        "rows",
        col("keeper.key.id").alias("keep_id"),
        col("size").alias("group_size"),
        (col("keeper") == col("document")).alias("kept"),
    )
