"""Build word shingle sets and find the shingles that occur more than once in the corpus.

A shingle is a 64-bit hash of a word n-gram. A set id is a 96-bit hash of the set's shingles followed by their count,
so documents with identical shingle sets are deduplicated to a single set for downstream processing.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, conv, count, explode, substring

from gatebook.llm.batches import (
    hash_strings,
    to_list_array,
    ngram_hashes,
    lengths_to_offsets,
    run_indices,
    run_starts,
)
from gatebook.llm.rows import shuffle_partitions
from gatebook.llm.word_blocks import (
    Block,
    document_schema,
    hash_range_index,
    pack_runs,
    read_blocks,
    store_blocks,
    total_words,
    unpack_runs,
)
from gatebook.plans.scratch import materialize

SHINGLES_PER_BUCKET = 1_000_000
MAX_COMMON_SHINGLES = 1_000_000

# A shingle found in at least this many distinct sets of one block may be frequent enough to cause bucket skew.
_REPEATS_IN_BLOCK = 4


class _ShingleSets(NamedTuple):
    """A block's distinct sets: ids (``names``), ``sizes`` and ``shingles``. ``slots`` maps documents to set indices."""

    names: pa.Array
    sizes: np.ndarray
    shingles: np.ndarray
    slots: np.ndarray


def set_size(name: Column) -> Column:
    """Extract the shingle count from the set id ``name``."""
    return conv(F.hex(substring(name, 13, 4)), 16, 10).cast("long")


def shingle_sets(texts_df: DataFrame, words: int) -> tuple[DataFrame, DataFrame]:
    """Build the ``(document, set, rows)`` and ``(set, shingles, tiers)`` DataFrames from ``(document, text)`` rows.

    The second excludes shingles that occur only once in the corpus. A shingle's tier is the floored log2 of its count
    and is the same for all of its occurrences.
    """
    blocks = store_blocks(texts_df, pc.ascii_lower)
    doc_sets_df = materialize(_assign_set_ids(blocks.rows, words))
    repeated_df = materialize(
        _find_repeated_shingles(blocks.rows, _common_shingles(doc_sets_df), words)
    )
    blocks.drop()
    distinct_sets_df = doc_sets_df.select("set", "block", "slot").dropDuplicates(
        ["set"]
    )
    by_block = repeated_df.groupBy("block").cogroup(distinct_sets_df.groupBy("block"))
    shared_df = by_block.applyInArrow(
        _group_by_set, "set binary, shingles array<long>, tiers array<byte>"
    )
    return (
        doc_sets_df.groupBy("document", "set").agg(count("*").alias("rows")),
        shared_df,
    )


def _assign_set_ids(blocks_df: DataFrame, words: int) -> DataFrame:
    """Assign each document a set id, returning ``(document, block, slot, set, repeats)``.

    ``repeats`` lists the set's shingles that are frequent in the block, and is populated only on its first document.
    """

    def assign_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in read_blocks(batches):
            sets = _build_block_sets(block, words)
            sorted_hashes = np.sort(sets.shingles)
            lag = _REPEATS_IN_BLOCK - 1
            is_repeat = _is_in(
                sets.shingles,
                pa.array(
                    sorted_hashes[lag:][sorted_hashes[lag:] == sorted_hashes[:-lag]]
                ),
            )
            repeats = to_list_array(
                sets.shingles[is_repeat],
                lengths_to_offsets(is_repeat)[lengths_to_offsets(sets.sizes)],
            )
            is_duplicate_set = (
                np.diff(np.maximum.accumulate(sets.slots), prepend=-1) == 0
            )
            yield pa.record_batch(
                {
                    "document": block.documents,
                    "block": np.full(len(sets.slots), block.number, np.int64),
                    "slot": sets.slots,
                    "set": sets.names.take(sets.slots),
                    "repeats": repeats.take(
                        pa.array(sets.slots, mask=is_duplicate_set)
                    ),
                }
            )

    return blocks_df.mapInArrow(
        assign_ids,
        document_schema(
            blocks_df, "block long, slot int, set binary, repeats array<long>"
        ),
    )


def _common_shingles(doc_sets_df: DataFrame) -> pa.Table:
    """Collect ``(shingle, count)`` for shingles that make up at least ``1 / MAX_COMMON_SHINGLES`` of all repeats.

    This limits the result to ``MAX_COMMON_SHINGLES`` rows.
    """
    repeats_df = doc_sets_df.select(explode("repeats").alias("shingle"))
    return (
        repeats_df.groupBy("shingle")
        .count()
        .filter(col("count") >= repeats_df.count() / MAX_COMMON_SHINGLES)
        .toArrow()
    )


def _find_repeated_shingles(
    blocks_df: DataFrame, common_shingles: pa.Table, words: int
) -> DataFrame:
    """Return all occurrences of repeated shingles as packed ``(block, slots, shingles, tiers)`` rows.

    Shingles are counted in fixed-size buckets. To avoid skew, ``common_shingles`` are partitioned by set id instead
    and use their precomputed counts. The choice of common shingles affects the cost of a join, never its result.
    """
    n_buckets = max(
        shuffle_partitions(blocks_df),
        math.ceil(total_words(blocks_df) / SHINGLES_PER_BUCKET),
    )
    common_broadcast = blocks_df.sparkSession.sparkContext.broadcast(common_shingles)

    def assign_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _bucket_shingles(
                block.number,
                _build_block_sets(block, words),
                common_broadcast.value,
                n_buckets,
            )
            for block in read_blocks(batches)
        )

    def filter_bucket(parcels: pa.Table) -> pa.Table:
        return _drop_singletons(parcels, common_broadcast.value)

    bucketed_df = blocks_df.mapInArrow(
        assign_buckets, "bucket long, block long, slots binary, shingles binary"
    )
    return bucketed_df.groupBy("bucket").applyInArrow(
        filter_bucket, "block long, slots binary, shingles binary, tiers binary"
    )


def _build_block_sets(block: Block, words: int) -> _ShingleSets:
    hashes = ngram_hashes(block.words, block.lengths, words).view(np.int64)
    slot_by_set_id: dict[bytes, int] = {}
    sets, slots = [], []
    for doc_hashes in np.split(hashes, np.cumsum(block.lengths)[:-1]):
        sorted_hashes = np.sort(doc_hashes[min(words, len(doc_hashes)) - 1 :])
        distinct_hashes = sorted_hashes[run_starts(sorted_hashes)]
        set_id = xxhash.xxh3_128_digest(distinct_hashes.tobytes())[:12] + len(
            distinct_hashes
        ).to_bytes(4, "big")
        if set_id not in slot_by_set_id:
            slot_by_set_id[set_id] = len(sets)
            sets.append(distinct_hashes)
        slots.append(slot_by_set_id[set_id])
    sizes = np.array([*map(len, sets)])
    return _ShingleSets(
        pa.array(list(slot_by_set_id)),
        sizes,
        np.concatenate(sets),
        np.array(slots, np.int32),
    )


def _bucket_shingles(
    block: int, sets: _ShingleSets, common_shingles: pa.Table, n_buckets: int
) -> pa.RecordBatch:
    """Hash-partition a block's shingles, returning one row of packed shingles and set indices per bucket."""
    slots = run_indices(sets.sizes)
    is_common = _is_in(sets.shingles, common_shingles["shingle"])
    bucket_ids = hash_range_index(
        np.where(
            is_common, hash_strings(sets.names)[slots], sets.shingles.view(np.uint64)
        ),
        n_buckets,
    )
    order = np.argsort(bucket_ids.astype(np.min_scalar_type(n_buckets)), kind="stable")
    starts = run_starts(bucket_ids[order])
    return pa.record_batch(
        {
            "bucket": bucket_ids[order[starts]],
            "block": np.full(len(starts), block, np.int64),
            "slots": pack_runs(slots[order], [*starts, len(order)]),
            "shingles": pack_runs(sets.shingles[order], [*starts, len(order)]),
        }
    )


def _drop_singletons(parcels: pa.Table, common_shingles: pa.Table) -> pa.Table:
    (shingles, offsets), (slots, _) = unpack_runs(parcels["shingles"]), unpack_runs(
        parcels["slots"], np.int32
    )
    _, inverse_indices, counts = np.unique(
        shingles, return_inverse=True, return_counts=True
    )
    common_counts = common_shingles["count"].take(
        pc.index_in(shingles, common_shingles["shingle"])
    )
    frequencies = pc.coalesce(
        common_counts, pa.array(counts[inverse_indices])
    ).to_numpy()
    is_repeated = frequencies > 1
    columns = {
        "slots": slots,
        "shingles": shingles,
        "tiers": np.log2(frequencies).astype(np.int8),
    }
    offsets = lengths_to_offsets(is_repeated)[offsets]
    packed = {
        name: pack_runs(values[is_repeated], offsets)
        for name, values in columns.items()
    }
    return pa.table({"block": parcels["block"], **packed}).filter(np.diff(offsets) > 0)


def _group_by_set(parcels: pa.Table, wanted: pa.Table) -> pa.Table:
    """Group a block's repeated shingles by set, returning one row for each set in ``wanted``."""
    slots, _ = unpack_runs(parcels["slots"], np.int32)
    order = np.argsort(slots, kind="stable")
    offsets = lengths_to_offsets(
        np.bincount(slots, minlength=wanted["slot"].to_numpy().max(initial=0) + 1)
    )
    columns = {
        name: to_list_array(unpack_runs(parcels[name], dtype)[0][order], offsets).take(
            wanted["slot"]
        )
        for name, dtype in (("shingles", np.int64), ("tiers", np.int8))
    }
    return pa.table({"set": wanted["set"], **columns})


def _is_in(values: np.ndarray, value_set: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.is_in(pa.array(values), value_set).to_numpy(zero_copy_only=False)
