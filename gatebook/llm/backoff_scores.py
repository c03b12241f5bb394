"""Document scoring with a stupid-backoff n-gram model (Brants et al., 2007), using aggregations and joins.

For each order, documents are exploded into n-grams and aggregated into a hash-partitioned count table, which is
joined back to the n-grams. Word scores are then summed per document. No table is broadcast.

Documents are processed in blocks (see :mod:`gatebook.llm.word_blocks`). N-grams are deduplicated within each block
before the join, which prevents frequent words from becoming hot keys.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, try_divide

from gatebook.llm.batches import (
    to_list_array,
    ngram_hashes,
    run_indices,
    positions_within_runs,
    run_starts,
)
from gatebook.llm.rows import (
    join_results,
    document_key,
    require_positive,
    shuffle_partitions,
    text_or_empty,
)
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
from gatebook.plans.frames import union_all
from gatebook.plans.scratch import materialize, materialize_result

NGRAMS_PER_PARTITION = 1_000_000


def score_documents(
    docs: DataFrame,
    corpus: DataFrame | None = None,
    order: int = 3,
    backoff: float = 0.4,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Score each document using n-gram counts from ``corpus``, or from all other rows of ``docs`` by default.

    Adds ``n_words``, ``log10_score`` (summed over words), ``perplexity`` and ``matches``, a histogram of words by the
    length of their longest matching n-gram, from 0 to ``order``.

    A word's score is ``count(n-gram) / count(context)`` for the longest matching n-gram ending at that word, times
    ``backoff`` for each context word dropped. With no context, the score is ``(count + 1) / (corpus word count + 1)``.
    Words are split on whitespace, lowercased and compared by 64-bit hash.

    Text with no words has a score of 0 and a null perplexity. A document's own counts are excluded (leave-one-out),
    since every n-gram would otherwise match. Copies of the document, including duplicate rows, still count.
    """
    require_positive(order=order, backoff=backoff)
    key = document_key(id_col, text_col)

    def build_blocks(df: DataFrame) -> DataFrame:
        return store_blocks(
            df.select(key.alias("document"), text_or_empty(text_col).alias("text")),
            pc.utf8_lower,
        ).rows

    def compute_scores() -> DataFrame:
        doc_blocks = build_blocks(docs)
        corpus_blocks = doc_blocks if corpus is None else build_blocks(corpus)
        num_doc_words = total_words(doc_blocks)
        num_corpus_words = total_words(corpus_blocks)
        partitions = max(
            shuffle_partitions(docs),
            math.ceil(max(num_doc_words, num_corpus_words) / NGRAMS_PER_PARTITION),
        )
        joined_counts = []
        for n in range(order, 0, -1):
            ngrams = _partition_ngrams(doc_blocks, n, partitions)
            if corpus is None:
                # An n-gram that occurs only once cannot match another document, so it can be pruned.
                count_table = _build_count_table(ngrams, least=2)
            else:
                count_table = _build_count_table(
                    _partition_ngrams(corpus_blocks, n, partitions), least=1
                )
            joined_counts.append(
                materialize(
                    _join_ngram_counts(ngrams, count_table).withColumn("order", lit(n))
                )
            )
        scores = _aggregate_document_scores(
            doc_blocks,
            union_all(joined_counts),
            order,
            backoff,
            num_corpus_words,
            leave_out=corpus is None,
        )
        perplexity = F.pow(10, -try_divide("log10_score", "n_words"))
        return scores.dropDuplicates(["document"]).withColumn("perplexity", perplexity)

    return join_results(
        docs, key, materialize_result(docs.sparkSession, compute_scores)
    )


def _extract_ngrams(block: Block, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the block's n-gram hashes for ``order`` and a mask of the words that end a complete n-gram."""
    is_complete = positions_within_runs(block.lengths) >= order - 1
    return ngram_hashes(block.words, block.lengths, order)[is_complete], is_complete


def _partition_ngrams(blocks: DataFrame, order: int, partitions: int) -> DataFrame:
    """Return ``(partition, block, ngrams, counts)``, partitioned by hash range so a block's n-grams stay sorted."""

    def explode_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in read_blocks(batches):
            ngrams, counts = np.unique(
                _extract_ngrams(block, order)[0], return_counts=True
            )
            partition_ids = hash_range_index(ngrams, partitions)
            starts = run_starts(partition_ids)
            yield pa.record_batch(
                {
                    "partition": partition_ids[starts],
                    "block": np.full(len(starts), block.number, np.int64),
                    "ngrams": pack_runs(ngrams, [*starts, len(ngrams)]),
                    "counts": pack_runs(counts, [*starts, len(ngrams)]),
                }
            )

    return blocks.mapInArrow(
        explode_ngrams, "partition long, block long, ngrams binary, counts binary"
    )


def _build_count_table(block_ngrams: DataFrame, least: int) -> DataFrame:
    """Return ``(partition, ngram, count)`` for n-grams with a count of ``least`` or more."""

    def sum_counts(group: pa.Table) -> pa.Table:
        ngrams = unpack_runs(group["ngrams"])[0]
        sort_indices = np.argsort(ngrams)
        starts = run_starts(ngrams[sort_indices])
        counts = np.add.reduceat(unpack_runs(group["counts"])[0][sort_indices], starts)
        partition_ids = np.full(len(starts), group["partition"][0].as_py(), np.int64)
        count_table = pa.table(
            {
                "partition": partition_ids,
                "ngram": ngrams[sort_indices[starts]],
                "count": counts,
            }
        )
        return count_table.filter(counts >= least)

    return block_ngrams.groupBy("partition").applyInArrow(
        sum_counts, "partition long, ngram long, count long"
    )


def _join_ngram_counts(block_ngrams: DataFrame, count_table: DataFrame) -> DataFrame:
    """Left-join n-grams to ``count_table`` and return ``(partition, block, counts)``, with 0 where unmatched."""

    def join_partition(group: pa.Table, lookup: pa.Table) -> pa.Table:
        ngrams, offsets = unpack_runs(group["ngrams"])
        counts = (
            lookup["count"]
            .take(pc.index_in(ngrams, lookup["ngram"]))
            .fill_null(0)
            .to_numpy()
        )
        return group.select(["partition", "block"]).append_column(
            "counts", pack_runs(counts, offsets)
        )

    cogrouped = block_ngrams.groupBy("partition").cogroup(
        count_table.groupBy("partition")
    )
    return cogrouped.applyInArrow(
        join_partition, "partition long, block long, counts binary"
    )


def _aggregate_document_scores(
    blocks: DataFrame,
    ngram_counts: DataFrame,
    order: int,
    backoff: float,
    total: int,
    leave_out: bool,
) -> DataFrame:
    """Compute ``(document, n_words, log10_score, matches)`` from each block and its ``ngram_counts``."""

    def score_block(group: pa.Table, block_counts: pa.Table) -> pa.Table:
        (block,) = read_blocks(group.to_batches())
        block_counts = block_counts.sort_by("partition")
        counts_by_order = (
            _ngram_counts_per_word(
                block,
                n,
                block_counts.filter(pc.equal(block_counts["order"], n))["counts"],
                leave_out,
            )
            for n in range(1, order + 1)
        )
        doc_indices = run_indices(block.lengths)
        num_docs = len(block.lengths)
        scores, match_lengths = _word_scores(
            counts_by_order, total - block.lengths[doc_indices] * leave_out
        )
        scores += (
            np.minimum(positions_within_runs(block.lengths) + 1, order)
            - np.maximum(match_lengths, 1)
        ) * math.log10(backoff)
        matches = np.bincount(
            doc_indices * (order + 1) + match_lengths, minlength=num_docs * (order + 1)
        )
        return pa.table(
            {
                "document": block.documents,
                "n_words": block.lengths,
                "log10_score": np.bincount(doc_indices, scores, num_docs).astype(
                    np.float64
                ),
                "matches": to_list_array(
                    matches, np.arange(num_docs + 1) * (order + 1)
                ),
            }
        )

    schema = document_schema(
        blocks, "n_words long, log10_score double, matches array<long>"
    )
    return (
        blocks.groupBy("block")
        .cogroup(ngram_counts.groupBy("block"))
        .applyInArrow(score_block, schema)
    )


def _ngram_counts_per_word(
    block: Block, order: int, packed_counts: pa.ChunkedArray, leave_out: bool
) -> np.ndarray:
    """Return the corpus count of the n-gram ending at each word, excluding its own document if ``leave_out``."""
    ngrams, is_complete = _extract_ngrams(block, order)
    unique_ngrams, ngram_indices = np.unique(ngrams, return_inverse=True)
    counts = np.zeros(len(is_complete), np.int64)
    counts[is_complete] = unpack_runs(packed_counts)[0][ngram_indices]
    if leave_out:
        doc_ngram_keys = (
            run_indices(block.lengths)[is_complete] * np.int64(len(unique_ngrams))
            + ngram_indices
        )
        _, key_indices, in_doc_counts = np.unique(
            doc_ngram_keys, return_inverse=True, return_counts=True
        )
        counts[is_complete] -= in_doc_counts[key_indices]
    return np.maximum(counts, 0)


def _word_scores(
    counts_by_order: Iterator[np.ndarray], num_corpus_words: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the log10 relative frequency and the length of each word's longest matching n-gram."""
    lower_order_counts = next(counts_by_order)
    frequencies = (lower_order_counts + 1) / (num_corpus_words + 1)
    match_lengths = (lower_order_counts > 0).astype(np.int32)
    for n, counts in enumerate(counts_by_order, start=2):
        matched = np.flatnonzero((counts[1:] > 0) & (lower_order_counts[:-1] > 0)) + 1
        frequencies[matched], match_lengths[matched] = (
            counts[matched] / lower_order_counts[matched - 1],
            n,
        )
        lower_order_counts = counts
    return np.log10(frequencies), match_lengths
