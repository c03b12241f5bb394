"""Vectorised helpers for processing Arrow batches in Spark tasks."""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import SparkSession

# Bytes of text a task processes at a time. Its memory use is a small multiple of this or of its longest text.
SLICE_BYTES = 4 << 20

_MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


class Words(NamedTuple):
    """Dictionary-encoded words in text order. ``codes`` index ``vocabulary``; text ``i`` has ``lengths[i]`` words."""

    vocabulary: pa.Array
    codes: np.ndarray
    lengths: np.ndarray


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to ``SLICE_BYTES``, unless the session already sets a limit.

    Each batch is buffered several times off-heap, so Spark's 64 MB default can run a small executor out of memory.
    """
    spark.conf.set(
        _MAX_BATCH_BYTES_KEY, spark.conf.get(_MAX_BATCH_BYTES_KEY, str(SLICE_BYTES))
    )


def slice_by_size(sizes: pa.Array, target_size: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of rows whose ``sizes`` sum to roughly ``target_size``. Rows are never split or dropped."""
    starts = lengths_to_offsets(sizes.fill_null(0).to_numpy())[:-1]
    return (
        slice(start, stop)
        for start, stop in pairwise([*run_starts(starts // target_size), len(starts)])
    )


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split ``batches`` into slices with roughly ``target_bytes`` bytes in the ``text`` column."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_by_size(pc.binary_length(batch["text"]), target_bytes)
    )


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal rows."""
    is_run_start = np.ones(len(columns[0]), dtype=bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_run_start)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the run index of each element, given the lengths of consecutive runs."""
    return np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)


def positions_within_runs(lengths: np.ndarray) -> np.ndarray:
    """Return each element's position within its run, given the lengths of consecutive runs."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def split_words(texts: pa.Array) -> Words:
    """Split ``texts`` on ASCII whitespace."""
    split_texts = pc.ascii_split_whitespace(texts.fill_null(""))
    flattened = split_texts.flatten()
    is_word = pc.binary_length(flattened).to_numpy() > 0
    words = flattened.filter(is_word).dictionary_encode()
    lengths = np.diff(lengths_to_offsets(is_word)[split_texts.offsets.to_numpy()])
    return Words(words.dictionary, words.indices.to_numpy(), lengths)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is stable across processes."""
    encoded = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def ngram_hashes(
    word_hashes: np.ndarray, lengths: np.ndarray, order: int
) -> np.ndarray:
    """Return a 64-bit hash of the ``order``-gram ending at each word. N-grams are truncated at the start of a text."""
    text_starts = lengths_to_offsets(lengths)[:-1][lengths > 0]
    hashes = word_hashes
    for _ in range(order - 1):
        context = np.roll(hashes, 1)
        context[text_starts] = 0
        context *= np.uint64(0x9E3779B97F4A7C15)
        context ^= context >> np.uint64(29)
        hashes = context + word_hashes
    return hashes


def pack_integers(values: np.ndarray) -> bytes:
    """Compress integers for a shuffle. Bytes are grouped by significance, so small or sorted values compress well."""
    byte_planes = values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()
    return compress(byte_planes)


def unpack_integers(packed: bytes, dtype: type) -> np.ndarray:
    """Decode the output of :func:`pack_integers` into an array of ``dtype``."""
    byte_planes = np.frombuffer(decompress(packed), np.uint8).reshape(
        np.dtype(dtype).itemsize, -1
    )
    return np.stack(byte_planes, axis=1).view(dtype).ravel()


def compress(data: bytes) -> bytes:
    """Compress ``data`` with Zstandard, which saves about 50% on text versus 25% for Spark's default shuffle codec."""
    return len(data).to_bytes(4, "little") + pa.compress(data, "zstd", asbytes=True)


def decompress(data: bytes) -> bytes:
    """Decompress the output of :func:`compress`."""
    return pa.decompress(
        data[4:], int.from_bytes(data[:4], "little"), "zstd", asbytes=True
    )
