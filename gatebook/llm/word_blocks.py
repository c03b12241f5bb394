"""Block storage of documents as hashed words, used by the operators that count n-grams across the corpus.

One row per word would be several times larger than the text. Instead, each row stores a few megabytes of documents in
packed columns, and a block emits all of its data for a given n-gram partition as a single row.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import monotonically_increasing_id, zeroifnull
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructType

from gatebook.llm.batches import (
    hash_strings,
    to_list_array,
    pack_integers,
    split_words,
    slice_text_batches,
    unpack_integers,
    limit_arrow_batch_size,
)
from gatebook.plans.scratch import ScratchTable


class Block(NamedTuple):
    """An unpacked row of :func:`store_blocks`: its ``documents``, their hashed ``words`` and their word counts."""

    number: int
    documents: pa.Array
    words: np.ndarray
    lengths: np.ndarray


def store_blocks(
    texts: DataFrame, fold_case: Callable[[pa.Array], pa.Array]
) -> ScratchTable:
    """Tokenize ``(document, text)`` rows into blocks, materialized so their ids and contents are stable on retry."""
    limit_arrow_batch_size(texts.sparkSession)

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            words = split_words(fold_case(batch["text"]))
            yield pa.record_batch(
                {
                    "documents": to_list_array(
                        batch["document"], np.array([0, len(batch)])
                    ),
                    "n_words": [len(words.codes)],
                    "vocabulary": [pack_integers(hash_strings(words.vocabulary))],
                    "codes": [pack_integers(words.codes)],
                    "lengths": [pack_integers(words.lengths)],
                }
            )

    schema = (
        StructType()
        .add("documents", ArrayType(texts.schema["document"].dataType))
        .add("n_words", LongType())
    )
    for name in ("vocabulary", "codes", "lengths"):
        schema.add(name, BinaryType())
    return ScratchTable(
        texts.mapInArrow(build_blocks, schema).withColumn(
            "block", monotonically_increasing_id()
        )
    )


def total_words(blocks: DataFrame) -> int:
    """Return the total word count across ``blocks``."""
    return blocks.agg(zeroifnull(F.sum("n_words"))).first()[0]


def document_schema(blocks: DataFrame, extra_columns_ddl: str) -> StructType:
    """Return a schema with a ``document`` column, typed as in ``blocks``, followed by ``extra_columns_ddl``."""
    base_schema = StructType().add(
        "document", blocks.schema["documents"].dataType.elementType
    )
    return StructType([*base_schema, *StructType.fromDDL(extra_columns_ddl)])


def read_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[Block]:
    """Unpack stored blocks, one at a time."""
    for row in (
        batch[index : index + 1] for batch in batches for index in range(len(batch))
    ):
        (packed,) = row.drop_columns("documents").to_pylist()
        words = unpack_integers(packed["vocabulary"], np.uint64)[
            unpack_integers(packed["codes"], np.int32)
        ]
        yield Block(
            packed["block"],
            row["documents"].flatten(),
            words,
            unpack_integers(packed["lengths"], np.int64),
        )


def hash_range_index(hashes: np.ndarray, num_ranges: int) -> np.ndarray:
    """Map each unsigned hash to the index of one of ``num_ranges`` equal-width ranges."""
    return ((hashes >> np.uint64(32)) * np.uint64(num_ranges) >> np.uint64(32)).astype(
        np.int64
    )


def pack_runs(values: np.ndarray, offsets: Iterable[int]) -> pa.Array:
    """Split ``values`` at ``offsets`` and pack each run into a separate binary value."""
    return pa.array(
        [pack_integers(values[start:end]) for start, end in pairwise(offsets)],
        pa.binary(),
    )


def unpack_runs(
    column: pa.ChunkedArray, dtype: type = np.int64
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets packed by :func:`pack_runs`."""
    runs = [
        np.empty(0, dtype),
        *(unpack_integers(packed, dtype) for packed in column.to_pylist()),
    ]
    return np.concatenate(runs), np.cumsum([*map(len, runs)])
