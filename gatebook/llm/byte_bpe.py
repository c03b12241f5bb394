"""Byte-level BPE tokenization of Arrow batches using the ``tokenizers`` library."""

import base64
import json
from collections.abc import Iterator, Mapping
from itertools import chain, pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8
from tokenizers import Tokenizer, models, pre_tokenizers

from gatebook.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    slice_by_size,
    limit_arrow_batch_size,
)
from gatebook.llm.rows import text_or_empty, with_struct_fields

# Standard byte-to-character mapping: printable Latin-1 bytes map to themselves, and the rest to U+0100 onwards.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_UNPRINTABLE = [byte for byte in range(0x100) if byte not in _PRINTABLE]
BYTE_TO_CHAR = {byte: chr(byte) for byte in _PRINTABLE} | {
    byte: chr(0x100 + index) for index, byte in enumerate(_UNPRINTABLE)
}
CHAR_TO_BYTE = {character: byte for byte, character in BYTE_TO_CHAR.items()}

# Possible lead bytes of a whitespace character in UTF-8.
_WHITESPACE_LEAD_BYTES = [*range(0x09, 0x0E), 0x20, 0xC2, 0xE1, 0xE2, 0xE3]
_REPLACEMENT = "\N{REPLACEMENT CHARACTER}".encode()
_SLICE_BYTES = 1 << 20
_WORDS_PER_CALL = 256
_MAX_CACHED_WORDS = 1_000_000
_TOKEN_COLUMNS = "token_ids array<int>, token_starts array<int>, token_ends array<int>"


class ByteBpe(NamedTuple):
    """A byte-level BPE tokenizer with GPT-2 pre-tokenization and no special tokens.

    The lookup tables map each token id to its bytes, the number of characters that start in the token, and whether it
    starts with a UTF-8 continuation byte. The last entry of each table is the fallback for unknown ids.
    """

    tokenizer: Tokenizer
    token_bytes: pa.Array
    characters_begun: np.ndarray
    begins_inside: np.ndarray

    @classmethod
    def from_merges(
        cls, vocabulary: Mapping[str, int], merges: list[tuple[str, str]]
    ) -> "ByteBpe":
        """Build a tokenizer from a ``BYTE_TO_CHAR``-encoded vocabulary and its merges in priority order."""
        if not CHAR_TO_BYTE.keys() <= vocabulary.keys():
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        tokenizer = Tokenizer(models.BPE(dict(vocabulary), merges, ignore_merges=True))
        tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
        bytes_by_id = {
            token_id: bytes(map(CHAR_TO_BYTE.get, token))
            for token, token_id in vocabulary.items()
        }
        token_bytes = [
            bytes_by_id.get(token_id, _REPLACEMENT)
            for token_id in range(max(bytes_by_id) + 2)
        ]
        return cls(
            tokenizer,
            pa.array(token_bytes, pa.large_binary()),
            np.array(
                [
                    sum(not _is_continuation_byte(byte) for byte in token)
                    for token in token_bytes
                ],
                np.int32,
            ),
            np.array(
                [any(map(_is_continuation_byte, token[:1])) for token in token_bytes],
                np.int32,
            ),
        )

    @classmethod
    def from_file(cls, path: str | Path) -> "ByteBpe":
        """Load a ``tokenizers`` JSON file, or a rank file with a base64 token and its rank on each line."""
        if Path(path).suffix == ".json":
            model = json.loads(Tokenizer.from_file(str(path)).to_str())["model"]
            return cls.from_merges(
                model["vocab"], [tuple(pair) for pair in model["merges"]]
            )
        entries = map(bytes.split, Path(path).read_bytes().splitlines())
        return cls.from_ranks(
            {base64.b64decode(token): int(rank) for token, rank in entries}
        )

    @classmethod
    def from_ranks(cls, ranks: Mapping[bytes, int]) -> "ByteBpe":
        """Build a tokenizer that uses each token's rank as both its id and its merge priority."""
        candidate_merges = (
            _last_merge(token, ranks) for token in sorted(ranks, key=ranks.get)
        )
        merges = [
            (_token_to_string(parts[0]), _token_to_string(parts[1]))
            for parts in candidate_merges
            if len(parts) == 2
        ]
        return cls.from_merges(
            {_token_to_string(token): rank for token, rank in ranks.items()}, merges
        )

    def decode(self, token_ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to bytes. Concatenating raw bytes restores characters split across tokens."""
        ids = token_ids.flatten().fill_null(-1).to_numpy()
        unknown_id = len(self.token_bytes) - 1
        tokens = self.token_bytes.take(
            np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id)
        )
        offsets, data = _to_buffers(tokens)
        return _to_binary_array(
            offsets[
                lengths_to_offsets(token_ids.value_lengths().fill_null(0).to_numpy())
            ],
            data,
        )


class Encoder:
    """Batch encoder that tokenizes each distinct word once and assembles texts from cached per-word tokens."""

    def __init__(self, bpe: ByteBpe):
        self._bpe = bpe
        self._token_lengths = pc.binary_length(bpe.token_bytes).to_numpy()
        self._words = pa.array([], pa.large_binary())
        self._tokens = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: pa.Array) -> pa.RecordBatch:
        """Return each text's ``token_ids``, with ``token_starts`` and ``token_ends`` as code point offsets."""
        offsets, data = _to_buffers(texts.cast(pa.large_binary()))
        word_offsets = np.flatnonzero(_word_starts(offsets, data, at_offsets=True))
        words = _to_binary_array(word_offsets, data).dictionary_encode()
        tokens = self._tokens_of(words.dictionary).take(words.indices)
        ids = tokens.values.to_numpy()
        list_offsets = tokens.offsets.to_numpy()[np.searchsorted(word_offsets, offsets)]

        char_counts = self._bpe.characters_begun[ids]
        char_offsets = lengths_to_offsets(char_counts).astype(np.int32)
        ends = char_offsets[1:] - np.repeat(
            char_offsets[list_offsets[:-1]], np.diff(list_offsets)
        )
        columns = {
            "token_ids": ids,
            "token_starts": ends - char_counts - self._bpe.begins_inside[ids],
            "token_ends": ends,
        }
        return pa.record_batch(
            {
                name: to_list_array(values, list_offsets)
                for name, values in columns.items()
            }
        )

    def _tokens_of(self, words: pa.Array) -> pa.ListArray:
        cache_indices = pc.index_in(words, self._words)
        is_new = cache_indices.is_null().to_numpy(zero_copy_only=False)
        new_words = words.filter(is_new)
        tokens = pa.concat_arrays([self._tokens, self._tokenized(new_words)])
        word_tokens = tokens.take(
            np.where(
                is_new,
                len(self._words) + np.cumsum(is_new) - 1,
                cache_indices.fill_null(0),
            )
        )
        if len(tokens) <= _MAX_CACHED_WORDS:
            self._words, self._tokens = (
                pa.concat_arrays([self._words, new_words]),
                tokens,
            )
        return word_tokens

    def _tokenized(self, words: pa.Array) -> pa.ListArray:
        """Tokenize ``words``. To reduce call overhead, concatenate those the pre-tokenizer will split apart again."""
        offsets, data = _to_buffers(words)
        is_chunk_start = ~_word_starts(offsets, data, at_offsets=False)[offsets]
        is_chunk_start[::_WORDS_PER_CALL] = True
        chunks = (
            _to_binary_array(offsets[is_chunk_start], data)
            .cast(pa.large_string())
            .to_pylist()
        )
        encodings = (
            self._bpe.tokenizer.encode_batch_fast([chunk], add_special_tokens=False)[0]
            for chunk in chunks
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.int32
        )
        return to_list_array(
            ids, np.searchsorted(lengths_to_offsets(self._token_lengths[ids]), offsets)
        )


def encode_texts(docs: DataFrame, bpe: ByteBpe, text_col: str = "text") -> DataFrame:
    """Add ``token_ids`` and each token's code point range as ``token_starts`` and ``token_ends`` (exclusive).

    If a character is split across tokens, each of their ranges includes it. Null or empty text produces no tokens.
    Each row is encoded independently and in full, so ids and duplicates have no effect and no shuffle is needed.
    """
    broadcast_bpe = _broadcast_tokenizer(docs.sparkSession, bpe)

    @arrow_udf(_TOKEN_COLUMNS)
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            tokens.to_struct_array()
            for tokens in _encode_batches(batches, ByteBpe(*broadcast_bpe.value))
        )

    return with_struct_fields(docs, encode(text_or_empty(text_col)))


def encode_and_decode(
    docs: DataFrame, bpe: ByteBpe, text_col: str = "text"
) -> DataFrame:
    """Encode as in :func:`encode_texts`, then decode on the same worker so the round trip can be verified.

    Also adds ``packed_ids`` (the ids as little-endian unsigned 32-bit integers) and ``decoded_bytes``.
    """
    broadcast_bpe = _broadcast_tokenizer(docs.sparkSession, bpe)

    @arrow_udf(f"{_TOKEN_COLUMNS}, packed_ids binary, decoded_bytes binary")
    def round_trip(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        worker_bpe = ByteBpe(*broadcast_bpe.value)
        for tokens in _encode_batches(batches, worker_bpe):
            ids = tokens["token_ids"]
            packed_ids = _to_binary_array(
                ids.offsets.to_numpy() * np.int64(4),
                ids.values.to_numpy().astype("<u4"),
            )
            result = tokens.append_column("packed_ids", packed_ids).append_column(
                "decoded_bytes", worker_bpe.decode(ids)
            )
            yield result.to_struct_array()

    return with_struct_fields(docs, round_trip(text_or_empty(text_col)))


def decode_tokens(df: DataFrame, bpe: ByteBpe, ids_col: str = "token_ids") -> DataFrame:
    """Decode token ids, adding ``decoded_bytes`` and its UTF-8 string form, ``decoded_text``.

    An incomplete character, e.g. at a training window boundary, becomes U+FFFD in the text but is preserved in the
    bytes. A null or unknown id becomes U+FFFD in both. A null list is treated as empty.
    """
    broadcast_bpe = _broadcast_tokenizer(df.sparkSession, bpe)

    @arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for token_ids in batches:
            for row_slice in slice_by_size(
                token_ids.value_lengths(), _SLICE_BYTES // 4
            ):
                yield ByteBpe(*broadcast_bpe.value).decode(token_ids[row_slice])

    decoded = df.withColumn("decoded_bytes", decode(ids_col))
    return decoded.withColumn(
        "decoded_text", make_valid_utf8(col("decoded_bytes").cast("string"))
    )


def _broadcast_tokenizer(spark: SparkSession, bpe: ByteBpe) -> Broadcast:
    """Broadcast the tokenizer's fields so each worker loads them once. Their size is bounded by the vocabulary."""
    limit_arrow_batch_size(spark)
    return spark.sparkContext.broadcast(tuple(bpe))


def _encode_batches(
    batches: Iterator[pa.Array], bpe: ByteBpe
) -> Iterator[pa.RecordBatch]:
    encoder = Encoder(bpe)
    return (
        encoder.encode(texts[row_slice])
        for texts in batches
        for row_slice in slice_by_size(pc.binary_length(texts), _SLICE_BYTES)
    )


def _word_starts(offsets: np.ndarray, data: np.ndarray, at_offsets: bool) -> np.ndarray:
    """Return a mask of spaces followed by non-whitespace within a string, plus string boundaries if ``at_offsets``.

    The pre-tokenizer pattern starts a new match at every such space, so splitting there does not change the tokens.
    """
    space_indices = np.flatnonzero(data[:-1] == 0x20)
    is_word_start = np.zeros(len(data) + 1, dtype=bool)
    is_word_start[
        space_indices[~np.isin(data[space_indices + 1], _WHITESPACE_LEAD_BYTES)]
    ] = True
    is_word_start[offsets - 1] = False
    is_word_start[offsets] |= at_offsets
    return is_word_start


def _to_buffers(values: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets (rebased to zero) and the concatenated bytes of ``values``."""
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, values.offset * 8
    )
    return (
        offsets - offsets[0],
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
    )


def _to_binary_array(offsets: np.ndarray, data: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def _last_merge(token: bytes, ranks: Mapping[bytes, int]) -> list[bytes]:
    """Merge the bytes of ``token`` by rank until two parts remain, or more if no merge sequence produces the token."""
    parts = [bytes([byte]) for byte in token]
    while len(parts) > 2:
        candidates = [
            (ranks[a + b], index)
            for index, (a, b) in enumerate(pairwise(parts))
            if a + b in ranks
        ]
        if not candidates:
            break
        _, index = min(candidates)
        parts[index : index + 2] = [parts[index] + parts[index + 1]]
    return parts


def _token_to_string(token: bytes) -> str:
    return "".join(map(BYTE_TO_CHAR.get, token))


def _is_continuation_byte(byte: int) -> bool:
    return byte & 0xC0 == 0x80
