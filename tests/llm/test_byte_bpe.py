import base64
import os
import random
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from tokenizers import Tokenizer

from gatebook.llm.byte_bpe import ByteBpe, Encoder, decode_tokens, encode_texts
from gatebook.llm.queries import VOCABULARY_FILE
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    collect_by_doc_id,
    generate_words,
)

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
TEXT_FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0 　'.1é日本\U0001f600́—",
    " ",
    " ",
    "  ",
    "'s",
    "'ll",
    "the",
    "<|endoftext|>",
]


def vocabulary(name: str = VOCABULARY_FILE) -> Path:
    return Path(os.environ["TOKENIZER_DIR"]) / name


def build_reference_encoder() -> tiktoken.Encoding:
    entries = map(bytes.split, vocabulary().read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def generate_random_texts(count: int) -> list[str]:
    rng = random.Random(7)
    return [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(12))) for _ in range(count)
    ]


def encode_in_batches(texts: list[str], bpe: ByteBpe) -> list[list[int]]:
    """Encode ``texts`` in batches with one encoder, so later batches exercise words it has already seen."""
    encoder = Encoder(bpe)
    batches = (pa.array(texts[i : i + 5000]) for i in range(0, len(texts), 5000))
    return [
        ids
        for batch in batches
        for ids in encoder.encode(batch)["token_ids"].to_pylist()
    ]


@pytest.fixture(scope="module")
def bpe() -> ByteBpe:
    return ByteBpe.from_file(vocabulary())


def test_token_ids_match_tiktoken(bpe):
    encoder = build_reference_encoder()
    rng = random.Random(8)
    texts = generate_random_texts(20_000)
    texts += [
        encoder.decode(rng.choices(range(50_256), k=6)).replace(" ", "")
        for _ in range(30_000)
    ]
    texts += [
        fragment * count
        for fragment in ("a", "-", " ", "ha", "0", "!", "\n", "ㅋ")
        for count in range(70)
    ]
    ids = encode_in_batches(texts, bpe)
    assert [
        text
        for text, actual in zip(texts, ids)
        if actual != encoder.encode_ordinary(text)
    ] == []


def test_pretokenization_matches_split_pattern_across_unicode(bpe):
    encoder = build_reference_encoder()
    characters = [
        chr(code_point)
        for code_point in range(0x34000)
        if not 0xD800 <= code_point < 0xE000
    ]
    texts = [
        "".join(f"{char}'s " for char in characters[i : i + 16])
        for i in range(0, len(characters), 16)
    ]
    ids = encode_in_batches(texts, bpe)
    assert [
        text
        for text, actual in zip(texts, ids)
        if actual != encoder.encode_ordinary(text)
    ] == []


def test_token_ids_and_offsets_match_huggingface_tokenizer():
    path = vocabulary("byte_bpe_50k.json")
    texts = generate_random_texts(3000)
    tokenizer = Tokenizer.from_file(str(path))
    tokenizer.encode_special_tokens, tokenizer.post_processor = True, None
    encodings = Encoder(ByteBpe.from_file(path)).encode(pa.array(texts)).to_pylist()
    for actual, expected in zip(encodings, map(tokenizer.encode, texts)):
        assert actual["token_ids"] == expected.ids
        assert (
            list(zip(actual["token_starts"], actual["token_ends"])) == expected.offsets
        )


def test_edge_case_and_long_texts_round_trip(spark, bpe):
    texts = [
        *EDGE_CASE_TEXTS,
        *generate_random_texts(200),
        " ".join(generate_words(9, 1_000_000)),
        "x" * 200_000,
    ]
    decoded_df = decode_tokens(encode_texts(documents(spark, texts), bpe), bpe)
    assert collect_by_doc_id(
        decoded_df.select("doc_id", "decoded_text"), "decoded_text"
    ) == [text or "" for text in texts]


def test_truncated_utf8_and_unknown_ids_decode_to_replacement_character(spark, bpe):
    (ids,) = encode_in_batches(["a\U00013000"], bpe)
    id_lists = [ids, ids[:-1], [ids[0], None, -1, 10**6], None, []]
    decoded_df = decode_tokens(
        spark.createDataFrame(
            list(enumerate(id_lists)), "doc_id long, token_ids array<int>"
        ),
        bpe,
    )
    assert collect_by_doc_id(decoded_df, "decoded_text") == [
        "a\U00013000",
        "a�",
        "a���",
        "",
        "",
    ]
    assert "a\U00013000".encode().startswith(
        collect_by_doc_id(decoded_df, "decoded_bytes")[1]
    )


def test_trailing_spaces_merge_regardless_of_next_text():
    bpe = ByteBpe.from_ranks(
        {bytes([byte]): byte for byte in range(256)} | {b"  ": 256}
    )
    assert encode_in_batches(["a  ", "b", "a  b", " ", "  ", ""], bpe) == [
        [97, 256],
        [98],
        [97, 32, 32, 98],
        [32],
        [256],
        [],
    ]


def test_vocabulary_must_cover_every_byte():
    with pytest.raises(ValueError, match="256 bytes"):
        ByteBpe.from_ranks({b"a": 0})
