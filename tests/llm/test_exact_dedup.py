import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64

from gatebook.llm.exact_dedup import mark_exact_duplicates
from tests.builders import values
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    collect_by_doc_id,
    generate_words,
    split_words,
)


def reference_exact_dedup(texts: list[str | None]) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text in enumerate(texts):
        groups["".join(split_words(text))].append((-len(text or ""), doc_id))
    doc_groups = [groups["".join(split_words(text))] for text in texts]
    return [
        (min(group)[1], len(group), min(group)[1] == doc_id)
        for doc_id, group in enumerate(doc_groups)
    ]


def run_exact_dedup(spark, texts: list[str | None], block_bytes: int) -> list[tuple]:
    return collect_by_doc_id(
        mark_exact_duplicates(documents(spark, texts), block_bytes),
        "keep_id",
        "group_size",
        "kept",
    )


@pytest.mark.parametrize("hashes_collide", [False, True])
def test_distinguishes_texts_with_shared_blocks(spark, monkeypatch, hashes_collide):
    if hashes_collide:
        original_xxhash64 = xxhash64
        monkeypatch.setattr(
            F, "xxhash64", lambda *columns: original_xxhash64(*columns) % 2
        )
    rng = random.Random(2)
    texts = [
        "".join(rng.choices(["ab", "ba", "a", " ", "é"], k=rng.randrange(7)))
        for _ in range(400)
    ]
    assert run_exact_dedup(
        spark, texts + EDGE_CASE_TEXTS, block_bytes=2
    ) == reference_exact_dedup(texts + EDGE_CASE_TEXTS)


def test_distinguishes_long_texts_differing_in_last_byte(spark):
    text = " ".join(generate_words(3, 200_000))
    texts = [text + "a", text + "b", text + "\n a", *["a third of all rows"] * 300]
    assert run_exact_dedup(spark, texts, block_bytes=1 << 18) == reference_exact_dedup(
        texts
    )


def test_keeps_one_row_per_group_with_duplicate_and_null_ids(spark):
    docs = documents(
        spark, ["a b", "a b", "b a", "a\tb", "c", "c"], ids=[5, 5, 5, None, None, None]
    )
    assert values(
        mark_exact_duplicates(docs), "text", "keep_id", "group_size", "kept"
    ) == [
        ("a\tb", 5, 3, False),
        ("a b", 5, 3, False),
        ("a b", 5, 3, True),
        ("b a", 5, 1, True),
        ("c", None, 2, False),
        ("c", None, 2, True),
    ]
