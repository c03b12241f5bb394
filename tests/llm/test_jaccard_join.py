import random
from fractions import Fraction
from itertools import combinations

import pytest

from gatebook.llm import jaccard_join, shingles
from gatebook.llm.jaccard_join import mark_near_duplicates
from tests.builders import values
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    collect_by_doc_id,
    generate_words,
    split_words,
)


def reference_jaccard_join(
    texts: list[str | None], threshold: Fraction, shingle_size: int
) -> list[tuple[int, int]]:
    sets = []
    for text in texts:
        words = [word.encode().lower() for word in split_words(text)]
        sets.append(
            {
                tuple(words[i : i + shingle_size])
                for i in range(max(len(words) - shingle_size + 1, bool(words)))
            }
        )
    labels = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if sets[a] and (overlap := len(sets[a] & sets[b])) >= threshold * (
            len(sets[a]) + len(sets[b]) - overlap
        ):
            low, high = sorted((labels[a], labels[b]))
            labels = [low if label == high else label for label in labels]
    return list(zip(map(len, sets), labels))


def apply_random_edits(
    words: list[str], rng: random.Random, num_edits: int
) -> list[str]:
    words = list(words)
    for _ in range(num_edits):
        start = rng.randrange(len(words))
        words[start : start + rng.randrange(3)] = [
            f"x{rng.randrange(10**6)}"
        ] * rng.randrange(2)
    return words


@pytest.fixture
def pairs_seen(monkeypatch) -> dict[str, int]:
    """Count the candidate pairs that reach the filters for the additional orderings, and that reach verification."""
    counts = {"_passing_all_orders": 0, "_verified": 0}

    def make_spy(name: str, func):
        def wrapper(pairs, *args):
            counts[name] += pairs.count()
            return func(pairs, *args)

        return wrapper

    for name in counts:
        monkeypatch.setattr(
            jaccard_join, name, make_spy(name, getattr(jaccard_join, name))
        )
    return counts


def test_edit_chains_boilerplate_and_edge_cases_match_brute_force(spark):
    rng = random.Random(4)
    boilerplate = generate_words(99, 40)
    versions = [
        generate_words(seed, rng.randrange(20, 150)) + boilerplate * (seed % 2)
        for seed in range(25)
    ]
    for _ in range(200):
        versions.append(apply_random_edits(rng.choice(versions), rng, rng.randrange(6)))
    long_doc = generate_words(5, 100_000)
    # A Jaccard similarity of 6/8 is exactly at the threshold, and 14/19 is just below it.
    boundary_docs = [
        generate_words(70, 10),
        generate_words(70, 12),
        generate_words(71, 18),
        generate_words(71, 23),
    ]
    texts = [
        *map(
            " ".join,
            [*boundary_docs, *versions, long_doc, long_doc[:76_000], long_doc[26_000:]],
        ),
        *EDGE_CASE_TEXTS,
    ]
    actual = collect_by_doc_id(
        mark_near_duplicates(documents(spark, texts)), "n_shingles", "component_id"
    )
    assert actual[:4] == [(6, 0), (8, 0), (14, 2), (19, 3)]
    assert actual == reference_jaccard_join(texts, Fraction(3, 4), 5)


@pytest.mark.parametrize("common", [3, 1000])
def test_additional_orderings_prune_candidates_without_losing_matches(
    spark, monkeypatch, pairs_seen, common
):
    monkeypatch.setattr(shingles, "MAX_COMMON_SHINGLES", common)
    texts = [
        " ".join(generate_words(seed, 4 + seed % 12, vocabulary=30))
        for seed in range(300)
    ]
    marked_df = mark_near_duplicates(
        documents(spark, texts), threshold=0.6, shingle_words=1
    )
    assert collect_by_doc_id(
        marked_df, "n_shingles", "component_id"
    ) == reference_jaccard_join(texts, Fraction(3, 5), 1)
    assert pairs_seen["_verified"] < pairs_seen["_passing_all_orders"]


def test_large_near_duplicate_group_generates_few_candidate_pairs(spark, pairs_seen):
    rng = random.Random(6)
    original = generate_words(6, 200)
    texts = [" ".join(apply_random_edits(original, rng, 2)) for _ in range(3000)]
    assert set(
        values(
            mark_near_duplicates(documents(spark, texts)),
            "component_id",
            "component_size",
        )
    ) == {(0, 3000)}
    assert pairs_seen["_passing_all_orders"] < 30 * len(texts)


def test_keeps_one_row_per_group(spark):
    docs = documents(
        spark, ["a b", "a b", "A B", "other", None, ""], ids=[5, 5, None, 5, 8, 9]
    )
    assert values(
        mark_near_duplicates(docs), "doc_id", "text", "component_id", "kept"
    ) == [
        (None, "A B", 5, False),
        (5, "a b", 5, False),
        (5, "a b", 5, True),
        (5, "other", 5, True),
        (8, None, 8, True),
        (9, "", 9, True),
    ]
