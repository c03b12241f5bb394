"""Tests for person matching when many accounts share a name or contact details. All data is synthetic."""

import random
import re
import string
from collections import defaultdict
from itertools import combinations

import pytest

from gatebook.models import people
from gatebook.queries import feedback
from tests.builders import make_df, user, values, write_tables


def generate_same_name_users(groups: int, size: int) -> list[dict]:
    """Generate ten matching account pairs (``n``, ``n + 10``), then groups of unrelated users sharing a full name."""
    rng = random.Random(7)

    def random_string(alphabet: str = string.ascii_lowercase) -> str:
        return "".join(rng.choices(alphabet, k=9))

    first_names, last_names = (
        [random_string() for _ in range(count)] for count in (groups // 5, 5)
    )
    names = [
        dict(first_name=first, last_name=last)
        for first in first_names
        for last in last_names
    ]
    unrelated_users = [
        dict(name, phone_number=random_string(string.digits), address=random_string())
        for name in names * size
    ]
    persons = [
        dict(
            first_name=random_string(),
            last_name=random_string(),
            phone_number=random_string(string.digits),
        )
        for _ in range(10)
    ]
    duplicate_users = [dict(person, address=random_string()) for person in persons * 2]
    return [user(n, **row) for n, row in enumerate(duplicate_users + unrelated_users)]


@pytest.fixture
def stored_rows(monkeypatch) -> list[int]:
    counts = []
    original_materialize = people.materialize

    def materialize_spy(df):
        materialized_df = original_materialize(df)
        counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(people, "materialize", materialize_spy)
    return counts


def test_match_quality_does_not_materialize_all_same_name_pairs(
    spark, tmp_path, stored_rows
):
    users = generate_same_name_users(groups=20, size=60)
    reviews = [
        dict(review_id=n, user_a=n, user_b=n + 10, same_person=True) for n in range(10)
    ]
    quality = feedback.person_match_quality(
        spark, write_tables(tmp_path, users=users, person_reviews=reviews)
    )
    assert values(quality.filter("threshold = 0.1"), "right_matches") == [10]
    assert sum(stored_rows) < 6 * len(users)


def generate_deletion_variants(text: str | None, max_edits: int) -> set[str]:
    lengths = range(max(len(text) - max_edits, 0), len(text) + 1) if text else []
    return {
        "".join(chars) for length in lengths for chars in combinations(text, length)
    }


def reference_candidate_pairs(
    users: list[dict], block_key_fn, *sub_block_key_fns
) -> set[tuple]:
    blocks, pairs = defaultdict(list), set()
    for row in users:
        for key in block_key_fn(row):
            blocks[key].append(row)
    for block in blocks.values():
        if sub_block_key_fns and len(block) > people.MAX_BLOCK:
            pairs |= reference_candidate_pairs(block, *sub_block_key_fns)
        else:
            pairs |= set(combinations((row["user_id"] for row in block), 2))
    return pairs


def test_candidate_pairs_from_overlapping_and_split_blocks_are_scored_once(spark):
    rng = random.Random(8)

    def sample_with_typos(*texts: str) -> str:
        text = rng.choice(texts)
        while rng.random() < 0.5:
            index = rng.randrange(len(text))
            text = text[:index] + rng.choice("789") + text[index + rng.randrange(2) :]
        return text

    def generate_profile() -> tuple:
        contacts = sample_with_typos(
            "5550100", "5553344", "5556262"
        ), sample_with_typos("elm 1", "oak 22", "yew 33")
        names = sample_with_typos("anna", "hanna", "olof"), sample_with_typos(
            "berg", "lund"
        )
        return *names, *(
            contact if rng.random() < 0.9 else None for contact in contacts
        )

    contact_fields = ("phone_number", "address")
    distinct_profiles = dict.fromkeys(generate_profile() for _ in range(3000))
    users = [
        user(n, **dict(zip(people.NAME_FIELDS + contact_fields, row)))
        for n, row in enumerate(distinct_profiles)
    ]
    contact_pairs = reference_candidate_pairs(
        users,
        lambda row: [(field, row[field]) for field in contact_fields if row[field]],
        lambda row: generate_deletion_variants(row["first_name"], 2),
        lambda row: generate_deletion_variants(row["last_name"], 2),
    )
    name_pairs = reference_candidate_pairs(
        users,
        lambda row: generate_deletion_variants(
            f"{row['first_name']} {row['last_name']}", 1
        ),
        lambda row: generate_deletion_variants(row["phone_number"], 1)
        | generate_deletion_variants(row["address"], 1),
    )
    scored_pairs = people.fuzzy_person_matching(
        make_df(spark, "users", users), min_probability=0
    )
    assert values(scored_pairs, "user_a", "user_b") == sorted(
        contact_pairs | name_pairs
    )


def test_common_name_block_is_split_once_not_per_deletion_variant(spark, stored_rows):
    users = generate_same_name_users(groups=10, size=100)
    actual = values(
        people.fuzzy_person_matching(make_df(spark, "users", users)), "user_a", "user_b"
    )
    assert actual == [(n, n + 10) for n in range(10)]
    assert sum(stored_rows) < 6 * len(users)


def test_clustering_does_not_materialize_all_same_name_pairs(spark, stored_rows):
    users = generate_same_name_users(groups=20, size=60)
    clusters = values(
        people.fuzzy_person_clusters(make_df(spark, "users", users)),
        "user_id",
        "cluster_id",
    )
    assert clusters == [(n + offset, n) for offset in (0, 10) for n in range(10)]
    assert sum(stored_rows) < 6 * len(users)


@pytest.fixture
def shuffled_rows(monkeypatch, capsys) -> list[float]:
    """Record the row count of each shuffle stage in the final plans of the materialized DataFrames."""
    counts = []
    original_materialize = people.materialize

    def materialize_spy(df):
        df.collect()
        df.explain("formatted")
        counts.extend(
            map(
                float,
                re.findall(
                    r"ShuffleQueryStage.*rowCount=([\d.E+]+)", capsys.readouterr().out
                ),
            )
        )
        return original_materialize(df)

    monkeypatch.setattr(people, "materialize", materialize_spy)
    return counts


def test_splitting_large_block_does_not_shuffle_a_row_per_deletion_variant(
    spark, shuffled_rows
):
    users = generate_same_name_users(groups=10, size=100)
    users.append({**users[-1], "user_id": 1020, "address": "elm 1"})
    actual = values(
        people.fuzzy_person_matching(make_df(spark, "users", users), min_probability=0),
        "user_a",
        "user_b",
    )
    assert actual == [*((n, n + 10) for n in range(10)), (1019, 1020)]
    assert len(users) <= max(shuffled_rows) <= len(people.CONTACT_FIELDS) * len(users)


def test_block_split_across_tasks_has_no_missing_or_duplicate_pairs(spark, monkeypatch):
    rng = random.Random(9)
    names = dict.fromkeys(
        tuple("".join(rng.choices("abcd", k=5)) for _ in people.NAME_FIELDS)
        for _ in range(600)
    )
    users = [
        user(n, **dict(zip(people.NAME_FIELDS, name)), phone_number="5550100")
        for n, name in enumerate(names)
    ]
    phone_pairs = reference_candidate_pairs(
        users,
        lambda row: generate_deletion_variants(row["first_name"], 2),
        lambda row: generate_deletion_variants(row["last_name"], 2),
    )
    monkeypatch.setattr(people, "RECORDS_PER_SPLIT", 50)
    scored_pairs = people.fuzzy_person_matching(
        make_df(spark, "users", users), min_probability=0
    )
    assert values(scored_pairs, "user_a", "user_b") == sorted(phone_pairs)


def test_non_matching_blocks_are_not_compared_again_for_scoring(spark, monkeypatch):
    pair_counts = []
    original_compare = people._compared
    monkeypatch.setattr(
        people,
        "_compared",
        lambda pairs, rest: pair_counts.append(pairs.count())
        or original_compare(pairs, rest),
    )
    matches = people.fuzzy_person_matching(
        make_df(spark, "users", generate_same_name_users(groups=20, size=60))
    )
    assert values(matches, "user_a", "user_b") == [(n, n + 10) for n in range(10)]
    training_pair_count, *_, scoring_pair_count = pair_counts
    assert training_pair_count >= 20 * 60 * 59 / 2 and scoring_pair_count == 10
