import random
from collections import Counter

import pytest

from gatebook.llm.mixing import Recipe, apply_mix, plan_mix, sainte_lague
from tests.builders import collect_records, values
from tests.llm.corpora import generate_words, split_words

SCHEMA = "doc_id long, text string, source string"


def reference_apportionment(votes: list[int], seats: int) -> list[int]:
    quotas = [0] * len(votes)
    for _ in range(seats if any(votes) else 0):
        quotas[
            max(
                range(len(votes)),
                key=lambda party: (votes[party] / (2 * quotas[party] + 1), -party),
            )
        ] += 1
    return quotas


def generate_corpus(words_by_source: dict[str | None, int]) -> list[tuple]:
    specs = [
        (source, size)
        for source, words in words_by_source.items()
        for size in (10, 40, 150) * (words // 200)
    ]
    return [
        (doc_id, " ".join(generate_words(doc_id, size)), source)
        for doc_id, (source, size) in enumerate(specs)
    ]


def test_sainte_lague_matches_sequential_reference(spark):
    rng = random.Random(10)
    cases = [
        ([53, 24, 23], 7),
        ([5, 5, 5, 5], 6),
        ([0, 0], 3),
        ([1000, *[1] * 40], 600),
        ([3, 1], 0),
    ]
    cases += [
        ([rng.randrange(50) ** 2 for _ in range(12)], rng.randrange(300))
        for _ in range(30)
    ]
    rows = [
        (case_id, *party, seats)
        for case_id, (votes, seats) in enumerate(cases)
        for party in enumerate(votes)
    ]
    parties_df = spark.createDataFrame(
        rows, "house int, party int, votes long, seats long"
    )
    actual = values(
        sainte_lague(parties_df, "house", "party", "votes", "seats"),
        "house",
        "party",
        "quota",
    )
    assert [quota for *_, quota in actual] == [
        quota for case in cases for quota in reference_apportionment(*case)
    ]
    assert [quota for *_, quota in actual[:3]] == [3, 2, 2]


def test_sources_reach_targets_regardless_of_partitioning(spark):
    rows = generate_corpus({"B": 2000, "a": 30_000, "é": 11_000, None: 17_000})
    recipe = Recipe(weights=(3, 1, 2), budget=1.5, shard_words=8000)
    plan_df = plan_mix(spark.createDataFrame(rows, SCHEMA), recipe)
    plan_rows = collect_records(plan_df)

    # The budget is 90,000 words. Three sources successively hit the 2x size cap; the fourth gets the remainder.
    targets = {"B": 4000, "a": 30_000, "é": 22_000, None: 34_000}
    assert {row["source"]: row["target"] for row in plan_rows} == pytest.approx(targets)
    planned_counts = Counter()
    output_counts = Counter()
    for row in plan_rows:
        assert (
            row["size"] == len(split_words(row["text"]))
            and 0 <= row["taken"] <= 2 * row["size"]
        )
        planned_counts[row["source"]] += row["taken"]
    for row in collect_records(apply_mix(plan_df)):
        assert row["text"] in rows[row["doc_id"]][1]
        output_counts[row["source"]] += len(split_words(row["text"]))
    assert (
        output_counts
        == planned_counts
        == pytest.approx(targets, abs=2 * recipe.block_words)
    )

    repartitioned_plan_df = plan_mix(
        spark.createDataFrame(rows[::-1], SCHEMA).repartition(5), recipe
    )
    assert values(repartitioned_plan_df, "doc_id", "taken") == values(
        plan_df, "doc_id", "taken"
    )


def test_sampling_depends_on_seed_and_truncates_few_documents(spark):
    docs_df = spark.createDataFrame(
        generate_corpus({"web": 20_000, "books": 20_000, "spam": 8000}), SCHEMA
    )
    recipes = (
        Recipe(weights={"web": 1, "books": 3}, budget=0.5, seed=seed) for seed in (1, 2)
    )
    plan_a, plan_b = (
        values(plan_mix(docs_df, recipe), "doc_id", "source", "size", "taken")
        for recipe in recipes
    )
    totals = {
        name: sum(taken for _, source, _, taken in plan_a if source == name)
        for name in ("web", "books", "spam")
    }
    assert totals == pytest.approx({"web": 6000, "books": 18_000, "spam": 0}, abs=32)
    assert sum(taken % size > 0 for *_, size, taken in plan_a) <= 4
    assert plan_a != plan_b


def test_plan_handles_edge_case_rows_and_budget_above_all_caps(spark):
    long_text = " ".join(generate_words(11, 300_000))
    rows = [
        (1, None, "blank"),
        (2, " ", "blank"),
        (3, "a b", None),
        (3, "a b", None),
        (None, long_text, "long"),
    ]
    plan_df = plan_mix(
        spark.createDataFrame(rows, SCHEMA),
        Recipe(weights=[1], budget=9, block_words=1),
    )
    assert values(plan_df, "doc_id", "size", "source_size", "target", "taken") == [
        (None, 300_000, 300_000, 600_000, 600_000),
        (1, 0, 0, 0, 0),
        (2, 0, 0, 0, 0),
        (3, 2, 4, 8, 4),
        (3, 2, 4, 8, 4),
    ]


@pytest.mark.parametrize(
    "settings",
    [{"weights": []}, {"weights": {"a": -1}}, {"weights": [1], "block_words": 0}],
)
def test_recipe_rejects_invalid_settings(settings):
    with pytest.raises(ValueError):
        Recipe(**settings)
