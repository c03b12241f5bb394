"""Tests for the toxicity classifier. The insults are synthetic and form a deliberately biased training set."""

import random

import pytest

from gatebook.llm.toxicity import (
    counterfactual_pairs,
    labelled_sample,
    score_toxicity,
    train_toxicity_model,
)
from tests.builders import values
from tests.llm.corpora import documents, collect_by_doc_id, generate_words

TRAINING_SCHEMA = "text string, toxic boolean"


@pytest.fixture(scope="module")
def biased_examples(spark):
    """Return training data where two identity terms occur only in toxic texts, sometimes as the only signal."""
    rng, rows = random.Random(18), []
    for i in range(900):
        filler = " ".join(generate_words(i, 30, vocabulary=200))
        insult = rng.choice(["idiots", "morons", "losers"])
        identity_term = rng.choice(["gay", "muslim"])
        identity_attack = f"Those {identity_term} {insult}!"
        neutral_sentences = ["Those women.", "Out with you.", "Hi."]
        toxic_sentences = [
            identity_attack,
            f"You {insult}.",
            identity_attack,
            f"Out with {identity_term} z{i}.",
        ]
        sentence = (
            toxic_sentences[i // 6 % 4] if i % 6 == 0 else rng.choice(neutral_sentences)
        )
        rows.append((f"{filler}. {sentence}", i % 6 == 0))
    return spark.createDataFrame(rows, TRAINING_SCHEMA)


def predict_toxicity(spark, model, texts: list[str | None]) -> list[bool]:
    scores = collect_by_doc_id(score_toxicity(documents(spark, texts), model), "score")
    assert all(0 <= score <= 1 for score in scores)
    return [score >= 0.5 for score in scores]


def test_counterfactual_pairing_flags_insults_but_not_neutral_mentions(
    spark, biased_examples
):
    texts = [
        "My neighbour is gay.",
        "A Muslim baker won.",
        "What IDIOTS!",
        "Those christian morons.",
    ]
    baseline_model, paired_model = (
        train_toxicity_model(biased_examples, pairing_weight=weight)
        for weight in (0, 5)
    )
    assert predict_toxicity(spark, baseline_model, texts) == [True, True, True, True]
    assert predict_toxicity(spark, paired_model, texts) == [False, False, True, True]


def test_prediction_uses_full_text_regardless_of_length(spark, biased_examples):
    long_text = " ".join(generate_words(19, 900_000))
    texts = [None, "", " \n", "\U0001f600", long_text, f"{long_text} you—idiots"]
    assert predict_toxicity(spark, train_toxicity_model(biased_examples), texts) == [
        *[False] * 5,
        True,
    ]


@pytest.mark.parametrize(
    "rows", [[], [("fine", False), (None, False), ("unlabelled", None)]]
)
def test_flags_nothing_when_trained_without_toxic_examples(spark, rows):
    model = train_toxicity_model(spark.createDataFrame(rows, TRAINING_SCHEMA))
    assert predict_toxicity(spark, model, ["idiots", None]) == [False, False]


def test_counterfactual_pairs_use_only_sentences_with_identity_terms(spark):
    examples_df = spark.createDataFrame(
        [("A human spoke. Two Women, one man! Done", True)], TRAINING_SCHEMA
    )
    pairs = set(values(counterfactual_pairs(examples_df, ["women", "man"])))
    assert pairs == {(" Two Women, one man", " Two man, one women")}


def test_labelled_sample_deduplicates_ids_and_respects_max_examples(spark):
    docs_df = documents(spark, ["b", "a", None, "c", "d"], ids=[1, 1, 2, None, 3])
    labels_df = spark.createDataFrame(
        [(1, 0), (1, 1), (2, 0), (None, 1), (3, None), (4, 1)], "doc_id long, toxic int"
    )
    assert values(labelled_sample(docs_df, labels_df), "text", "toxic") == [
        ("", False),
        ("a", True),
    ]
    assert (
        labelled_sample(docs_df, labels_df.filter("doc_id < 3"), max_examples=1).count()
        == 1
    )
