import math
from collections import Counter

import pytest

from gatebook.llm import backoff_scores
from gatebook.llm.backoff_scores import score_documents
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    collect_by_doc_id,
    generate_words,
    split_words,
)


def count_ngrams(text: str | None, order: int) -> Counter:
    words = split_words((text or "").lower())
    counts = Counter(
        tuple(words[i : i + n])
        for n in range(1, order + 1)
        for i in range(len(words) - n + 1)
    )
    counts[()] = len(words)
    return counts


def reference_backoff_score(
    text: str | None, corpus_counts: Counter, doc_counts: Counter, order: int
) -> float:
    def count(ngram: tuple) -> int:
        return corpus_counts[ngram] - doc_counts[ngram]

    def score(ngram: tuple) -> float:
        if len(ngram) == 1:
            return (count(ngram) + 1) / (count(()) + 1)
        return (
            count(ngram) / count(ngram[:-1]) if count(ngram) else 0.4 * score(ngram[1:])
        )

    words = split_words((text or "").lower())
    return sum(
        math.log10(score(tuple(words[max(end - order, 0) : end])))
        for end in range(1, len(words) + 1)
    )


def test_score_matches_hand_computed_example(spark):
    scored_df = score_documents(
        documents(spark, ["The cat sat down", ""]),
        documents(spark, ["the cat ran", "a cat sat"]),
    )
    expected_score = (2 / 7) * (1 / 1) * (0.4 * 1 / 2) * (0.16 * 1 / 7)
    assert collect_by_doc_id(
        scored_df, "n_words", "matches", "log10_score", "perplexity"
    ) == [
        (
            4,
            [1, 1, 2, 0],
            pytest.approx(math.log10(expected_score)),
            pytest.approx(expected_score**-0.25),
        ),
        (0, [0, 0, 0, 0], 0, None),
    ]


@pytest.mark.parametrize("order", [1, 3, 4])
def test_leave_one_out_scores_match_reference(spark, monkeypatch, order):
    monkeypatch.setattr(backoff_scores, "NGRAMS_PER_PARTITION", 3000)
    texts = [
        " ".join(generate_words(seed % 90, seed % 90, vocabulary=12))
        for seed in range(100)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "only here " * 50,
        " ".join(generate_words(16, 60_000, vocabulary=300)),
    ]
    doc_counts = [count_ngrams(text, order) for text in texts]
    corpus_counts = sum(doc_counts, Counter())
    expected = [
        reference_backoff_score(text, corpus_counts, counts, order)
        for text, counts in zip(texts, doc_counts)
    ]
    assert collect_by_doc_id(
        score_documents(documents(spark, texts), order=order), "log10_score"
    ) == pytest.approx(expected)
