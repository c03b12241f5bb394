import random

import pytest

from gatebook.llm.line_dedup import remove_repeated_lines
from tests.builders import values
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, collect_by_doc_id


def reference_line_dedup(texts: list[str | None], window: int) -> list[str]:
    seen, cleaned = set(), []
    for text in texts:
        lines = (text or "").split("\n")
        nonblank_lines = [
            (i, stripped)
            for i, line in enumerate(lines)
            if (stripped := line.strip(" \t\r\x0b\x0c"))
        ]
        removed = set()
        for start in range(len(nonblank_lines) - window + 1):
            line_numbers, content = zip(*nonblank_lines[start : start + window])
            if content in seen:
                removed.update(range(line_numbers[0], line_numbers[-1] + 1))
            seen.add(content)
        cleaned.append(
            "\n".join(line for i, line in enumerate(lines) if i not in removed)
        )
    return cleaned


def test_merges_overlapping_windows_and_keeps_first_occurrence(spark):
    docs = documents(spark, ["a\nb\nc\nd", "x\na\n\n b\r\nc\nd\n\ny\na\nb\nc", "a\nb"])
    assert collect_by_doc_id(
        remove_repeated_lines(docs), "clean_text", "n_lines", "n_removed", "removed"
    ) == [
        ("a\nb\nc\nd", 4, 0, []),
        ("x\n\ny", 11, 8, [{"start": 1, "end": 6}, {"start": 8, "end": 11}]),
        ("a\nb", 2, 0, []),
    ]


@pytest.mark.parametrize("window", [1, 3])
def test_matches_sequential_reference(spark, window):
    rng = random.Random(1)
    texts = [
        "\n".join(rng.choices(["a", "b ", "c", "d", ""], k=rng.randrange(25)))
        for _ in range(80)
    ]
    texts += [*EDGE_CASE_TEXTS, "\n".join(f"line {i % 20_000}" for i in range(50_000))]
    cleaned_df = remove_repeated_lines(documents(spark, texts), window)
    assert collect_by_doc_id(cleaned_df, "clean_text") == reference_line_dedup(
        texts, window
    )


def test_null_ids_sort_last_and_duplicate_rows_keep_their_lines(spark):
    cleaned_df = remove_repeated_lines(
        documents(spark, ["a\nb\nc"] * 3, ids=[None, 7, 7])
    )
    assert values(cleaned_df, "doc_id", "clean_text") == [
        (None, ""),
        (7, "a\nb\nc"),
        (7, "a\nb\nc"),
    ]
