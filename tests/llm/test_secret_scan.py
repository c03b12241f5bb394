"""Tests for secret scanning. All keys, tokens and passwords are synthetic."""

import math
import random
import re
from collections import Counter
from itertools import pairwise
from string import ascii_lowercase, ascii_uppercase, digits

import pytest
from pyspark.sql.functions import lit

from gatebook.llm.randomness import ENCODINGS, run_randomness_tests, infer_encoding
from gatebook.llm.secret_scan import scan_secrets
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, collect_by_doc_id

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
SECRET_PATTERNS = [
    ("assign", ASSIGNMENT_PATTERN, 2, 6),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]
BASE62 = digits + ascii_uppercase + ascii_lowercase


def reference_secret_spans(text: str | None) -> list[tuple[str, int, int]]:
    matches = [
        (match.start(), rank, kind, match.end())
        for rank, (kind, pattern, group, min_length) in enumerate(SECRET_PATTERNS)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def scan_secret_spans(spark, texts: list[str | None]) -> list[list[tuple]]:
    spans_by_doc = collect_by_doc_id(scan_secrets(documents(spark, texts)), "secrets")
    return [[tuple(span.values()) for span in spans] for spans in spans_by_doc]


def test_pattern_matches_use_code_point_offsets(spark):
    fragments = ["token", "PassWord", "api_key", "toKen", "=", ": ", '"', "abc", " "]
    fragments += ["AKIA", "Z" * 8, "0f" * 6, "\U0001f600"]
    rng = random.Random(12)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(1500)]
    texts += [
        "token=12345",
        "token=123456",
        "AKIA" + "Q" * 15,
        "AKIA" + "Q" * 16,
        "a" * 23,
        "a" * 24,
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "token=token=abcdef",
        "token:token: abcdef",
        "é secret=abcdef\n" * 20_000,
    ]
    actual = [
        [span for span in spans if span[0] != "random"]
        for spans in scan_secret_spans(spark, texts)
    ]
    assert actual == [reference_secret_spans(text) for text in texts]


def test_detects_random_keys_and_ignores_non_random_strings(spark):
    rng = random.Random(13)
    words = (
        "get set user name list factory manager request handler abstract value".split()
    )
    keys = [
        "".join(rng.choices(alphabet, k=size))
        for *_, alphabet in ENCODINGS[1:]
        for size in (32, 48, 90) * 10
    ]
    phrases = [rng.sample(words, 7) for _ in range(100)]
    non_secrets = [
        name
        for phrase in phrases
        for name in ("".join(map(str.title, phrase)), "_".join(phrase))
    ]
    non_secrets += [
        BASE62,
        "Ab1" * 20,
        "A" * 300_000,
        "donaudampfschifffahrtsgesellschaft",
        "-" * 40,
    ]
    actual = scan_secret_spans(
        spark, [f"é {candidate}." for candidate in keys + non_secrets]
    )
    assert sum(
        spans == [("random", 2, 2 + len(key))] for key, spans in zip(keys, actual)
    ) >= 0.93 * len(keys)
    assert not any(actual[len(keys) :])


def test_random_key_inside_pattern_match_is_reported_once(spark):
    key = "".join(random.Random(14).choices(BASE62, k=40))
    assert scan_secret_spans(spark, [f"token = '{key}' {key}"]) == [
        [("assign", 0, 49), ("random", 51, 91)]
    ]


def test_randomness_threshold_depends_on_candidates_of_same_length(spark):
    rng = random.Random(15)
    borderline = "kRmXqTbVwLnZpHsDgYcJfNaUtEiOrBxMvQeWjGdKlCyAhSzP"
    keys = ["".join(rng.choices(BASE62, k=48)) for _ in range(300)]
    assert scan_secret_spans(spark, [borderline, *keys, *["a" * 20 + "z"] * 3000])[
        0
    ] == [("random", 0, 48)]
    scanned_df = scan_secrets(
        documents(spark, [borderline, *["z" * 48] * 300]), false_discovery_rate=0.05
    )
    assert collect_by_doc_id(scanned_df, "secrets")[0] == []


def test_randomness_p_values_match_reference_formulas(spark):
    text = "00112233445566778899aabbccddeeff0123"
    encoding = infer_encoding(lit(text))
    name, p_values = (
        spark.range(1)
        .select(encoding["name"], run_randomness_tests(lit(text), encoding["alphabet"]))
        .first()
    )
    centred = [int(symbol, 16) - 7.5 for symbol in text]
    num_pairs = len(text) - 1
    products = [a * b for a, b in pairwise(centred)]
    num_letters = sum(map(str.isalpha, text))
    expected_letters = len(text) * 6 / 16
    z_scores = {
        "runs": (sum(product < 0 for product in products) - num_pairs / 2)
        / math.sqrt(num_pairs / 4),
        "serial": sum(products) / (255 / 12) / math.sqrt(num_pairs),
        "classes": (num_letters - expected_letters)
        / math.sqrt(expected_letters * 10 / 16),
    }
    assert name == "hex"
    assert {key: p_values[key] for key in z_scores} == pytest.approx(
        {key: math.erfc(abs(score) / math.sqrt(2)) for key, score in z_scores.items()},
        rel=0.02,
        abs=0.0005,
    )
    assert max(Counter(text).values()) == 3 and p_values["symbols"] > 0.99
