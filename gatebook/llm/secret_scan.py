"""Detect secrets with regex rules and randomness tests. No Python code runs on executors."""

from collections import defaultdict
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat,
    floor,
    get,
    greatest,
    inline,
    length,
    lit,
    log10,
    log2,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from gatebook.llm.randomness import bind, combined_p_value
from gatebook.llm.rows import join_results, document_key, text_or_empty
from gatebook.plans.scratch import materialize


@dataclass(frozen=True)
class Rule:
    """A regex rule for detecting one kind of secret.

    Reports the leftmost non-overlapping matches of ``pattern`` whose ``group`` has at least ``min_length`` characters.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0


# Patterns that are always reported: password or token assignments, cloud access keys, and long hex keys.
_ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
KNOWN_SECRET_RULES = (
    Rule("assign", _ASSIGNMENT, group=2, min_length=6),
    Rule("access", "AKIA[A-Z0-9]{16,}"),
    Rule("hex", "[0-9a-f]{24,}"),
)
RANDOM_KIND = "random"

_SPANS_TYPE = "array<struct<kind:string,start:int,end:int>>"
_BINS_PER_DECADE = 20
_MIN_P_VALUE = 1e-20


def scan_secrets(
    docs: DataFrame,
    min_length: int = 20,
    false_discovery_rate: float = 0.02,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add a ``secrets`` column of ``(kind, start, end)`` spans, sorted by start and then rule order.

    Offsets are zero-based code point positions, with ``end`` exclusive.

    Each full match of a rule in ``KNOWN_SECRET_RULES`` produces a span. In addition, every sequence of at least
    ``min_length`` base64 characters is a candidate for the tests in :mod:`gatebook.llm.randomness`. Significantly
    non-random candidates are discarded. The rest are reported with kind ``random``, unless a rule match covers them.

    Significance thresholds come from the Benjamini-Hochberg (1995) procedure over the whole corpus, so at most about
    ``false_discovery_rate`` of the discarded candidates are actually random. The procedure runs separately for each
    log2 length bucket: the tests have low power on short candidates, so long ones must not influence their threshold.

    Null or empty text produces no spans, and duplicate rows count once. Only spans are materialized, never the secret
    values.
    """
    if min_length < 2 or not 0 < false_discovery_rate < 1:
        raise ValueError(
            "min_length must be at least 2, and false_discovery_rate between 0 and 1"
        )
    key = document_key(id_col, text_col)
    texts_df = docs.select(key.alias("document"), text_or_empty(text_col).alias("text"))
    known_spans = _find_known_secret_spans(col("text"))
    candidates = _score_candidates(col("text"), min_length)
    finding = struct(known_spans.alias("known"), candidates.alias("runs"))
    non_empty_findings = F.filter(
        array(finding), lambda x: size(x["known"]) + size(x["runs"]) > 0
    )
    findings_df = materialize(
        texts_df.select("document", inline(non_empty_findings)).dropDuplicates(
            ["document"]
        )
    )

    thresholds = lit(
        _compute_evidence_thresholds(
            findings_df.select(inline("runs")), false_discovery_rate
        )
    )
    random_candidates = F.filter(
        "runs", lambda x: x["evidence"] < get(thresholds, x["length_class"])
    )
    random_spans = transform(
        random_candidates,
        lambda x: _make_ranked_span(x, len(KNOWN_SECRET_RULES), RANDOM_KIND),
    )
    spans_df = findings_df.select(
        "document", sort_array(concat("known", random_spans)).alias("spans")
    )
    result_df = join_results(
        docs,
        key,
        spans_df.select("document", _drop_covered_spans(col("spans")).alias("secrets")),
    )
    return result_df.withColumn(
        "secrets", coalesce("secrets", array().cast(_SPANS_TYPE))
    )


def _find_known_secret_spans(text: Column) -> Column:
    def find_rule_spans(rank: int, rule: Rule) -> Column:
        def is_long_enough(match: Column) -> Column:
            return (
                length(regexp_extract(match["value"], rule.pattern, rule.group))
                >= rule.min_length
            )

        matches = F.filter(_find_matches(text, rule.pattern), is_long_enough)
        return transform(
            matches, lambda match: _make_ranked_span(match, rank, rule.kind)
        )

    return concat(
        *(find_rule_spans(rank, rule) for rank, rule in enumerate(KNOWN_SECRET_RULES))
    )


def _score_candidates(text: Column, min_length: int) -> Column:
    """Return each candidate's span, length bucket and ``evidence`` of non-randomness (its binned -log10 p-value)."""

    def score_candidate(candidate: Column) -> Column:
        p_value = greatest(combined_p_value(candidate["value"]), lit(_MIN_P_VALUE))
        return struct(
            candidate["start"].alias("start"),
            candidate["end"].alias("end"),
            floor(log2(length(candidate["value"]) / min_length))
            .cast("int")
            .alias("length_class"),
            floor(-log10(p_value) * _BINS_PER_DECADE).alias("evidence"),
        )

    return transform(
        _find_matches(text, f"[A-Za-z0-9+/_-]{{{min_length},}}"), score_candidate
    )


def _compute_evidence_thresholds(candidates_df: DataFrame, fdr: float) -> list[float]:
    """Return the minimum evidence needed to discard a candidate in each length bucket.

    The histogram collected to the driver has at most 32 x 401 cells.
    """
    histograms = defaultdict(dict)
    for length_class, evidence, count in (
        candidates_df.groupBy("length_class", "evidence").count().collect()
    ):
        histograms[length_class][evidence] = count

    def compute_threshold(histogram: dict[int, int]) -> float:
        levels_desc = sorted(histogram, reverse=True)
        total = sum(histogram.values())
        ranks = zip(levels_desc, accumulate(map(histogram.get, levels_desc)))
        significant_levels = (
            level
            for level, rank in ranks
            if 10 ** (-level / _BINS_PER_DECADE) <= fdr * rank / total
        )
        return float(min(significant_levels, default="inf"))

    return [compute_threshold(histograms[length_class]) for length_class in range(32)]


def _drop_covered_spans(spans: Column) -> Column:
    """Drop ``random`` spans contained in an earlier span and cast the rest to the output schema."""

    def filter_uncovered(max_ends: Column) -> Column:
        def should_keep(span: Column, index: Column) -> Column:
            return (span["kind"] != RANDOM_KIND) | (
                span["end"] > coalesce(get(max_ends, index - 1), lit(0))
            )

        return F.filter(spans, should_keep)

    filtered_spans = bind(_prefix_scan(spans["end"], greatest), filter_uncovered)
    return transform(
        filtered_spans, lambda span: struct(span["kind"], span["start"], span["end"])
    ).cast(_SPANS_TYPE)


def _make_ranked_span(span: Column, rank: int, kind: str) -> Column:
    return struct(
        span["start"].alias("start"),
        lit(rank).alias("rank"),
        span["end"].alias("end"),
        lit(kind).alias("kind"),
    )


def _find_matches(text: Column, pattern: str) -> Column:
    """Return ``(value, start, end)`` for each match. Offsets are cumulative sums of the gap and match lengths."""

    def add_offsets(values: Column) -> Column:
        gaps = when(
            size(values) > 0, F.slice(split(text, pattern), 1, size(values))
        ).otherwise(values)
        segment_lengths = zip_with(
            gaps, values, lambda gap, value: length(gap) + length(value)
        )
        return zip_with(
            values,
            bind(
                segment_lengths,
                lambda lengths: _prefix_scan(lengths, lambda a, b: a + b),
            ),
            lambda value, end: struct(
                value.alias("value"),
                (end - length(value)).alias("start"),
                end.alias("end"),
            ),
        )

    return bind(regexp_extract_all(text, lit(pattern), 0), add_offsets)


def _prefix_scan(values: Column, combine) -> Column:
    """Return the running sum or maximum of non-negative ``values``.

    Doubles the stride on each pass, since appending one element at a time would be quadratic.
    """

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        return transform(
            acc, lambda x, index: combine(x, coalesce(get(acc, index - stride), lit(0)))
        )

    return aggregate(sequence(lit(0), floor(log2(size(values) + 1))), values, scan_step)
