"""Statistical randomness tests for strings, implemented as column expressions.

Each test returns a p-value under the null hypothesis that symbols are drawn uniformly and independently from the
string's alphabet. Randomly generated keys get unremarkable p-values; words, names and counters get very small ones.
"""

import math
from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    cbrt,
    coalesce,
    exp,
    get,
    instr,
    length,
    lit,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
)

# (name, regex, alphabet) for each encoding, smallest alphabet first. Single-case letters alone do not imply base32 or
# base36, so those require a digit and plain words are tested against base62.
ENCODINGS = (
    ("hex", "[0-9a-f]+", digits + "abcdef"),
    ("hex", "[0-9A-F]+", digits + "ABCDEF"),
    ("base32", "(?=.*[0-9])[2-7A-Z]+", "234567" + ascii_uppercase),
    ("base36", "(?=.*[0-9])[0-9A-Z]+", digits + ascii_uppercase),
    ("base36", "(?=.*[0-9])[0-9a-z]+", digits + ascii_lowercase),
    ("base62", "[0-9A-Za-z]+", digits + ascii_uppercase + ascii_lowercase),
    ("base64url", "[0-9A-Za-z_-]+", digits + ascii_uppercase + ascii_lowercase + "-_"),
    ("base64", ".*", digits + ascii_uppercase + ascii_lowercase + "+/"),
)


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Inside a lambda, Spark would recompute it per reference."""
    return transform(array(value), func)[0]


def infer_encoding(text: Column) -> Column:
    """Return ``(name, alphabet)`` for the encoding with the smallest alphabet that matches ``text``."""
    return coalesce(
        *(
            when(
                text.rlike(rf"\A{regex}\z"),
                struct(lit(name).alias("name"), lit(alphabet).alias("alphabet")),
            )
            for name, regex, alphabet in ENCODINGS
        )
    )


def run_randomness_tests(text: Column, alphabet: Column) -> Column:
    """Return the p-values ``(symbols, classes, runs, serial)``. ``text`` must have at least two characters."""
    codes = transform(
        split(text, ""),
        lambda symbol: instr(alphabet, symbol) - (length(alphabet) + 1) / 2,
    )
    return bind(
        codes,
        lambda centred_codes: struct(
            _symbol_uniformity_test(text, alphabet).alias("symbols"),
            _class_uniformity_test(text, alphabet).alias("classes"),
            _runs_test(centred_codes).alias("runs"),
            _serial_correlation_test(centred_codes, length(alphabet)).alias("serial"),
        ),
    )


def combined_p_value(text: Column) -> Column:
    """Test ``text`` under its inferred encoding and combine the p-values with the Simes (1986) method."""

    def combine_simes(p_values: Column) -> Column:
        sorted_p = sort_array(
            array(
                p_values["symbols"],
                p_values["classes"],
                p_values["runs"],
                p_values["serial"],
            )
        )
        return array_min(transform(sorted_p, lambda p, index: p * 4 / (index + 1)))

    return bind(
        infer_encoding(text)["alphabet"],
        lambda alphabet: bind(run_randomness_tests(text, alphabet), combine_simes),
    )


def _symbol_uniformity_test(text: Column, alphabet: Column) -> Column:
    """Chi-squared test that all symbols of the alphabet are equally frequent."""
    expected = length(text) / length(alphabet)

    def chi2_term(symbol: Column) -> Column:
        return (
            F.pow(length(text) - length(replace(text, symbol)) - expected, 2) / expected
        )

    return _chi_squared_tail(
        _array_sum(transform(split(alphabet, ""), chi2_term)), length(alphabet) - 1
    )


def _class_uniformity_test(text: Column, alphabet: Column) -> Column:
    """Chi-squared test on character classes (uppercase, lowercase, other), which retains power on short strings."""

    def count_chars(string: Column, pattern: Column) -> Column:
        return length(string) - length(regexp_replace(string, pattern, lit("")))

    def chi2_term(pattern: Column) -> Column:
        expected = count_chars(alphabet, pattern) / length(alphabet) * length(text)
        return try_divide(F.pow(count_chars(text, pattern) - expected, 2), expected)

    class_terms = array(
        *(chi2_term(lit(pattern)) for pattern in ("[A-Z]+", "[a-z]+", "[^A-Za-z]+"))
    )
    non_null_terms = F.filter(class_terms, lambda term: term.isNotNull())
    return bind(
        non_null_terms,
        lambda terms: _chi_squared_tail(_array_sum(terms), size(terms) - 1),
    )


def _runs_test(centred_codes: Column) -> Column:
    """Test that consecutive symbols switch between the two halves of the alphabet with probability 1/2."""
    n_pairs = size(centred_codes) - 1
    sign_changes = _array_sum(
        transform(_neighbour_products(centred_codes), lambda x: (x < 0).cast("double"))
    )
    return 2 * _normal_tail(F.abs(sign_changes - n_pairs / 2) / sqrt(n_pairs / 4))


def _serial_correlation_test(centred_codes: Column, alphabet_size: Column) -> Column:
    """Test that consecutive symbols are uncorrelated (lag-1 autocorrelation)."""
    variance = (alphabet_size * alphabet_size - 1) / 12
    return 2 * _normal_tail(
        F.abs(_array_sum(_neighbour_products(centred_codes)))
        / variance
        / sqrt(size(centred_codes) - 1)
    )


def _neighbour_products(values: Column) -> Column:
    return transform(
        F.slice(values, 2, size(values)),
        lambda value, index: value * get(values, index),
    )


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def _chi_squared_tail(statistic: Column, degrees_of_freedom: Column) -> Column:
    """Return the chi-squared upper-tail probability using the Wilson-Hilferty (1931) cube-root approximation."""
    variance = 2 / (9 * degrees_of_freedom)
    return _normal_tail(
        (cbrt(statistic / degrees_of_freedom) - 1 + variance) / sqrt(variance)
    )


def _normal_tail(z_score: Column) -> Column:
    """Return the normal upper-tail probability using the Page (1977) logistic approximation, accurate to 0.0002."""
    return bind(
        z_score,
        lambda z: 1 / (1 + exp(math.sqrt(8 / math.pi) * z * (1 + 0.044715 * z * z))),
    )
