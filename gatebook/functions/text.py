"""Text normalization for comparisons, and strict parsing of strings into typed values."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    length,
    lower,
    regexp_replace,
    translate,
    trim,
    when,
)

from gatebook.schema import Kind

MIN_PHONE_DIGITS = 7

# Accepted string format for each kind. Spark's casts alone would also accept "yes", bare years and zone offsets.
_TYPE_PATTERNS = {
    Kind.ID: r"[+-]?[0-9]+",
    Kind.FLAG: r"(?i:0|1|false|true)",
    Kind.TIME: r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?",
    Kind.TOKEN: r"(?i:[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12})",
}


def is_full_match(text: Column, pattern: str) -> Column:
    """Return whether ``pattern`` matches all of ``text``. Unlike ``$``, this does not allow a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def normalize_text(column: str) -> Column:
    """Trim and lowercase ``column``. Used to compare emails, tokens and names."""
    return lower(trim(column))


def normalize_phone(column: str) -> Column:
    """Extract the digits of the phone number in ``column``, or return null if there are too few."""
    digits = regexp_replace(column, "[^0-9]", "")
    return when(length(digits) >= MIN_PHONE_DIGITS, digits)


def parse_text(column: str, kind: Kind) -> Column:
    """Parse the string in ``column`` as ``kind``, returning null if it is malformed."""
    text = trim(column)
    value = (
        translate(text, "ABCDEF", "abcdef")
        if kind is Kind.TOKEN
        else text.try_cast(kind.data_type)
    )
    return when(is_full_match(text, _TYPE_PATTERNS[kind]), value)


def concat_matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return the labels whose condition is true, comma-separated in the given order, or an empty string if none."""
    return concat_ws(
        ",", *(when(condition, label) for label, condition in conditions.items())
    )
