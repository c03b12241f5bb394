"""Map IP addresses to their network prefix: /24 for IPv4 and /64 for IPv6."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_remove,
    array_repeat,
    col,
    concat,
    conv,
    format_string,
    left,
    length,
    lit,
    regexp_count,
    shiftright,
    split,
    split_part,
    substring_index,
    when,
)

from gatebook.functions.text import is_full_match

INVALID_NETWORK = "invalid"

# Address syntax per RFC 4291: decimal octets without leading zeros, and groups of up to four hex digits.
_OCTET = r"(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])"
_IPV4 = rf"{_OCTET}(?:\.{_OCTET}){{3}}"
_GROUP = r"[0-9A-Fa-f]{1,4}"
_GROUPS = rf"{_GROUP}(?::{_GROUP}){{0,6}}"
_IPV6_FULL = rf"{_GROUP}(?::{_GROUP}){{7}}"
_IPV6_SHORTENED = rf"(?:{_GROUPS})?::(?:{_GROUPS})?"
_IPV4_MAPPED_PREFIX = (0, 0, 0, 0, 0, 0xFFFF)


def with_network(df: DataFrame, address_column: str = "ip_address") -> DataFrame:
    """Add a ``network`` column: ``a.b.c.0/24``, ``a:b:c:d::/64`` or ``invalid``.

    All representations of an address map to the same network, and IPv4-mapped addresses map to their IPv4
    network. The steps are separate projections so that each is evaluated once per row.
    """
    address = col(address_column)
    ipv4_network = concat(substring_index(address, ".", 3), lit(".0/24"))
    return (
        df.withColumn("_hex", _ipv4_suffix_to_hex(address))
        .withColumn("_groups", _expand_ipv6_groups(col("_hex")))
        .withColumn(
            "network",
            when(col("_groups").isNotNull(), _ipv6_network(col("_groups")))
            .when(is_full_match(address, _IPV4), ipv4_network)
            .otherwise(INVALID_NETWORK),
        )
        .drop("_hex", "_groups")
    )


def _ipv4_suffix_to_hex(address: Column) -> Column:
    """Rewrite any IPv4 suffix of a candidate IPv6 address as two hex groups. Return null if it has no colon."""
    suffix = substring_index(address, ":", -1)
    prefix = left(address, length(address) - length(suffix))
    octets = [split_part(suffix, lit("."), lit(i)).cast("int") for i in (1, 2, 3, 4)]
    rewritten = format_string("%s%x%02x:%x%02x", prefix, *octets)
    return when(
        address.contains(":"),
        when(is_full_match(suffix, _IPV4), rewritten).otherwise(address),
    )


def _expand_ipv6_groups(address: Column) -> Column:
    """Return the eight groups of an IPv6 address with ``::`` expanded, or null if it is not valid IPv6."""
    before, after = (
        array_remove(split(substring_index(address, "::", side), ":"), "")
        for side in (1, -1)
    )
    num_omitted = 8 - regexp_count(address, lit(_GROUP))
    return when(is_full_match(address, _IPV6_FULL), split(address, ":")).when(
        is_full_match(address, _IPV6_SHORTENED) & (num_omitted >= 1),
        concat(before, array_repeat(lit("0"), num_omitted), after),
    )


def _ipv6_network(groups: Column) -> Column:
    values = [conv(groups[i], 16, 10).cast("int") for i in range(8)]
    is_ipv4_mapped = array(*values[:6]) == lit(list(_IPV4_MAPPED_PREFIX))
    octets = (
        shiftright(values[6], 8),
        values[6].bitwiseAND(255),
        shiftright(values[7], 8),
    )
    return when(is_ipv4_mapped, format_string("%d.%d.%d.0/24", *octets)).otherwise(
        format_string("%x:%x:%x:%x::/64", *values[:4])
    )
