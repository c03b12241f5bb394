import hmac
import ipaddress
import random
from datetime import datetime, timezone

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from gatebook.functions.keyed import KeyedHash
from gatebook.functions.networks import with_network
from gatebook.functions.text import parse_text, normalize_text
from gatebook.functions.times import (
    EPOCH,
    epoch_micros,
    truncate_to_hour,
    to_micros,
    time_literal,
)
from gatebook.schema import Kind
from tests.builders import TOKEN, make_df, values

VALID_VALUES = {
    Kind.ID: {" 7 ": 7, "+007": 7, "-9223372036854775808": -(2**63)},
    Kind.FLAG: {"0": False, "1": True, " TRUE ": True, "False": False},
    Kind.TIME: {
        "2024-01-01 10:00:00.5": datetime(2024, 1, 1, 10, 0, 0, 500_000),
        "0001-01-01 00:00:00": datetime.min,
        "2023-03-12 02:30:00": datetime(2023, 3, 12, 2, 30),
    },
    Kind.TOKEN: {TOKEN.upper(): TOKEN, f" {TOKEN}": TOKEN},
}

# Synthetic, deliberately malformed input strings.
MALFORMED_VALUES = {
    Kind.ID: ["1.5", "9223372036854775808", "1e3", "７", "7\n", "\t7", "+"],
    Kind.FLAG: ["2", "yes", "t", "falſe"],
    Kind.TIME: [
        "2024",
        "2024-02-30 00:00:00",
        "2024-01-01 24:00:00",
        "2024-01-01 23:59:60",
        "2024-01-01 10:00:00+01:00",
        "2024-01-01 10:00:00.1234567",
        "0000-01-01 00:00:00",
    ],
    Kind.TOKEN: [TOKEN.replace("-", ""), f"{{{TOKEN}}}", TOKEN[:-1] + "g"],
}


def create_text_df(spark, texts):
    return spark.createDataFrame(pa.table({"text": pa.array(texts, pa.string())}))


@pytest.mark.parametrize("kind", VALID_VALUES)
def test_parse_text_accepts_only_supported_formats(spark, kind):
    expected = {
        **VALID_VALUES[kind],
        **dict.fromkeys([*MALFORMED_VALUES[kind], "", " ", None]),
    }
    assert (
        dict(
            values(
                create_text_df(spark, list(expected)).withColumn(
                    "value", parse_text("text", kind)
                )
            )
        )
        == expected
    )


def test_normalize_text_lowercases_unicode_and_trims_only_spaces(spark):
    texts = [" ÅSA@X.Example ", "İ@x", "ΟΔΟΣ@x", "\ta@x\n", "\xa0a@x", "STRAẞE"]
    actual = values(
        create_text_df(spark, texts).withColumn("key", normalize_text("text"))
    )
    assert dict(actual) == {text: text.strip(" ").lower() for text in texts}


def test_time_arithmetic_ignores_session_timezone(spark):
    timestamps = [
        datetime.min,
        datetime(1969, 12, 31, 23, 59, 59, 1),
        datetime(2023, 3, 12, 2, 30),
        datetime.max,
    ]
    df = make_df(
        spark, "deletion_requests", [{"requested_at": ts} for ts in timestamps]
    )
    actual = values(
        df.select(
            epoch_micros("requested_at").alias("at"),
            truncate_to_hour("requested_at").alias("hour"),
        )
    )
    assert actual == [
        (to_micros(ts - EPOCH), ts.replace(minute=0, second=0, microsecond=0))
        for ts in timestamps
    ]


def test_time_literal_rejects_timezone_aware_datetime():
    with pytest.raises(ValueError, match="without a zone"):
        time_literal(datetime(2024, 1, 1, tzinfo=timezone.utc))


def reference_ip_network(text: str) -> str:
    try:
        address = ipaddress.ip_address(text.replace("%", "?"))
    except ValueError:
        return "invalid"
    address = getattr(address, "ipv4_mapped", None) or address
    if address.version == 4:
        return str(ipaddress.ip_network(f"{address}/24", strict=False))
    return (
        ":".join(
            f"{int.from_bytes(address.packed[i : i + 2], 'big'):x}"
            for i in range(0, 8, 2)
        )
        + "::/64"
    )


def test_with_network_matches_standard_library(spark):
    rng = random.Random(3)
    segments = [
        "",
        "",
        "0",
        "0",
        "0000",
        "ffff",
        "FFFF",
        "dB8",
        "1",
        "00001",
        "g",
        "1.2.3.4",
        "1.2.3.256",
        "01.2.3.4",
    ]
    addresses = {
        ":".join(rng.choices(segments, [9] * 9 + [1] * 5, k=rng.randint(1, 9)))
        for _ in range(20_000)
    }
    addresses |= {f"{address}:10.0.0.255" for address in addresses}
    addresses |= {
        "::",
        "1:2:3:4:5:6:7::",
        "::1%eth0",
        "[::1]",
        "1.2.3.4:80",
        " 1.2.3.4",
        "1.2.3.4\n",
        "1.2.3",
        "::1\n",
    }
    expected = {address: reference_ip_network(address) for address in addresses}
    assert (
        dict(values(with_network(create_text_df(spark, list(addresses)), "text")))
        == expected
    )
    assert len(set(expected.values())) > 100


@pytest.mark.parametrize("secret", [b"made up for the test", b"long" * 40])
def test_keyed_hash_matches_hmac_and_omits_key_from_query_plan(spark, secret):
    texts = ["", "1", "Åsa 🙂"]
    digests_df = create_text_df(spark, texts).withColumn(
        "digest", KeyedHash(spark, secret).hex_digest("use", col("text"))
    )
    expected = {
        text: hmac.new(secret, f"use:{text}".encode(), "sha256").hexdigest()
        for text in texts
    }
    assert dict(values(digests_df)) == expected
    assert "0x" not in digests_df._jdf.queryExecution().toString()
