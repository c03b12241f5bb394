"""Keyed hashing (HMAC) for pseudonyms and verification tokens, which cannot be computed without the secret."""

import hashlib
import secrets

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    regexp_replace,
    sha2,
    substring,
    unhex,
)

# Block size and padding bytes of HMAC-SHA-256 (RFC 2104).
_BLOCK_BYTES = 64
_INNER_PAD = 0x36
_OUTER_PAD = 0x5C


class KeyedHash:
    """HMAC-SHA-256 as a column expression.

    The key is passed to the executors through a scalar subquery, because a literal would expose it in query
    plans and event logs.
    """

    def __init__(self, spark: SparkSession, secret: bytes):
        if not secret:
            raise ValueError("the secret must not be empty")
        key = hashlib.sha256(secret).digest() if len(secret) > _BLOCK_BYTES else secret
        key = key.ljust(_BLOCK_BYTES, b"\0")
        pads = bytes(byte ^ pad for pad in (_INNER_PAD, _OUTER_PAD) for byte in key)
        self._pads = spark.createDataFrame(pa.table({"pads": [pads]}))

    def hex_digest(self, purpose: str, value: Column) -> Column:
        """Return the HMAC of ``value`` as 64 hex digits, using ``purpose`` for domain separation."""
        pads = self._pads.scalar()
        message = concat(lit(f"{purpose}:"), value.cast("string")).cast("binary")
        inner_digest = unhex(
            sha2(concat(substring(pads, 1, _BLOCK_BYTES), message), 256)
        )
        return sha2(
            concat(substring(pads, _BLOCK_BYTES + 1, _BLOCK_BYTES), inner_digest), 256
        )


def random_tokens(spark: SparkSession, id_column: str = "user_id") -> Column:
    """Generate a new, unpredictable token in UUID format (8-4-4-4-12) for each value of ``id_column``.

    Spark's ``uuid()`` uses a seeded generator and is not cryptographically secure. These tokens are derived from
    a random key that is never stored, and they are deterministic across task retries.
    """
    digest = KeyedHash(spark, secrets.token_bytes()).hex_digest("token", col(id_column))
    return regexp_replace(
        digest, "^(.{8})(.{4})(.{4})(.{4})(.{12}).*", "$1-$2-$3-$4-$5"
    )
