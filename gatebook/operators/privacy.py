"""Pseudonymisation of personal data in the login log."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, lit

from gatebook.functions.keyed import KeyedHash

# 128 bits: the probability of any collision among a trillion values is below 1e-14.
PSEUDONYM_HEX_DIGITS = 32


def pseudonymise_logs(logs: DataFrame, secret: bytes) -> DataFrame:
    """Replace user ids and IP addresses with deterministic pseudonyms keyed by ``secret``, and drop emails.

    An unkeyed hash would be unsafe, since the id and IP address spaces are small enough to brute-force.
    """
    hasher = KeyedHash(logs.sparkSession, secret)
    pseudonyms = [
        concat(
            lit(f"{kind}-"),
            hasher.hex_digest(kind, col(column)).substr(1, PSEUDONYM_HEX_DIGITS),
        ).alias(f"{kind}_alias")
        for kind, column in (("account", "user_id"), ("address", "ip_address"))
    ]
    return logs.select("log_id", *pseudonyms, "attempted_at", "is_success")
