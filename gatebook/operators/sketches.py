"""Approximate queries with documented error bounds, using sketches that merge without rereading the source rows."""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    bit_or,
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    pmod,
    struct,
    xxhash64,
)

from gatebook.functions.states import LOG_ORDER, failed
from gatebook.functions.text import normalize_text
from gatebook.functions.times import (
    MICROS_PER_SECOND,
    truncate_to_date,
    micros_between,
    truncate_to_month,
    truncate_to_week,
)
from gatebook.plans.joins import lookup_join
from gatebook.plans.ordered import lead, prefix_scan

# 2^14 HyperLogLog registers: at most 16 kB per sketch, with a standard error of 0.8%.
HLL_PRECISION = 14

# These settings give the Bloom filter a false positive rate of about 0.1%.
BLOOM_BITS_PER_EMAIL = 24
BLOOM_NUM_HASHES = 7

# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000

_WORD_BITS = 64


def build_daily_sketches(logs: DataFrame) -> DataFrame:
    """Build one bounded-size row per ``day`` with the attempt count and HyperLogLog sketches of accounts and IPs."""
    return logs.groupBy(truncate_to_date("attempted_at").alias("day")).agg(
        count("*").alias("attempts"),
        hll_sketch_agg("user_id", HLL_PRECISION).alias("users"),
        # Hash first because the sketch ignores empty strings, which must still count as an address.
        hll_sketch_agg(xxhash64("ip_address"), HLL_PRECISION).alias("ips"),
    )


def roll_up_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches to estimate distinct accounts and IPs at ``day``, ``week``, ``month`` and ``all`` grain."""
    period_starts = {
        "day": col("day"),
        "week": truncate_to_week("day"),
        "month": truncate_to_month("day"),
        "all": lit(None).cast("date"),
    }
    periods = [
        struct(lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in period_starts.items()
    ]
    return (
        sketches.select("*", inline(array(*periods)))
        .groupBy("grain", "period_start")
        .agg(
            F.sum("attempts").alias("attempts"),
            hll_sketch_estimate(hll_union_agg("users")).alias("approx_users"),
            hll_sketch_estimate(hll_union_agg("ips")).alias("approx_ips"),
        )
    )


def estimate_retry_gap_quantiles(
    logs: DataFrame, percentiles: Sequence[int]
) -> DataFrame:
    """Estimate percentiles of the seconds until an account's next attempt, per month and outcome."""
    attempts = logs.select("user_id", *LOG_ORDER, "is_success")
    ordered = prefix_scan(
        attempts, ["user_id"], LOG_ORDER, next_at=lead(col("attempted_at"))
    )
    gap_seconds = (
        micros_between(col("attempted_at"), col("next_at")) / MICROS_PER_SECOND
    )
    estimates = percentile_approx(
        gap_seconds, [percentile / 100 for percentile in percentiles], QUANTILE_ACCURACY
    )
    percentile_rows = arrays_zip(
        lit(list(percentiles)).alias("percentile"), "gap_seconds"
    )
    return (
        ordered.dropna(subset="next_at")
        .groupBy(truncate_to_month("attempted_at").alias("month_start"), "is_success")
        .agg(count("*").alias("gaps"), estimates.alias("gap_seconds"))
        .select("month_start", "is_success", "gaps", inline(percentile_rows))
        .select("month_start", "is_success", "percentile", "gaps", "gap_seconds")
    )


def find_heavy_hitter_ips(logs: DataFrame, min_share: float) -> DataFrame:
    """Return every IP with at least ``min_share`` of a month's failures, and none with less than half that share.

    Shuffles one frequent-items sketch per month instead of a count per IP. Tracking ``12 / min_share`` items
    bounds each estimate's error by a quarter of ``min_share`` times the month's failures.
    """
    top_ips = call_function(
        "approx_top_k",
        col("ip_address"),
        lit(math.ceil(2 / min_share)),
        lit(math.ceil(12 / min_share)),
    )
    return (
        logs.filter(failed())
        .groupBy(truncate_to_month("attempted_at").alias("month_start"))
        .agg(count("*").alias("month_failures"), top_ips.alias("top"))
        .select(
            "month_start",
            "month_failures",
            inline("top").alias("ip_address", "approx_failures"),
        )
        .filter(col("approx_failures") >= 0.75 * min_share * col("month_failures"))
        .select("month_start", "ip_address", "month_failures", "approx_failures")
    )


def build_email_bloom_filter(users: DataFrame) -> DataFrame:
    """Build a blocked Bloom filter of account emails as a ``(word, bits, words)`` table containing no plaintext.

    All bits for an email fall in one 64-bit word, so the filter is built with one aggregation, probed with one
    join, and never has to fit on a single machine.
    """
    num_words = max(1, math.ceil(users.count() * BLOOM_BITS_PER_EMAIL / _WORD_BITS))
    email_masks = _with_bloom_mask(users.select("email"), num_words)
    return email_masks.groupBy("word").agg(
        bit_or("mask").alias("bits"), lit(num_words).cast("bigint").alias("words")
    )


def prescreen_emails(attempts: DataFrame, bloom_filter: DataFrame) -> DataFrame:
    """Add ``maybe_known`` using a :func:`build_email_bloom_filter` table: no false negatives, rare false positives."""
    size_row = bloom_filter.select("words").first()
    attempts_with_masks = _with_bloom_mask(
        attempts, size_row["words"] if size_row else 1
    )
    all_bits_set = col("bits").bitwiseAND(col("mask")).eqNullSafe(col("mask"))
    probed = lookup_join(
        attempts_with_masks, bloom_filter.select("word", "bits"), "word"
    )
    return probed.select(
        *attempts.columns,
        (col("email").isNotNull() & all_bits_set).alias("maybe_known"),
    )


def _with_bloom_mask(df: DataFrame, num_words: int) -> DataFrame:
    offsets = [
        pmod(F.hash("_hash", lit(seed)), lit(_WORD_BITS))
        for seed in range(BLOOM_NUM_HASHES)
    ]
    bit_masks = [
        call_function("shiftleft", lit(1).cast("bigint"), offset) for offset in offsets
    ]
    hashed = df.withColumn("_hash", xxhash64(normalize_text("email")))
    return hashed.withColumns(
        {
            "word": pmod("_hash", lit(num_words)),
            "mask": reduce(Column.bitwiseOR, bit_masks),
        }
    )
