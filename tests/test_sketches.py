"""Test that each sketch estimate is within its documented error bound of the exact result."""

import math

import pytest
from pyspark.sql.functions import expr, format_string, lit

from gatebook.operators import sketches
from gatebook.queries import logins, threats
from tests.builders import BASE_TIME, make_df, values
from tests.compare import fetch_sql_rows


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    exact = fetch_sql_rows(
        data_dir,
        """SELECT grain, date_trunc(nullif(grain, 'all'), attempted_at)::DATE,
                  count(*), count(DISTINCT user_id), count(DISTINCT ip_address)
           FROM (SELECT *, unnest(['day', 'week', 'month', 'all']) AS grain FROM login_logs) GROUP BY ALL""",
    )
    estimates = values(logins.approx_distinct_rollup(spark, data_dir))
    assert [row[:3] for row in estimates] == [row[:3] for row in exact]
    assert [row[3:] for row in estimates] == [
        pytest.approx(row[3:], rel=0.05, abs=0) for row in exact
    ]


def test_gap_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    exact = fetch_sql_rows(
        data_dir,
        """SELECT date_trunc('month', attempted_at)::DATE, is_success, list(gap ORDER BY gap)
           FROM (SELECT *, (epoch_us(lead(attempted_at) OVER account) - epoch_us(attempted_at)) / 1e6 AS gap
                 FROM login_logs WINDOW account AS (PARTITION BY user_id ORDER BY attempted_at, log_id))
           WHERE gap IS NOT NULL GROUP BY ALL""",
    )
    gaps_by_group = {(month, outcome): gaps for month, outcome, gaps in exact}
    estimates = values(logins.approx_retry_gap_quantiles(spark, data_dir))
    assert len(estimates) == 4 * len(gaps_by_group)
    for month, outcome, percentile, count, estimate in estimates:
        gaps = gaps_by_group[month, outcome]
        min_rank = max(math.floor((percentile / 100 - 0.005) * count), 1)
        max_rank = min(math.ceil((percentile / 100 + 0.005) * count) + 1, count)
        assert count == len(gaps)
        assert gaps[min_rank - 1] <= estimate <= gaps[max_rank - 1]


def test_heavy_hitters_include_all_frequent_ips_and_exclude_rare_ips(spark, data_dir):
    exact = fetch_sql_rows(
        data_dir,
        """SELECT date_trunc('month', attempted_at)::DATE AS month, ip_address, count(*),
                  (sum(count(*)) OVER (PARTITION BY month))::BIGINT
           FROM login_logs WHERE NOT is_success GROUP BY 1, 2""",
    )
    estimates = {
        row[:2]: row[2:]
        for row in values(threats.approx_heavy_addresses(spark, data_dir))
    }
    assert set(estimates) <= {row[:2] for row in exact if row[2] >= 0.001 * row[3]}
    for month, address, count, total in exact:
        if count >= 0.002 * total or (month, address) in estimates:
            assert estimates[month, address] == (
                total,
                pytest.approx(count, abs=0.001 * total),
            )


def test_heavy_hitters_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    address = expr(
        "CASE WHEN id % 500 = 0 THEN 'heavy' WHEN id % 1001 = 1 THEN 'light' ELSE string(id) END"
    )
    logs = spark.range(500_000).select(
        address.alias("ip_address"),
        lit(False).alias("is_success"),
        lit(BASE_TIME.date()).alias("attempted_at"),
    )
    estimates = values(
        sketches.find_heavy_hitter_ips(logs, 0.002), "ip_address", "approx_failures"
    )
    assert estimates == [("heavy", pytest.approx(1000, abs=500))]


def test_email_prescreen_has_no_false_negatives_and_few_false_positives(
    spark, data_dir
):
    exact = fetch_sql_rows(
        data_dir,
        """SELECT row_ref, lower(trim(email, ' ')) AS key, key IN (SELECT lower(trim(email, ' ')) FROM users)
           FROM login_attempts""",
    )
    estimates = values(logins.approx_email_prescreen(spark, data_dir))
    results = {
        (key, known, passed)
        for (_, key, known), (_, passed) in zip(exact, estimates, strict=True)
    }
    false_positive_flags = [passed for _, known, passed in results if known is False]
    assert len(results) == len({key for key, _, _ in results})
    assert all(
        passed is bool(known) for _, known, passed in results if known is not False
    )
    assert sum(false_positive_flags) <= 0.02 * len(false_positive_flags)


def test_bloom_filter_false_positive_rate_is_about_one_in_a_thousand(spark):
    emails = spark.range(120_000).select(
        "id", format_string("user%d@shop.example", "id").alias("email")
    )
    screened_df = sketches.prescreen_emails(
        emails, sketches.build_email_bloom_filter(emails.filter("id < 20000"))
    )
    assert 20_000 <= screened_df.filter("maybe_known").count() < 20_200
    empty_filter = sketches.build_email_bloom_filter(make_df(spark, "users", []))
    assert (
        sketches.prescreen_emails(emails, empty_filter).filter("maybe_known").isEmpty()
    )
