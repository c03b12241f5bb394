"""Test every named query against its reference SQL on sample, edge-case and empty tables."""

import re
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

import pyarrow as pa
import pytest

from gatebook import LOGIN_LOGS, Warehouse, queries
from gatebook.plans import scratch
from tests.builders import write_tables
from tests.compare import assert_matches_sql

QUERIES = queries.get_catalogue()
SQL_STATEMENTS = queries.load_sql_statements()

DISALLOWED_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "InPandas",
    "collect_list",
)

# collect_list is allowed here because the query collects bounded-size chunks.
ALLOWED_OPERATORS = {"similar_attack_addresses": {"collect_list"}}

# Dummy secret for testing only.
QUERY_ARGUMENTS = {"pseudonymised_log_export": {"secret": b"test"}}


class QueryResult(NamedTuple):
    rows: pa.Table
    plan: str


@pytest.fixture(scope="module", params=["sample", "odd", "empty"])
def data_dir(request, tmp_path_factory) -> str:
    if request.param == "empty":
        return write_tables(tmp_path_factory.mktemp("empty"))
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture(scope="module")
def outcomes(request, spark, data_dir):
    """Run the selected queries concurrently, since a single query on tables this small leaves cores idle."""
    materialized_by_query = defaultdict(list)
    original_store = scratch._stored

    def store_spy(df, folder):
        materialized_by_query[df.sparkSession.conf.get("test.query", "")].append(df)
        return original_store(df, folder)

    def run_query(name: str) -> QueryResult:
        """Return the query's rows and the physical plans of its result and every materialized intermediate."""
        session = spark.newSession()
        session.conf.set("test.query", name)
        result_df = QUERIES[name](session, data_dir, **QUERY_ARGUMENTS.get(name, {}))
        plans = (
            df._jdf.queryExecution().executedPlan().toString()
            for df in [*materialized_by_query.pop(name, []), result_df]
        )
        return QueryResult(result_df.toArrow(), "".join(plans))

    tests = (item for item in request.session.items if "outcomes" in item.fixturenames)
    query_names = dict.fromkeys(test.callspec.params["name"] for test in tests)
    pool = ThreadPoolExecutor(max_workers=4)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(scratch, "_stored", store_spy)
        yield {name: pool.submit(run_query, name) for name in query_names}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_sql_and_avoids_disallowed_operators(name, data_dir, outcomes):
    query_result = outcomes[name].result()
    flagged_operators = {
        operator for operator in DISALLOWED_OPERATORS if operator in query_result.plan
    }
    assert flagged_operators <= ALLOWED_OPERATORS.get(name, set())
    if name in SQL_STATEMENTS:
        assert_matches_sql(query_result.rows, data_dir, SQL_STATEMENTS[name])


@pytest.mark.parametrize(
    ("query", "columns", "pushed"),
    [
        (
            "user_login_summary",
            ["user_id", "ip_address", "attempted_at", "is_success"],
            "IsNotNull(user_id)",
        ),
        (
            "top_failing_ips",
            ["user_id", "ip_address", "is_success"],
            "EqualTo(is_success,true)",
        ),
        (
            "dormant_accounts",
            ["user_id", "attempted_at", "is_success"],
            "GreaterThanOrEqual(attempted_at",
        ),
    ],
)
def test_log_scan_uses_column_pruning_and_predicate_pushdown(
    spark, sample_dir, capsys, query, columns, pushed
):
    QUERIES[query](spark, sample_dir).explain("formatted")
    scan = re.search(
        r"login_logs.parquet.*\nPushedFilters: (.*)\nReadSchema: (.*)",
        capsys.readouterr().out,
    )
    assert pushed in scan[1]
    assert re.findall(r"(\w+):", scan[2]) == columns


@pytest.mark.parametrize(
    "name",
    [
        "detect_lockouts",
        "apply_lockouts",
        "nightly_account_maintenance",
        "lockout_policy_comparison",
        "login_failure_model",
        "login_anomaly_scores",
    ],
)
def test_login_logs_are_scanned_at_most_twice(spark, odd_dir, monkeypatch, name):
    rows_read = spark.sparkContext.accumulator(0)
    original_read = Warehouse.login_logs

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    monkeypatch.setattr(
        Warehouse,
        "login_logs",
        lambda *args, **kwargs: original_read(*args, **kwargs).mapInArrow(
            count_rows, LOGIN_LOGS.schema
        ),
    )
    QUERIES[name](spark, odd_dir).toArrow()
    assert 0 < rows_read.value <= 2 * original_read(Warehouse(spark, odd_dir)).count()


def test_every_sql_statement_has_a_registered_query():
    assert set(SQL_STATEMENTS) <= set(QUERIES)
