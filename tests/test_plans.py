"""Test the shared query plan helpers against brute-force results and under key skew."""

import random
from collections import Counter
from datetime import datetime, timedelta
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, spark_partition_id, when, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from gatebook.models.anomalies import login_anomaly_scores
from gatebook.models.failures import failure_examples
from gatebook.plans.cuts import RangeBoundaries
from gatebook.plans.graphs import bipartite_core, connected_components
from gatebook.plans.joins import join_many_to_many, lookup_join, salted_lookup_join
from gatebook.plans.ordered import (
    lead,
    previous,
    running_count,
    running_max,
    running_sum,
    prefix_scan,
    exclusive_prefix_scan,
)
from gatebook.plans.scratch import (
    materialize,
    materialize_result,
    allocate_scratch_folder,
    scratch_scope,
)
from gatebook.plans.spans import count_covering_intervals, count_in_windows
from gatebook.session import overriding
from tests import builders
from tests.builders import attempt, collect_records, user, values

NO_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def create_df(spark, rows):
    table = pa.Table.from_pylist(rows)
    return spark.createDataFrame(
        table, from_arrow_schema(table.schema, prefer_timestamp_ntz=True)
    )


def get_max_partition_fraction(df) -> float:
    partition_sizes = Counter(
        df.withColumn("task", spark_partition_id()).toArrow()["task"].to_pylist()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.fixture(scope="module")
def events():
    """Generate events with two hot keys (one null), a third of positions tied, and nullable values and times."""
    rng = random.Random(1)
    return [
        {
            "id": index,
            "key": rng.choice(["busy", None, f"quiet{rng.randrange(40)}"]),
            "position": rng.choice([0, rng.randint(-50, 50), rng.randint(-50, 50)]),
            "time": rng.choice(
                [None, datetime(1, 1, 1) + timedelta(microseconds=rng.randrange(99))]
            ),
            "value": rng.choice([None, rng.randint(-9, 999)]),
        }
        for index in range(900)
    ]


@pytest.mark.parametrize("keys", [["key"], []])
def test_prefix_scan_matches_sequential_scan(spark, events, keys):
    value = col("value")
    aggregations = dict(
        total=running_sum(value),
        most=running_max(value),
        before=previous(value),
        after=lead(value),
    )
    actual = {
        row["id"]: row
        for row in collect_records(
            prefix_scan(create_df(spark, events), keys, ["time", "id"], **aggregations)
        )
    }

    sorted_events = sorted(
        events, key=lambda row: (row["time"] is not None, row["time"], row["id"])
    )
    assert len(actual) == len(events)
    for event in events:
        group = [
            row for row in sorted_events if all(row[key] == event[key] for key in keys)
        ]
        index, series = group.index(event), [row["value"] for row in group]
        prefix_values = [value for value in series[: index + 1] if value is not None]
        neighbours = dict(
            before=[None, *series][index], after=[*series, None][index + 1]
        )
        assert actual[event["id"]] == dict(
            event,
            total=sum(prefix_values),
            most=max(prefix_values, default=None),
            **neighbours,
        )


def test_exclusive_prefix_scan_excludes_tied_rows(spark, events):
    df = create_df(spark, events)
    aggregations = dict(earlier=running_count(), most=running_max(col("value")))
    actual = collect_records(
        exclusive_prefix_scan(
            df, RangeBoundaries(df, ["key"], ["position"]), **aggregations
        )
    )

    assert len(actual) == len(events)
    for row in actual:
        preceding_values = [
            e["value"]
            for e in events
            if e["key"] == row["key"] and e["position"] < row["position"]
        ]
        assert row["earlier"] == len(preceding_values)
        assert row["most"] == max(
            (value for value in preceding_values if value is not None), default=None
        )


def test_count_covering_intervals_matches_brute_force(spark, events):
    intervals = [
        {
            "key": e["key"],
            "start": e["position"],
            "open": None if e["value"] is None else e["position"] + e["id"] % 7,
        }
        for e in events
    ]
    actual = collect_records(
        count_covering_intervals(
            create_df(spark, events),
            col("position"),
            create_df(spark, intervals),
            ["key"],
            ["open"],
        )
    )

    assert len(actual) == len(events)
    for row in actual:
        key_intervals = [
            interval
            for interval in intervals
            if interval["key"] == row["key"] and interval["open"] is not None
        ]
        assert row["open"] == sum(
            interval["start"] <= row["position"] < interval["open"]
            for interval in key_intervals
        )


def test_count_in_windows_matches_brute_force_for_hot_and_cold_keys(spark, events):
    widths = {"tied": 0, "near": 30}
    actual = collect_records(
        count_in_windows(create_df(spark, events), col("position"), ["key"], widths)
    )

    assert len(actual) == len(events)
    for row in actual:
        offsets = [
            row["position"] - event["position"]
            for event in events
            if event["key"] == row["key"]
        ]
        assert [row[name] for name in widths] == [
            sum(0 <= offset <= width for offset in offsets) for width in widths.values()
        ]


def test_prefix_scans_distribute_hot_key_across_partitions_even_when_all_rows_tie(
    spark,
):
    df = spark.range(20_000).select(
        "id", greatest(col("id") - 18_000, lit(0)).alias("key")
    )
    with overriding(spark, NO_COALESCING):
        assert (
            get_max_partition_fraction(
                prefix_scan(df, ["key"], ["id"], n=running_count())
            )
            < 0.35
        )
        tied_df = df.withColumn("position", col("key"))
        assert (
            get_max_partition_fraction(
                exclusive_prefix_scan(
                    tied_df,
                    RangeBoundaries(tied_df, ["key"], ["position"]),
                    n=running_count(),
                )
            )
            < 0.35
        )


def test_prefix_scan_plans_quickly_with_max_range_boundaries(spark):
    with overriding(spark, {"spark.sql.shuffle.partitions": "5000"}):
        numbered_df = prefix_scan(spark.range(200_000), [], ["id"], n=running_count())
    assert numbered_df.filter(col("n") != col("id") + 1).isEmpty()


def test_lookup_join_uses_aqe_skew_join_between_aggregations(spark):
    df = spark.range(200_000, numPartitions=8).select(
        when(col("id") % 10 == 0, col("id")).otherwise(-1).alias("key"),
        xxhash64("id").alias("payload"),
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with overriding(spark, skew_join_conf):
        result_df = (
            lookup_join(df, df.groupBy("key").count(), "key")
            .groupBy("key")
            .agg(F.max("payload"), F.max("count"))
        )
        result_df.toArrow()
    assert "skew=true" in result_df._jdf.queryExecution().executedPlan().toString()


def test_lookup_join_does_not_match_null_keys(spark):
    lookup_df = create_df(
        spark, [{"key": 1, "name": "one"}, {"key": None, "name": "none"}]
    )
    assert values(lookup_join(lookup_df.select("key"), lookup_df, "key")) == [
        (None, None),
        (1, "one"),
    ]


def test_salted_lookup_join_matches_left_join_for_hot_null_and_duplicate_keys(spark):
    df = spark.range(3000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 1 WHEN 1 THEN id END AS key"
    )
    lookup_df = spark.range(200).selectExpr(
        "int(nullif(id % 100, 0)) AS key", "string(id) AS name"
    )
    actual_df = salted_lookup_join(df, lookup_df, RangeBoundaries(df, ["key"], ["id"]))
    expected_df = df.join(lookup_df, "key", "left")
    assert values(actual_df) == values(expected_df, "id", "key", "name")


@pytest.mark.parametrize("describe", [failure_examples, login_anomaly_scores])
def test_feature_extraction_distributes_hot_account_across_partitions(spark, describe):
    logs = builders.make_df(
        spark,
        "login_logs",
        [attempt(n, n, True, user_id=max(n - 3600, 0)) for n in range(4000)],
    )
    users = builders.make_df(spark, "users", [user(n) for n in range(400)])
    with overriding(
        spark, {**NO_COALESCING, "spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        assert get_max_partition_fraction(describe(logs, users)) < 0.35


def test_many_to_many_join_distributes_large_group_without_losing_pairs(spark):
    groups = spark.range(20_000).selectExpr(
        "id", "id DIV 20000 AS key", "20000 AS size"
    )
    with overriding(
        spark, {**NO_COALESCING, "spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        pairs = join_many_to_many(
            groups.filter("id < 2").withColumnRenamed("id", "other"),
            groups,
            "key",
            "size",
        )
        assert values(pairs, "other", "id") == [
            (other, member) for other in (0, 1) for member in range(20_000)
        ]
        assert get_max_partition_fraction(pairs) < 0.35


def test_connected_components_handles_long_chains(spark):
    chain = random.Random(2).sample(range(-300, 300), 400)
    edges = [
        *zip(chain, chain[1:]),
        *((1000, spoke) for spoke in range(900, 950)),
        (2000, 2000),
        (900, 1000),
    ]
    actual = values(
        connected_components(
            create_df(spark, [{"a": a, "b": b} for a, b in edges]), "a", "b"
        )
    )
    assert actual == sorted(
        [
            *((node, min(chain)) for node in chain),
            *((n, 900) for n in (*range(900, 950), 1000)),
        ]
    )


def test_bipartite_core_iteratively_prunes_low_degree_nodes(spark):
    core_edges = [(0, 0), (0, 1), (1, 0), (1, 1)]
    path_edges = [(1, 2), (2, 2), (2, 3), (3, 3), (3, 4)]
    core = bipartite_core(
        create_df(spark, [{"a": a, "b": b} for a, b in core_edges + path_edges]),
        "a",
        "b",
        2,
    )
    assert values(core) == [(a, b, 2, 2) for a, b in core_edges]


def test_scratch_data_uses_checkpoint_dir_and_is_deleted_on_scope_exit(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    outer_scope_df = materialize(spark.range(3))
    initial_paths = set(checkpoint_dir.glob("*/*"))
    with scratch_scope():
        materialize(spark.range(3))
        assert len(set(checkpoint_dir.glob("*/*")) - initial_paths) == 1
    assert set(checkpoint_dir.glob("*/*")) == initial_paths
    assert outer_scope_df.count() == 3


def test_materialize_result_deletes_intermediate_tables(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    initial_paths = set(checkpoint_dir.glob("*/*"))
    result_df = materialize_result(
        spark, lambda: materialize(spark.range(3)).union(materialize(spark.range(2)))
    )
    assert len(set(checkpoint_dir.glob("*/*")) - initial_paths) == 1
    assert result_df.count() == 5


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        allocate_scratch_folder(SimpleNamespace(conf={}, sparkContext=context), "table")
