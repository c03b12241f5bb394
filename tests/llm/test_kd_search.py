import math

import numpy as np
from pyspark.sql.functions import col, lit

from gatebook.llm.kd_search import KdTree, quantize, top_inner_products
from tests.builders import values

SCHEMA = "vec_id long, embedding array<long>"


def reference_top_k_search(
    vectors: dict[int, list[int]], query_ids: list[int], k: int
) -> list[tuple]:
    results = []
    for query_id in query_ids:
        scores = [
            (-sum(x * y for x, y in zip(vectors[query_id], vector)), vec_id)
            for vec_id, vector in vectors.items()
            if vec_id != query_id and len(vector) == len(vectors[query_id])
        ]
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], start=1)
        ]
    return results


def test_many_shards_blocks_and_ties_match_brute_force(spark):
    points = np.random.default_rng(0).integers(-3, 4, (900, 4)).tolist()
    vectors = dict(
        enumerate(points + [[3, 3, 3, 3]] * 450 + [[0, 0, 0, 0]] * 20, start=-100)
    )
    df = spark.createDataFrame(list(vectors.items()), SCHEMA)
    result_df = top_inner_products(
        df.filter("vec_id % 20 = 0"),
        df,
        k=7,
        shard_rows=110,
        block_rows=40,
        leaf_size=4,
    )
    assert values(result_df) == reference_top_k_search(
        vectors, [vec_id for vec_id in vectors if vec_id % 20 == 0], 7
    )


def test_handles_edge_case_vectors(spark):
    valid_vectors = {
        1: [2**31, 1],
        2: [2**31, 3],
        3: [1, 2, 3],
        4: [4, 5, 6],
        5: [],
        6: [],
        7: [-1, 0],
        8: [9],
    }
    rows = [
        *valid_vectors.items(),
        (1, valid_vectors[1]),
        (2, [2**31, 4]),
        (None, [1, 1]),
        (20, None),
        (21, [1, None]),
    ]
    df = spark.createDataFrame(rows, SCHEMA).withColumns(
        {"score": lit("own"), "shard": lit(None)}
    )
    assert values(top_inner_products(df, df)) == reference_top_k_search(
        valid_vectors, list(valid_vectors), 10
    )
    assert values(top_inner_products(df, df.limit(0))) == []


def test_scores_are_clamped_to_int64_range(spark):
    df = spark.createDataFrame([(1, [2**62]), (2, [2**62]), (3, [-(2**62)])], SCHEMA)
    result_df = top_inner_products(df.filter("vec_id = 1"), df, skip_own_id=False)
    assert values(result_df) == [
        (1, 1, 1, 2**63 - 1),
        (1, 2, 2, 2**63 - 1),
        (1, 3, 3, -(2**63)),
    ]


def test_quantize_rounds_down_and_maps_non_finite_values_to_null(spark):
    vector = [0.5, -0.0001, 1e30, math.nan, math.inf, -math.inf, None]
    row = (
        spark.createDataFrame([(vector,)], "v array<float>")
        .select(quantize(col("v"), 1024))
        .first()
    )
    assert row[0] == [512, -1, 2**63 - 1, None, None, None, None]


def test_bounding_boxes_and_kth_best_score_prune_search():
    points = (
        np.random.default_rng(1).integers(-1000, 1000, (4096, 3)).astype(np.float64)
    )
    tree = KdTree(np.arange(4096), points, leaf_size=16)
    query = np.array([5.0, -2.0, 1.0])
    top_k = tree.search(query, 5, (-math.inf, 0), skip=None)
    assert [score for score, _ in top_k] == sorted(points @ query, reverse=True)[:5]
    assert 0 < (leaves_read := tree.leaves_read) < 16
    assert tree.search(query, 5, (8000, 0), skip=None) == []
    assert tree.leaves_read == leaves_read
