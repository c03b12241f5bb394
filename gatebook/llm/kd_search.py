"""Exact top-k search by inner product, with a KD-tree per shard."""

import heapq
import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)

from gatebook.llm.rows import require_positive
from gatebook.plans.scratch import materialize, materialize_result

_HITS_SCHEMA = "query_id long, vec_id long, score long"
_LEAST, _GREATEST = -(2**63), 2**63 - 1
_SHARD_RANGE_GROWTH = 8


class KdTree:
    """KD-tree that splits at the median of the widest dimension and stores a tight bounding box per node.

    Hits are ``(score, -id)`` tuples, so a higher-ranked hit compares greater.
    """

    def __init__(self, ids: np.ndarray, points: np.ndarray, leaf_size: int):
        self._children: dict[int, tuple[int, int]] = {}
        self._leaves: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        rows_by_node = [np.argsort(ids)]
        lows = []
        highs = []
        for node, rows in enumerate(rows_by_node):
            node_points = points[rows]
            lows.append(node_points.min(axis=0))
            highs.append(node_points.max(axis=0))
            if len(rows) <= leaf_size or not points.shape[1]:
                self._leaves[node] = (ids[rows], node_points)
            else:
                split_dim = np.argmax(highs[node] - lows[node])
                self._children[node] = (len(rows_by_node), len(rows_by_node) + 1)
                rows_by_node.extend(
                    np.array_split(
                        rows[np.argsort(node_points[:, split_dim], kind="stable")], 2
                    )
                )
        self._lows = np.array(lows)
        self._highs = np.array(highs)
        self._lowest_ids = [int(ids[rows].min()) for rows in rows_by_node]
        self.leaves_read = 0

    def search(
        self, query: np.ndarray, k: int, cutoff: tuple[float, int], skip: int | None
    ) -> list[tuple[int, int]]:
        """Return the top ``k`` hits that rank above ``cutoff``, excluding the id ``skip``.

        Uses best-first search on each node's score upper bound, stopping once no node can improve on the k-th hit.
        """
        upper_bounds = _to_int64_scores(
            self._highs @ np.maximum(query, 0) + self._lows @ np.minimum(query, 0)
        ).tolist()
        top_k: list[tuple[int, int]] = []
        frontier = [(-upper_bounds[0], self._lowest_ids[0], 0)]
        while frontier:
            _, lowest_id, node = heapq.heappop(frontier)
            if (upper_bounds[node], -lowest_id) <= cutoff:
                break
            for child in self._children.get(node, ()):
                heapq.heappush(
                    frontier, (-upper_bounds[child], self._lowest_ids[child], child)
                )
            if node in self._leaves:
                self.leaves_read += 1
                ids, points = self._leaves[node]
                scores = _to_int64_scores(points @ query)
                candidates = np.flatnonzero(scores >= cutoff[0])
                hits = [
                    (score, -vec_id)
                    for score, vec_id in zip(
                        scores[candidates].tolist(), ids[candidates].tolist()
                    )
                    if vec_id != skip
                ]
                top_k = sorted(
                    [*top_k, *(hit for hit in hits if hit > cutoff)], reverse=True
                )[:k]
                cutoff = top_k[-1] if len(top_k) == k else cutoff
        return top_k


def quantize(vector: Column, scale: int) -> Column:
    """Quantize each component to ``floor(scale * x)``. Null and non-finite components become null."""
    return transform(
        vector.cast("array<double>"),
        lambda x: when(F.abs(x) < math.inf, floor(x * scale)),
    )


def top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 10,
    skip_own_id: bool = True,
    shard_rows: int = 8192,
    block_rows: int = 8192,
    leaf_size: int = 256,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return ``(query_id, rank, vec_id, score)`` for each query's top ``k`` inner products, breaking ties by lowest id.

    Both inputs must have integer ids and integer vectors (see :func:`quantize`); other columns are ignored. Scores are
    exact, but clamped to the int64 range. A query is compared only with vectors of the same dimension and returns
    fewer than ``k`` rows if there are not enough. Rows with a null id, vector or component are dropped, and rows are
    deduplicated by id, keeping the lexicographically smallest vector.

    Each task processes one shard of about ``shard_rows`` vectors and one block of about ``block_rows`` queries. Both
    are hash-partitioned by id, so duplicate vectors cause no skew and nothing is broadcast. Shards are searched in
    batches of increasing size. Each query's current k-th hit is passed on as a cutoff, which prunes later trees from
    the root and keeps their output small.
    """
    require_positive(
        k=k, shard_rows=shard_rows, block_rows=block_rows, leaf_size=leaf_size
    )
    spark = vectors.sparkSession
    search_tile = partial(
        _search_tile, k=k, leaf_size=leaf_size, skip_own_id=skip_own_id
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )

    def search() -> DataFrame:
        vector_shards, n_shards = _partition_vectors(
            vectors, id_col, vector_col, "shard", shard_rows
        )
        query_blocks, n_blocks = _partition_vectors(
            queries, id_col, vector_col, "block", block_rows
        )
        top_k = spark.range(0).select(
            *(col("id").alias(name) for name in ("query_id", "vec_id", "score", "rank"))
        )
        for first, last in _iter_shard_ranges(n_shards):
            cutoffs = top_k.filter(col("rank") == k).select(
                col("query_id").alias("id"), "vec_id", "score"
            )
            query_tiles = _group_by_tile(
                query_blocks.join(cutoffs, "id", "left"), "shard", first, last
            )
            vector_tiles = _group_by_tile(
                vector_shards.filter(col("shard").between(first, last)),
                "block",
                0,
                n_blocks - 1,
            )
            hits = query_tiles.cogroup(vector_tiles).applyInArrow(
                lambda block, shard: search_tile(block, shard), _HITS_SCHEMA
            )
            top_k = materialize(
                hits.union(top_k.drop("rank"))
                .withColumn("rank", rank)
                .filter(col("rank") <= k)
            )
        return top_k.select("query_id", "rank", "vec_id", "score")

    return materialize_result(spark, search)


def _partition_vectors(
    df: DataFrame, id_col: str, vector_col: str, partition_col: str, partition_rows: int
) -> tuple[DataFrame, int]:
    """Return valid, deduplicated ``(id, vector)`` rows with a hash partition column, and the partition count."""
    vectors = df.select(
        col(id_col).cast("long").alias("id"),
        col(vector_col).cast("array<long>").alias("vector"),
    )
    valid_vectors = vectors.dropna().filter(forall("vector", lambda x: x.isNotNull()))
    deduplicated = materialize(
        valid_vectors.groupBy("id").agg(F.min("vector").alias("vector"))
    )
    n_partitions = max(math.ceil(deduplicated.count() / partition_rows), 1)
    return (
        deduplicated.withColumn(
            partition_col, pmod(xxhash64("id"), lit(n_partitions)).cast("int")
        ),
        n_partitions,
    )


def _iter_shard_ranges(n_shards: int) -> Iterator[tuple[int, int]]:
    first, last = 0, 0
    while first < n_shards:
        yield first, min(last, n_shards - 1)
        first = last + 1
        last = (last + 1) * _SHARD_RANGE_GROWTH


def _group_by_tile(df: DataFrame, other_partition_col: str, first: int, last: int):
    """Replicate rows across the other side's partitions ``first`` to ``last`` (inclusive), then group by tile."""
    replicated = df.withColumn(
        other_partition_col, explode(sequence(lit(first), lit(last)))
    )
    return replicated.withColumn("dimensions", size("vector")).groupBy(
        "shard", "block", "dimensions"
    )


def _search_tile(
    block: pa.Table, shard: pa.Table, k: int, leaf_size: int, skip_own_id: bool
) -> pa.Table:
    results = []
    if len(block) and len(shard):
        queries, points = _exact_operands(_to_matrix(block), _to_matrix(shard))
        tree = KdTree(shard["id"].to_numpy(), points, leaf_size)
        for query, query_row in zip(
            queries, block.select(["id", "vec_id", "score"]).to_pylist()
        ):
            cutoff = (
                (-math.inf, 0)
                if query_row["score"] is None
                else (query_row["score"], -query_row["vec_id"])
            )
            hits = tree.search(
                query, k, cutoff, query_row["id"] if skip_own_id else None
            )
            results += [
                (query_row["id"], -negated_id, score) for score, negated_id in hits
            ]
    return pa.table(
        list(np.array(results, np.int64).reshape(-1, 3).T),
        ["query_id", "vec_id", "score"],
    )


def _to_matrix(table: pa.Table) -> np.ndarray:
    return (
        table["vector"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(table), table["dimensions"][0].as_py())
    )


def _exact_operands(
    queries: np.ndarray, points: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Cast both matrices to float64 for speed if inner products stay exact, otherwise to arbitrary-precision ints."""
    max_abs = [
        max(int(matrix.max(initial=0)), -int(matrix.min(initial=0)))
        for matrix in (queries, points)
    ]
    dtype = np.float64 if max_abs[0] * max_abs[1] * points.shape[1] < 2**53 else object
    return queries.astype(dtype), points.astype(dtype)


def _to_int64_scores(products: np.ndarray) -> np.ndarray:
    return (
        np.clip(products, _LEAST, _GREATEST) if products.dtype == object else products
    ).astype(np.int64)
