"""Exact top-k maximum inner product search, using one ball tree per vector shard.

Pruning uses the bound from Ram and Gray, "Maximum Inner-Product Search using Cone Trees"
(KDD 2012): the score of any point in a ball is at most dot(q, centre) + |q| * radius.
"""

import heapq
from dataclasses import dataclass
from itertools import count
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    when,
    xxhash64,
)

from renalflow.llm.tables import stored

SHARD_ROWS = 32_768
BLOCK_QUERIES = 16_384
LEAF_ROWS = 256

_NO_SCORE, _LONG_MAX = -(2**63), 2**63 - 1


def quantise(vector: Column | str, scale: int) -> Column:
    """Return floor(`scale` * x) for each component x, or null if any is null or non-finite."""
    all_finite = forall(vector, lambda x: F.abs(x) < float("inf"))
    return when(
        all_finite, transform(vector, lambda x: floor(x.cast("double") * scale))
    )


def top_k_by_inner_product(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    shard_rows: int = SHARD_ROWS,
    block_queries: int = BLOCK_QUERIES,
) -> DataFrame:
    """Return the top `k` vectors per query as `query_id`, `rank` (1-based), `vec_id` and `score`.

    Both inputs need `vec_id` and `vector` (an integer array); other columns are ignored. A query
    never matches its own id, and ties go to the smaller id. Rows with a null id, vector or
    component are dropped, and rows are deduplicated by id, keeping the greatest vector. Shorter
    vectors are zero-padded, and scores are clamped to the range of a long. The result is empty if
    either input is empty.

    Each query first searches one shard. Its k-th score there becomes the pruning threshold for all
    other shards. A task holds one shard and one query block, both hash-partitioned by id, so
    duplicate vectors cannot cause skew. Nothing is broadcast.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    vectors, queries = stored(_deduplicate_valid_vectors(vectors), "vectors"), stored(
        _deduplicate_valid_vectors(queries), "queries"
    )
    n_vectors = vectors.count()
    n_queries = queries.count()
    parallelism = vectors.sparkSession.sparkContext.defaultParallelism
    n_shards = max(
        ceil(n_vectors / shard_rows), min(parallelism, n_vectors // LEAF_ROWS), 1
    )
    vectors = vectors.withColumn("shard", _hash_partition_id("shard", n_shards))

    def search(shard_queries: DataFrame, queries_per_shard: float) -> DataFrame:
        n_blocks = max(ceil(queries_per_shard / block_queries), 1)
        shard_vectors = vectors.withColumn(
            "block", _explode_partition_ids(n_blocks)
        ).groupBy("shard", "block")
        shard_queries = shard_queries.withColumn(
            "block", _hash_partition_id("block", n_blocks)
        ).groupBy("shard", "block")
        return shard_vectors.cogroup(shard_queries).applyInArrow(
            lambda shard, block: _search_shard(shard, block, k),
            "query_id long, vec_id long, score long",
        )

    default_threshold = {"floor_score": lit(_NO_SCORE), "floor_id": lit(_LONG_MAX)}
    first_pass_queries = queries.withColumns(
        {"shard": _hash_partition_id("shard", n_shards), **default_threshold}
    )
    first_pass_hits = stored(
        _rank_top_k(search(first_pass_queries, n_queries / n_shards), k), "first-hits"
    )
    thresholds = first_pass_hits.filter(col("rank") == k).selectExpr(
        "query_id AS vec_id", "score AS floor_score", "vec_id AS floor_id"
    )
    second_pass_queries = (
        queries.join(thresholds, "vec_id", "left")
        .withColumns(
            {
                name: coalesce(name, default)
                for name, default in default_threshold.items()
            }
        )
        .withColumn("shard", _explode_partition_ids(n_shards))
        .filter(col("shard") != _hash_partition_id("shard", n_shards))
    )
    return _rank_top_k(
        search(second_pass_queries, n_queries).unionByName(
            first_pass_hits.drop("rank")
        ),
        k,
    )


@dataclass
class Ball:
    centre: np.ndarray
    radius: float
    rows: np.ndarray
    halves: list["Ball"]

    @classmethod
    def around(
        cls, points: np.ndarray, row_indices: np.ndarray, leaf_size: int
    ) -> "Ball":
        """Build a tree over `points[row_indices]`, splitting along axes between distant points."""
        node_points = points[row_indices].astype(np.float64)
        centre = node_points.mean(axis=0)
        distances = np.linalg.norm(node_points - centre, axis=1)
        children = []
        if len(row_indices) > leaf_size:
            pivot = node_points[distances.argmax()]
            axis = (
                pivot
                - node_points[np.linalg.norm(node_points - pivot, axis=1).argmax()]
            )
            splits = np.array_split(
                row_indices[np.argsort(node_points @ axis, kind="stable")], 2
            )
            children = [cls.around(points, split, leaf_size) for split in splits]
        # Pad the radius so floating-point error cannot push an upper bound below an actual score.
        radius = distances.max() + 1e-9 * (distances.max() + np.linalg.norm(centre))
        return cls(centre, radius, row_indices, children)


class BlockSearch:
    """Batched branch-and-bound search; `scores` and `ids` hold each query's current top k.

    All k slots are initialised to the query's threshold, the (score, id) a candidate must beat.
    """

    def __init__(self, query_ids, queries, threshold_scores, threshold_ids, k: int):
        self._own_ids, self._queries = query_ids, queries
        self.scores = np.repeat(threshold_scores[:, None], k, axis=1)
        self.ids = np.repeat(threshold_ids[:, None], k, axis=1)
        self.pairs_scored = 0

    def run(self, root: Ball, ids: np.ndarray, points: np.ndarray) -> None:
        """Traverse the tree best-first by upper bound, pruning queries a node cannot improve."""
        queries = self._queries.astype(np.float64)
        norms = np.linalg.norm(queries, axis=1)
        tiebreaker = count()
        heap = [
            (
                0.0,
                next(tiebreaker),
                root,
                np.arange(len(queries)),
                np.full(len(queries), np.inf),
            )
        ]
        while heap:
            _, _, node, query_indices, bounds = heapq.heappop(heap)
            query_indices = query_indices[
                np.maximum(bounds, _NO_SCORE) >= self.scores[query_indices, -1]
            ]
            if not len(query_indices):
                continue
            if not node.halves:
                self._score(query_indices, ids[node.rows], points[node.rows])
            for child in node.halves:
                bounds = (
                    queries[query_indices] @ child.centre
                    + norms[query_indices] * child.radius
                )
                heapq.heappush(
                    heap,
                    (-bounds.max(), next(tiebreaker), child, query_indices, bounds),
                )

    def _score(
        self, query_indices: np.ndarray, ids: np.ndarray, points: np.ndarray
    ) -> None:
        scores = _inner_products(self._queries[query_indices], points)
        scores[self._own_ids[query_indices, None] == ids] = _NO_SCORE
        self.pairs_scored += scores.size
        kth_score = self.scores[query_indices, -1:]
        kth_id = self.ids[query_indices, -1:]
        improved = ((scores > kth_score) | (scores == kth_score) & (ids < kth_id)).any(
            axis=1
        )
        query_indices = query_indices[improved]
        scores = scores[improved]
        ids = np.hstack([self.ids[query_indices], np.broadcast_to(ids, scores.shape)])
        scores = np.hstack([self.scores[query_indices], scores])
        top_k_indices = np.lexsort((ids, ~scores))[:, : self.ids.shape[1]]
        self.scores[query_indices] = np.take_along_axis(scores, top_k_indices, axis=1)
        self.ids[query_indices] = np.take_along_axis(ids, top_k_indices, axis=1)


def _search_shard(shard: pa.Table, block: pa.Table, k: int) -> pa.Table:
    column_names = ["query_id", "vec_id", "score"]
    if not shard.num_rows or not block.num_rows:
        return pa.table([pa.array([], pa.int64())] * 3, column_names)
    matrix = _to_matrix(
        pa.concat_arrays([*shard["vector"].chunks, *block["vector"].chunks])
    )
    points = matrix[: shard.num_rows]
    queries = matrix[shard.num_rows :]
    query_ids, threshold_scores, threshold_ids = (
        block[name].to_numpy() for name in ("vec_id", "floor_score", "floor_id")
    )
    search = BlockSearch(query_ids, queries, threshold_scores, threshold_ids, k)
    root = Ball.around(points, np.arange(len(points)), LEAF_ROWS)
    search.run(root, shard["vec_id"].to_numpy(), points)
    is_threshold = (search.scores == threshold_scores[:, None]) & (
        search.ids == threshold_ids[:, None]
    )
    is_hit = ~is_threshold & (search.scores != _NO_SCORE)
    return pa.table(
        [query_ids[is_hit.nonzero()[0]], search.ids[is_hit], search.scores[is_hit]],
        column_names,
    )


def _to_matrix(vectors: pa.ListArray) -> np.ndarray:
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), max(lengths.max(), 1)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix


def _inner_products(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Compute exact scores in float64 if all partial sums fit losslessly, else in Python ints."""
    left = queries.astype(np.float64)
    right = points.astype(np.float64)
    if np.abs(left).max() * np.abs(right).max() * left.shape[1] < 2**53:
        return (left @ right.T).astype(np.int64)
    exact_scores = queries.astype(object) @ points.astype(object).T
    return exact_scores.clip(-_LONG_MAX, _LONG_MAX).astype(np.int64)


def _deduplicate_valid_vectors(df: DataFrame) -> DataFrame:
    df = df.select(col("vec_id").cast("long"), col("vector").cast("array<long>"))
    df = df.filter("vec_id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)")
    return df.groupBy("vec_id").agg(F.max("vector").alias("vector"))


def _hash_partition_id(salt: str, n_partitions: int) -> Column:
    return pmod(xxhash64(lit(salt), "vec_id"), lit(n_partitions)).cast("int")


def _explode_partition_ids(n_partitions: int) -> Column:
    return explode(sequence(lit(0), lit(n_partitions - 1)))


def _rank_top_k(hits: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    rank = row_number().over(rank_window).alias("rank")
    return hits.select("query_id", rank, "vec_id", "score").filter(col("rank") <= k)
