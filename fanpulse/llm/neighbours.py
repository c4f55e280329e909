"""Nearest-neighbour search by maximum inner product, using one vantage-point tree per shard.

An extra coordinate projects all vectors of a shard onto one sphere, where the largest inner product is the smallest
distance (Bachrach et al., 2014). A subtree holds the vectors within a range of distances from its vantage point, so
the triangle inequality gives a lower bound on their distance from a query. The subtree is pruned if that bound, times
`relaxation`, exceeds the distance of the current k-th neighbour. A relaxation of 1 gives the exact result.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from fanpulse.llm.arrays import to_list_array, concat_ranges, run_starts
from fanpulse.llm.tasks import Columns, map_groups, map_partitions
from fanpulse.operators.ranking import top_k_per_group
from fanpulse.scratch import materialize

LEAF_SIZE = 256
# Tolerances for floating-point error in cosines, and in the distances derived from them.
COSINE_TOLERANCE = 1e-12
DISTANCE_TOLERANCE = 1e-6
NO_NEIGHBOUR = np.iinfo(np.int64).max
QUERY_BLOCK_SCHEMA = "dimensions int, block int, query_ids array<long>, queries binary"
INDEX_SCHEMA = "dimensions int, shard int, vec_ids array<long>, vectors binary, rings array<double>"
NEIGHBOUR_SCHEMA = "query_id long, vec_id long, score double"


def build_index(vectors: DataFrame, shard_values: int = 1 << 21) -> DataFrame:
    """Build a tree for each shard of about `shard_values` values. The index is a storable table, one row per shard.

    `vectors` has `vec_id` and `embedding`. Rows with a null id, and vectors that are null, all zero or contain a null
    or non-finite component, are excluded. Vectors are deduplicated by id.
    """
    return materialize(
        map_groups(
            _hash_partition_vectors(vectors, shard_values),
            ["dimensions", "share"],
            _build_shard,
            INDEX_SCHEMA,
        )
    )


def search(
    index: DataFrame,
    queries: DataFrame,
    k: int = 20,
    relaxation: float = 1.5,
    block_values: int = 1 << 18,
) -> DataFrame:
    """Find the top `k` neighbours of `queries` (`vec_id`, `embedding`), as `query_id`, `rank`, `vec_id` and `score`.

    The score is the double-precision inner product, and ties resolve to the smaller id. A query never matches the
    vector with its own id, or vectors of another dimension. Queries are sent to every shard in blocks of about
    `block_values` values; those that `build_index` would exclude produce no rows.
    """
    if k < 1 or relaxation < 1:
        raise ValueError("k and relaxation must be at least 1")
    blocks = materialize(
        map_groups(
            _hash_partition_vectors(queries, block_values),
            ["dimensions", "share"],
            _pack_block,
            QUERY_BLOCK_SCHEMA,
        )
    )

    def replicate(id_col: str, ids_df: DataFrame, df: DataFrame) -> DataFrame:
        max_id = ids_df.agg(F.max(id_col)).first()[0] or 0
        return df.withColumn(id_col, explode(sequence(lit(0), lit(max_id))))

    # Replicate both sides across the shard-by-block grid, so that the cells are distributed over all tasks.
    join_keys = ["dimensions", "shard", "block"]
    index_cells = replicate("block", blocks, index)
    query_cells = replicate("shard", index, blocks).hint("merge")
    candidates = map_partitions(
        index_cells.join(query_cells, join_keys),
        partial(_search_cells, k, relaxation),
        NEIGHBOUR_SCHEMA,
    )
    nearest = top_k_per_group(candidates, ["query_id"], [desc("score"), "vec_id"], k)
    return nearest.select(
        "query_id", col("place").cast("int").alias("rank"), "vec_id", "score"
    )


def recall(retrieved: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of the exact neighbours that were retrieved, or 1 if `exact` is empty."""
    with_hits = exact.join(
        retrieved.select("query_id", "vec_id", lit(1).alias("hit")),
        ["query_id", "vec_id"],
        "left",
    )
    hits, total = with_hits.agg(count("hit"), count("*")).first()
    return hits / total if total else 1.0


def _hash_partition_vectors(vectors: DataFrame, values_per_partition: int) -> DataFrame:
    """Drop invalid vectors and assign the rest to partitions (`share`) of bounded size by hashing their ids."""
    typed = vectors.select(
        col("vec_id").cast("long"), col("embedding").cast("array<double>")
    )
    is_finite = forall(
        "embedding", lambda value: value.isNotNull() & (F.abs(value) < math.inf)
    )
    valid = typed.filter(
        col("vec_id").isNotNull()
        & is_finite
        & exists("embedding", lambda value: value != 0)
    )
    n_partitions = math.ceil(
        (typed.agg(F.sum(array_size("embedding"))).first()[0] or 1)
        / values_per_partition
    )
    partition_id = pmod(xxhash64("vec_id"), lit(n_partitions)).cast("int")
    return valid.withColumns({"dimensions": size("embedding"), "share": partition_id})


def _to_matrix(group: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    ids, rows = np.unique(group["vec_id"].to_numpy(), return_index=True)
    return (
        ids,
        group["embedding"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(group.num_rows, -1)[rows],
    )


def _pack_block(group: pa.Table) -> Columns:
    ids, queries = _to_matrix(group)
    return (
        [queries.shape[1]],
        group["share"][:1],
        to_list_array(ids, [len(ids)]),
        [queries.tobytes()],
    )


def _project_to_unit_sphere(vectors: np.ndarray) -> np.ndarray:
    """Scale the vectors into the unit ball by a common factor, and append a coordinate that gives each unit norm."""
    scaled = vectors / np.abs(vectors).max()
    sq_norms = np.square(scaled).sum(axis=1)
    return np.column_stack(
        [scaled / math.sqrt(sq_norms.max()), np.sqrt(1 - sq_norms / sq_norms.max())]
    )


def _cosines_to_distances(cosines: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))


def _build_shard(group: pa.Table) -> Columns:
    """Build a shard's tree. A node is a range of rows: its vantage point, the nearer half, then the farther half.

    Nodes use binary heap numbering, and `rings` holds each node's min and max distance from its parent's vantage point.
    """
    ids, vectors = _to_matrix(group)
    points = _project_to_unit_sphere(vectors)
    order = np.arange(len(ids))
    rings, stack = np.zeros((4 * len(ids) // LEAF_SIZE + 2, 2)), [(1, 0, len(ids))]
    while stack:
        node, start, end = stack.pop()
        if end - start > LEAF_SIZE:
            # The last row is the farthest from the parent's vantage point. Outliers spread the distances best.
            vantage = order[end - 1]
            others = order[start : end - 1]
            distances = _cosines_to_distances(points[others] @ points[vantage])
            distance_order = np.argsort(distances, kind="stable")
            half = len(others) // 2
            order[start:end] = [vantage, *others[distance_order]]
            rings[2 * node : 2 * node + 2] = distances[
                distance_order[[0, half - 1, half, -1]]
            ].reshape(2, 2)
            stack += [
                (2 * node, start + 1, start + 1 + half),
                (2 * node + 1, start + 1 + half, end),
            ]
    ids, rings = (
        to_list_array(values.ravel(), [values.size]) for values in (ids[order], rings)
    )
    return (
        [vectors.shape[1]],
        group["share"][:1],
        ids,
        [vectors[order].tobytes()],
        rings,
    )


def _search_cells(
    k: int, relaxation: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for cell in (cell for batch in batches for cell in batch.to_pylist()):
        shape = -1, cell["dimensions"]
        vectors, queries = (
            np.frombuffer(cell[name]).reshape(shape) for name in ("vectors", "queries")
        )
        searcher = _VPTreeSearch(
            np.array(cell["vec_ids"]), vectors, np.array(cell["query_ids"]), queries, k
        )
        yield searcher.run(np.reshape(cell["rings"], (-1, 2)), relaxation)


class _VPTreeSearch:
    """Traverses one tree with a whole block of queries, so that leaves are scanned by matrix multiplication."""

    def __init__(
        self,
        ids: np.ndarray,
        vectors: np.ndarray,
        query_ids: np.ndarray,
        queries: np.ndarray,
        k: int,
    ):
        self._ids = ids
        self._vectors = vectors
        self._points = _project_to_unit_sphere(vectors)[:, :-1]
        self._query_ids = query_ids
        self._queries = queries
        self._k = k
        scaled = queries / np.abs(queries).max(axis=1, keepdims=True)
        self._directions = scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
        self._best_ids = np.full((len(queries), k), NO_NEIGHBOUR)
        self._best_scores, self._best_cosines = np.full((2, len(queries), k), -np.inf)

    def run(self, rings: np.ndarray, relaxation: float) -> Columns:
        # Each query first descends greedily to one leaf, so the full traversal starts with a tight search radius.
        all_queries = np.arange(len(self._queries))
        for is_greedy_pass in (True, False):
            stack = [
                (
                    1,
                    0,
                    len(self._ids),
                    all_queries,
                    np.zeros(len(all_queries)),
                    np.ones(len(all_queries), bool),
                )
            ]
            while stack:
                node, start, end, query_idx, lower_bounds, on_greedy_path = stack.pop()
                radii = _cosines_to_distances(self._best_cosines[query_idx, -1])
                is_active = (
                    on_greedy_path
                    if is_greedy_pass
                    else relaxation * (lower_bounds - DISTANCE_TOLERANCE) <= radii
                )
                query_idx = query_idx[is_active]
                lower_bounds = lower_bounds[is_active]
                on_greedy_path = on_greedy_path[is_active]
                is_leaf = end - start <= LEAF_SIZE
                self._scan(
                    query_idx[on_greedy_path == is_greedy_pass],
                    start,
                    end if is_leaf else start + 1,
                )
                if len(query_idx) and not is_leaf:
                    distances = _cosines_to_distances(
                        self._directions[query_idx] @ self._points[start]
                    )
                    middle = (start + 1 + end) // 2
                    is_inside = distances <= rings[2 * node, 1]
                    children = ((start + 1, middle), is_inside), (
                        (middle, end),
                        ~is_inside,
                    )
                    for child, (row_range, in_child) in enumerate(
                        children, start=2 * node
                    ):
                        ring_distances = np.maximum(
                            rings[child, 0] - distances, distances - rings[child, 1]
                        )
                        stack.append(
                            (
                                child,
                                *row_range,
                                query_idx,
                                np.maximum(lower_bounds, ring_distances),
                                on_greedy_path & in_child,
                            )
                        )
        query_rows, ranks = np.nonzero(self._best_cosines > -np.inf)
        return (
            self._query_ids[query_rows],
            self._best_ids[query_rows, ranks],
            self._best_scores[query_rows, ranks],
        )

    def _scan(self, query_idx: np.ndarray, start: int, end: int) -> None:
        cosines = self._directions[query_idx] @ self._points[start:end].T
        cutoffs = self._best_cosines[query_idx, -1]
        needs_cutoff = np.isinf(cutoffs)
        if end - start > self._k and needs_cutoff.any():
            cutoffs[needs_cutoff] = np.partition(
                cosines[needs_cutoff], -self._k - 1, axis=1
            )[:, -self._k - 1]
        row, column = np.nonzero(cosines >= cutoffs[:, None] - COSINE_TOLERANCE)
        is_not_self = self._query_ids[query_idx[row]] != self._ids[start + column]
        if is_not_self.any():
            row = row[is_not_self]
            column = column[is_not_self]
            self._keep_best(query_idx[row], start + column, cosines[row, column])

    def _keep_best(
        self, query_idx: np.ndarray, vector_idx: np.ndarray, cosines: np.ndarray
    ) -> None:
        # Rounding in matrix products depends on position. A fixed summation order makes identical vectors tie exactly,
        # on any shard.
        scores = np.zeros(len(query_idx))
        for query_values, values in zip(self._queries.T, self._vectors.T):
            scores += query_values[query_idx] * values[vector_idx]
        updated_queries = query_idx[run_starts(query_idx)]
        tables = (self._best_ids, self._best_scores, self._best_cosines)
        merged = [
            np.append(table[updated_queries], new)
            for table, new in zip(tables, (self._ids[vector_idx], scores, cosines))
        ]
        merged_query_idx = np.append(np.repeat(updated_queries, self._k), query_idx)
        order = np.lexsort((merged[0], -merged[1], merged_query_idx))
        top_k_idx = order[
            concat_ranges(
                run_starts(merged_query_idx[order]),
                np.full(len(updated_queries), self._k),
            )
        ]
        for table, values in zip(tables, merged):
            table[updated_queries] = values[top_k_idx].reshape(-1, self._k)
