"""Test VP-tree nearest-neighbour search against brute-force search."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from fanpulse.llm import neighbours
from fanpulse.llm.neighbours import build_index, recall, search
from fanpulse.llm.queries import nearest_neighbours, read_corpus_table
from tests.support import sample_dir, collect_sorted_tuples


def table(spark, vectors):
    arrow_table = pa.table(
        {
            "vec_id": range(len(vectors)),
            "embedding": pa.array(vectors, pa.list_(pa.float64())),
        }
    )
    return spark.createDataFrame(arrow_table).withColumns(
        {"score": lit("mine"), "share": lit("mine")}
    )


def brute_force(vectors: np.ndarray, query_ids: range, k: int) -> list[tuple]:
    rows = []
    for query_id in query_ids:
        scores = (vectors * vectors[query_id]).cumsum(axis=1)[:, -1].tolist()
        top_k = sorted(
            (-score, vec_id)
            for vec_id, score in enumerate(scores)
            if vec_id != query_id
        )[:k]
        rows += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(top_k, start=1)
        ]
    return rows


@pytest.mark.parametrize("dimensions", [2, 24])
def test_search_is_exact_when_relaxation_is_one(spark, as_if_large, dimensions):
    rng = np.random.default_rng(dimensions)
    vectors = rng.normal(size=(6_000, dimensions)) * rng.uniform(0.5, 2, (6_000, 1))
    vectors[::3] = 3 * vectors[0]
    vectors_df = table(spark, vectors.tolist())
    index = build_index(
        vectors_df.union(vectors_df.limit(5)), shard_values=2_000 * dimensions
    )
    result_df = search(
        index,
        vectors_df.filter("vec_id % 50 = 0"),
        k=7,
        relaxation=1,
        block_values=50 * dimensions,
    )
    assert index.count() > 2
    assert collect_sorted_tuples(result_df) == brute_force(
        vectors, range(0, 6_000, 50), 7
    )


def test_invalid_vectors_are_excluded(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ]
    vectors_df = table(
        spark,
        [[1.0, 0.0], [-2.0, 1.0], [0.0, 1e-300], [1.0, 2.0, 3.0], *invalid_vectors],
    )
    assert collect_sorted_tuples(
        search(build_index(vectors_df), vectors_df.filter("vec_id != 2"))
    ) == [
        (0, 1, 2, 0.0),
        (0, 2, 1, -2.0),
        (1, 1, 2, 1e-300),
        (1, 2, 0, -2.0),
    ]


def test_pruning_skips_most_leaves_and_relaxation_skips_more(monkeypatch):
    vectors = np.random.default_rng(0).normal(size=(20_000, 4))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    group = pa.table(
        {
            "vec_id": range(len(vectors)),
            "embedding": list(vectors),
            "share": [0] * len(vectors),
        }
    )
    *_, ids, (vector_buffer,), distance_bounds = neighbours._build_shard(group)
    comparison_counts = []
    original_scan = neighbours._VPTreeSearch._scan

    def counting_scan(searcher, active_queries, start, end):
        comparison_counts[-1] += len(active_queries) * (end - start)
        original_scan(searcher, active_queries, start, end)

    monkeypatch.setattr(neighbours._VPTreeSearch, "_scan", counting_scan)
    for relaxation in (1, 3):
        comparison_counts.append(0)
        shard = ids.values.to_numpy(), np.frombuffer(vector_buffer).reshape(-1, 4)
        searcher = neighbours._VPTreeSearch(*shard, np.arange(100), vectors[:100], 10)
        searcher.run(np.reshape(distance_bounds.values, (-1, 2)), relaxation)
    assert comparison_counts[1] < comparison_counts[0] < 100 * len(vectors) / 5


def test_recall_with_default_relaxation(spark):
    data_dir = sample_dir("sf0.1")
    rows = collect_sorted_tuples(
        read_corpus_table(spark, data_dir, "embeddings"), "vec_id", "embedding"
    )
    vectors = np.array([vector for _, vector in rows])
    ground_truth = brute_force(vectors, range(0, len(vectors), 20), 20)
    result_df = nearest_neighbours(spark, data_dir)
    assert (
        recall(result_df, spark.createDataFrame(ground_truth, result_df.schema)) >= 0.95
    )
