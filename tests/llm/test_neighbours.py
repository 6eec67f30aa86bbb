"""Tests for learned vector partitioning and approximate nearest-neighbour search."""

from __future__ import annotations

import numpy as np

from tallyhouse.llm import routing
from tallyhouse.llm.neighbours import VectorIndex
from tallyhouse.session import create_local_df
from tests.llm import plain
from tests.llm.corpus import collect_sorted_rows


def generate_clustered_vectors(count: int) -> np.ndarray:
    rng = np.random.default_rng(1)
    points = rng.normal(size=(24, 16))[rng.integers(24, size=count)] + 0.3 * rng.normal(
        size=(count, 16)
    )
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def create_embeddings_df(spark, rows):
    return create_local_df(
        spark,
        [(*row, 7) for row in rows],
        "vec_id long, embedding array<double>, partition int",
    )


def exact_neighbours(
    vectors: dict[int, list[float]], query_ids: range, k: int
) -> list[tuple]:
    return [
        (query_id, rank, *hit)
        for query_id in query_ids
        for rank, hit in enumerate(plain.nearest_neighbours(vectors, query_id, k), 1)
    ]


def test_graph_partitions_are_balanced_with_low_edge_cut():
    points = generate_clustered_vectors(2000).astype(np.float32)
    graph = routing.build_knn_graph(points)
    partition_ids = routing.partition_graph(points, graph, 8)
    assert np.bincount(partition_ids).max() <= 1.04 * 2000 / 8
    assert (partition_ids[graph] != partition_ids[:, None]).mean() < 0.1


def test_recall_is_high_with_few_probes_and_reported_accurately(spark):
    vectors = dict(enumerate(generate_clustered_vectors(3000).tolist()))
    embeddings_df = create_embeddings_df(spark, vectors.items())
    index = VectorIndex.build(embeddings_df, n_partitions=16, sample_size=1000)
    queries_df = embeddings_df.filter("vec_id < 60")
    assert index.rows.count() == 3000

    ground_truth = {
        (query_id, vec_id)
        for query_id, _, vec_id, _ in exact_neighbours(vectors, range(60), 10)
    }
    retrieved = set(
        collect_sorted_rows(
            index.search(queries_df, k=10, probes=2).select("query_id", "vec_id")
        )
    )
    assert (
        index.recall_by_probes(queries_df, k=10)[1]
        == len(retrieved & ground_truth) / len(ground_truth)
        >= 0.9
    )


def test_tiled_search_is_exact_with_many_duplicate_vectors(spark):
    points = generate_clustered_vectors(300).tolist()
    vectors = {vec_id: points[vec_id if vec_id % 3 else 0] for vec_id in range(300)}
    embeddings_df = create_embeddings_df(spark, vectors.items())
    result_df = VectorIndex.build(embeddings_df, n_partitions=4).search(
        embeddings_df.filter("vec_id < 50"), k=7, probes=4, tile_rows=20
    )
    assert collect_sorted_rows(result_df) == exact_neighbours(vectors, range(50), 7)


def test_search_handles_malformed_rows_and_fewer_than_k_candidates(spark):
    rows = [
        (0, [1.0, 2.0]),
        (0, [1.0, 2.0]),
        (1, [3.0]),
        (1, [4.0]),
        (2, [-1.0, -1.0]),
        (None, [9.0, 9.0]),
        (3, []),
    ]
    embeddings_df = create_embeddings_df(spark, rows)
    result_df = VectorIndex.build(embeddings_df, n_partitions=3).search(
        embeddings_df.filter("vec_id IN (0, 3)"), k=5, probes=1
    )
    assert collect_sorted_rows(result_df) == [(0, 1, 1, 3.0), (0, 2, 2, -3.0)]
