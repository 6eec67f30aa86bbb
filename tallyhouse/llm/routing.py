"""Learned partitions of a vector space (Dong et al., "Learning Space Partitions for Nearest Neighbor Search", 2020).

The k-NN graph of a sample is split into balanced partitions, and a softmax classifier is trained to predict which
partitions contain a vector's neighbours.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from tallyhouse.llm.tasks import segment_positions

_GRAPH_NEIGHBOURS = 10


@dataclass(frozen=True)
class Router:
    """Linear softmax classifier that maps L2-normalized vectors to partitions."""

    weights: np.ndarray
    bias: np.ndarray

    @property
    def n_partitions(self) -> int:
        return len(self.bias)

    def home(self, vectors: np.ndarray) -> np.ndarray:
        """Return the most probable partition for each vector."""
        return self._logits(vectors).argmax(axis=1)

    def ranking(self, vectors: np.ndarray) -> np.ndarray:
        """Return all partitions for each vector, in descending order of probability."""
        return np.argsort(-self._logits(vectors), axis=1, kind="stable")

    def _logits(self, vectors: np.ndarray) -> np.ndarray:
        return _l2_normalize(vectors) @ self.weights + self.bias


def fit_router(sample: np.ndarray, n_partitions: int) -> Router:
    """Fit a router with up to ``n_partitions`` partitions on a shuffled sample of non-zero vectors."""
    n_partitions = min(n_partitions, len(sample))
    if n_partitions < 2:
        return Router(np.zeros((sample.shape[1], 1)), np.zeros(1))
    points = _l2_normalize(sample).astype(np.float32)
    graph = build_knn_graph(points)
    assignments = partition_graph(points, graph, n_partitions)
    return _fit_softmax(
        points,
        _average_over_neighbours(
            np.eye(n_partitions, dtype=np.float32)[assignments], graph
        ),
    )


def build_knn_graph(points: np.ndarray) -> np.ndarray:
    """Return the indices of each point's nearest neighbours, including the point itself."""
    degree = min(_GRAPH_NEIGHBOURS + 1, len(points))
    blocks = np.array_split(points, math.ceil(len(points) / 256))
    return np.vstack(
        [
            np.argpartition(block @ points.T, -degree, axis=1)[:, -degree:].copy()
            for block in blocks
        ]
    )


def partition_graph(
    points: np.ndarray, graph: np.ndarray, n_partitions: int, n_iterations: int = 8
) -> np.ndarray:
    """Partition the graph by capacity-constrained label propagation, allowing 3% imbalance.

    Labels are initialized by clustering around centroids, because random initial labels give fragmented partitions.
    """
    capacity = math.ceil(1.03 * len(points) / n_partitions)
    one_hot = np.eye(n_partitions, dtype=np.float32)
    assignments = _assign_with_capacity(points @ points[:n_partitions].T, capacity)
    for _ in range(n_iterations):
        assignments = _assign_with_capacity(
            points @ _l2_normalize(one_hot[assignments].T @ points).T, capacity
        )
    for _ in range(n_iterations):
        assignments = _assign_with_capacity(
            _average_over_neighbours(
                _average_over_neighbours(one_hot[assignments], graph), graph
            ),
            capacity,
        )
    return assignments


def _assign_with_capacity(affinity: np.ndarray, capacity: int) -> np.ndarray:
    """Greedily assign each point to its best non-full partition. Partitions accept the highest affinities first."""
    assignments = np.full(len(affinity), -1)
    free_slots = np.full(affinity.shape[1], capacity)
    while len(unassigned := np.flatnonzero(assignments < 0)):
        scores = np.where(free_slots > 0, affinity[unassigned], -np.inf)
        best_partition = scores.argmax(axis=1)
        order = np.lexsort((-scores.max(axis=1), best_partition))
        accepted = order[
            segment_positions(np.bincount(best_partition))
            < free_slots[best_partition[order]]
        ]
        assignments[unassigned[accepted]] = best_partition[accepted]
        free_slots -= np.bincount(best_partition[accepted], minlength=len(free_slots))
    return assignments


def _average_over_neighbours(values: np.ndarray, graph: np.ndarray) -> np.ndarray:
    """Return the mean of ``values`` over each point's neighbours."""
    return sum(values[neighbours] for neighbours in graph.T) / graph.shape[1]


def _fit_softmax(points: np.ndarray, targets: np.ndarray, n_steps: int = 80) -> Router:
    """Minimize cross-entropy with Adam, on inputs standardized to zero mean and unit variance."""
    mean = points.mean(axis=0)
    scale = max(float((points - mean).std()), 1e-6)
    inputs = np.column_stack(
        [(points - mean) / scale, np.ones(len(points), np.float32)]
    )
    weights, first_moment, second_moment = np.zeros(
        (3, inputs.shape[1], targets.shape[1]), np.float32
    )
    for step in range(1, n_steps + 1):
        logits = inputs @ weights
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        gradient = (
            inputs.T
            @ (exp_logits / exp_logits.sum(axis=1, keepdims=True) - targets)
            / len(inputs)
        )
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.99 * second_moment + 0.01 * gradient**2
        weights -= (
            0.03
            * first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-9)
        )
    coefficients = weights[:-1].astype(np.float64) / scale
    return Router(coefficients, weights[-1] - mean @ coefficients)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(
        np.linalg.norm(vectors, axis=1, keepdims=True), np.finfo(vectors.dtype).tiny
    )
