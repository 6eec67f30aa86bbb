"""Approximate nearest neighbour search by inner product over learned partitions.

Input rows have a ``vec_id`` and an ``embedding``. Rows are dropped if the id is null or the embedding is null, all
zeros, or contains a null or non-finite component. Shorter vectors are zero-padded. Duplicate ids are deduplicated by
keeping the lexicographically smallest embedding. Extra columns are ignored. Searching an empty index, or with no
queries, returns no rows.
"""

from __future__ import annotations

import logging
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm import tasks
from tallyhouse.llm.ranking import sample_by_hash
from tallyhouse.llm.routing import Router, fit_router
from tallyhouse.session import materialize

log = logging.getLogger(__name__)

_QUERIES_PER_BLOCK = 128


@dataclass(frozen=True)
class VectorIndex:
    """An index of all valid vectors, each assigned to the ``partition`` the router scores as most probable."""

    router: Router
    rows: DataFrame

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        n_partitions: int | None = None,
        sample_size: int = 16384,
    ) -> VectorIndex:
        """Fit the router on at most ``sample_size`` vectors, then index all vectors."""
        vectors = _filter_valid_vectors(vectors)
        n_vectors, dimension = vectors.agg(
            F.count("*"), F.max(F.size("embedding"))
        ).first()
        sample = sample_by_hash(vectors, "vec_id", sample_size, n_vectors).toArrow()
        n_partitions = n_partitions or min(
            math.isqrt(n_vectors) // 2, sample_size // 32
        )
        router = fit_router(_to_embedding_matrix(sample, dimension or 1), n_partitions)

        def assign_partitions(batches: tasks.Batches) -> tasks.Batches:
            for batch in batches:
                yield batch.append_column(
                    "partition",
                    pa.array(
                        router.home(_to_embedding_matrix(batch, len(router.weights)))
                    ),
                )

        schema = vectors.withColumn("partition", F.lit(None).cast("long")).schema
        return cls(
            router,
            materialize(
                tasks.map_batches(
                    _deduplicate_vectors(vectors), assign_partitions, schema
                ),
                about_rows=n_vectors,
            ),
        )

    def recall_by_probes(
        self, queries: DataFrame, k: int, sample_size: int = 256
    ) -> np.ndarray:
        """Measure recall@k for 1, 2, ... probes against a brute-force search of ``sample_size`` queries."""
        queries = _deduplicate_vectors(_filter_valid_vectors(queries))
        router = self.router
        sample = (
            sample_by_hash(queries, "vec_id", sample_size, queries.count())
            .toArrow()
            .sort_by("vec_id")
        )

        def brute_force_search(batches: tasks.Batches) -> tasks.Batches:
            for batch in batches:
                query_idx, candidate_idx, scores = _find_top_k(
                    sample, batch, k, len(router.weights)
                )
                hits = batch.select(["vec_id", "partition"]).take(candidate_idx)
                yield hits.append_column("asker", pa.array(query_idx)).append_column(
                    "score", pa.array(scores)
                )

        hits = tasks.map_batches(
            self.rows,
            brute_force_search,
            "vec_id long, partition long, asker long, score double",
        )
        rank = F.row_number().over(
            Window.partitionBy("asker").orderBy(F.desc("score"), "vec_id")
        )
        ground_truth = (
            hits.withColumn("rank", rank).filter(F.col("rank") <= k).toArrow()
        )
        if not len(ground_truth):
            return np.ones(router.n_partitions)
        partition_ranks = np.argsort(
            router.ranking(_to_embedding_matrix(sample, len(router.weights))), axis=1
        )
        hit_probe_ranks = partition_ranks[
            ground_truth["asker"].to_numpy(), ground_truth["partition"].to_numpy()
        ]
        return np.cumsum(
            np.bincount(hit_probe_ranks, minlength=router.n_partitions)
        ) / len(hit_probe_ranks)

    def probes_for(self, queries: DataFrame, k: int, recall: float) -> int:
        """Return the minimum number of probes whose measured recall is at least ``recall``."""
        recall_curve = self.recall_by_probes(queries, k)
        probes = min(int(np.searchsorted(recall_curve, recall)) + 1, len(recall_curve))
        log.info(
            "%d of %d partitions give a recall of %.3f",
            probes,
            len(recall_curve),
            recall_curve[probes - 1],
        )
        return probes

    def search(
        self, queries: DataFrame, k: int, probes: int, tile_rows: int = 8192
    ) -> DataFrame:
        """Find each query's ``k`` nearest neighbours in its top ``probes`` partitions, excluding its own id.

        Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``, the double-precision inner product. Ties
        go to the smaller id. Extra partitions are probed until a query has ``k`` candidates or the index is
        exhausted. To handle skew, each partition is scored in tiles of about ``tile_rows`` vectors by ``tile_rows``
        queries.
        """
        router = self.router
        partition_sizes = np.zeros(self.router.n_partitions, np.int64)
        for partition, size in self.rows.groupBy("partition").count().collect():
            partition_sizes[partition] = size
        queries = _deduplicate_vectors(_filter_valid_vectors(queries))

        def route_queries(batches: tasks.Batches) -> tasks.Batches:
            for batch in batches:
                ranking = router.ranking(
                    _to_embedding_matrix(batch, len(router.weights))
                )
                candidates_before = (
                    np.cumsum(partition_sizes[ranking], axis=1)
                    - partition_sizes[ranking]
                )
                probe_mask = (
                    (np.arange(router.n_partitions) < probes) | (candidates_before <= k)
                ) & (partition_sizes[ranking] > 0)
                offsets = tasks.lengths_to_offsets(probe_mask.sum(axis=1)).astype(
                    np.int32
                )
                yield batch.append_column(
                    "partition", pa.ListArray.from_arrays(offsets, ranking[probe_mask])
                )

        def search_tile(tile_queries: pa.Table, candidates: pa.Table) -> pa.Table:
            query_idx, candidate_idx, scores = _find_top_k(
                tile_queries, candidates, k, len(router.weights)
            )
            hits = pa.StructArray.from_arrays(
                [-scores, candidates["vec_id"].to_numpy()[candidate_idx]],
                ["loss", "vec_id"],
            )
            offsets = np.searchsorted(
                query_idx, np.arange(len(tile_queries) + 1)
            ).astype(np.int32)
            return pa.table(
                {
                    "query_id": tile_queries["vec_id"],
                    "hits": pa.ListArray.from_arrays(offsets, hits),
                }
            )

        schema = queries.withColumn("partition", F.lit(None).cast("array<long>")).schema
        routed_df = materialize(
            tasks.map_batches(queries, route_queries, schema),
            about_rows=queries.count() * probes,
        )
        query_tiles, candidate_tiles = _group_into_tiles(
            routed_df.withColumn("partition", F.explode("partition")),
            self.rows,
            tile_rows,
        )
        tile_hits = query_tiles.cogroup(candidate_tiles).applyInArrow(
            search_tile, "query_id long, hits array<struct<loss: double, vec_id: long>>"
        )
        # Use a two-stage salted aggregation so that no single group collects the hits from all of a query's tiles.
        top_k = F.slice(F.sort_array(F.flatten(F.collect_list("hits"))), 1, k).alias(
            "hits"
        )
        n_salts = math.isqrt(int(partition_sizes.sum()) // tile_rows) + 1
        salt = F.pmod(F.xxhash64("hits"), F.lit(n_salts))
        merged_df = (
            tile_hits.groupBy("query_id", salt)
            .agg(top_k)
            .groupBy("query_id")
            .agg(top_k)
        )
        return merged_df.select(
            "query_id", F.posexplode("hits").alias("place", "hit")
        ).select(
            "query_id",
            (F.col("place") + 1).alias("rank"),
            "hit.vec_id",
            (-F.col("hit.loss")).alias("score"),
        )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Select ``vec_id`` and ``embedding`` from rows with a non-null id and a finite, non-zero embedding."""
    is_finite = F.forall(
        "embedding", lambda value: F.coalesce(F.abs(value) < math.inf, F.lit(False))
    )
    valid_df = vectors.filter(
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    return valid_df.select(F.col("vec_id").cast("long"), "embedding")


def _deduplicate_vectors(vectors: DataFrame) -> DataFrame:
    return vectors.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def _group_into_tiles(
    queries: DataFrame, candidates: DataFrame, tile_rows: int
) -> tuple:
    """Salt, replicate and group both sides so that each query-candidate pair in a partition is in exactly one tile."""

    def count_slices(df: DataFrame, alias: str) -> DataFrame:
        return df.groupBy("partition").agg(
            F.ceil(F.count("*") / tile_rows).alias(alias)
        )

    slice_counts = (
        count_slices(queries, "visit_slice")
        .join(count_slices(candidates, "member_slice"), "partition")
        .toArrow()
    )

    def group_by_tile(df: DataFrame, salt_col: str, replica_col: str):
        joined_df = df.join(
            F.broadcast(df.sparkSession.createDataFrame(slice_counts)), "partition"
        )
        salted_df = joined_df.withColumn(
            salt_col, F.pmod(F.xxhash64("vec_id"), F.col(salt_col))
        )
        replicated_df = salted_df.withColumn(
            replica_col, F.explode(F.sequence(F.lit(0), F.col(replica_col) - 1))
        )
        return replicated_df.groupBy("partition", "visit_slice", "member_slice")

    return group_by_tile(queries, "visit_slice", "member_slice"), group_by_tile(
        candidates, "member_slice", "visit_slice"
    )


def _find_top_k(
    queries: pa.Table, candidates: pa.Table | pa.RecordBatch, k: int, dimension: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each query's top ``k`` candidates in rank order, as query row indices, candidate row indices and scores.

    A matrix product selects a shortlist. It can round the scores of identical vectors differently, so the cutoff
    includes a tolerance and the shortlist is rescored component by component.
    """
    query_matrix = _to_embedding_matrix(queries, dimension).T.copy()
    candidate_matrix = _to_embedding_matrix(candidates, dimension).T.copy()
    query_ids = queries["vec_id"].to_numpy()
    candidate_ids = candidates["vec_id"].to_numpy()
    tolerance = (
        1e-12
        * np.linalg.norm(query_matrix, axis=0)
        * np.linalg.norm(candidate_matrix, axis=0).max(initial=0)
    )
    results = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    for start in range(0, len(queries) if len(candidates) else 0, _QUERIES_PER_BLOCK):
        block = slice(start, start + _QUERIES_PER_BLOCK)
        is_not_self = query_ids[block, None] != candidate_ids
        approx_scores = np.where(
            is_not_self, query_matrix[:, block].T @ candidate_matrix, -np.inf
        )
        kth = max(len(candidates) - k, 0)
        threshold = np.partition(approx_scores, kth, axis=1)[:, kth] - tolerance[block]
        query_idx, candidate_idx = np.nonzero(
            (approx_scores >= threshold[:, None]) & is_not_self
        )
        scores = np.zeros(len(query_idx))
        for query_values, candidate_values in zip(
            query_matrix[:, block], candidate_matrix
        ):
            scores += query_values.take(query_idx) * candidate_values.take(
                candidate_idx
            )
        top_k = np.lexsort((candidate_ids[candidate_idx], -scores, query_idx))[
            tasks.segment_positions(np.bincount(query_idx)) < k
        ]
        results.append((start + query_idx[top_k], candidate_idx[top_k], scores[top_k]))
    return tuple(map(np.concatenate, zip(*results)))


def _to_embedding_matrix(rows: pa.Table | pa.RecordBatch, dimension: int) -> np.ndarray:
    lengths = pc.list_value_length(rows["embedding"]).to_numpy()
    matrix = np.zeros((len(rows), max(dimension, lengths.max(initial=0))))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        rows["embedding"]
    ).to_numpy()
    return matrix[:, :dimension]
