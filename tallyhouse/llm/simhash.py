"""Near-duplicate detection using SimHash fingerprints and a pivot distance table.

Hamming distance satisfies the triangle inequality: if two fingerprints are within ``r`` bits, their distances to any
pivot differ by at most ``r``. Pairs that exceed this bound for any pivot are pruned, and the rest are verified.

The table also drives candidate generation. A *field* pivot has two bits set, and the distance to it minus the
distance to zero depends only on those two bits. Flipping ``r`` bits therefore affects at most ``r`` groups of field
pivots, so two near duplicates share a *cell*: a blocking key built from the distances in the unaffected groups.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations, count, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm import tasks
from tallyhouse.llm.documents import wrap_rows, select_texts, unwrap_rows
from tallyhouse.llm.steps import CheckpointWriter
from tallyhouse.operators.components import find_connected_components
from tallyhouse.operators.joins import lookup_join
from tallyhouse.session import materialize
from tallyhouse.sources.files import ScratchFolder

SEED = 42

FIELD_PIVOTS = [0b11 << shift for shift in range(0, 64, 2)]
SPREAD_PIVOTS = [xxhash.xxh64_intdigest(b"pivot", seed) for seed in range(15)]
PIVOTS = np.array([0, *FIELD_PIVOTS, *SPREAD_PIVOTS], np.uint64)

_GROUPS_PER_CELL = 4


def compute_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return ``doc_id`` and ``bits``, the SimHash fingerprint of the full text as a long, for each row.

    A-Z are lowercased and words are split on ASCII whitespace. A bit is set if it is set in more than half of the
    shingles' XXH64 hashes, so a tie gives 0. A text with fewer than ``shingle_words`` words is a single shingle, and
    a text with no words has fingerprint 0.
    """

    def fingerprint_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        packed = b"".join(
            _compute_simhash(text, shingle_words)
            for text in batch["text"].cast(pa.binary()).to_pylist()
        )
        return pa.record_batch(
            {"doc_id": batch["doc_id"], "bits": np.frombuffer(packed, np.int64)}
        )

    return tasks.map_slices(
        select_texts(docs), fingerprint_batch, "doc_id long, bits long"
    )


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    cell_size: int = 1024,
) -> DataFrame:
    """Return each row's ``doc_id``, hex ``fingerprint`` and ``component_id`` (smallest id in its connected component).

    Fingerprints are connected if their Hamming distance is at most ``max_distance``. Rows with duplicate ids each
    produce an output row. Texts are not truncated. Null and empty texts have fingerprint 0 and are matched like any
    other. Rows with a null id and extra columns are ignored. Empty input returns no rows.
    """
    with ScratchFolder(docs.sparkSession) as scratch:
        return find_duplicate_components(
            materialize(compute_fingerprints(docs, shingle_words), scratch.path),
            max_distance,
            cell_size,
        )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the row with the smallest id in each component, breaking ties by the lexicographically smallest text."""
    components = near_duplicates(docs, shingle_words, max_distance)
    canonical_ids = components.filter(F.col("doc_id") == F.col("component_id")).select(
        "doc_id"
    )
    row_number = F.row_number().over(Window.partitionBy("doc_id").orderBy("text"))
    return unwrap_rows(
        wrap_rows(docs)
        .join(canonical_ids, "doc_id", "left_semi")
        .withColumn("copy", row_number)
        .filter("copy = 1")
    )


def find_duplicate_components(
    fingerprints: DataFrame, max_distance: int, cell_size: int = 1024
) -> DataFrame:
    """Compute ``near_duplicates`` from materialized fingerprints. ``cell_size`` affects memory use, not the result."""
    if not 0 <= max_distance <= 4:
        raise ValueError("max_distance must be from 0 to 4")
    with CheckpointWriter(
        fingerprints.sparkSession, fingerprints.count()
    ) as checkpoints:
        distinct_df = checkpoints.store(
            fingerprints.groupBy("bits").agg(F.min("doc_id").alias("node"))
        )
        cells = _assign_cells(distinct_df, max_distance, cell_size, checkpoints)
        sorted_df = cells.repartition("cell").sortWithinPartitions(
            "cell", F.bit_count("bits")
        )
        edges = tasks.map_batches(
            sorted_df,
            partial(_find_duplicate_edges, max_distance),
            "node long, parent long",
        )
        components = distinct_df.join(
            find_connected_components(edges, checkpoints.path, checkpoints.n_rows),
            "node",
            "left",
        )
        components = components.select(
            "bits", F.coalesce("parent", "node").alias("component_id")
        )
        hex_fingerprint = F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint")
        return checkpoints.result(
            lookup_join(fingerprints, components, "bits").select(
                "doc_id", hex_fingerprint, "component_id"
            )
        )


def compute_pivot_distances(fingerprints: np.ndarray) -> np.ndarray:
    """Return the Hamming distance from each fingerprint (rows) to each pivot (columns)."""
    return np.bitwise_count(fingerprints.view(np.uint64)[:, None] ^ PIVOTS).astype(
        np.int8
    )


def _compute_simhash(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64)
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return np.packbits(bit_counts > len(hashes) // 2).tobytes()


def _assign_cells(
    distinct_df: DataFrame,
    max_distance: int,
    cell_size: int,
    checkpoints: CheckpointWriter,
) -> DataFrame:
    """Return one row per fingerprint and ``cell``, such that cells are bounded in size and near duplicates share one.

    To handle skew, each fingerprint in an oversized cell is reassigned to one cell per bit pattern within half of
    ``max_distance`` (rounded up). Two near duplicates then share the cell of their midpoint, and cell size is bounded
    because only a limited number of fingerprints lie within that radius of any pattern.
    """
    n_groups = max_distance + _GROUPS_PER_CELL
    group_combinations = list(combinations(range(n_groups), _GROUPS_PER_CELL))

    def add_group_keys(batches: tasks.Batches) -> tasks.Batches:
        for batch in batches:
            distances = compute_pivot_distances(batch["bits"].to_numpy())
            relative_distances = (
                distances[:, 1 : 1 + len(FIELD_PIVOTS)] - distances[:, :1]
            ) // 2 + 1
            group_keys = [
                group @ 3 ** np.arange(group.shape[1])
                for group in np.array_split(relative_distances, n_groups, axis=1)
            ]
            offsets = np.arange(len(batch) + 1, dtype=np.int32) * n_groups
            yield batch.append_column(
                "groups",
                pa.ListArray.from_arrays(offsets, np.column_stack(group_keys).ravel()),
            )

    def build_cell_key(combination_id: int, group_indices: tuple[int, ...]) -> Column:
        return F.xxhash64(
            F.lit(combination_id), *(F.col("groups")[group] for group in group_indices)
        )

    keyed_df = checkpoints.store(
        tasks.map_batches(
            distinct_df, add_group_keys, "bits long, node long, groups array<long>"
        )
    )
    cell_members = keyed_df.select(
        "bits",
        "node",
        F.explode(F.array(*map(build_cell_key, count(), group_combinations))).alias(
            "cell"
        ),
    )
    oversized_cells = checkpoints.store(
        cell_members.groupBy("cell")
        .count()
        .filter(F.col("count") > cell_size)
        .select("cell")
    )

    radius = math.ceil(max_distance / 2)
    flip_masks = [
        sum(1 << bit for bit in bits)
        for n in range(radius + 1)
        for bits in combinations(range(64), n)
    ]
    flip_masks = F.expr(
        f"array({', '.join(f'{mask}L' for mask in np.array(flip_masks, np.uint64).view(np.int64))})"
    )
    reassigned_df = (
        cell_members.join(oversized_cells, "cell", "left_semi")
        .select("bits", "node")
        .distinct()
    )
    reassigned_df = reassigned_df.withColumn("cell", F.explode(flip_masks)).withColumn(
        "cell", F.col("cell").bitwiseXOR(F.col("bits"))
    )
    return cell_members.join(oversized_cells, "cell", "left_anti").unionByName(
        reassigned_df
    )


def _find_duplicate_edges(max_distance: int, batches: tasks.Batches) -> tasks.Batches:
    """Scan each cell in order of distance to the first pivot and yield a spanning forest of its near duplicates."""
    for batch in _rebatch_by_cell(batches):
        cells = batch["cell"].to_numpy()
        bits = batch["bits"].to_numpy().view(np.uint64)
        nodes, node_indices = np.unique(batch["node"].to_numpy(), return_inverse=True)
        distances = compute_pivot_distances(bits)
        roots = np.arange(len(nodes))
        left = np.arange(len(cells))
        for stride in count(1):
            left = left[left + stride < len(cells)]
            left = left[cells[left + stride] == cells[left]]
            left = left[
                distances[left + stride, 0] - distances[left, 0] <= max_distance
            ]
            if not len(left):
                break
            candidates = left[
                np.abs(distances[left + stride] - distances[left]).max(axis=1)
                <= max_distance
            ]
            matches = candidates[
                np.bitwise_count(bits[candidates + stride] ^ bits[candidates])
                <= max_distance
            ]
            roots = _merge_components(
                roots, node_indices[matches], node_indices[matches + stride]
            )
        has_parent = nodes != nodes[roots]
        yield pa.record_batch(
            {"node": nodes[has_parent], "parent": nodes[roots][has_parent]}
        )


def _merge_components(
    roots: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Apply union-find to the edges from ``src`` to ``dst`` and return the smallest node in each node's component."""
    while (roots[src] != roots[dst]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[src], roots[dst]),
            np.minimum(roots[src], roots[dst]),
        )
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _rebatch_by_cell(batches: tasks.Batches) -> Iterator[pa.RecordBatch]:
    """Rebatch input that is sorted by cell so that no cell spans two batches."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        combined = pa.concat_batches([*pending, batch])
        last_cell_start = tasks.find_run_starts(combined["cell"].to_numpy())[-1]
        yield combined.slice(0, last_cell_start)
        pending = [combined.slice(last_cell_start)]
    yield from pending
