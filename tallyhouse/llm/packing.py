"""Best-fit bin packing of tokenized documents into training sequences, in bulk-synchronous steps.

Only documents longer than a sequence are split (Ding et al., "Fewer Truncations Improve Language Modeling", 2024).
Two pieces longer than half the capacity cannot share a sequence, so each opens its own, leaving a gap of unused
capacity. The remaining pieces are placed iteratively:

1. Sort the pending pieces and open gaps by size and rank them.
2. Distribute both round-robin by rank across lanes (independently packed groups). Each lane gets the full range of
   sizes, and each gap belongs to exactly one lane.
3. Each lane processes its pieces in rank order, placing each in the smallest gap that fits. Earlier pieces take
   priority, and any leftover space becomes a new gap.
4. A piece that fits no gap opens a new sequence if its lane has quota left, and otherwise stays pending. Quotas are
   derived from a lower bound on the sequences needed, so that lanes do not each end with a half-empty sequence.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from itertools import count
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm import tasks
from tallyhouse.llm.documents import select_texts
from tallyhouse.llm.ranking import ranked
from tallyhouse.llm.steps import CheckpointWriter
from tallyhouse.llm.tokenizing import encoder_for
from tallyhouse.operators.joins import union_all
from tallyhouse.session import materialize

# A state row is a gap (``key`` is its sequence id) or a piece (``key`` is its row id). ``tie`` breaks ties on size.
_GAP, _WAITING, _PLACED = range(3)
_STATE_COLUMNS = ("kind", "size", "tie", "key", "sequence_id", "offset")

# Quotas are lifted after this many steps, which guarantees that packing terminates.
_QUOTA_STEPS = 4


def tokenize_and_split(
    docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split the result into pieces of at most ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, a 0-based ``piece``, ``start``, ``length`` and ``ids`` as little-endian u32.
    Null or empty text yields one piece containing only ``end_id``. Duplicate document ids are not deduplicated. Rows
    with a null ``doc_id`` and extra columns are ignored. Empty input returns no rows.
    """
    tokenizer_definition = Path(tokenizer_file).read_text(encoding="utf-8")

    def tokenize_batches(batches: tasks.Batches) -> tasks.Batches:
        for rows, ids, offsets in encoder_for(tokenizer_definition).encode(
            batches, end_id
        ):
            n_pieces = -(-np.diff(offsets) // capacity)
            piece_idx = tasks.segment_positions(n_pieces)
            piece_offsets = np.append(
                np.repeat(offsets[:-1], n_pieces) + piece_idx * capacity, len(ids)
            )
            yield pa.record_batch(
                {
                    "doc_id": np.repeat(rows["doc_id"].to_numpy(), n_pieces),
                    "piece": piece_idx.astype(np.int32),
                    "start": piece_idx * capacity,
                    "length": np.diff(piece_offsets),
                    "ids": tasks.to_binary(ids, piece_offsets),
                }
            )

    return tasks.map_batches(
        select_texts(docs),
        tokenize_batches,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack(pieces: DataFrame, capacity: int, lane_rows: int = 4096) -> DataFrame:
    """Assign each piece a ``sequence_id`` and a contiguous ``offset``, overwriting any columns with those names.

    Requires ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``; any other length raises an error. Ties on
    length are broken by a hash of ``doc_id`` and ``piece``, and duplicate rows are all placed. Each task holds
    ``lane_rows`` pieces and gaps at a time. Other columns pass through regardless of name. Empty input returns no rows.
    """
    spark = pieces.sparkSession
    tasks.ship_library(spark)
    length = F.col("length").cast("long")
    size = F.when(length.between(1, capacity), length).otherwise(
        F.raise_error(f"lengths must be 1 to {capacity}")
    )
    key_columns = [
        F.xxhash64("doc_id", "piece").alias("tie"),
        F.monotonically_increasing_id().alias("key"),
    ]
    keyed_df = materialize(
        pieces.select(F.struct("*").alias("row"), size.alias("size"), *key_columns),
        compression="zstd",
    )

    is_long = F.col("size") * 2 > capacity
    placed_dfs = [
        keyed_df.filter(is_long).selectExpr("key", "key AS sequence_id", "0L AS offset")
    ]
    state = keyed_df.select(
        F.when(is_long, _GAP).otherwise(_WAITING).alias("kind"),
        F.when(is_long, capacity - F.col("size"))
        .otherwise(F.col("size"))
        .alias("size"),
        "tie",
        "key",
    )
    with CheckpointWriter(spark, keyed_df.count()) as checkpoints:
        for step in count():
            gap_counts, pending_counts = _count_by_size(state, capacity)
            if not pending_counts.any():
                break
            min_size = int(np.flatnonzero(pending_counts)[0])
            n_lanes = math.ceil(
                (gap_counts[min_size:].sum() + pending_counts.sum()) / lane_rows
            )
            quota = (
                min_sequences_needed(gap_counts, pending_counts) // n_lanes
                if step < _QUOTA_STEPS
                else lane_rows
            )
            step_df = _match_pieces_to_gaps(
                state.filter(F.col("size") >= min_size),
                capacity,
                n_lanes,
                quota,
                checkpoints,
            )
            placed_dfs.append(
                step_df.filter(F.col("kind") == _PLACED).select(
                    "key", "sequence_id", "offset"
                )
            )
            state = step_df.filter(F.col("kind") != _PLACED).drop(
                "sequence_id", "offset"
            )
        placements = checkpoints.result(union_all(placed_dfs))

    row = (
        F.col("row")
        .withField("sequence_id", F.col("sequence_id"))
        .withField("offset", F.col("offset"))
    )
    return keyed_df.join(placements, "key").select(row.alias("row")).select("row.*")


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Concatenate each sequence's ``ids``, and list the ``doc_ids`` and ``offsets`` of its pieces for masking."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("members")
    ids = F.aggregate(
        "members.ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece)
    )
    columns = [
        ids.alias("ids"),
        F.col("members.doc_id").alias("doc_ids"),
        F.col("members.offset").alias("offsets"),
    ]
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select("sequence_id", *columns)
    )


def min_sequences_needed(gap_counts: np.ndarray, pending_counts: np.ndarray) -> int:
    """Return a lower bound on the new sequences needed, given gap and piece counts indexed by size up to capacity.

    Pieces of at least a given size only fit gaps of at least that size, which gives a bound by both total length and
    piece count.
    """
    capacity = len(gap_counts) - 1
    sizes = np.arange(len(gap_counts))
    lower_bound = 0
    for min_size in np.flatnonzero(pending_counts):
        excess_tokens = (pending_counts[min_size:] - gap_counts[min_size:]) @ sizes[
            min_size:
        ]
        excess_pieces = pending_counts[min_size:].sum() - gap_counts[min_size:] @ (
            sizes[min_size:] // min_size
        )
        lower_bound = max(
            lower_bound,
            -(-excess_tokens // capacity),
            -(-excess_pieces // (capacity // min_size)),
        )
    return int(lower_bound)


def _count_by_size(state: DataFrame, capacity: int) -> np.ndarray:
    counts = np.zeros((2, capacity + 1), np.int64)
    for kind, size, n_rows in state.groupBy("kind", "size").count().collect():
        counts[kind, size] = n_rows
    return counts


def _match_pieces_to_gaps(
    state: DataFrame,
    capacity: int,
    n_lanes: int,
    quota: int,
    checkpoints: CheckpointWriter,
) -> DataFrame:
    def pack_group(lane_key: tuple[pa.Scalar], rows: pa.Table) -> pa.Table:
        # The first lane has no quota limit, so every step makes progress.
        return _pack_lane(
            rows.sort_by("rank"), capacity, quota if lane_key[0].as_py() else len(rows)
        )

    ranked_df = ranked(state, ["kind", F.desc("size"), "tie", "key"], checkpoints)
    by_lane = (
        ranked_df.withColumn("lane", F.col("rank") % n_lanes)
        .repartition(n_lanes, "lane")
        .groupBy("lane")
    )
    return checkpoints.store(
        by_lane.applyInArrow(
            pack_group, ", ".join(f"{name} long" for name in _STATE_COLUMNS)
        )
    )


def _pack_lane(lane: pa.Table, capacity: int, quota: int) -> pa.Table:
    rows = list(
        zip(*(lane[name].to_pylist() for name in ("kind", "size", "tie", "key")))
    )
    gaps = sorted(row[1:] for row in rows if row[0] == _GAP)
    state = []
    for size, tiebreaker, key in (row[1:] for row in rows if row[0] == _WAITING):
        best_fit_idx = bisect_left(gaps, (size,))
        if best_fit_idx < len(gaps):
            gap_size, gap_tiebreaker, sequence_id = gaps.pop(best_fit_idx)
        elif quota > 0:
            gap_size = capacity
            gap_tiebreaker = tiebreaker
            sequence_id = key
            quota = quota - 1
        else:
            state.append((_WAITING, size, tiebreaker, key, None, None))
            continue
        state.append((_PLACED, size, tiebreaker, key, sequence_id, capacity - gap_size))
        if gap_size > size:
            insort(gaps, (gap_size - size, gap_tiebreaker, sequence_id))
    state += [(_GAP, *gap, None, None) for gap in gaps]
    return pa.table(
        [pa.array(column, pa.int64()) for column in zip(*state)], _STATE_COLUMNS
    )
