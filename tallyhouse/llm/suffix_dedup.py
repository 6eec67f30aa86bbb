"""Exact substring deduplication across documents, using a sparse, distributed suffix array.

Every window of the minimum length has an *anchor* (its minimizer): the substring of about half that length with the
smallest hash. Equal windows have equal anchors, and adjacent windows usually share one, so only suffixes that start
at anchors are sorted. Documents are shuffled once into blocks, which then exchange messages with hash buckets:

1. Blocks count their anchors, and buckets report which ones occur more than once.
2. Blocks send the *context* of each repeated anchor: the bytes of the windows that share it. Contexts are first
   deduplicated within the block. To avoid skew, the windows of a hot anchor are routed individually by their own hash.
3. Buckets sort the suffixes to the right of the anchors and the reversed prefixes to their left. Two windows are
   equal if and only if both sorts show long enough common prefixes, so hash collisions cannot affect the result.
4. Blocks remove the spans that the buckets also found in a document with a smaller id.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from tallyhouse.llm.compression import compress_columns, decompress_columns
from tallyhouse.llm.documents import wrap_rows, select_texts, unwrap_rows
from tallyhouse.llm.suffix_sort import build_suffix_array
from tallyhouse.llm.tasks import (
    from_binary,
    map_slices,
    lengths_to_offsets,
    segment_positions,
    find_run_starts,
    to_binary,
)

# Positions are byte offsets within a block. A context spans ``left`` bytes before its anchor's start and ``right``
# bytes from it. ``owner`` is the offset of its first window, and also identifies any windows split from it.
_CONTEXT_DTYPE = np.dtype(
    [
        ("tag", "u4"),
        ("owner", "i4"),
        ("anchor", "i4"),
        ("left", "i2"),
        ("right", "i2"),
        ("doc_id", "i8"),
    ]
)
# The byte range to remove from a context, relative to ``owner``.
_REMOVAL_DTYPE = np.dtype([("owner", "i4"), ("start", "i2"), ("end", "i2")])
# A duplicate of an earlier context (``source``) in the same document, which inherits that context's removals.
_ECHO_DTYPE = np.dtype([("owner", "i4"), ("source", "i4")])

_RESULT_SCHEMA = "n_bytes long, n_removed long, spans array<struct<start: long, end: long>>, kept binary"
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_STRIDE_BITS = 16
_COMPARISON_BATCH_SIZE = 1 << 18


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = 50,
    block_bytes: int = 4 << 20,
    crowded_above: int = 8192,
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` that also occurs in a document with a smaller id.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, the maximal removed ``spans`` (start, end) and the ``kept`` bytes
    for each row. Texts of any length are compared in full as UTF-8 bytes, before any removals. Null texts are treated
    as empty, and texts shorter than ``min_bytes`` are unchanged. Rows with the same id each produce an output row and
    are not deduplicated against each other. Rows with a null id and extra columns are ignored. Empty input produces
    empty output.

    Each task processes one block, sized by ``count_blocks`` from ``block_bytes``, or one longer text. An anchor is
    treated as a hot key if it occurs more than ``crowded_above`` times. Neither setting affects the result.
    """
    return _run_deduplication(
        select_texts(docs),
        min_bytes,
        block_bytes,
        crowded_above,
        whole_characters=False,
    )


def deduplicate_passages(
    docs: DataFrame,
    min_bytes: int = 50,
    block_bytes: int = 4 << 20,
    crowded_above: int = 8192,
) -> DataFrame:
    """Apply ``remove_repeats`` to ``docs``, removing whole UTF-8 characters and dropping fully removed documents."""
    result_df = _run_deduplication(
        wrap_rows(docs), min_bytes, block_bytes, crowded_above, whole_characters=True
    )
    remaining_df = result_df.filter("n_removed = 0 OR n_removed < n_bytes").withColumn(
        "text", F.col("kept").cast("string")
    )
    return unwrap_rows(remaining_df, F.col("n_removed") > 0)


def count_blocks(total_bytes: int, min_bytes: int, block_bytes: int) -> int:
    """Return the number of blocks needed for ``block_bytes`` each, capped at the number of anchors per block.

    A passage that occurs in every block sends one row per block to its bucket. The cap keeps this within the bucket's
    normal load. The trade-off is that block size grows with the square root of a very large corpus: 35 MB at 100 TB.
    """
    n_anchors = 4 * total_bytes // min_bytes
    return max(1, min(math.ceil(total_bytes / block_bytes), math.isqrt(n_anchors)))


def _run_deduplication(
    df: DataFrame,
    min_bytes: int,
    block_bytes: int,
    crowded_above: int,
    whole_characters: bool,
) -> DataFrame:
    if not 2 <= min_bytes <= 1024:
        raise ValueError("min_bytes must be from 2 to 1024")
    total_bytes = df.agg(F.sum(F.octet_length("text") + 16)).first()[0] or 1
    layout = _BlockLayout(min_bytes, count_blocks(total_bytes, min_bytes, block_bytes))
    df = df.withColumn("text", F.col("text").cast("binary"))
    compressed_df = map_slices(
        df, lambda batch: compress_columns(batch, text=1), df.schema
    )
    block_id = F.pmod(F.xxhash64("doc_id", "text"), F.lit(layout.n_buckets))
    # Spark reuses this shuffle for all three passes over the blocks.
    blocks_df = compressed_df.withColumn("block", block_id).repartition("block")

    def cogroup_with_blocks(messages_df: DataFrame):
        return blocks_df.groupBy("block").cogroup(messages_df.groupBy("to"))

    counts_df = blocks_df.groupBy("block").applyInArrow(
        lambda block: _count_anchors(_DocumentBlock(block, layout)),
        "to long, sender long, tags binary, counts binary",
    )
    repeated_df = counts_df.groupBy("to").applyInArrow(
        lambda messages: _find_repeated_anchors(messages, crowded_above),
        "to long, sender long, tags binary, crowded binary",
    )
    contexts_df = cogroup_with_blocks(repeated_df).applyInArrow(
        lambda block, messages: _emit_contexts(_DocumentBlock(block, layout), messages),
        "to long, sender long, contexts binary, texts binary, removals binary, echoes binary",
    )
    removals_df = contexts_df.groupBy("to").applyInArrow(
        lambda messages: _compare_contexts(messages, layout),
        "to long, sender long, removals binary, echoes binary",
    )
    return cogroup_with_blocks(removals_df).applyInArrow(
        lambda block, messages: _apply_removals(
            _DocumentBlock(block, layout), messages, whole_characters
        ),
        StructType([*df.drop("text").schema, *DataType.fromDDL(_RESULT_SCHEMA)]),
    )


@dataclass(frozen=True)
class _BlockLayout:
    window: int
    n_buckets: int

    @property
    def reach(self) -> int:
        """The maximum offset of an anchor within its window."""
        return self.window - self.window // 2

    def route(self, hashes: np.ndarray) -> np.ndarray:
        """Return routing keys: the bucket id in the high 32 bits, and the anchor's tag within it in the low 32."""
        mixed = (hashes ^ hashes >> 29) * np.uint64(_HASH_MULTIPLIER)
        return (
            (mixed >> 32) % np.uint64(self.n_buckets) << 32 | mixed & 0xFFFFFFFF
        ).astype(np.int64)


class _DocumentBlock:
    """A block of documents, sorted by id and concatenated so that byte offsets are the same on every pass."""

    def __init__(self, table: pa.Table, layout: _BlockLayout):
        self.shape = layout
        self.number = table["block"][0].as_py()
        self.rows = decompress_columns(table, text=1).sort_by(
            [("doc_id", "ascending"), ("text", "ascending")]
        )
        self.data, self.offsets = from_binary(self.rows["text"], np.uint8)

    def contexts(self) -> tuple[np.ndarray, np.ndarray]:
        """Return one context per run of windows that share an anchor, and the routing keys of those anchors."""
        window = self.shape.window
        reach = self.shape.reach
        ends = self.offsets[1:]
        is_window = _interval_mask(
            self.offsets[:-1],
            np.maximum(ends - window + 1, self.offsets[:-1]),
            len(self.data),
        )
        doc_ids = self.rows["doc_id"].to_numpy()
        chunks = [(np.zeros(0, _CONTEXT_DTYPE), np.zeros(0, np.int64))]
        stride = (1 << _STRIDE_BITS) - window
        for offset in range(0, len(self.data) - window + 1, stride):
            hashes = _rolling_hashes(
                self.data[offset : offset + stride + window - 1], window - reach
            )
            anchors = _sliding_argmin(hashes, reach + 1)
            anchors[~is_window[offset : offset + len(anchors)]] = -1
            boundaries = np.append(find_run_starts(anchors), len(anchors))
            is_valid = anchors[boundaries[:-1]] >= 0
            first = boundaries[:-1][is_valid]
            last = boundaries[1:][is_valid] - 1
            anchor = anchors[first]
            doc_idx = np.searchsorted(ends, offset + first, "right")
            keys = self.shape.route(hashes[anchor])
            extent = (anchor - first, last + window - anchor)
            chunks.append(
                (
                    _to_structured_array(
                        _CONTEXT_DTYPE,
                        keys,
                        offset + first,
                        offset + anchor,
                        *extent,
                        doc_ids[doc_idx],
                    ),
                    keys,
                )
            )
        return tuple(map(np.concatenate, zip(*chunks)))

    def first_equal(self, contexts: np.ndarray) -> np.ndarray:
        """For each context, return the index of the first context in its batch with the same extent and bytes.

        A typical block fits in one batch. Highly repetitive text has a context at nearly every byte and needs several.
        """
        first_indices = np.empty(len(contexts), np.int32)
        for offset in range(0, len(contexts), _COMPARISON_BATCH_SIZE):
            batch = contexts[offset : offset + _COMPARISON_BATCH_SIZE]
            extents = np.column_stack([batch["left"], batch["right"]]).view(np.uint8)
            dedup_keys = to_binary(
                np.hstack([extents, self.texts_around(batch)]),
                np.arange(len(batch) + 1),
            )
            codes = dedup_keys.dictionary_encode().indices.to_numpy()
            first_indices[offset : offset + len(batch)] = (
                offset + np.unique(codes, return_index=True)[1][codes]
            )
        return first_indices

    def texts_around(self, contexts: np.ndarray) -> np.ndarray:
        """Return one zero-padded row of bytes per context, with the anchor aligned at column ``reach``."""
        window = self.shape.window
        reach = self.shape.reach
        texts = sliding_window_view(np.pad(self.data, (reach, window)), reach + window)[
            contexts["anchor"]
        ]
        columns = np.arange(-reach, window, dtype=np.int16)
        texts *= columns >= -contexts["left"][:, None]
        texts *= columns < contexts["right"][:, None]
        return texts


def _count_anchors(block: _DocumentBlock) -> pa.Table:
    keys, counts = np.unique(block.contexts()[1], return_counts=True)
    return _build_messages(
        keys >> 32,
        block.number,
        tags=keys.astype(np.uint32),
        counts=counts.astype(np.uint32),
    )


def _find_repeated_anchors(messages: pa.Table, crowded_above: int) -> pa.Table:
    tags, senders = _opened(messages, "tags", np.uint32)
    anchor_idx = np.unique(tags, return_inverse=True)[1]
    totals = np.bincount(anchor_idx, _opened(messages, "counts", np.uint32)[0])[
        anchor_idx
    ]
    is_repeated = totals > 1
    return _build_messages(
        senders[is_repeated],
        messages["to"][0].as_py(),
        tags=tags[is_repeated],
        crowded=totals[is_repeated] > crowded_above,
    )


def _emit_contexts(block: _DocumentBlock, messages: pa.Table) -> pa.Table:
    tags, buckets = _opened(messages, "tags", np.uint32)
    repeated_keys = buckets << 32 | tags
    contexts, keys = block.contexts()
    is_repeated = _is_in(keys, repeated_keys)
    contexts = contexts[is_repeated]
    keys = keys[is_repeated]

    sources = contexts[block.first_equal(contexts)]
    is_first = sources["owner"] == contexts["owner"]
    is_resolved = sources["doc_id"] < contexts["doc_id"]
    duplicate_refs = _to_structured_array(
        _ECHO_DTYPE, contexts["owner"], sources["owner"]
    )[~is_first & ~is_resolved]

    is_hot = _is_in(keys, repeated_keys[_opened(messages, "crowded", np.bool_)[0]])
    windows = _extract_windows(contexts[is_first & is_hot], block.shape.window)
    window_texts = block.texts_around(windows)
    window_keys = block.shape.route(_row_hashes(window_texts))
    windows["tag"] = window_keys
    is_unresolved = windows["doc_id"] == windows["doc_id"][block.first_equal(windows)]

    is_unsplit = is_first & ~is_hot
    outgoing = _build_messages(
        np.concatenate([keys[is_unsplit], window_keys[is_unresolved]]) >> 32,
        block.number,
        contexts=np.concatenate([contexts[is_unsplit], windows[is_unresolved]]),
        texts=np.concatenate(
            [block.texts_around(contexts[is_unsplit]), window_texts[is_unresolved]]
        ),
    )
    outgoing = compress_columns(outgoing, contexts=_CONTEXT_DTYPE.itemsize, texts=1)
    # Locally resolved duplicates are routed back to this block through the bucket with the same id.
    resolved = np.concatenate([contexts[is_resolved], windows[~is_unresolved]])
    removals = _build_removals(resolved, resolved["left"], resolved["right"])
    loopback = {
        "to": block.number,
        "sender": block.number,
        "removals": removals.tobytes(),
        "echoes": duplicate_refs.tobytes(),
    }
    return pa.concat_tables(
        [outgoing, pa.Table.from_pylist([loopback])], promote_options="default"
    )


def _compare_contexts(messages: pa.Table, layout: _BlockLayout) -> pa.Table:
    messages = decompress_columns(messages, contexts=_CONTEXT_DTYPE.itemsize, texts=1)
    contexts, senders = _opened(messages, "contexts", _CONTEXT_DTYPE)
    texts = from_binary(messages["texts"], np.uint8)[0].reshape(
        -1, layout.reach + layout.window
    )
    order = np.lexsort((contexts["doc_id"], contexts["tag"]))
    contexts, senders, texts = contexts[order], senders[order], texts[order]
    left, right, doc_ids = (
        np.ascontiguousarray(contexts[name]) for name in ("left", "right", "doc_id")
    )

    group_sizes = np.diff(find_run_starts(contexts["tag"]), append=len(contexts))
    backward = build_suffix_array(texts[:, layout.reach - 1 :: -1], left, group_sizes)
    forward = build_suffix_array(texts[:, layout.reach :], right, group_sizes)

    removed_left = np.zeros_like(left)
    removed_right = np.zeros_like(right)
    for left_len in range(layout.reach + 1):
        right_len = layout.window - left_len
        candidates = np.flatnonzero((left >= left_len) & (right >= right_len))
        window_ids = (
            _prefix_class_ids(*forward, right_len)[candidates] * (len(contexts) + 1)
            + _prefix_class_ids(*backward, left_len)[candidates]
        )
        _, first_indices, inverse = np.unique(
            window_ids, return_index=True, return_inverse=True
        )
        duplicates = candidates[
            doc_ids[candidates] > doc_ids[candidates[first_indices]][inverse]
        ]
        removed_left[duplicates] = left_len
        removed_right[duplicates] = np.maximum(removed_right[duplicates], right_len)

    has_removal = removed_right > 0
    bucket = messages["to"][0].as_py()
    replies = _build_messages(
        senders[has_removal],
        bucket,
        removals=_build_removals(contexts, removed_left, removed_right)[has_removal],
    )
    loopbacks = messages.select(["to", "sender", "removals", "echoes"]).drop_null()
    return pa.concat_tables([replies, loopbacks], promote_options="default")


def _apply_removals(
    block: _DocumentBlock, messages: pa.Table, whole_characters: bool
) -> pa.Table:
    removals = _opened(messages, "removals", _REMOVAL_DTYPE)[0]
    removals = removals[np.argsort(removals["owner"])]
    duplicate_refs = _opened(messages, "echoes", _ECHO_DTYPE)[0]
    low, high = (
        np.searchsorted(removals["owner"], duplicate_refs["source"], side)
        for side in ("left", "right")
    )
    inherited_removals = removals[
        np.repeat(low, high - low) + segment_positions(high - low)
    ]
    inherited_removals["owner"] = np.repeat(duplicate_refs["owner"], high - low)
    removals = np.concatenate([removals, inherited_removals])
    starts, ends = (removals["owner"] + removals[field] for field in ("start", "end"))
    if whole_characters:
        is_continuation_byte = np.append(block.data & 0xC0 == 0x80, False)
        for _ in range(3):
            starts = starts - is_continuation_byte[starts]
            ends = ends + is_continuation_byte[ends]

    is_removed = _interval_mask(starts, ends, len(block.data))
    padded = np.pad(is_removed, 1)
    boundaries = np.union1d(np.flatnonzero(padded[1:] != padded[:-1]), block.offsets)
    starts = boundaries[:-1][is_removed[boundaries[:-1]]]
    ends = boundaries[1:][is_removed[boundaries[:-1]]]
    span_offsets = np.searchsorted(starts, block.offsets)
    cumulative_removed = lengths_to_offsets(ends - starts)[span_offsets]
    doc_starts = np.repeat(block.offsets[:-1], np.diff(span_offsets))
    spans = pa.StructArray.from_arrays(
        [starts - doc_starts, ends - doc_starts], ["start", "end"]
    )
    return pa.table(
        {
            name: block.rows[name]
            for name in block.rows.column_names
            if name not in ("text", "block")
        }
        | {
            "n_bytes": np.diff(block.offsets),
            "n_removed": np.diff(cumulative_removed),
            "spans": pa.ListArray.from_arrays(span_offsets.astype(np.int32), spans),
            "kept": to_binary(
                block.data[~is_removed], block.offsets - cumulative_removed
            ),
        }
    )


def _rolling_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Compute the polynomial hash of every substring of ``length`` bytes by repeated doubling."""
    byte_hashes = (data + np.uint64(1)) * np.uint64(_HASH_MULTIPLIER)
    hashes, covered = byte_hashes, 1
    for bit in f"{length:b}"[1:]:
        hashes = (
            hashes[:-covered] * np.uint64(pow(_HASH_MULTIPLIER, covered, 1 << 64))
            + hashes[covered:]
        )
        covered *= 2
        if bit == "1":
            hashes = hashes[:-1] * np.uint64(_HASH_MULTIPLIER) + byte_hashes[covered:]
            covered += 1
    return hashes


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the argmin of each window of ``width`` hashes, comparing high bits only. Ties go to the leftmost."""
    minima = hashes >> _STRIDE_BITS << _STRIDE_BITS | np.arange(
        len(hashes), dtype=np.uint64
    )
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    return (minima & (1 << _STRIDE_BITS) - 1).view(np.int64)


def _row_hashes(texts: np.ndarray) -> np.ndarray:
    return np.einsum(
        "ij,j->i",
        texts,
        np.cumprod(np.full(texts.shape[1], _HASH_MULTIPLIER, np.uint64)),
    )


def _extract_windows(contexts: np.ndarray, window: int) -> np.ndarray:
    n_windows = contexts["left"] + contexts["right"] - window + 1
    windows = np.repeat(contexts, n_windows)
    windows["left"] -= segment_positions(n_windows)
    windows["right"] = window - windows["left"]
    return windows


def _prefix_class_ids(order: np.ndarray, lcp: np.ndarray, length: int) -> np.ndarray:
    """Assign each suffix an equivalence class id based on its first ``length`` bytes."""
    class_ids = np.empty(len(order), np.int64)
    class_ids[order] = np.cumsum(lcp < length)
    return class_ids


def _build_removals(
    contexts: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    anchor_offset = contexts["anchor"] - contexts["owner"]
    return _to_structured_array(
        _REMOVAL_DTYPE, contexts["owner"], anchor_offset - left, anchor_offset + right
    )


def _interval_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length ``size`` marking the positions covered by any of the half-open intervals."""
    ends = np.sort(ends)
    starts = np.maximum(np.sort(starts), np.append(0, ends)[:-1])
    lengths = np.diff(np.column_stack([starts, ends]).ravel(), prepend=0, append=size)
    return np.repeat(np.arange(len(lengths)) % 2 == 1, lengths)


def _is_in(values: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    return pc.is_in(values, pa.array(value_set)).to_numpy(zero_copy_only=False)


def _to_structured_array(dtype: np.dtype, *columns: np.ndarray) -> np.ndarray:
    records = np.empty(len(columns[0]), dtype)
    for name, column in zip(dtype.names, columns, strict=True):
        records[name] = column
    return records


def _build_messages(
    destinations: np.ndarray, sender: int, **payloads: np.ndarray
) -> pa.Table:
    """Pack the arrays into binary columns, so that Spark shuffles one row per destination instead of per anchor."""
    order = np.argsort(destinations, kind="stable")
    starts = find_run_starts(destinations[order])
    packed = {
        name: to_binary(values[order], np.append(starts, len(order)))
        for name, values in payloads.items()
    }
    return pa.table(
        {
            "to": destinations[order[starts]],
            "sender": np.full(len(starts), sender),
            **packed,
        }
    )


def _opened(
    messages: pa.Table, column: str, dtype: np.typing.DTypeLike
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack ``column`` from all messages into one array, and return it with the sender of each element."""
    values, offsets = from_binary(messages[column], dtype)
    return values, np.repeat(messages["sender"].to_numpy(), np.diff(offsets))
