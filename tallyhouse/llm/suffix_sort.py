"""Suffix array construction by merge sort, using prefix hashes to compare two suffixes in logarithmic time."""

from __future__ import annotations

import random
from itertools import count

import numpy as np

from tallyhouse.llm.tasks import segment_positions

MODULUS = (1 << 31) - 1


def build_suffix_array(
    texts: np.ndarray,
    lengths: np.ndarray,
    group_sizes: np.ndarray,
    base: int = 1_000_003,
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes within each group. Return the sort order and the longest common prefix (LCP) array.

    Row ``i`` of ``texts`` holds the first ``lengths[i]`` bytes of a suffix, and each group is a contiguous range of
    rows. The result is verified against the bytes; if a hash collision corrupted it, the sort is retried with a
    different base.
    """
    group_positions = segment_positions(group_sizes)
    for attempt in count():
        order = _merge_sort(_HashedSuffixes(texts, lengths, base), group_positions)
        lcp = _compute_verified_lcp(texts, lengths, order, group_positions)
        if lcp is not None:
            return order, lcp
        base = random.Random(attempt).randrange(257, MODULUS)


class _HashedSuffixes:
    def __init__(self, texts: np.ndarray, lengths: np.ndarray, base: int):
        self._texts = texts
        self._lengths = lengths
        self._width = texts.shape[1]
        hashes = np.zeros((self._width + 1, len(texts)), np.uint32)
        running_hash = np.zeros(len(texts), np.uint64)
        for length, column in enumerate(np.ascontiguousarray(texts.T), 1):
            running_hash = running_hash * np.uint64(base) + column
            running_hash -= running_hash // np.uint64(MODULUS) * np.uint64(MODULUS)
            hashes[length] = running_hash
        self._prefix_hashes = hashes.T.ravel()

    def precedes(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        return _sorts_before(
            self._texts,
            self._lengths,
            first,
            second,
            self._common_extension(first, second),
        )

    def _common_extension(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Find the LCP length of each pair by binary search over prefix hashes."""
        limit = np.minimum(self._lengths[first], self._lengths[second])
        first = first * (self._width + 1)
        second = second * (self._width + 1)
        lcp = np.zeros(len(first), np.int64)
        for bit in reversed(range(self._width.bit_length())):
            probe = np.minimum(lcp + (1 << bit), limit)
            is_equal = self._prefix_hashes.take(
                first + probe
            ) == self._prefix_hashes.take(second + probe)
            lcp = np.where(is_equal, probe, lcp)
        return lcp


def _sorts_before(
    texts: np.ndarray,
    lengths: np.ndarray,
    first: np.ndarray,
    second: np.ndarray,
    lcp: np.ndarray,
) -> np.ndarray:
    """Return whether ``first`` sorts strictly before ``second``, given the length of their common prefix."""
    is_prefix = lcp == np.minimum(lengths[first], lengths[second])
    column = np.minimum(lcp, texts.shape[1] - 1)
    return np.where(
        is_prefix,
        lengths[first] < lengths[second],
        texts[first, column] < texts[second, column],
    )


def _merge_sort(suffixes: _HashedSuffixes, group_positions: np.ndarray) -> np.ndarray:
    """Merge sort all groups at once, bottom-up, binary searching the left run for each suffix of the right run."""
    order = np.arange(len(group_positions))
    for level in range(int(group_positions.max(initial=0)).bit_length()):
        width = 1 << level
        in_right_run = group_positions & width > 0
        right_suffixes = order[in_right_run]
        run_offsets = group_positions[in_right_run] % width
        high = np.flatnonzero(in_right_run) - run_offsets
        low = high - width
        for _ in range(level + 1):
            middle = (low + high) // 2
            is_before = suffixes.precedes(right_suffixes, order[middle]) | (low == high)
            low = np.where(is_before, low, middle + 1)
            high = np.where(is_before, middle, high)
        merged = np.full(len(order), -1)
        # A hash collision can make insertion points non-monotonic. That may corrupt the order but must not drop a suffix.
        merged[np.maximum.accumulate(low) + run_offsets] = right_suffixes
        merged[merged < 0] = order[~in_right_run]
        order = merged
    return order


def _compute_verified_lcp(
    texts: np.ndarray,
    lengths: np.ndarray,
    order: np.ndarray,
    group_positions: np.ndarray,
) -> np.ndarray | None:
    """Compute the exact LCP array from the bytes, or return None if any adjacent pair is out of order."""
    non_first_indices = np.flatnonzero(group_positions > 0)
    first = order[non_first_indices - 1]
    second = order[non_first_indices]
    mismatches = texts[first] != texts[second]
    pair_lcp = np.where(
        mismatches.any(axis=1), mismatches.argmax(axis=1), texts.shape[1]
    )
    pair_lcp = np.minimum(pair_lcp, np.minimum(lengths[first], lengths[second]))
    if _sorts_before(texts, lengths, second, first, pair_lcp).any():
        return None
    lcp = np.zeros(len(order), np.int64)
    lcp[non_first_indices] = pair_lcp
    return lcp
