"""Minimizer-based suffix sampling, and detection of repeated windows from the sorted suffixes."""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np

from billwright.llm.kernels.arrays import (
    GOLDEN,
    LOW_BYTE_MASKS,
    Ragged,
    uint64_windows,
    concat_ranges,
    find_runs,
)
from billwright.llm.kernels.sorted_runs import common_prefix

_WINDOW_BATCH_SIZE = 1 << 16


def min_prefix_bytes(window: int) -> int:
    """Return the minimum number of bytes from a window's anchor to its end."""
    return max(3 * window // 8, min(window, 8))


def anchors(texts: Ragged, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the anchor positions and the backward and forward extents of their windows.

    A window's anchor is its minimizer: the leftmost position with the smallest hash among those
    that leave room for ``min_prefix_bytes``. This depends only on the window's bytes, so identical
    windows have their anchor at the same offset.
    """
    num_windows = max(len(texts.values) - window + 1, 0)
    minimizers = np.empty(num_windows, np.int32)
    for start in range(0, num_windows, _WINDOW_BATCH_SIZE):
        stop = start + _WINDOW_BATCH_SIZE
        minimizers[start:stop] = start + _select_anchors(
            texts.values[start : stop + window - 1], window
        )
    tail_lengths = np.minimum(texts.lengths(), window - 1)
    cross_text_windows = concat_ranges(texts.offsets[1:] - tail_lengths, tail_lengths)
    minimizers[cross_text_windows[cross_text_windows < num_windows]] = -1
    starts, counts = find_runs(minimizers)
    starts, counts = starts[minimizers[starts] >= 0], counts[minimizers[starts] >= 0]
    positions = minimizers[starts].astype(np.int64)
    return positions, positions - starts, starts + counts - 1 + window - positions


def _select_anchors(data: np.ndarray, window: int) -> np.ndarray:
    """Return the anchor position of each full window in the data."""
    min_prefix = min_prefix_bytes(window)
    keys = (
        uint64_windows(data)[: len(data) - min_prefix + 1]
        & LOW_BYTE_MASKS[min(min_prefix, 8)]
    )
    keys *= GOLDEN
    keys &= ~LOW_BYTE_MASKS[4]
    keys |= np.arange(len(keys), dtype=np.uint64)
    num_candidates, width = window - min_prefix + 1, 1
    while step := min(width, num_candidates - width):
        keys = np.minimum(keys[:-step], keys[step:])
        width += step
    return keys.astype(np.int32)


def compute_repeat_extents(
    lcp: np.ndarray,
    suffix_lengths: np.ndarray,
    left_contexts: Sequence[bytes],
    window: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return how far repeated windows extend backward and forward from each sorted suffix's start.

    ``lcp`` holds each suffix's common prefix length with the previous suffix, and ``left_contexts``
    the bytes preceding it, reversed. Two windows that start ``offset`` bytes before their anchors
    are equal if that many bytes of left context match and the remaining suffix bytes match. In
    sorted order, each condition selects a contiguous run with long enough common prefixes, so no
    pairwise comparison is needed.
    """
    count = len(lcp)
    min_prefix = min_prefix_bytes(window)
    by_prefix = sorted(
        zip(np.cumsum(lcp < min_prefix).tolist(), left_contexts, range(count))
    )
    order = np.array([row for _, _, row in by_prefix])
    left_lcp = np.array(
        [0, *(common_prefix(a[1], b[1]) for a, b in pairwise(by_prefix))]
    )
    context_lengths = np.array([len(context) for _, context, _ in by_prefix])
    min_offsets = window - suffix_lengths[order]

    backward = np.zeros(count, np.int64)
    forward = np.zeros(count, np.int64)
    for offset in range(window - min_prefix + 1):
        in_bounds = np.flatnonzero(
            (min_offsets <= offset) & (offset <= context_lengths)
        )
        rows = order[in_bounds]
        right_groups = np.cumsum(lcp < window - offset)
        left_groups = np.cumsum(left_lcp < offset)
        window_keys = left_groups[in_bounds] * (count + 1) + right_groups[rows]
        _, inverse, key_counts = np.unique(
            window_keys, return_inverse=True, return_counts=True
        )
        repeated = rows[key_counts[inverse] > 1]
        backward[repeated] = offset
        forward[repeated] = np.maximum(forward[repeated], window - offset)
    return backward, forward
