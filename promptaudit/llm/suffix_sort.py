"""Task-local steps of passage deduplication: window anchoring and a depth-limited radix sort."""

from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from promptaudit.llm.arrays import (
    lengths_to_offsets,
    mix64,
    concat_ranges,
    run_start_mask,
)

DIGIT_BYTES = 4

# Periodic text can have the same anchor indefinitely, so split runs at this length.
MAX_RUN_WINDOWS = 1 << 14


class WindowRuns(NamedTuple):
    """Runs of consecutive windows that belong to the same text and share an anchor."""

    text: np.ndarray
    position: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray
    # At least the number of occurrences of the anchor in the run.
    occurrences: np.ndarray


def _loads(data: np.ndarray, dtype: str, padding: int) -> np.ndarray:
    """Read a `dtype` integer at every byte offset, including `padding` zero bytes past the end."""
    padded = np.concatenate([data, np.zeros(padding + 8, np.uint8)])
    strided_view = np.ndarray(len(data) + padding, dtype, padded, strides=(1,))
    return strided_view.astype(np.uint64)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def find_anchored_runs(
    data: np.ndarray, offsets: np.ndarray, window: int, anchor_bytes: int
) -> WindowRuns:
    """Group each text's consecutive windows into runs that share an anchor.

    A window's anchor is its minimizer: the smallest hash of its substrings of length
    `anchor_bytes`. It depends only on the window's content, so equal windows have equal anchors.
    """
    n_candidates = window - anchor_bytes + 1
    packed_bytes = _loads(data, "<u8", 2 * window + 1)
    hashes = np.zeros(len(data) + 2 * n_candidates, np.uint64)
    for offset in range(0, anchor_bytes, 8):
        unused_bits = 8 * max(0, offset + 8 - anchor_bytes)
        hashes = mix64(hashes + (packed_bytes[offset:][: len(hashes)] << unused_bits))

    window_counts = np.maximum(np.diff(offsets) - window + 1, 0)
    positions = concat_ranges(offsets[:-1], window_counts)
    window_offsets = lengths_to_offsets(window_counts)
    anchors = _sliding_minimum(hashes, n_candidates)[positions]
    is_run_start = run_start_mask(anchors)
    is_run_start[window_offsets[:-1][window_counts > 0]] = True
    is_run_start[::MAX_RUN_WINDOWS] = True
    run_starts = np.flatnonzero(is_run_start)

    # A run longer than `n_candidates` has its anchor twice in the first `2 * n_candidates` hashes.
    nearby_hashes = sliding_window_view(hashes, 2 * n_candidates)[positions[run_starts]]
    return WindowRuns(
        text=np.searchsorted(window_offsets, run_starts, side="right") - 1,
        position=positions[run_starts],
        windows=np.diff(run_starts, append=len(anchors)),
        anchor=anchors[run_starts].view(np.int64),
        occurrences=np.count_nonzero(
            nearby_hashes == anchors[run_starts, None], axis=1
        ),
    )


def mark_duplicate_suffixes(
    data: np.ndarray, suffixes: np.ndarray, buckets: np.ndarray, depth: int
) -> np.ndarray:
    """Return a mask of suffixes whose first `depth` bytes match an earlier suffix in their bucket.

    `suffixes` are positions in `data`, grouped by bucket. Each pass splits the groups by their
    next digit, most significant first, and drops singleton groups. The sort is stable, so a group
    remaining at `depth` holds the copies of one window, starting with its first occurrence.
    """
    digits = _loads(data, f">u{DIGIT_BYTES}", 0)
    active = np.arange(len(suffixes))
    is_group_start = run_start_mask(buckets)
    for offset in range(0, depth, DIGIT_BYTES):
        unused_bits = 8 * max(0, offset + DIGIT_BYTES - depth)
        digit = digits[offset:][suffixes[active]] >> unused_bits
        keys = np.cumsum(is_group_start, dtype=np.uint64) << 8 * DIGIT_BYTES | digit
        order = np.argsort(keys, kind="stable")
        is_group_start = run_start_mask(keys[order])
        is_tied = ~(is_group_start & np.roll(is_group_start, -1))
        active = active[order][is_tied]
        is_group_start = is_group_start[is_tied]
    is_duplicate = np.zeros(len(suffixes), bool)
    is_duplicate[active[~is_group_start]] = True
    return is_duplicate
