"""Select an anchor for each sliding window of tokens, so that identical windows share an anchor.

A window's anchor is its minimizer: the n-gram in the window with the smallest hash.
Adjacent windows usually share a minimizer, so a text has far fewer anchors than windows.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from liftframe.llm.arrays import find_equal_runs, hash_ngrams, find_segment_indices

_WINDOWS_PER_BLOCK = 2**15
_POSITION_MASK = np.uint64(2**32 - 1)


class AnchorRuns(NamedTuple):
    """Runs of consecutive windows that share an anchor. Each field has one value per run."""

    text: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray
    # True if the anchor occurs at multiple positions, so the run may contain duplicate windows.
    periodic: np.ndarray


def find_anchor_runs(
    tokens: np.ndarray, offsets: np.ndarray, window_size: int, anchor: int
) -> AnchorRuns:
    """Group the windows of each text into runs of fewer than ``2 * window_size`` windows.

    ``offsets`` marks the text boundaries in ``tokens``, and ``anchor`` is the n-gram length.
    """
    num_windows = len(tokens) - window_size + 1
    if num_windows < 1:
        return AnchorRuns(*[np.zeros(0, np.int64)] * 4, np.zeros(0, bool))
    is_boundary = np.zeros(len(tokens) + 1, bool)
    is_boundary[offsets] = is_boundary[np.maximum(offsets - window_size + 1, 0)] = (
        is_boundary[::_WINDOWS_PER_BLOCK]
    ) = True

    blocks = []
    for block_start in range(0, num_windows, _WINDOWS_PER_BLOCK):
        hashes = hash_ngrams(
            tokens[block_start : block_start + _WINDOWS_PER_BLOCK + window_size - 1],
            anchor,
        )
        sort_keys = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
        minimizers = _sliding_min(sort_keys, window_size - anchor + 1)
        is_run_start = is_boundary[block_start : block_start + len(minimizers)]
        is_run_start[1:] |= minimizers[1:] != minimizers[:-1]
        starts = np.flatnonzero(is_run_start)
        positions = (minimizers[starts] & _POSITION_MASK).view(np.int64)
        blocks.append(
            (
                block_start + starts,
                block_start + positions,
                hashes[positions].view(np.int64),
            )
        )
    starts, positions, anchors = map(np.concatenate, zip(*blocks))
    ends = np.append(starts[1:], num_windows)
    text_indices = find_segment_indices(offsets, starts)

    # Drop windows that cross a text boundary, and merge runs that were split at a block boundary.
    valid_runs = np.flatnonzero(starts + window_size <= offsets[text_indices + 1])
    group_starts, group_sizes = find_equal_runs(positions[valid_runs])
    first = valid_runs[group_starts]
    last = valid_runs[group_starts + group_sizes - 1]
    # In periodic text the anchor's position shifts every period while its hash stays the same.
    local_starts = starts[first] - offsets[text_indices[first]]
    group_starts, group_sizes = find_equal_runs(
        anchors[first], text_indices[first], local_starts // window_size
    )
    first = first[group_starts]
    last = last[group_starts + group_sizes - 1]
    return AnchorRuns(
        text_indices[first],
        local_starts[group_starts],
        ends[last] - starts[first],
        anchors[first],
        group_sizes > 1,
    )


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values
