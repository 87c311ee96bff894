"""NumPy hashing and index utilities for code that runs on executors."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import xxhash

# The odd multipliers of the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_FIRST_MIX = 0xBF58476D1CE4E5B9
_SECOND_MIX = 0x94D049BB133111EB

_LOW_BYTE_MASKS = np.array([2 ** (8 * size) - 1 for size in range(9)], np.uint64)
_MAX_SHORT_SLICE_BYTES = 32


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end of the last one."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(np.asarray(sizes, np.int64), out=offsets[1:])
    return offsets


def chunk_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices totalling at most ``max_size``; an oversized item gets its own slice."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)`` into one array."""
    ends = sizes.cumsum()
    shifts = (starts - ends + sizes).repeat(sizes)
    return shifts + np.arange(len(shifts))


def find_segment_indices(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each position."""
    return np.searchsorted(offsets, positions, side="right") - 1


def find_equal_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and sizes of the runs of consecutive rows that are equal in all columns."""
    is_boundary = columns[0][1:] != columns[0][:-1]
    for column in columns[1:]:
        is_boundary |= column[1:] != column[:-1]
    return (
        split_at_boundaries(is_boundary)
        if len(columns[0])
        else (np.zeros(0, int), np.zeros(0, int))
    )


def split_at_boundaries(is_boundary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return segment starts and sizes, given a mask of the boundaries between adjacent elements."""
    offsets = np.concatenate(((True,), is_boundary, (True,))).nonzero()[0]
    return offsets[:-1], offsets[1:] - offsets[:-1]


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent half-open spans."""
    if not len(starts):
        return []
    order = np.argsort(starts, kind="stable")
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    group_starts, group_sizes = split_at_boundaries(starts[1:] > max_ends[:-1])
    return list(
        zip(
            starts[group_starts].tolist(),
            max_ends[group_starts + group_sizes - 1].tolist(),
        )
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(_FIRST_MIX)
    values = (values ^ (values >> 27)) * np.uint64(_SECOND_MIX)
    return values ^ (values >> 31)


def hash_ngrams(tokens: np.ndarray, ngram_size: int) -> np.ndarray:
    """Return a 64-bit polynomial rolling hash of each n-gram in an array of unsigned tokens."""
    num_ngrams = len(tokens) - ngram_size + 1
    if num_ngrams < 1:
        return np.zeros(0, np.uint64)
    powers = np.full(len(tokens), _GOLDEN, np.uint64).cumprod()
    prefix_sums = np.zeros(len(tokens) + 1, np.uint64)
    np.cumsum(powers * tokens, out=prefix_sums[1:])
    hashes = prefix_sums[ngram_size:] - prefix_sums[:num_ngrams]
    # Scale all n-grams to the same power, then cancel it with the modular inverse.
    hashes *= powers[num_ngrams - 1 :: -1]
    hashes *= np.uint64(pow(_GOLDEN, -num_ngrams, 2**64))
    return hashes


def hash_slices(data: bytes, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each slice of ``data``. Short slices are read eight bytes at a time."""
    uint64_view = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=1)
    hashes = mix64(uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)])
    pending = np.flatnonzero(sizes > 8)
    for byte_offset in range(8, _MAX_SHORT_SLICE_BYTES, 8):
        remaining_bytes = sizes[pending] - byte_offset
        chunk = (
            uint64_view[starts[pending] + byte_offset]
            & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
        )
        hashes[pending] = mix64(hashes[pending] + chunk)
        pending = pending[remaining_bytes > 8]
    for index, start, size in zip(
        pending, starts[pending].tolist(), sizes[pending].tolist()
    ):
        hashes[index] = xxhash.xxh3_64_intdigest(data[start : start + size])
    return hashes
