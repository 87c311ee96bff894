"""Suffix-array deduplication that removes every occurrence of a long repeated byte string.

The corpus is partitioned into blocks that co-locate equal strings (see ``repeats``). Suffixes with
a common prefix are adjacent in a block's suffix array.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from liftframe.llm.arrays import chunk_by_size, sizes_to_offsets, concat_ranges
from liftframe.llm.batches import map_text_batches, with_struct_fields
from liftframe.llm.repeats import find_repeated_spans
from liftframe.llm.stretches import (
    SEGMENTS_PER_BLOCK,
    SegmentBlocks,
    RepeatSearch,
    get_span_bounds,
    remove_spans,
)
from liftframe.llm.suffix_array import build_suffix_arrays

_SORT_BATCH_SIZE = 400_000


def remove_repeated_bytes(
    docs: DataFrame, length: int = 200, block_stretches: int = SEGMENTS_PER_BLOCK
) -> DataFrame:
    """Remove every UTF-8 byte covered by a ``length``-byte substring that occurs more than once.

    Occurrences may overlap or share a document, but never cross document boundaries. Matching is
    done on the original input, and duplicate rows count as repeats of each other.

    Returns ``doc_id``, the removed ``spans``, ``n_bytes``, ``n_removed`` and ``kept_bytes`` for
    each row. ``kept_bytes`` is binary because a span may end inside a multi-byte character.
    """
    spans_df = find_repeated_spans(
        docs, RepeatSearch(ByteTokens, length, _mark_unique_windows, block_stretches)
    )
    return_type = "struct<n_bytes: long, n_removed: long, kept_bytes: binary>"
    return with_struct_fields(
        spans_df, map_text_batches(_remove_byte_spans, return_type, spans_df.spans)
    ).drop("text")


class ByteTokens:
    """A batch of texts tokenized into individual bytes."""

    def __init__(self, texts: Sequence[bytes]) -> None:
        self._data = b"".join(texts)
        self.offsets = sizes_to_offsets([len(text) for text in texts])

    def symbols(self) -> np.ndarray:
        """Return the concatenated bytes as a ``uint8`` array."""
        return np.frombuffer(self._data, np.uint8)

    def slices(self, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
        """Return the bytes in each ``[start, end)`` range."""
        return [
            self._data[start:end] for start, end in zip(starts.tolist(), ends.tolist())
        ]


def _mark_unique_windows(blocks: SegmentBlocks, length: int) -> np.ndarray:
    """Return a mask of the windows that occur exactly once.

    Blocks of similar size are batched together so that their suffix sorts finish at about the
    same time.
    """
    is_single_copy = blocks.copies == 1
    offsets = sizes_to_offsets(blocks.windows)
    is_unique = is_single_copy.repeat(blocks.windows)

    def sum_per_block(values: np.ndarray) -> np.ndarray:
        prefix_sums = sizes_to_offsets(values)
        return prefix_sums[blocks.first + blocks.sizes] - prefix_sums[blocks.first]

    block_bytes = sum_per_block(blocks.windows + length - 1)
    candidate_blocks = np.flatnonzero(sum_per_block(is_single_copy))
    candidate_blocks = candidate_blocks[np.argsort(block_bytes[candidate_blocks])]
    for chunk in chunk_by_size(block_bytes[candidate_blocks], _SORT_BATCH_SIZE):
        block_indices = candidate_blocks[chunk]
        segment_indices = concat_ranges(
            blocks.first[block_indices], blocks.sizes[block_indices]
        )
        tokens = ByteTokens([blocks.data[i] for i in segment_indices])
        window_counts = blocks.windows[segment_indices]
        pos_to_window = np.full(tokens.offsets[-1], -1)
        pos_to_window[concat_ranges(tokens.offsets[:-1], window_counts)] = (
            concat_ranges(offsets[segment_indices], window_counts)
        )

        suffixes = build_suffix_arrays(
            tokens.symbols(), sizes_to_offsets(block_bytes[block_indices])
        )
        suffixes = suffixes[pos_to_window[suffixes] >= 0]
        sorted_windows = sliding_window_view(tokens.symbols(), length)[suffixes]
        duplicates = np.flatnonzero(
            (sorted_windows[1:] == sorted_windows[:-1]).all(axis=1)
        )
        is_unique[pos_to_window[suffixes[duplicates]]] = is_unique[
            pos_to_window[suffixes[duplicates + 1]]
        ] = False
    return is_unique


def _remove_byte_spans(texts: Sequence[bytes], spans: pa.Array) -> list[tuple]:
    deduped_texts = [
        remove_spans(text, bounds.tolist())
        for text, bounds in zip(texts, get_span_bounds(spans))
    ]
    return [
        (len(text), len(text) - len(deduped), deduped)
        for text, deduped in zip(texts, deduped_texts)
    ]
