"""Substring deduplication by relative Lempel-Ziv parsing, keeping each passage's first occurrence.

The reference for a document segment is all text that precedes it. The reference is partitioned into
blocks by anchor (see ``repeats``), and each segment is parsed against the only block that can
contain a long factor of it. Words are split on ASCII whitespace and compared without normalization.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from liftframe.llm.arrays import sizes_to_offsets
from liftframe.llm.batches import map_text_batches, with_struct_fields
from liftframe.llm.repeats import find_repeated_spans
from liftframe.llm.stretches import (
    SEGMENTS_PER_BLOCK,
    SegmentBlocks,
    RepeatSearch,
    get_span_bounds,
    remove_spans,
)
from liftframe.llm.words import WordBuffer, find_word_starts


def remove_repeated_words(
    docs: DataFrame, window: int = 20, block_stretches: int = SEGMENTS_PER_BLOCK
) -> DataFrame:
    """Remove every word covered by a ``window``-word sequence that occurs earlier in the corpus.

    An earlier occurrence starts in a document with a smaller id, or at a smaller offset in the same
    document. Matching is done on the original input. Returns ``doc_id``, the removed word
    ``spans``, ``n_words``, ``n_removed`` and ``kept_text`` for each row. Removing a word also
    removes its trailing whitespace.

    Duplicate rows do not count as earlier occurrences of each other and get identical results.
    Different texts with the same id are ordered deterministically by hash.
    """
    spans_df = find_repeated_spans(
        docs, RepeatSearch(WordBuffer, window, _mark_first_occurrences, block_stretches)
    )
    return_type = "struct<n_words: long, n_removed: long, kept_text: binary>"
    deduped_df = with_struct_fields(
        spans_df, map_text_batches(_remove_word_spans, return_type, spans_df.spans)
    ).drop("text")
    return deduped_df.withColumn("kept_text", deduped_df.kept_text.cast("string"))


class ReferenceIndex:
    """A sorted suffix index of previously seen text, limited to suffixes of at least one window."""

    def __init__(self, window: int) -> None:
        self._window = window
        self._suffixes: list[Sequence] = []

    def longest_match(self, words: Sequence) -> int:
        """Return the length of the longest common prefix of ``words`` and any indexed suffix."""
        pos = bisect_left(self._suffixes, words)
        max_length = 0
        for suffix in self._suffixes[max(pos - 1, 0) : pos + 1]:
            length = 0
            for word, reference_word in zip(words, suffix):
                if word != reference_word:
                    break
                length += 1
            max_length = max(max_length, length)
        return max_length

    def parse(self, words: Sequence) -> Iterator[bool]:
        """Yield whether each window of ``words`` has been seen before, adding each to the index.

        The words are greedily split into the longest factors found in the reference. Windows inside
        a factor are duplicates. A window that crosses a factor boundary may still match elsewhere,
        so it is looked up separately.
        """
        window, start = self._window, 0
        num_windows = len(words) - window + 1
        while start < num_windows:
            end = start + self.longest_match(words[start:])
            next_start = max(end, start + 1)
            for pos in range(start, min(next_start, num_windows)):
                suffix = words[pos:]
                yield pos + window <= end or (
                    pos > start and self.longest_match(suffix) >= window
                )
                insort(self._suffixes, suffix)
            start = next_start


def _mark_first_occurrences(blocks: SegmentBlocks, window: int) -> np.ndarray:
    offsets = sizes_to_offsets(blocks.windows).tolist()
    is_duplicate = np.zeros(offsets[-1], bool)
    for first, size in zip(blocks.first.tolist(), blocks.sizes.tolist()):
        reference, segments = ReferenceIndex(window), blocks.data[first : first + size]
        is_duplicate[offsets[first] : offsets[first + size]] = [
            is_seen
            for segment in segments
            for is_seen in reference.parse(segment.split())
        ]
    return ~is_duplicate


def _remove_word_spans(texts: Sequence[bytes], spans: pa.Array) -> list[tuple]:
    rows = []
    for text, bounds in zip(texts, get_span_bounds(spans)):
        word_starts = find_word_starts(text)
        if len(bounds):
            text = remove_spans(
                text, np.append(word_starts, len(text))[bounds].tolist()
            )
        rows.append((len(word_starts), sum(bounds[1::2] - bounds[::2]), text))
    return rows
