"""Executor-side steps of the repeat search: segment texts and select the windows to retain.

A segment is a run of consecutive windows with the same anchor, and a block is the set of all
segments with the same anchor. ``repeats`` combines these steps into a Spark job.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa

from liftframe.llm.anchors import find_anchor_runs
from liftframe.llm.arrays import (
    find_equal_runs,
    merge_spans,
    sizes_to_offsets,
    find_segment_indices,
    concat_ranges,
    split_at_boundaries,
)
from liftframe.llm.documents import DOCUMENT_KEY_COLUMNS

SEGMENTS_PER_BLOCK = 32

ORIGIN_COLUMNS = [*DOCUMENT_KEY_COLUMNS, "start"]
POSITION_SCHEMA = "id long, variant int, start int, windows int"
RUN_SCHEMA = f"{POSITION_SCHEMA}, anchor long, periodic boolean"
SEGMENT_SCHEMA = f"{RUN_SCHEMA}, copies long, data binary"


class Tokens(Protocol):
    """A batch of tokenized texts; text ``t`` spans tokens ``offsets[t]`` to ``offsets[t + 1]``."""

    offsets: np.ndarray

    def symbols(self) -> np.ndarray:
        """Return one unsigned integer per token, with equal values for equal tokens."""

    def slices(self, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
        """Return the text of each token range; texts are equal if and only if their tokens are."""


class SegmentBlocks(NamedTuple):
    """The distinct segments of a batch of complete blocks, in corpus order within each block."""

    data: list[bytes]
    windows: np.ndarray
    copies: np.ndarray
    # The first segment index and segment count of each block that may contain duplicate windows.
    first: np.ndarray
    sizes: np.ndarray


@dataclass(frozen=True)
class RepeatSearch:
    """A search for repeated windows; ``judge`` maps blocks to a mask of the windows to retain."""

    tokenize: Callable[[Sequence[bytes]], Tokens]
    window: int
    judge: Callable[[SegmentBlocks, int], np.ndarray]
    block_stretches: int = SEGMENTS_PER_BLOCK

    def __post_init__(self) -> None:
        if self.window < 1:
            raise ValueError("A window needs at least one token")

    @property
    def anchor_lengths(self) -> list[int]:
        """The anchor lengths used to partition blocks, ascending up to the full window length."""
        return sorted({-(-self.window * eighths // 8) for eighths in (4, 7, 8)})

    def runs(self, batch: pa.RecordBatch) -> dict:
        """Return the anchor runs of a batch of complete documents, without their text."""
        tokens = self.tokenize(batch["data"].to_pylist())
        runs = find_anchor_runs(
            tokens.symbols(), tokens.offsets, self.window, self.anchor_lengths[0]
        )
        return runs._asdict() | {
            name: batch[name].take(runs.text) for name in DOCUMENT_KEY_COLUMNS
        }

    def cut(self, batch: pa.RecordBatch) -> dict:
        """Extract the segments described by the ``runs`` of a batch of complete documents."""
        tokens = self.tokenize(batch["data"].to_pylist())
        text_indices = batch["runs"].value_parent_indices().to_numpy()
        runs = batch["runs"].flatten()
        columns = {
            field.name: runs.field(field.name).to_numpy(False) for field in runs.type
        }
        columns |= {
            name: batch[name].take(text_indices) for name in DOCUMENT_KEY_COLUMNS
        }
        segments = self._text_of(
            tokens, text_indices, columns["start"], columns["windows"]
        )
        return columns | {"data": segments, "copies": np.ones(len(segments), np.int64)}

    def recut(self, batch: pa.RecordBatch, anchor: int) -> dict:
        """Split segments using a longer anchor and deduplicate the results within the batch.

        Segments from the same block are co-located and share many of their sub-segments.
        """
        batch = batch.sort_by([(name, "ascending") for name in ORIGIN_COLUMNS])
        tokens = self.tokenize(batch["data"].to_pylist())
        runs = find_anchor_runs(tokens.symbols(), tokens.offsets, self.window, anchor)
        segments = pa.array(self._text_of(tokens, runs.text, runs.start, runs.windows))
        codes = segments.dictionary_encode().indices.to_numpy()
        first_indices = np.unique(codes, return_index=True)[1]
        copies = np.zeros(len(first_indices), np.int64)
        np.add.at(copies, codes, batch["copies"].to_numpy()[runs.text])

        columns = {
            name: values[first_indices] for name, values in runs._asdict().items()
        }
        columns["start"] += batch["start"].to_numpy()[columns["text"]]
        columns |= {
            name: batch[name].take(columns["text"]) for name in DOCUMENT_KEY_COLUMNS
        }
        return columns | {"data": segments.take(first_indices), "copies": copies}

    def _text_of(
        self,
        tokens: Tokens,
        text_indices: np.ndarray,
        starts: np.ndarray,
        window_counts: np.ndarray,
    ) -> list[bytes]:
        token_starts = tokens.offsets[text_indices] + starts
        return tokens.slices(
            token_starts, token_starts + window_counts + self.window - 1
        )

    def staying_runs(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield the runs of retained windows. Input segments must be sorted by anchor and origin."""
        for batch in _align_batches_to_blocks(batches):
            window_counts = batch["windows"].to_numpy()
            copies = batch["copies"].to_numpy()
            block_starts, block_sizes = find_equal_runs(batch["anchor"].to_numpy())
            is_candidate = (block_sizes > 1) | batch["periodic"].to_numpy(False)[
                block_starts
            ]
            segments = batch["data"].to_pylist()
            blocks = SegmentBlocks(
                segments,
                window_counts,
                copies,
                block_starts[is_candidate],
                block_sizes[is_candidate],
            )
            is_retained = self.judge(blocks, self.window)
            offsets = sizes_to_offsets(window_counts)

            is_boundary = is_retained[1:] != is_retained[:-1]
            is_boundary[offsets[1:-1] - 1] = True
            starts, counts = split_at_boundaries(is_boundary)
            starts, counts = starts[is_retained[starts]], counts[is_retained[starts]]
            row_indices = find_segment_indices(offsets, starts)
            starts += batch["start"].to_numpy()[row_indices] - offsets[row_indices]
            columns = {
                name: batch[name].take(row_indices) for name in DOCUMENT_KEY_COLUMNS
            }
            columns |= {
                "start": starts.astype(np.int32),
                "windows": counts.astype(np.int32),
            }
            yield pa.record_batch(columns)

    def covered_spans(
        self, candidate_runs: pa.Array, retained_runs: pa.Array
    ) -> pa.Array:
        """Return each document's token spans covered by candidate windows that are not retained."""
        spans = []
        for (starts, window_counts), retained in zip(
            _split_runs_by_row(candidate_runs), _split_runs_by_row(retained_runs)
        ):
            is_removed = np.zeros((starts + window_counts).max() + 2, bool)
            is_removed[1:][concat_ranges(starts, window_counts)] = True
            is_removed[1:][concat_ranges(*retained)] = False
            boundaries = np.flatnonzero(is_removed[1:] != is_removed[:-1])
            spans.append(
                merge_spans(boundaries[::2], boundaries[1::2] + self.window - 1)
            )
        return pa.array(
            spans, pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
        )


def remove_spans(text: bytes, bounds: Sequence[int]) -> bytes:
    """Remove spans from ``text``, given as alternating start and end offsets in ascending order."""
    kept_bounds = [0, *bounds, len(text)]
    return b"".join(
        text[start:end] for start, end in zip(kept_bounds[::2], kept_bounds[1::2])
    )


def get_span_bounds(spans: pa.ListArray) -> list[np.ndarray]:
    """Return each row's spans as an array of alternating start and end offsets."""
    bounds = np.column_stack(
        [field.to_numpy() for field in spans.flatten().flatten()]
    ).ravel()
    return np.split(
        bounds, 2 * sizes_to_offsets(spans.value_lengths().to_numpy())[1:-1]
    )


def _align_batches_to_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that no block is split, carrying each batch's last block into the next."""
    carryover = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*carryover, batch])
        anchors = batch["anchor"].to_numpy()
        last_block_start = int(np.searchsorted(anchors, anchors[-1]))
        carryover = [batch[last_block_start:]]
        if last_block_start:
            yield batch[:last_block_start]
    yield from carryover


def _split_runs_by_row(runs: pa.ListArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    split_indices = sizes_to_offsets(runs.value_lengths().fill_null(0).to_numpy())[1:-1]
    fields = [runs.flatten().field(name).to_numpy() for name in ("start", "windows")]
    return zip(*[np.split(field, split_indices) for field in fields])
