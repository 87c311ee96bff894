"""Vectorized word tokenization for batches of UTF-8 texts."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from liftframe.llm.arrays import sizes_to_offsets, hash_slices

SPACE = ord(" ")

# Byte translation tables that define tokenization by mapping every delimiter to a space.
CASE_SENSITIVE_TABLE = bytes.maketrans(b"\t\n\v\f\r", b"     ")
LOWERCASE_TABLE = CASE_SENSITIVE_TABLE.lower()
LOWERCASE_NO_PUNCTUATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else SPACE for byte in LOWERCASE_TABLE
)


class WordBuffer:
    """A contiguous buffer of the words in a batch of texts, each followed by a single space.

    Word ``i`` is ``data[bounds[i]:bounds[i + 1]]``, and text ``t`` has the words from
    ``offsets[t]`` up to ``offsets[t + 1]``.
    """

    def __init__(
        self, texts: Sequence[bytes], translation_table: bytes = CASE_SENSITIVE_TABLE
    ) -> None:
        raw = np.frombuffer(
            b" ".join([*texts, b""]).translate(translation_table), np.uint8
        )
        keep_mask = raw != SPACE
        word_ends = np.flatnonzero(keep_mask[:-1] > keep_mask[1:]) + 1
        keep_mask[word_ends] = True
        normalized = raw[keep_mask]
        self.data = normalized.tobytes()
        self.bounds = np.concatenate(([0], np.flatnonzero(normalized == SPACE) + 1))
        self.offsets = np.searchsorted(
            word_ends, sizes_to_offsets([len(text) + 1 for text in texts])
        )

    def symbols(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_slices(self.data, self.bounds[:-1], np.diff(self.bounds))

    def slices(self, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
        """Return the bytes of each ``[start, end)`` range of words."""
        spans = zip(self.bounds[starts].tolist(), self.bounds[ends].tolist())
        return [self.data[start:end] for start, end in spans]

    def to_arrow(self) -> pa.Array:
        """Return the words as a zero-copy Arrow array."""
        return to_binary_array(self.data, self.bounds)


def to_binary_array(data: bytes, bounds: np.ndarray) -> pa.Array:
    """Return a zero-copy Arrow array of the slices of ``data`` between consecutive bounds."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(bounds, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def find_word_starts(text: bytes) -> np.ndarray:
    """Return the starting byte offset of each whitespace-delimited word."""
    in_word = (
        np.frombuffer(b" " + text.translate(CASE_SENSITIVE_TABLE), np.uint8) != SPACE
    )
    return np.flatnonzero(in_word[1:] > in_word[:-1])
