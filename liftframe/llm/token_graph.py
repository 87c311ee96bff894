"""Tokenization, feature extraction and skip-edge construction for a skip-chain model."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from liftframe.llm.arrays import (
    mix64,
    sizes_to_offsets,
    hash_slices,
    split_at_boundaries,
)
from liftframe.llm.skip_chain import NUM_FEATURE_BUCKETS, TokenGraph

_SPACE = 0
_LOWER = 1
_UPPER = 2
_DIGIT = 4
_MARK = 8

# Pad each text with three tokens, the furthest that a feature window extends in either direction.
_TEXT_SEPARATOR = " \0 \0 \0 "
_WORD_OFFSETS = (-3, -2, -1, 0, 1)
_SHAPE_OFFSETS = (-2, -1, 0, 1, 2)
_MIN_LINKED_LENGTH = 3
_MAX_SHAPE_LENGTH = 24


def _classify_char(character: str) -> int:
    if character.isspace():
        return _SPACE
    if character.isalpha():
        return _UPPER if character.isupper() else _LOWER
    return _DIGIT if character.isdigit() else _MARK


# The lookup tables end with a kana letter; all higher code points are clipped to that entry.
_CHARACTERS = [
    chr(code_point) for code_point in range(ord("\N{HIRAGANA LETTER A}") + 1)
]
_CHAR_CLASSES = np.array(
    [_classify_char(character) for character in _CHARACTERS], np.uint8
)
_CASE_FOLD_TABLE = np.array(
    [ord(character.lower()[0]) % 251 for character in _CHARACTERS], np.uint8
)


class TokenizedTexts:
    """Concatenated texts, tokenized into alphanumeric runs and runs of punctuation or symbols."""

    def __init__(self, texts: Sequence[str]) -> None:
        joined = _TEXT_SEPARATOR.join([*texts, ""])
        code_points = np.frombuffer(joined.encode("utf-32-le"), np.uint32).astype(
            np.intp
        )
        classes = _CHAR_CLASSES.take(code_points, mode="clip")
        is_space = classes == _SPACE
        is_mark = classes == _MARK
        starts, sizes = split_at_boundaries(
            (is_space[1:] != is_space[:-1]) | (is_mark[1:] != is_mark[:-1])
        )
        token_indices = np.flatnonzero(~is_space[starts])
        self.starts = starts[token_indices]
        self.sizes = sizes[token_indices]

        self.text_starts = sizes_to_offsets(
            [len(text) + len(_TEXT_SEPARATOR) for text in texts]
        )
        first_tokens = np.searchsorted(self.starts, self.text_starts)
        self.texts = np.arange(len(texts)).repeat(np.diff(first_tokens))
        self.is_break = np.zeros(len(self.starts), bool)
        self.is_break[
            first_tokens[1:, None] - np.arange(1, len(_TEXT_SEPARATOR.split()) + 1)
        ] = True

        case_folded = _CASE_FOLD_TABLE.take(code_points, mode="clip").tobytes()
        self._words = hash_slices(case_folded, self.starts, self.sizes)
        self._classes = np.bitwise_or.reduceat(classes, self.starts)
        no_space_before = ~is_space[self.starts - 1]
        shape_codes = (
            np.minimum(self.sizes, _MAX_SHAPE_LENGTH) * 16 + self._classes
        ).view(np.uint64)
        self._shapes = mix64(
            np.where(self._classes == _MARK, self._words, shape_codes) * 2
            + no_space_before
        )

    @property
    def has_digit(self) -> np.ndarray:
        """Boolean mask of the tokens that contain a digit."""
        return self._classes & _DIGIT > 0

    def graph(
        self, selection: np.ndarray | slice = slice(None), skips: bool = True
    ) -> TokenGraph:
        """Build the graph of the selected tokens; features always use the original neighbours."""
        sources, targets = (
            self._skip_edges(selection) if skips else (np.zeros(0, int),) * 2
        )
        breaks = np.flatnonzero(self.is_break[selection])
        return TokenGraph(self._features()[:, selection], breaks, sources, targets)

    def _features(self) -> np.ndarray:
        """Return hashed features: nearby words and shapes, the centred shape trigram and a bias."""
        shapes = self._shapes
        shape_trigrams = np.roll(shapes, 1) * 3 + shapes * 5 + np.roll(shapes, -1) * 7
        templates = [
            *[(self._words, offset) for offset in _WORD_OFFSETS],
            *[(shapes, offset) for offset in _SHAPE_OFFSETS],
            (shape_trigrams, 0),
            (np.zeros_like(shapes), 0),
        ]
        features = np.stack([np.roll(values, -offset) for values, offset in templates])
        features = features.view(np.int64)
        features += np.arange(len(templates))[:, None]
        features &= NUM_FEATURE_BUCKETS - 1
        return features

    def _skip_edges(
        self, selection: np.ndarray | slice
    ) -> tuple[np.ndarray, np.ndarray]:
        """Link each token with a capital or digit to the next such mention in the same text.

        Matching is case-insensitive. Mentions form a chain rather than a clique, so the number of
        edges is linear in the text length.
        """
        is_candidate = (self._classes & (_UPPER | _DIGIT) > 0) & (
            self.sizes >= _MIN_LINKED_LENGTH
        )
        candidates = np.flatnonzero(is_candidate[selection])
        keys = (
            self._words[selection][candidates].view(np.int64)
            + self.texts[selection][candidates]
        )
        order = np.argsort(keys, kind="stable")
        match_indices = np.flatnonzero(keys[order][1:] == keys[order][:-1])
        return candidates[order[match_indices]], candidates[order[match_indices + 1]]
