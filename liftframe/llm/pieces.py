"""SentencePiece encoding and decoding for BPE models, without running merges over the full text.

A token sequence is a valid BPE encoding if and only if every adjacent pair of tokens is the
encoding of its own text. Each prefix of a text therefore has exactly one possible last token: of
the pieces ending at that position, found with an Aho-Corasick automaton, the one compatible with
the preceding token. A dynamic programming table of last tokens is filled from left to right, and
the ids are recovered by backtracking.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Callable, Sequence
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liftframe.llm.arrays import sizes_to_offsets
from liftframe.llm.batches import map_text_batches, with_struct_fields
from liftframe.llm.documents import text_or_empty
from liftframe.llm.words import SPACE, to_binary_array

_SPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"
_UNKNOWN_CHARACTER = "\U0010fffd"
_ESCAPED_BYTE_PATTERN = re.compile("[\udc80-\udcff]")
_NO_TOKEN = -1
_NO_MERGE = float("-inf")

_SLICE_BYTES = 2 * 2**20
_WORD_CACHE_SIZE = 400_000
_PAIR_CACHE_SIZE = 600_000
_MAX_CACHED_WORD_LENGTH = 32


def encode(docs: DataFrame, model_file: str, add_end: bool = True) -> DataFrame:
    """Add a column of token ``ids``. Empty text yields only the EOS id, if ``add_end`` is set.

    The model is loaded on the driver and serialized to the executors.
    """
    model = BpeModel(model_file)
    return docs.withColumn(
        "ids",
        _map_text_batches(lambda texts: model.encode(texts, add_end), "array<int>"),
    )


def decode(df: DataFrame, model_file: str) -> DataFrame:
    """Add a ``decoded`` column with the text of each row's token ``ids``.

    Null arrays and null ids decode to empty text. An out-of-vocabulary id raises an error.
    """
    model = BpeModel(model_file)

    def decode_batch(ids: pa.Array) -> pa.Array:
        return model.decode(ids)

    return df.withColumn("decoded", F.arrow_udf(decode_batch, "string")("ids"))


def round_trip(docs: DataFrame, model_file: str, add_end: bool = True) -> DataFrame:
    """Apply :func:`encode` and then :func:`decode` in a single Python UDF."""
    model = BpeModel(model_file)

    def encode_and_decode(texts: Sequence[bytes]) -> pa.Array:
        ids = model.encode(texts, add_end)
        return pa.StructArray.from_arrays([ids, model.decode(ids)], ["ids", "decoded"])

    return with_struct_fields(
        docs,
        _map_text_batches(
            encode_and_decode, "struct<ids: array<int>, decoded: string>"
        ),
    )


def _map_text_batches(
    func: Callable[[Sequence[bytes]], pa.Array], return_type: str
) -> Column:
    text = F.make_valid_utf8(text_or_empty())
    return map_text_batches(func, return_type, text=text, slice_bytes=_SLICE_BYTES)


class BpeModel:
    """Tokenizer for a BPE model with byte fallback, a dummy prefix and no normalization.

    Other models raise ``ValueError``. Pieces are stored with a plain space in place of the
    SentencePiece space marker.
    """

    def __init__(self, model_file: str) -> None:
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        tokens = range(model.vocab_size())
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        normal_tokens = {
            token
            for token in tokens
            if not any(check(token) for check in special_checks)
        }
        self._end = model.eos_id()
        self._pieces = [
            model.id_to_piece(token).replace(_SPACE_MARKER, " ") for token in tokens
        ]
        self._scores = {
            self._pieces[token]: model.get_score(token) for token in normal_tokens
        }
        self._byte_tokens = [
            model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)
        ]
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        # Skip unreachable pieces: one that does not encode to itself never appears in an encoding.
        piece_encodings = model.encode(
            [_UNKNOWN_CHARACTER + piece for piece in self._pieces], num_threads=1
        )
        for token in normal_tokens:
            if piece_encodings[token][-1] == token:
                self._automaton.add_word(self._pieces[token], token)
        self._automaton.make_automaton()
        self._sizes = [len(piece) for piece in self._pieces]
        self._surfaces = pa.array(
            [
                (
                    self._pieces[t].encode()
                    if t in normal_tokens
                    else _decode_special_token(model, t)
                )
                for t in tokens
            ]
        )
        self._is_visible = pc.binary_length(self._surfaces).to_numpy() > 0
        self._opens_word = np.array(
            [t in normal_tokens and self._pieces[t][0] == " " for t in tokens]
        )
        self._words: dict[bytes, bytes] = {}
        self._pairs: dict[int, bool] = {}
        self._require_same_rules(model)

    def encode(self, texts: Sequence[bytes], add_end: bool = True) -> pa.ListArray:
        """Encode UTF-8 texts. Pieces never span words, so each distinct word is encoded once."""
        marker = _SPACE_MARKER.encode()
        prefixed_texts = [
            b" " + text.replace(marker, b" ") if text else b"" for text in texts
        ]
        data = b"".join(prefixed_texts)
        text_offsets = sizes_to_offsets([len(text) for text in prefixed_texts])
        is_space = np.frombuffer(data, np.uint8) == SPACE
        is_word_start = np.zeros(len(data) + 1, bool)
        is_word_start[1:-1] = is_space[1:] > is_space[:-1]
        is_word_start[text_offsets] = True
        word_offsets = np.flatnonzero(is_word_start)

        words = to_binary_array(data, word_offsets).dictionary_encode()
        ids_by_word = self._encode_words(words.dictionary).take(words.indices)
        ids = ids_by_word.values.to_numpy()
        offsets = ids_by_word.offsets.to_numpy()[
            np.searchsorted(word_offsets, text_offsets)
        ]
        if add_end:
            ids = np.insert(ids, offsets[1:], self._end)
            offsets = offsets + np.arange(len(offsets))
        return pa.ListArray.from_arrays(offsets, ids)

    def decode(self, ids: pa.ListArray) -> pa.StringArray:
        """Decode each list of ids to text, replacing each invalid UTF-8 byte with U+FFFD."""
        offsets = sizes_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        tokens = ids.flatten().fill_null(self._end).to_numpy()
        # Split at control tokens, since a multi-byte character must not span one.
        segment_offsets = np.union1d(offsets, np.flatnonzero(~self._is_visible[tokens]))
        token_bytes = pa.ListArray.from_arrays(
            segment_offsets, self._surfaces.take(tokens)
        )
        segments = [
            _decode_utf8(data) for data in pc.binary_join(token_bytes, b"").to_pylist()
        ]
        texts = []
        for start, (first_segment, end_segment) in zip(
            offsets.tolist(), pairwise(segment_offsets.searchsorted(offsets))
        ):
            text = "".join(segments[first_segment:end_segment])
            while text and not self._is_visible[tokens[start]]:
                start += 1
            has_dummy_prefix = text and self._opens_word[tokens[start]]
            texts.append(text[1:] if has_dummy_prefix else text)
        return pa.array(texts, pa.string())

    def last_tokens(self, word: str) -> list[int]:
        """Return the last token of each prefix of ``word``.

        The entry is ``_NO_TOKEN`` if the prefix is empty or ends in an unknown character.
        """
        last_token_at = [_NO_TOKEN] * (len(word) + 1)
        piece_lengths = self._sizes
        pair_cache = self._pairs
        resolved_end = -1
        for end, token in self._automaton.iter(word):
            if end == resolved_end:
                continue
            prev_token = last_token_at[end + 1 - piece_lengths[token]]
            if prev_token != _NO_TOKEN:
                pair_key = prev_token * len(piece_lengths) + token
                if (is_compatible := pair_cache.get(pair_key)) is None:
                    is_compatible = pair_cache[pair_key] = self.compatible(
                        prev_token, token
                    )
                if not is_compatible:
                    continue
            last_token_at[end + 1], resolved_end = token, end
        return last_token_at

    def compatible(self, left: int, right: int) -> bool:
        """Check whether the concatenated text of two tokens encodes back to those same tokens."""
        get_score = self._scores.get
        symbols = [*self._pieces[left], *self._pieces[right]]
        boundary = self._sizes[left] - 1
        merge_scores = [
            get_score(first + second, _NO_MERGE)
            for first, second in zip(symbols, symbols[1:])
        ]
        while (best_score := max(merge_scores)) != _NO_MERGE:
            i = merge_scores.index(best_score)
            if i == boundary:
                return False
            boundary -= i < boundary
            symbols[i] += symbols.pop(i + 1)
            del merge_scores[i]
            if i > 0:
                merge_scores[i - 1] = get_score(symbols[i - 1] + symbols[i], _NO_MERGE)
            if i < len(merge_scores):
                merge_scores[i] = get_score(symbols[i] + symbols[i + 1], _NO_MERGE)
        return len(symbols) == 2

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        if len(self._words) > _WORD_CACHE_SIZE:
            self._words.clear()
        if len(self._pairs) > _PAIR_CACHE_SIZE:
            self._pairs.clear()
        get_cached = self._words.get
        packed_ids = [
            get_cached(word) or self._encode_word(word)
            for word in words.to_numpy(False)
        ]
        offsets = (
            sizes_to_offsets(list(map(len, packed_ids))) // np.dtype(np.intc).itemsize
        )
        return pa.ListArray.from_arrays(
            offsets, np.frombuffer(b"".join(packed_ids), np.intc)
        )

    def _encode_word(self, word_bytes: bytes) -> bytes:
        word = word_bytes.decode()
        last_token_at, end, ids = self.last_tokens(word), len(word), array("i")
        while end:
            if (token := last_token_at[end]) == _NO_TOKEN:
                end -= 1
                ids.extend(
                    self._byte_tokens[byte] for byte in reversed(word[end].encode())
                )
            else:
                end -= self._sizes[token]
                ids.append(token)
        ids.reverse()
        packed_ids = ids.tobytes()
        if len(word_bytes) <= _MAX_CACHED_WORD_LENGTH:
            self._words[word_bytes] = packed_ids
        return packed_ids

    def _require_same_rules(self, model: sentencepiece.SentencePieceProcessor) -> None:
        """Raise if pieces span words, EOS is missing, or samples don't match SentencePiece's ids."""
        pieces = list(self._scores)
        samples = [
            f"  \N{LATIN SMALL LIGATURE FI}\tA{_UNKNOWN_CHARACTER} ",
            "".join(pieces[::16]),
        ]
        spans_words = any(" " in piece.lstrip(" ") for piece in pieces)
        actual_ids = self.encode(
            [sample.encode() for sample in samples], add_end=False
        ).to_pylist()
        if (
            spans_words
            or self._end < 0
            or actual_ids != model.encode(samples, num_threads=1)
        ):
            raise ValueError(
                "The model must be BPE with byte fallback and without normalisation"
            )
        self._words.clear()
        self._pairs.clear()


def _decode_special_token(
    model: sentencepiece.SentencePieceProcessor, token: int
) -> bytes:
    """Return the decoded bytes of a byte, control or unknown token."""
    if model.is_byte(token):
        return bytes([int(model.id_to_piece(token).strip("<>"), 16)])
    return model.decode([token]).encode()


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return _ESCAPED_BYTE_PATTERN.sub(
            "\N{REPLACEMENT CHARACTER}", data.decode(errors="surrogateescape")
        )
