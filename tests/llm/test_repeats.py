"""Test word-level and byte-level substring deduplication against brute force."""

from __future__ import annotations

import random
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from liftframe.llm import jobs, repeats
from liftframe.llm.anchors import find_anchor_runs
from liftframe.llm.repeated_bytes import ByteTokens, remove_repeated_bytes
from liftframe.llm.repeated_words import ReferenceIndex, remove_repeated_words
from liftframe.llm.stretches import RepeatSearch
from liftframe.llm.suffix_array import build_suffix_arrays
from liftframe.llm.words import WordBuffer
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import (
    digest,
    documents,
    replace_random_words,
    id_order,
    edge_case_documents,
    random_text,
    read_documents,
    encode_utf8,
)

SMALL_TEXTS = st.lists(
    st.lists(st.sampled_from(b"\0ab\xff"), max_size=40).map(bytes), min_size=1
)


def windows(tokens, length):
    return [tokens[start : start + length] for start in range(len(tokens) - length + 1)]


def coverage_mask(size, starts, length):
    mask = np.zeros(size, bool)
    for start in starts:
        mask[start : start + length] = True
    return mask


def words_by_brute_force(rows, window):
    tokenized_rows = [
        (doc_id, tuple(encode_utf8(text).split())) for doc_id, text in rows
    ]
    first_occurrences = {}
    for doc_id, words in sorted(tokenized_rows, key=lambda row: id_order(row[0])):
        for start, ngram in enumerate(windows(words, window)):
            first_occurrences.setdefault(ngram, (doc_id, start))
    for doc_id, words in tokenized_rows:
        repeat_starts = [
            i
            for i, ngram in enumerate(windows(words, window))
            if first_occurrences[ngram] != (doc_id, i)
        ]
        removed_mask = coverage_mask(len(words), repeat_starts, window)
        kept_words = [
            word for word, is_removed in zip(words, removed_mask) if not is_removed
        ]
        yield doc_id, len(words), int(removed_mask.sum()), digest(b" ".join(kept_words))


def bytes_by_brute_force(rows, length):
    counts = Counter(
        hash(ngram) for _, text in rows for ngram in windows(encode_utf8(text), length)
    )
    for doc_id, text in rows:
        data = encode_utf8(text)
        repeat_starts = [
            i
            for i, ngram in enumerate(windows(data, length))
            if counts[hash(ngram)] > 1
        ]
        removed_mask = coverage_mask(len(data), repeat_starts, length)
        num_spans = sum(is_removed for is_removed, _ in groupby(removed_mask.tolist()))
        kept_bytes = np.frombuffer(data, np.uint8)[~removed_mask].tobytes()
        yield doc_id, len(data), int(removed_mask.sum()), num_spans, digest(kept_bytes)


def repetitive_corpus():
    rng = random.Random(1)
    passage = random_text(rng, 60)
    line = random_text(rng, 17)
    base_text = random_text(rng, 300)
    texts = [
        f"{random_text(rng, 12, 3)} {passage} {random_text(rng, 12, 3)}"
        for _ in range(40)
    ]
    texts += [
        f"{random_text(rng, 25, 2)} {line} {random_text(rng, 25, 2)}" for _ in range(40)
    ]
    texts += [replace_random_words(rng, base_text, edits) for edits in range(12)] + [
        f"{base_text} and {base_text}"
    ]
    rng.shuffle(texts)
    return [*enumerate(texts), *edge_case_documents()]


@settings(deadline=None, database=None)
@given(SMALL_TEXTS)
def test_suffix_arrays_sort_suffixes_within_each_text(texts):
    tokens = ByteTokens(texts)
    assert build_suffix_arrays(tokens.symbols(), tokens.offsets).tolist() == [
        offset + start
        for text, offset in zip(texts, tokens.offsets)
        for _, start in sorted((text[start:], start) for start in range(len(text)))
    ]


@settings(deadline=None, database=None)
@given(SMALL_TEXTS, st.integers(1, 6))
def test_parse_flags_exactly_the_previously_seen_windows(texts, window):
    reference_index = ReferenceIndex(window)
    seen = set()
    for text in texts:
        for ngram, is_repeat in zip(
            windows(text, window), reference_index.parse(text), strict=True
        ):
            assert is_repeat == (ngram in seen)
            seen.add(ngram)


def test_parse_finds_window_spanning_factor_boundary():
    reference_index = ReferenceIndex(3)
    assert not any([*reference_index.parse("abcd"), *reference_index.parse("cde")])
    assert list(reference_index.parse("abcdef")) == [True, True, True, False]


@settings(deadline=None, database=None)
@given(SMALL_TEXTS, st.integers(1, 4), st.integers(0, 5))
def test_runs_cover_every_window_once_and_equal_windows_share_an_anchor(
    texts, anchor_length, extra_length
):
    tokens = ByteTokens(texts)
    window = anchor_length + extra_length
    positions, anchor_by_window = [], {}
    for text_index, start, count, anchor, _ in zip(
        *find_anchor_runs(tokens.symbols(), tokens.offsets, window, anchor_length)
    ):
        assert 0 < count < 2 * window
        for i in range(start, start + count):
            positions.append((text_index, i))
            assert (
                anchor_by_window.setdefault(texts[text_index][i : i + window], anchor)
                == anchor
            )
    starts_by_text = [range(len(text) - window + 1) for text in texts]
    assert positions == [
        (text_index, i)
        for text_index, starts in enumerate(starts_by_text)
        for i in starts
    ]


@pytest.mark.parametrize("window", [20, 3])
def test_repeated_words_match_brute_force(spark, window):
    rows = repetitive_corpus()
    result_rows = remove_repeated_words(
        documents(spark, rows), window, block_stretches=4
    ).collect()
    assert_same_rows(
        [
            (
                row.doc_id,
                row.n_words,
                row.n_removed,
                digest(b" ".join(encode_utf8(row.kept_text).split())),
            )
            for row in result_rows
        ],
        words_by_brute_force(rows, window),
    )


@pytest.mark.parametrize("length, broadcast_anchors", [(200, 1_000), (24, 0)])
def test_repeated_bytes_match_brute_force(
    spark, monkeypatch, length, broadcast_anchors
):
    monkeypatch.setattr(repeats, "_MAX_BROADCAST_ANCHORS", broadcast_anchors)
    rows = repetitive_corpus()
    result_rows = remove_repeated_bytes(
        documents(spark, rows), length, block_stretches=4
    ).collect()
    assert_same_rows(
        [
            (r.doc_id, r.n_bytes, r.n_removed, len(r.spans), digest(r.kept_bytes))
            for r in result_rows
        ],
        bytes_by_brute_force(rows, length),
    )


def test_preserves_whitespace_around_kept_words(spark):
    rows = [(1, "a b c"), (2, " x\n\ty  a\tb c\nz ")]
    results_by_id = {
        row.doc_id: row
        for row in remove_repeated_words(documents(spark, rows), 3).collect()
    }
    assert (results_by_id[1].kept_text, results_by_id[1].spans) == ("a b c", [])
    assert (results_by_id[2].kept_text, results_by_id[2].spans) == (
        " x\n\ty  z ",
        [(2, 5)],
    )


def test_line_shared_by_all_documents_does_not_skew_block_sizes(spark):
    rng = random.Random(2)
    line = random_text(rng, 19)
    # The unique number on each side of the line prevents any full window from repeating.
    rows = [
        (n, f"{random_text(rng, 20)} {n} {line} {n} {random_text(rng, 20)}")
        for n in range(600)
    ]

    def keep_if_blocks_are_small(blocks, window):
        return np.full(blocks.windows.sum(), blocks.sizes.max(initial=0) <= 8)

    search = RepeatSearch(WordBuffer, 20, keep_if_blocks_are_small, 8)
    spans_df = repeats.find_repeated_spans(documents(spark, rows), search)
    assert [row.spans for row in spans_df.collect()] == [[]] * 600


@pytest.mark.parametrize("remove", [remove_repeated_words, remove_repeated_bytes])
def test_empty_input_returns_no_repeats(spark, remove):
    assert remove(documents(spark, [])).collect() == []


def test_word_job_matches_brute_force(spark, sample_dir):
    expected = words_by_brute_force(read_documents(sample_dir), 20)
    assert_same_rows(
        collect_rows(jobs.repeated_word_spans(spark, sample_dir)), expected
    )


def test_byte_job_matches_brute_force(spark, sample_dir):
    expected = bytes_by_brute_force(read_documents(sample_dir), 200)
    assert_same_rows(
        collect_rows(jobs.repeated_byte_spans(spark, sample_dir)), expected
    )
