"""Tests for Wu-Manber decontamination against a brute-force n-gram lookup."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from numpy.lib.stride_tricks import sliding_window_view

from liftframe.llm import jobs
from liftframe.llm.decontamination import drop_contaminated, find_contamination
from liftframe.llm.wu_manber import WuManber
from tests.building import make_df
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import (
    COLLIDING_COLUMN_NAMES,
    digest,
    documents,
    edge_case_documents,
    random_text,
    read_columns,
    read_documents,
    encode_utf8,
)
from tests.measuring import measured

ITEMS_SCHEMA = "item_id long, text string"


def tokenize(text):
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", encode_utf8(text).lower())
    )


def hits_by_brute_force(rows, items):
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(len(words) - 9, bool(words))):
            item_ids_by_ngram[words[start : start + 10]].add(item_id)
    lengths = set(map(len, item_ids_by_ngram))
    for doc_id, text in rows:
        words = tokenize(text)
        matched_positions = set()
        matched_ids = set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if (ngram := words[start : start + length]) in item_ids_by_ngram:
                    matched_positions.update(range(start, start + length))
                    matched_ids |= item_ids_by_ngram[ngram]
        yield doc_id, len(words), len(matched_positions), sorted(
            map(str, matched_ids - {None})
        )


def contaminated_corpus():
    rng = random.Random(5)
    long_text = random_text(rng, 30)
    short_text = random_text(rng, 4)
    null_id_text = random_text(rng, 10)
    items = [
        (2, long_text),
        (2, long_text),
        (10, long_text.title()),
        (3, short_text),
        (None, null_id_text),
        (4, "one"),
    ]
    items += [(5, None), (6, "?!"), (7, "la " * 12), (8, "É")]
    words = long_text.split()
    texts = [
        *(
            f"{random_text(rng, 300)} {long_text}",
            ", ".join(words[3:13]),
            " ".join(words[3:12]),
        ),
        *(
            " ".join(words[:5]),
            " ".join(words[5:10]),
            f"x_{short_text}_y",
            null_id_text,
            "é",
            "É",
        ),
    ]
    return [*enumerate(texts), *edge_case_documents()], items


@settings(deadline=None, database=None)
@given(st.data(), st.integers(1, 7))
def test_finds_every_occurrence(data, length):
    word_strategy = st.integers(0, 2)
    patterns = sorted(
        data.draw(st.sets(st.tuples(*[word_strategy] * length), min_size=1))
    )
    words = tuple(data.draw(st.lists(word_strategy)) * 30)
    starts, pattern_indices = WuManber(np.array(patterns)).find(np.array(words, int))
    assert sorted(zip(starts, pattern_indices)) == [
        (start, patterns.index(words[start : start + length]))
        for start in range(len(words))
        if words[start : start + length] in patterns
    ]


def test_skips_nearly_all_windows_of_unrelated_text():
    rng = np.random.default_rng(0)
    matcher = WuManber(rng.integers(0, 1_000, (5_000, 10)))
    assert (
        len(matcher.stops(sliding_window_view(rng.integers(0, 1_000, 100_000), 10)))
        < 1_000
    )


@pytest.mark.parametrize("shard_bytes", [10_000, 200])
def test_hits_match_brute_force_with_single_or_multiple_shards(spark, shard_bytes):
    rows, items = contaminated_corpus()
    benchmark = make_df(spark, ITEMS_SCHEMA, items)
    hits_df = find_contamination(
        documents(spark, rows), benchmark, shard_bytes=shard_bytes
    )
    assert_same_rows(
        collect_rows(hits_df.drop("spans")), hits_by_brute_force(rows, items)
    )


def test_additional_shards_write_hits_without_copying_corpus(spark, tmp_path):
    rng = random.Random(6)
    items = [(item_id, random_text(rng, 12)) for item_id in range(6)]
    clean_rows = [(doc_id, random_text(rng, 15)) for doc_id in range(1_000)]
    docs = documents(spark, [*clean_rows, (0, " ".join(text for _, text in items))])
    with measured(spark, tmp_path) as metrics:
        actual = collect_rows(
            drop_contaminated(
                docs, make_df(spark, ITEMS_SCHEMA, items), shard_bytes=140
            )
        )
    assert_same_rows(actual, [(*row, *COLLIDING_COLUMN_NAMES) for row in clean_rows])
    assert metrics.written < 20


def test_drops_contaminated_rows_and_preserves_clean_rows(spark):
    rows, items = contaminated_corpus()
    clean_df = drop_contaminated(
        documents(spark, rows), make_df(spark, ITEMS_SCHEMA, items)
    )
    clean_rows = [
        row for row, hits in zip(rows, hits_by_brute_force(rows, items)) if not hits[2]
    ]
    assert_same_rows(
        collect_rows(clean_df), [(*row, *COLLIDING_COLUMN_NAMES) for row in clean_rows]
    )


def test_handles_empty_corpus_or_benchmark(spark):
    empty_benchmark = make_df(spark, ITEMS_SCHEMA, [])
    benchmark = make_df(spark, ITEMS_SCHEMA, [(1, "a")])
    assert collect_rows(
        find_contamination(documents(spark, [(1, "a")]), empty_benchmark)
    ) == [(1, 1, 0, [], [])]
    assert find_contamination(documents(spark, []), benchmark).collect() == []


def test_job_matches_brute_force(spark, sample_dir):
    items = read_columns(sample_dir, "benchmark", ["item_id", "text"])
    expected = [
        (
            doc_id,
            n_words,
            n_matched,
            len(item_ids),
            digest(",".join(item_ids)),
            n_matched > 0,
        )
        for doc_id, n_words, n_matched, item_ids in hits_by_brute_force(
            read_documents(sample_dir), items
        )
    ]
    assert any(row[-1] for row in expected)
    assert_same_rows(
        collect_rows(jobs.benchmark_contamination(spark, sample_dir)), expected
    )
