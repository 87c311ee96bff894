"""Test the Jaccard similarity join against a brute-force comparison of all pairs."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from liftframe.llm import jobs, near_duplicates
from liftframe.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicates,
    join_similar_texts,
)
from liftframe.llm.part_enum import PartEnum, SimilarityConfig
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import (
    COLLIDING_COLUMN_NAMES,
    documents,
    replace_random_words,
    id_order,
    edge_case_documents,
    random_text,
    read_documents,
    encode_utf8,
)


def get_shingles(text, length):
    words = tuple(encode_utf8(text).lower().split())
    starts = range(max(len(words) - length + 1, 1))
    return {words[start : start + length] for start in starts} - {()}


def links_by_brute_force(rows, length, percent):
    shingle_sets = [get_shingles(text, length) for _, text in rows]
    text_ids = [
        (
            min(
                (other_id for other_id, other_text in rows if other_text == text),
                key=id_order,
            )
            if shingles
            else doc_id
        )
        for (doc_id, text), shingles in zip(rows, shingle_sets)
    ]
    edges, degrees = {}, Counter()
    for (a, shingles_a), (b, shingles_b) in combinations(enumerate(shingle_sets), 2):
        overlap = len(shingles_a & shingles_b)
        union_size = len(shingles_a) + len(shingles_b) - overlap
        if overlap and 100 * overlap >= percent * union_size:
            degrees.update((a, b))
            if rows[a][1] != rows[b][1]:
                ids = sorted((text_ids[a], text_ids[b]), key=id_order)
                edges[frozenset((rows[a][1], rows[b][1]))] = (
                    *ids,
                    overlap / union_size,
                )
    members = [(doc_id, text_ids[i], degrees[i]) for i, (doc_id, _) in enumerate(rows)]
    return list(edges.values()), members


def groups_by_brute_force(rows, length, percent):
    shingle_sets = [get_shingles(text, length) for _, text in rows]
    groups = [{i} for i in range(len(rows))]
    for (a, shingles_a), (b, shingles_b) in combinations(enumerate(shingle_sets), 2):
        min_size, max_size = sorted((len(shingles_a), len(shingles_b)))
        if (
            min_size
            and 100 * min_size >= percent * max_size
            and groups[a] is not groups[b]
        ):
            overlap = len(shingles_a & shingles_b)
            if 100 * overlap >= percent * (min_size + max_size - overlap):
                groups[a] |= groups[b]
                for member in groups[a]:
                    groups[member] = groups[a]
    return [
        (
            doc_id,
            len(shingles),
            min((rows[member][0] for member in group), key=id_order),
        )
        for (doc_id, _), shingles, group in zip(rows, shingle_sets, groups)
    ]


def borderline_corpus():
    """Return near duplicates on both sides of the threshold, edit chains and texts with a common prefix."""
    rng = random.Random(3)
    base_text = random_text(rng, 200)
    template = random_text(rng, 100)
    texts = []
    texts += [replace_random_words(rng, base_text, rng.randrange(6)) for _ in range(80)]
    texts += [f"{template} {random_text(rng, rng.randrange(1, 30))}" for _ in range(60)]
    for size in (40, 150, 600):
        text = random_text(rng, size)
        for _ in range(25):
            text = replace_random_words(rng, text, 1 + size // 150)
            texts.append(text.upper() if rng.random() < 0.1 else text)
    words = random_text(rng, 60).split()
    texts += [" ".join(words[:size]) for size in range(1, 60)]
    rng.shuffle(texts)
    return [*enumerate(texts), *edge_case_documents()]


@pytest.mark.parametrize("percent", [50, 80, 90, 100])
@pytest.mark.parametrize("cells", [2, 3, 4])
def test_sets_at_threshold_always_share_a_signature(percent, cells):
    scheme = PartEnum(percent, cells)
    rng = np.random.default_rng(percent)
    for union_size in [*range(1, 150), *rng.integers(150, 3_000, 50)]:
        num_differences = union_size - -(-union_size * percent // 100)
        # Worst case: evenly spaced hashes and differences affect as many partitions as possible.
        spaced_hashes = np.arange(union_size, dtype=np.uint64) * np.uint64(
            (2**64 - 1) // int(union_size)
        )
        for shingles in (
            spaced_hashes,
            np.sort(rng.integers(0, 2**64, union_size, np.uint64)),
        ):
            diff_indices = np.linspace(
                0, union_size, num_differences, endpoint=False
            ).astype(int)
            for removed_a, removed_b in (
                (diff_indices, []),
                (diff_indices[::2], diff_indices[1::2]),
            ):
                signatures = [
                    scheme.signatures(np.delete(shingles, removed))
                    for removed in (removed_a, removed_b)
                ]
                assert len(np.intersect1d(*signatures))


@pytest.mark.parametrize("length, percent", [(3, 90), (5, 80)])
def test_groups_match_brute_force_connected_components(spark, length, percent):
    rows = borderline_corpus()
    result_df = find_near_duplicates(
        documents(spark, rows), SimilarityConfig(length, percent)
    )
    assert_same_rows(
        collect_rows(result_df), groups_by_brute_force(rows, length, percent)
    )


@pytest.mark.parametrize("length, percent", [(3, 90), (5, 80)])
def test_join_returns_all_similar_pairs_and_counts_duplicates(spark, length, percent):
    rows = borderline_corpus()
    rows += [(5_000 + doc_id, text) for doc_id, text in rows[:60]] + [
        (None, f"{rows[0][1]} ")
    ]
    result_dfs = join_similar_texts(
        documents(spark, rows), SimilarityConfig(length, percent)
    )
    for result_df, expected in zip(
        result_dfs, links_by_brute_force(rows, length, percent), strict=True
    ):
        assert_same_rows(collect_rows(result_df), expected)


def test_large_groups_and_shared_passages_need_few_comparisons(spark, monkeypatch):
    rng = random.Random(4)
    base_text = random_text(rng, 300)
    passage = random_text(rng, 80)
    texts = [replace_random_words(rng, base_text, 1) for _ in range(500)]
    texts += [f"{passage} {random_text(rng, 25)}" for _ in range(500)]
    pair_counts = []
    verify_pairs = near_duplicates._links

    def count_and_verify_pairs(pairs, *args):
        pair_counts.append(pairs.distinct().count())
        return verify_pairs(pairs, *args)

    monkeypatch.setattr(near_duplicates, "_links", count_and_verify_pairs)
    rows = [*enumerate(texts), (0, texts[0]), (2_000, None), (2_001, " "), (2_001, " ")]
    deduplicated_rows = collect_rows(drop_near_duplicates(documents(spark, rows)))
    assert sorted(row[0] for row in deduplicated_rows) == [
        0,
        *range(500, 1_000),
        2_000,
        2_001,
    ]
    assert {row[2:] for row in deduplicated_rows} == {COLLIDING_COLUMN_NAMES}
    assert sum(pair_counts) < 25 * len(texts)


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []


def test_empty_input_returns_no_similar_pairs(spark):
    assert [df.collect() for df in join_similar_texts(documents(spark, []))] == [[], []]


def test_job_matches_brute_force(spark, sample_dir):
    expected = groups_by_brute_force(read_documents(sample_dir), 3, 90)
    assert_same_rows(
        collect_rows(jobs.near_duplicate_groups(spark, sample_dir)), expected
    )
