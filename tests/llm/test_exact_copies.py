"""Test exact deduplication against a dictionary-based reference implementation."""

from __future__ import annotations

import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from liftframe.llm import __main__ as command_line
from liftframe.llm.exact_copies import drop_exact_duplicates, find_exact_duplicates
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    get_physical_plan,
    collect_rows,
)
from tests.llm.corpus import (
    COLLIDING_COLUMN_NAMES,
    digest,
    documents,
    id_order,
    edge_case_documents,
)

ROWS = [
    (3, "a b"),
    (1, "a\t\n b"),
    (2, " a b"),
    (4, "a\vb"),
    (5, "A b"),
    *edge_case_documents(),
]
HASH_FUNCTIONS = {"md5": F.md5, "colliding": lambda content: F.length(content) % 2}


def normalise_whitespace(text):
    return re.sub("[ \t-\r]+", " ", text or "")


def ids_by_text():
    groups = defaultdict(list)
    for doc_id, text in ROWS:
        groups[normalise_whitespace(text)].append(doc_id)
    return {text: sorted(ids, key=id_order) for text, ids in groups.items()}


@pytest.mark.parametrize("content_hash", HASH_FUNCTIONS)
def test_groups_identical_texts_regardless_of_hash_function(spark, content_hash):
    groups, expected = ids_by_text(), []
    for doc_id, text in ROWS:
        ids = groups[normalise_whitespace(text)]
        expected.append(
            (
                doc_id,
                ids[0],
                len(ids),
                doc_id == ids[0],
                digest(normalise_whitespace(text)),
            )
        )
    result_df = find_exact_duplicates(
        documents(spark, ROWS), HASH_FUNCTIONS[content_hash]
    )
    assert_same_rows(collect_rows(result_df), expected)


@pytest.mark.parametrize("content_hash", HASH_FUNCTIONS)
def test_keeps_one_unmodified_row_per_group(spark, content_hash):
    deduplicated_df = drop_exact_duplicates(
        documents(spark, ROWS), HASH_FUNCTIONS[content_hash]
    )
    groups = ids_by_text()
    first_rows = {
        (doc_id, text)
        for doc_id, text in ROWS
        if groups[normalise_whitespace(text)][0] == doc_id
    }
    assert_same_rows(
        collect_rows(deduplicated_df),
        [(*row, *COLLIDING_COLUMN_NAMES) for row in first_rows],
    )
    assert "Python" not in get_physical_plan(deduplicated_df)


def test_empty_input_returns_no_duplicates(spark):
    assert find_exact_duplicates(documents(spark, [])).collect() == []


def test_job_output_matches_reference_sql(spark, sample_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(command_line, "create_session", lambda master: spark)
    command_line.main(["exact_copy_groups", sample_dir, f"{tmp_path}/out"])
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/out"), "exact_copy_groups", sample_dir
    )
