"""Test the pipeline end to end on a corpus seeded with cases for each stage. The insults are made up."""

from __future__ import annotations

import random

import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from liftframe.llm import jobs
from tests.building import make_df
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import documents, replace_random_words, random_text


def write_input_tables(spark, data_dir, rows, labels, benchmark_items):
    documents(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    make_df(spark, "doc_id long, toxic int", labels).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    make_df(spark, "item_id long, text string", benchmark_items).write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


@pytest.fixture
def stage_inputs(monkeypatch):
    """Record the input columns and document IDs of each stage."""
    recorded_inputs = []

    def record_inputs(stage):
        def wrapper(spark, docs_df, data_dir):
            recorded_inputs.append(
                (
                    docs_df.columns,
                    [row.doc_id for row in docs_df.select("doc_id").collect()],
                )
            )
            return stage(spark, docs_df, data_dir)

        return wrapper

    stages = [(name, record_inputs(stage)) for name, stage in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    return recorded_inputs


def test_each_stage_removes_exactly_its_target_rows(spark, tmp_path, stage_inputs):
    rng = random.Random(11)
    benchmark_text = random_text(rng, 25)
    clean = [(i, random_text(rng, 200)) for i in range(100)]
    clean += [
        (100, None),
        (101, " "),
        (102, random_text(rng, 30_000)),
        (None, random_text(rng, 50)),
    ]
    toxic = [
        (200 + i, f"{random_text(rng, 80)} grubmonger blaggard") for i in range(12)
    ]
    exact_duplicates = [
        clean[0],
        (300, clean[1][1].replace(" ", "\n")),
        (301, ""),
        (None, clean[2][1]),
    ]
    near_duplicates = [
        (400, replace_random_words(rng, clean[3][1], 2)),
        (401, f"{clean[4][1]} and more"),
    ]
    contaminated = [(500, f"{random_text(rng, 90)} {benchmark_text[20:]}")]
    labels = (
        [(n, 0) for n in range(60)]
        + [(200 + n, 1) for n in range(8)]
        + [(None, 1), (5, None)]
    )
    rows = clean + toxic + exact_duplicates + near_duplicates + contaminated
    data_dir = write_input_tables(
        spark, tmp_path, rows, labels, [(1, benchmark_text), (None, None)]
    )

    tokenizer = SentencePieceProcessor(model_file=jobs.get_default_model_file())
    encodings = [
        (doc_id, tokenizer.encode(text or "", add_eos=True)) for doc_id, text in clean
    ]
    expected = [(doc_id, len(ids), ids) for doc_id, ids in encodings]
    tokens_df = corpus_pipeline.run(spark, data_dir)
    assert_same_rows(
        collect_rows(tokens_df.select("doc_id", "n_tokens", "ids")), expected
    )

    rows_by_stage = [toxic, exact_duplicates, near_duplicates, contaminated, clean]
    for stage_index, (columns, ids) in enumerate(stage_inputs):
        assert columns == stage_inputs[0][0]
        assert_same_rows(
            zip(ids),
            [
                row[:1]
                for stage_rows in rows_by_stage[stage_index:]
                for row in stage_rows
            ],
        )


def test_empty_input_returns_no_tokens(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_input_tables(spark, tmp_path, [], [], [])
        ).collect()
        == []
    )


def test_resumable_run_executes_each_stage_once(spark, tmp_path, stage_inputs):
    rows = [(1, "one two"), (2, "one  two"), (3, "a leak")]
    data_dir = write_input_tables(spark, tmp_path, rows, [], [(1, "leak")])
    for _ in range(2):
        stage_outputs = corpus_pipeline.run_resumably(
            spark, data_dir, f"{tmp_path}/stages"
        )
        assert [df.count() for df in stage_outputs.values()] == [3, 2, 2, 1, 1]
    assert len(stage_inputs) == len(corpus_pipeline.STAGES)
