"""Test ordinal regression on known parameters and held-out documents. The insults are made up."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from liftframe.llm import jobs
from liftframe.llm.ordinal import CumulativeLinkModel, SparseMatrix
from liftframe.llm.toxicity import drop_toxic, fit_model, grade_toxicity
from tests.building import make_df
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import (
    COLLIDING_COLUMN_NAMES,
    documents,
    replace_random_words,
    edge_case_documents,
    random_text,
    read_columns,
)

GRADES_SCHEMA = "doc_id long, grade int"
INSULTS = [
    [],
    ["muddlewit", "dawdler"],
    ["grubmonger", "Blaggard"],
    ["VÜLKSPAWN!", "plaguemaw"],
]


def generate_graded_texts(rng, count):
    for i in range(count):
        grade = max(i % 6 - 2, 0)
        insults = " ".join(rng.choices(INSULTS[grade], k=2) if grade else [])
        yield f"{random_text(rng, rng.randint(5, 80))} {insults} {random_text(rng, 10)}", grade


def test_fit_recovers_shared_weights_and_ordered_thresholds():
    rng = np.random.default_rng(2)
    matrix = rng.random((20_000, 4)) < 0.3
    weights = [0, 1, 2, 3]
    thresholds = [0.5, 2, 4]
    labels = np.searchsorted(
        thresholds, matrix @ weights + rng.logistic(size=len(matrix))
    )
    features = SparseMatrix(*matrix.nonzero(), np.ones(matrix.sum()), matrix.shape)
    model = CumulativeLinkModel.fit(features, labels)
    assert model.weights == pytest.approx(weights, abs=0.1)
    assert model.thresholds == pytest.approx(thresholds, abs=0.1)
    probabilities = model.probabilities(features)
    assert probabilities.min() >= 0
    assert (probabilities @ model.grades).mean() == pytest.approx(labels.mean(), 0.01)


def test_predicts_four_grades_on_held_out_texts_and_keeps_edge_case_rows(spark):
    rng = random.Random(10)
    texts, grades = zip(*generate_graded_texts(rng, 600))
    edge_case_grades = [(0, 0), (None, 3), (1, None), (9_000, 0), (123_456, 3)]
    model = fit_model(
        documents(spark, [*enumerate(texts), (0, texts[0]), *edge_case_documents()]),
        make_df(spark, GRADES_SCHEMA, [*enumerate(grades), *edge_case_grades]),
    )
    held_out = [(grade, text) for text, grade in generate_graded_texts(rng, 300)]
    held_out.append((3, f"{random_text(rng, 100_000)} plaguemaw vülkspawn"))
    predictions = grade_toxicity(documents(spark, held_out), model).collect()
    assert all(row.toxic == (row.doc_id > 0) for row in predictions)
    assert np.mean([row.grade == row.doc_id for row in predictions]) > 0.95
    assert np.mean([abs(row.severity - row.doc_id) for row in predictions]) < 0.15

    non_toxic_df = drop_toxic(
        documents(spark, [held_out[-1], *edge_case_documents()]), model
    )
    assert_same_rows(
        collect_rows(non_toxic_df),
        [(*row, *COLLIDING_COLUMN_NAMES) for row in edge_case_documents()],
    )


def test_detects_unseen_inflections_of_short_and_long_stems(spark):
    rng = random.Random(11)
    stems = ["zugl", "quork", "blimvy", "krumbux"]

    def make_examples(suffixes):
        insults = [(1, stem + suffix) for stem in stems for suffix in suffixes]
        hard_negatives = [
            (0, stem[:-1] + "w" + suffix) for stem in stems for suffix in suffixes
        ]
        return [
            (grade, f"{random_text(rng, 20)} {word}")
            for grade, word in insults + hard_negatives * 3
        ]

    grades, train_texts = zip(*make_examples(["a", "ed", "ing", "os", "um", "er"] * 2))
    model = fit_model(
        documents(spark, enumerate(train_texts)),
        make_df(spark, GRADES_SCHEMA, enumerate(grades)),
    )
    predictions = grade_toxicity(
        documents(spark, make_examples(["ly", "ness", "s"])), model
    ).collect()
    assert all(row.grade == row.doc_id for row in predictions)


@pytest.mark.parametrize("edits", [0, 1])
def test_detects_other_insults_despite_many_duplicates_of_long_toxic_text(spark, edits):
    rng = random.Random(12)
    long_toxic_text = " ".join(f"{rng.getrandbits(40):010x}" for _ in range(1_000))
    duplicates = [
        (replace_random_words(rng, long_toxic_text, edits), 3) for _ in range(300)
    ]
    texts, grades = zip(*generate_graded_texts(rng, 600), *duplicates)
    model = fit_model(
        documents(spark, enumerate(texts)),
        make_df(spark, GRADES_SCHEMA, enumerate(grades)),
    )
    held_out = [(grade, text) for text, grade in generate_graded_texts(rng, 120)]
    predictions = grade_toxicity(documents(spark, held_out), model).collect()
    assert all(row.toxic == (row.doc_id > 0) for row in predictions)


def test_training_sample_is_deduplicated(spark):
    def fit_with_copies(num_copies):
        texts, grades = zip(
            *generate_graded_texts(random.Random(13), 299),
            *[("plaguemaw", 3)] * num_copies,
        )
        docs_df = documents(spark, enumerate(texts))
        labels_df = make_df(spark, GRADES_SCHEMA, enumerate(grades))
        return fit_model(docs_df, labels_df, max_examples=300)

    baseline_model = fit_with_copies(1)
    duplicates_model = fit_with_copies(3_000)
    assert (
        len(baseline_model.terms)
        and duplicates_model.terms.tolist() == baseline_model.terms.tolist()
    )
    assert duplicates_model.link.weights == pytest.approx(baseline_model.link.weights)


@pytest.mark.parametrize(
    "grades, expected", [([], 0), ([(1, 0), (2, 0)], 0), ([(1, 2)], 2)]
)
def test_predicts_constant_with_fewer_than_two_distinct_grades(spark, grades, expected):
    docs_df = documents(spark, [(1, "dawdler"), (2, None)])
    model = fit_model(docs_df, make_df(spark, GRADES_SCHEMA, grades))
    expected_rows = [
        (doc_id, float(expected), expected, expected > 0) for doc_id in (1, 2)
    ]
    assert_same_rows(collect_rows(grade_toxicity(docs_df, model)), expected_rows)
    assert grade_toxicity(documents(spark, []), model).collect() == []


def test_predicts_held_out_labels_of_sample_corpus(spark, sample_dir):
    docs_df, labels_df = (
        jobs.read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    train_grades_df = labels_df.filter("doc_id % 4 > 0").select(
        "doc_id", F.col("toxic").alias("grade")
    )
    predictions_df = grade_toxicity(
        docs_df, fit_model(docs_df, train_grades_df)
    ).select("doc_id", "toxic")
    predictions_by_id = dict(predictions_df.collect())
    held_out_labels = [
        row
        for row in read_columns(sample_dir, "labels", ["doc_id", "toxic"])
        if row[0] % 4 == 0
    ]
    assert (
        np.mean(
            [predictions_by_id[doc_id] == label for doc_id, label in held_out_labels]
        )
        > 0.93
    )
