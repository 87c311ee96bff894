"""Document toxicity grading by ordinal regression on words and word stems.

Spark counts the terms in the labelled documents and selects those associated with higher grades.
The model fits one weight per term, shared across ordered thresholds, and predicts a probability
per grade for each document.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liftframe.functions.columns import to_indicator, alias_columns
from liftframe.llm.arrays import find_equal_runs, hash_slices
from liftframe.llm.batches import map_text_batches
from liftframe.llm.documents import sample_by_hash, text_or_empty
from liftframe.llm.ordinal import CumulativeLinkModel, SparseMatrix
from liftframe.llm.scratch import TempTables
from liftframe.llm.words import LOWERCASE_NO_PUNCTUATION_TABLE, WordBuffer

_STEM_BYTE_LENGTHS = range(4, 8)
_MIN_TREND_Z_SCORE = 3.5
_PREFILTER_BITS = 18


@dataclass(frozen=True)
class ToxicityModel:
    """A vocabulary of sorted term hashes and the ordinal regression fitted on it."""

    terms: np.ndarray
    link: CumulativeLinkModel

    def probabilities(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return the probability of each grade in ``link.grades`` for each UTF-8 text."""
        return self.link.probabilities(_features(texts, self.terms))


def fit_model(
    docs: DataFrame, grades: DataFrame, max_examples: int = 20_000
) -> ToxicityModel:
    """Train on up to ``max_examples`` distinct texts with an integer ``grade`` in ``grades``.

    Any number of grades is supported, with 0 meaning harmless. Null ids and grades are dropped.
    Duplicate texts count once, with their highest grade. Every term associated with higher grades
    is used as a feature, so fitting collects one entry per such term per example to the driver.
    """
    with TempTables() as temp_tables:
        examples = _sample_training_examples(docs, grades, max_examples, temp_tables)
        terms = _select_predictive_terms(examples)
        if examples.isEmpty():
            return ToxicityModel(
                terms, CumulativeLinkModel(np.zeros(1, int), np.zeros(0), np.zeros(0))
            )
        link_model = CumulativeLinkModel.fit(*_collect_training_data(examples, terms))
    is_positive = link_model.weights > 0
    return ToxicityModel(
        terms[is_positive], replace(link_model, weights=link_model.weights[is_positive])
    )


def grade_toxicity(
    docs: DataFrame, model: ToxicityModel, min_toxic_grade: int = 1
) -> DataFrame:
    """Return each row's ``doc_id``, expected ``severity``, median ``grade`` and ``toxic`` flag.

    Rows are scored independently. A text with no known terms gets the model's base rates.
    """
    return docs.select(
        "doc_id", _predict_toxicity(model, min_toxic_grade).alias("verdict")
    ).select("doc_id", "verdict.*")


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, min_toxic_grade: int = 1
) -> DataFrame:
    """Return the rows whose median grade is below ``min_toxic_grade``, unchanged."""
    return docs.filter(~_predict_toxicity(model, min_toxic_grade)["toxic"])


def _predict_toxicity(model: ToxicityModel, min_toxic_grade: int) -> Column:
    """Score ``text`` as a struct of expected ``severity``, median ``grade`` and ``toxic`` flag."""

    def predict_batch(texts: Sequence[bytes]) -> pa.Array:
        probabilities = model.probabilities(texts)
        median = model.link.grades[(probabilities.cumsum(axis=1) < 0.5).sum(axis=1)]
        columns = [probabilities @ model.link.grades, median, median >= min_toxic_grade]
        return pa.StructArray.from_arrays(columns, ["severity", "grade", "toxic"])

    return map_text_batches(
        predict_batch, "struct<severity: double, grade: int, toxic: boolean>"
    )


def _hash_terms(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of every word and every stem (fixed-length byte prefix)."""
    lowercased = [text.decode(errors="replace").lower().encode() for text in texts]
    words = WordBuffer(lowercased, LOWERCASE_NO_PUNCTUATION_TABLE)
    starts = words.bounds[:-1]
    sizes = np.diff(words.bounds)
    text_indices = np.arange(len(texts)).repeat(np.diff(words.offsets))
    rows, hashes = [text_indices], [words.symbols()]
    for stem_length in _STEM_BYTE_LENGTHS:
        longer_words = np.flatnonzero(sizes > stem_length)
        rows.append(text_indices[longer_words])
        hashes.append(
            hash_slices(
                words.data,
                starts[longer_words],
                np.full(len(longer_words), stem_length),
            )
        )
    return np.concatenate(rows), np.concatenate(hashes).view(np.int64)


def _features(texts: Sequence[bytes], terms: np.ndarray) -> SparseMatrix:
    """Return sublinear term frequencies, ``1 + log(count)``, for the known terms in each text."""
    rows, hashes = _hash_terms(texts)
    prefilter = np.zeros(2**_PREFILTER_BITS, bool)
    prefilter[terms % len(prefilter)] = True
    candidates = np.flatnonzero(prefilter[hashes & (len(prefilter) - 1)])
    columns = np.minimum(np.searchsorted(terms, hashes[candidates]), len(terms) - 1)
    is_known = terms[columns] == hashes[candidates]
    flat_indices, counts = np.unique(
        rows[candidates][is_known] * len(terms) + columns[is_known], return_counts=True
    )
    return SparseMatrix(
        *np.divmod(flat_indices, len(terms)),
        1 + np.log(counts),
        (len(texts), len(terms)),
    )


def _extract_distinct_terms(texts: Sequence[bytes]) -> pa.Array:
    rows, hashes = _hash_terms(texts)
    order = np.lexsort((hashes, rows))
    distinct_indices = order[find_equal_runs(rows[order], hashes[order])[0]]
    return _group_values_by_row(
        rows[distinct_indices], len(texts), hashes[distinct_indices]
    )


def _sample_training_examples(
    docs: DataFrame, grades: DataFrame, max_examples: int, temp_tables: TempTables
) -> DataFrame:
    """Sample the graded texts, deduplicating first so that duplicates cannot fill the sample."""
    valid_grades = grades.select("doc_id", F.col("grade").cast("int")).dropna()
    texts = docs.select(
        "doc_id",
        *alias_columns(digest=F.xxhash64(text_or_empty()), text=text_or_empty()),
    )
    deduplicated = temp_tables.keep(
        texts.join(
            valid_grades.groupBy("doc_id").agg(F.max("grade").alias("grade")), "doc_id"
        )
        .groupBy("digest")
        .agg(*alias_columns(doc_id=F.min("doc_id"), grade=F.max("grade")))
    )
    return temp_tables.keep(
        texts.join(
            F.broadcast(sample_by_hash(deduplicated, max_examples, "digest")),
            ["doc_id", "digest"],
        )
        .groupBy("digest", "grade")
        .agg(F.min("text").alias("text"))
    )


def _select_predictive_terms(examples: DataFrame) -> np.ndarray:
    """Select terms whose documents exceed some grade significantly more often than the base rate."""
    grade_counts = sorted(examples.groupBy("grade").count().collect())
    if len(grade_counts) < 2:
        return np.zeros(0, np.int64)
    grades, counts = zip(*grade_counts)
    base_rates = (1 - np.cumsum(counts) / sum(counts)).tolist()
    effect_sizes = [
        (F.avg(to_indicator(F.col("grade") > grade)) - base_rate)
        / math.sqrt(base_rate * (1 - base_rate))
        for grade, base_rate in zip(grades[:-1], base_rates)
    ]
    z_score = F.array_max(F.array(*effect_sizes)) * F.sqrt(F.count("*"))
    terms = map_text_batches(_extract_distinct_terms, "array<long>")
    predictive_terms = (
        examples.select("grade", F.explode(terms).alias("term"))
        .groupBy("term")
        .agg(z_score.alias("trend"))
        .filter(F.col("trend") >= _MIN_TREND_Z_SCORE)
        .select("term")
    )
    return np.sort(predictive_terms.toArrow()["term"].to_numpy())


def _collect_training_data(
    examples: DataFrame, terms: np.ndarray
) -> tuple[SparseMatrix, np.ndarray]:
    """Collect the examples' features and grades to the driver, without the raw texts."""

    def featurize_batch(texts: Sequence[bytes]) -> pa.Array:
        features = _features(texts, terms)
        pairs = pa.StructArray.from_arrays(
            [features.columns, features.values], ["term", "value"]
        )
        return _group_values_by_row(features.rows, len(texts), pairs)

    sparse_features = map_text_batches(
        featurize_batch, "array<struct<term: int, value: float>>"
    ).alias("entries")
    table = (
        examples.select("digest", "grade", sparse_features).toArrow().sort_by("digest")
    )
    entries = table["entries"].combine_chunks()
    columns, values = (field.to_numpy() for field in entries.flatten().flatten())
    rows = entries.value_parent_indices().to_numpy()
    return (
        SparseMatrix(rows, columns, values, (len(table), len(terms))),
        table["grade"].to_numpy(),
    )


def _group_values_by_row(
    rows: np.ndarray, num_rows: int, values: np.ndarray | pa.Array
) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.searchsorted(rows, np.arange(num_rows + 1)), values
    )
