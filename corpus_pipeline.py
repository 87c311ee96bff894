"""Preprocessing pipeline that turns raw documents into token IDs for language model training.

Each stage takes the Spark session, the previous stage's output and the input table directory.
All stages but the last only filter rows and preserve every column, regardless of its name. Null
text is treated as empty, null IDs sort last, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from liftframe.llm.decontamination import drop_contaminated
from liftframe.llm.exact_copies import drop_exact_duplicates
from liftframe.llm.jobs import (
    get_default_model_file,
    fit_toxicity,
    read_table,
    token_digests,
)
from liftframe.llm.near_duplicates import drop_near_duplicates
from liftframe.llm.part_enum import SimilarityConfig
from liftframe.llm.pieces import round_trip
from liftframe.llm.scratch import TempTables, materialize_result
from liftframe.llm.stages import run_checkpointed_stages
from liftframe.llm.toxicity import drop_toxic
from liftframe.sources.files import SharedPath


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labelled data in ``sf_dir``."""
    return drop_toxic(docs, fit_toxicity(spark, sf_dir))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalized text, including identical rows, keeping the first."""
    return drop_exact_duplicates(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (80% overlap of 5-word shingles)."""
    return drop_near_duplicates(docs, SimilarityConfig(words=5, percent=80))


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a 10-gram from a benchmark item, or an entire shorter item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as EOS-terminated SentencePiece ``ids``, with round-trip digests."""
    encoded_df = round_trip(docs.select("doc_id", "text"), get_default_model_file())
    return encoded_df.select("doc_id", *token_digests(), "ids")


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("ngram_jaccard_join", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``.

    Each stage's output is materialized to shared storage and read back by the next stage. It is
    deleted once the next output is written. The final output is kept until the application exits.
    """
    *filter_stages, (_, last_stage) = STAGES
    docs = read_table(spark, sf_dir)
    with TempTables() as temp_tables:
        for _, stage in filter_stages:
            with temp_tables.pop_all():
                docs = temp_tables.keep(stage(spark, docs, sf_dir))
        return materialize_result(last_stage(spark, docs, sf_dir))


def run_resumably(
    spark: SparkSession, sf_dir: str, output_dir: str
) -> dict[str, DataFrame]:
    """Like :func:`run`, but checkpoint each stage and return the outputs keyed by stage name.

    A restart runs only the unfinished stages. If the input has changed, all stages are rerun.
    """
    paths = [
        f"{sf_dir}/{table}.parquet" for table in ("documents", "labels", "benchmark")
    ]
    version = "+".join(SharedPath(spark, path).fingerprint() for path in paths)
    return run_checkpointed_stages(
        read_table(spark, sf_dir), STAGES, sf_dir, output_dir, version
    )
