"""Jobs that run each corpus operator on a directory of tables with production settings.

The jobs return audit rows with counts and SHA-256 digests instead of texts and token lists, so that
runs can be compared cheaply. Call the operators directly to get the texts, spans and ids.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from liftframe.functions.columns import ColumnOrName, alias_columns
from liftframe.llm import (
    decontamination,
    exact_copies,
    licenses,
    pieces,
    pii,
    toxicity,
    urls,
)
from liftframe.llm.documents import normalize_whitespace
from liftframe.llm.near_duplicates import find_near_duplicates
from liftframe.llm.part_enum import SimilarityConfig
from liftframe.llm.repeated_bytes import remove_repeated_bytes
from liftframe.llm.repeated_words import remove_repeated_words

URL_RULES = (
    urls.UrlRule(urls.ALLOW, "com", "/"),
    urls.UrlRule(urls.BLOCK, "example.com", "/en/"),
    urls.UrlRule(urls.ALLOW, "www.example.com", "/en/"),
    urls.UrlRule(urls.BLOCK, "net", "/es/"),
    urls.UrlRule(urls.BLOCK, "net", "/fr/"),
)


def read_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def get_default_model_file() -> str:
    """Return the path of the SentencePiece model in ``TOKENIZER_DIR``."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(
            "Give a model file, or set TOKENIZER_DIR to the folder of tokenizers"
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def fit_toxicity(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on the documents in ``data_dir``, with ``labels.toxic`` as the target."""
    labels_df = read_table(spark, data_dir, "labels").select(
        "doc_id", F.col("toxic").alias("grade")
    )
    return toxicity.fit_model(read_table(spark, data_dir), labels_df)


def token_digests() -> list[Column]:
    """Return columns for the token count and the SHA-256 digests of ``ids`` and ``decoded``."""
    return alias_columns(
        n_tokens=_count("ids"),
        ids_sha256=_sha256_hex(F.array_join(F.col("ids").cast("array<string>"), " ")),
        decoded_sha256=_sha256_hex("decoded"),
    )


def piece_round_trip(
    spark: SparkSession, data_dir: str, model_file: str = ""
) -> DataFrame:
    """Encode each document into SentencePiece token ids and decode them back to text."""
    encoded_df = pieces.round_trip(
        read_table(spark, data_dir), model_file or get_default_model_file()
    )
    return encoded_df.select("doc_id", *token_digests())


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by URL rules, falling back to a tree model trained on host keywords."""
    pages = read_table(spark, data_dir, "pages")
    classifier = urls.UrlClassifier.fit(urls.label_by_host_words(pages))
    return urls.classify_urls(pages, URL_RULES, classifier)


def repeated_word_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 20-word spans, keeping the first occurrence."""
    return remove_repeated_words(read_table(spark, data_dir), window=20).select(
        "doc_id",
        "n_words",
        "n_removed",
        _sha256_hex(F.trim(normalize_whitespace(F.col("kept_text")))).alias(
            "kept_sha256"
        ),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents that share at least 90 percent of their 3-word shingles."""
    return find_near_duplicates(
        read_table(spark, data_dir), SimilarityConfig(words=3, percent=90)
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that are part of a 10-gram match with a benchmark item."""
    contamination_df = decontamination.find_contamination(
        read_table(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        *alias_columns(
            n_items=_count("item_ids"),
            items_sha256=_sha256_hex(F.array_join("item_ids", ",")),
            contaminated=F.col("n_hit") > 0,
        ),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect PII (emails, IPs, card and phone numbers) with patterns and a corpus-trained tagger."""
    docs = read_table(spark, data_dir)
    pii_df = pii.find_pii(docs, pii.fit_tagger(pii.label_by_patterns(docs)))

    def count_spans(kind: str) -> Column:
        return _count(F.filter("base_spans", lambda span: span.kind == kind)).alias(
            f"n_{kind}"
        )

    def format_spans(spans_column: str) -> Column:
        span_strings = F.transform(
            spans_column, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(span_strings, ",")

    return pii_df.select(
        "doc_id",
        *map(count_spans, ("email", "ip", "card", "phone")),
        *alias_columns(
            base_sha256=_sha256_hex(format_spans("base_spans")),
            spans=format_spans("spans"),
        ),
    )


def license_notices(
    spark: SparkSession, data_dir: str, license_dir: str = ""
) -> DataFrame:
    """List the licenses each document names or quotes, using default and optional custom templates."""
    templates = licenses.create_notice_templates(
        spark, licenses.load_default_templates()
    )
    if license_dir:
        templates = templates.unionByName(
            licenses.read_license_templates(spark, license_dir)
        )
    return licenses.find_licenses(read_table(spark, data_dir), templates)


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates after whitespace normalization, and mark the document to keep."""
    return exact_copies.find_exact_duplicates(read_table(spark, data_dir))


def repeated_byte_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all occurrences of any 200-byte substring that appears more than once."""
    return remove_repeated_bytes(read_table(spark, data_dir), length=200).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        *alias_columns(n_spans=_count("spans"), kept_sha256=_sha256_hex("kept_bytes")),
    )


def toxicity_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's expected toxicity severity with a model trained on the labelled ones."""
    return toxicity.grade_toxicity(
        read_table(spark, data_dir), fit_toxicity(spark, data_dir)
    )


JOBS = (
    piece_round_trip,
    url_verdicts,
    repeated_word_spans,
    near_duplicate_groups,
    benchmark_contamination,
    personal_data_spans,
    license_notices,
    exact_copy_groups,
    repeated_byte_spans,
    toxicity_grades,
)


def _sha256_hex(column: ColumnOrName) -> Column:
    return F.sha2(column, 256)


def _count(array_column: ColumnOrName) -> Column:
    return F.size(array_column).cast("long")
