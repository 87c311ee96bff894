"""Exact deduplication using a 128-bit content hash and a byte comparison, entirely in Spark SQL.

Texts are duplicates if they are identical after collapsing each run of ASCII whitespace into one
space. Texts are not trimmed, so an empty or null text is not a duplicate of a whitespace-only one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liftframe.functions.columns import alias_columns
from liftframe.llm.documents import (
    get_first_row_per_group,
    normalize_whitespace,
    text_or_empty,
)
from liftframe.llm.scratch import TempTables, materialize_result
from liftframe.operators.groups import SaltedGroups

ContentHash = Callable[[Column], Column]


def find_exact_duplicates(docs: DataFrame, hash_func: ContentHash = F.md5) -> DataFrame:
    """Return ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each document.

    ``keep_id`` is the smallest id in the duplicate group, and is null only if all its ids are null.
    Repeated rows each count towards ``group_size``, and all rows with that id are marked ``kept``.
    Only texts that share a hash are compared, and hash collisions do not affect the result.
    """
    content = F.col("content")
    hashed_df = docs.select(
        "doc_id", _normalized_content().alias("content")
    ).withColumn("hash", hash_func(content))
    hash_groups = SaltedGroups(hashed_df, ["hash"], ["doc_id"])
    with TempTables() as temp_tables:
        duplicate_hashes_df = temp_tables.keep(
            hash_groups.figures(rows=F.count("*")).filter(F.col("rows") > 1)
        )
        pruned_df = materialize_result(
            hash_groups.join(duplicate_hashes_df, "left").select(
                "doc_id",
                "hash",
                F.sha2(content, 256).alias("text_sha256"),
                F.when(F.col("rows") > 1, content).alias("content"),
            )
        )
    content_groups = SaltedGroups(pruned_df, ["hash", "content"], ["doc_id"])
    group_stats_df = content_groups.figures(first_id=F.min("doc_id"), rows=F.count("*"))
    keep_id = F.coalesce("first_id", "doc_id")
    return content_groups.join(
        group_stats_df.filter(content.isNotNull()), "left"
    ).select(
        "doc_id",
        *alias_columns(
            keep_id=keep_id,
            group_size=F.coalesce("rows", F.lit(1)),
            kept=keep_id.eqNullSafe(F.col("doc_id")),
        ),
        "text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame, hash_func: ContentHash = F.md5) -> DataFrame:
    """Deduplicate documents, keeping exactly one unchanged row with the smallest id in each group."""
    return get_first_row_per_group(
        docs, hash=hash_func(_normalized_content()), content=_normalized_content()
    ).select("row.*")


def _normalized_content() -> Column:
    return normalize_whitespace(text_or_empty()).cast("binary")
