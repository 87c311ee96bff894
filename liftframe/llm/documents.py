"""Column expressions and sampling helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liftframe.functions.columns import ColumnOrName, to_column, alias_columns

DOCUMENT_KEY_COLUMNS = ["id", "variant"]

_MAX_ID = 2**63 - 1

# Matches any whitespace run except a single space, which is by far the most common and needs no change.
_IRREGULAR_WHITESPACE_PATTERN = r"\s(?:\s+|(?<! ))"


def text_or_empty(text: ColumnOrName = "text") -> Column:
    """Cast the text column to string and replace nulls with an empty string."""
    return F.coalesce(to_column(text).cast("string"), F.lit(""))


def normalize_whitespace(text: Column) -> Column:
    """Collapse each run of ASCII whitespace into a single space."""
    return F.regexp_replace(text, _IRREGULAR_WHITESPACE_PATTERN, " ")


def document_key() -> list[Column]:
    """Return non-null expressions for ``DOCUMENT_KEY_COLUMNS``, which define the document sort order.

    ``variant`` is a hash that distinguishes different texts with the same id.
    """
    return alias_columns(
        id=F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_ID)),
        variant=F.hash(text_or_empty()),
    )


def get_first_row_per_group(docs: DataFrame, **group_keys: Column) -> DataFrame:
    """Return each group's keys and its document with the smallest id, as a ``row`` struct."""
    keyed_df = docs.select(
        *alias_columns(row=F.struct("*"), order=F.struct(*document_key()), **group_keys)
    )
    return keyed_df.groupBy(*group_keys).agg(F.min_by("row", "order").alias("row"))


def sample_by_hash(df: DataFrame, max_rows: int, *hash_columns: str) -> DataFrame:
    """Return a deterministic sample of up to ``max_rows`` distinct rows by hashing ``hash_columns``.

    Rows are filtered before the shuffle, so the data sent to one task does not grow with the table.
    Duplicates count once, since a large group of them could otherwise fill the entire sample.
    """
    row_hash = F.xxhash64(*hash_columns)
    candidates_df = df.filter(
        F.pmod(row_hash, F.lit(max(df.count(), 1))) < 2 * max_rows
    )
    return candidates_df.distinct().orderBy(row_hash).limit(max_rows)
