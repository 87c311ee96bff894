"""Partition a corpus into small blocks so that equal token windows land in the same block.

A suffix array or a Lempel-Ziv parse of each block then finds every repeated window in the corpus.

1. Consecutive windows with the same anchor form a *segment*, and all segments with the same anchor
   form a *block*. Only anchors are shuffled at first, since a segment whose anchor occurs once
   cannot contain a repeat.
2. The remaining segments are extracted from their documents. Identical segments are deduplicated
   map-side into one row with their count and earliest origin.
3. Oversized blocks, such as those around a boilerplate line, are repartitioned by longer anchors.
   The final anchor is the whole window, so no block stays oversized.
4. The windows in each block are marked as retained or removed, and the results are joined back to
   the documents as spans.

Hashes only select candidates for comparison. Matches are confirmed on the tokens themselves.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftframe.functions.columns import alias_columns
from liftframe.llm.batches import SPANS_TYPE, map_row_batches
from liftframe.llm.documents import DOCUMENT_KEY_COLUMNS, document_key, text_or_empty
from liftframe.llm.scratch import TempTables, materialize_result
from liftframe.llm.stretches import (
    ORIGIN_COLUMNS,
    POSITION_SCHEMA,
    RUN_SCHEMA,
    SEGMENT_SCHEMA,
    RepeatSearch,
)
from liftframe.operators.frames import union_all
from liftframe.operators.groups import SaltedGroups, shuffled

_MAX_BROADCAST_ANCHORS = 1_000_000


def find_repeated_spans(docs: DataFrame, search: RepeatSearch) -> DataFrame:
    """Return ``doc_id``, ``text`` and the token ``spans`` covered by windows marked for removal."""
    keyed_df = docs.select("doc_id", *document_key(), text_or_empty().alias("text"))
    texts_df = keyed_df.select(
        *DOCUMENT_KEY_COLUMNS, F.col("text").cast("binary").alias("data")
    )
    run_struct = F.struct("start", "windows")
    with TempTables() as temp_tables:
        shared_runs_df = _find_shared_anchor_runs(texts_df, search, temp_tables)
        segments_df = map_row_batches(
            texts_df.join(shuffled(shared_runs_df), DOCUMENT_KEY_COLUMNS),
            search.cut,
            SEGMENT_SCHEMA,
        )
        retained_runs_df = (
            union_all(_iter_small_blocks(segments_df, search, temp_tables))
            .repartition("anchor")
            .sortWithinPartitions("anchor", *ORIGIN_COLUMNS)
            .mapInArrow(search.staying_runs, POSITION_SCHEMA)
            .groupBy(*DOCUMENT_KEY_COLUMNS)
            .agg(F.collect_list(run_struct).alias("staying"))
        )
        spans_col = F.arrow_udf(search.covered_spans, SPANS_TYPE)(
            "runs", "staying"
        ).alias("spans")
        spans_df = materialize_result(
            shared_runs_df.join(
                shuffled(retained_runs_df), DOCUMENT_KEY_COLUMNS, "left"
            ).select(*DOCUMENT_KEY_COLUMNS, spans_col)
        )
    return keyed_df.join(shuffled(spans_df), DOCUMENT_KEY_COLUMNS, "left").select(
        "doc_id", "text", F.coalesce("spans", F.array().cast(SPANS_TYPE)).alias("spans")
    )


def _find_shared_anchor_runs(
    texts_df: DataFrame, search: RepeatSearch, temp_tables: TempTables
) -> DataFrame:
    """Return each document's ``runs`` of windows whose anchor occurs more than once."""
    with TempTables() as local_tables:
        runs_by_anchor = SaltedGroups(
            local_tables.keep(map_row_batches(texts_df, search.runs, RUN_SCHEMA)),
            ["anchor"],
            ORIGIN_COLUMNS,
        )
        anchor_counts_df = runs_by_anchor.figures(
            places=F.sum(F.when(F.col("periodic"), 2).otherwise(1))
        )
        repeated_anchors_df = local_tables.keep(
            anchor_counts_df.filter(F.col("places") > 1).drop("places")
        )
        run_struct = F.struct("start", "windows", "anchor", "periodic")
        return temp_tables.keep(
            runs_by_anchor.join(repeated_anchors_df)
            .groupBy(*DOCUMENT_KEY_COLUMNS)
            .agg(F.collect_set(run_struct).alias("runs"))
        )


def _iter_small_blocks(
    segments_df: DataFrame, search: RepeatSearch, temp_tables: TempTables
) -> Iterator[DataFrame]:
    """Yield the deduplicated segments of blocks within the size limit, for each anchor length."""
    for next_anchor_length in search.anchor_lengths[1:]:
        deduped_df = temp_tables.keep(_deduplicate_segments(segments_df))
        blocks = SaltedGroups(deduped_df, ["anchor"], ORIGIN_COLUMNS)
        block_sizes_df = blocks.figures(size=F.count("*"))
        oversized_df = temp_tables.keep(
            block_sizes_df.filter(F.col("size") > search.block_stretches)
        )
        if (num_oversized := oversized_df.count()) <= _MAX_BROADCAST_ANCHORS:
            join_oversized = partial(
                deduped_df.join, F.broadcast(oversized_df.select("anchor")), "anchor"
            )
        else:
            join_oversized = partial(blocks.join, oversized_df)
        yield join_oversized("left_anti")
        if not num_oversized:
            return
        segments_df = map_row_batches(
            join_oversized("left_semi"),
            partial(search.recut, anchor=next_anchor_length),
            SEGMENT_SCHEMA,
        )
    yield _deduplicate_segments(segments_df)


def _deduplicate_segments(segments_df: DataFrame) -> DataFrame:
    return (
        segments_df.groupBy("anchor", "data", "windows", "periodic")
        .agg(
            *alias_columns(
                copies=F.sum("copies"), origin=F.min(F.struct(*ORIGIN_COLUMNS))
            )
        )
        .select("anchor", "data", "windows", "periodic", "copies", "origin.*")
    )
