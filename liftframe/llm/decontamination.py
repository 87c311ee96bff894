"""Detect benchmark contamination in documents using Wu-Manber multi-pattern search.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Each
sequence of ``window`` consecutive words in a benchmark item is a search pattern. Shorter items are
matched in full, and items with no words are ignored. The search runs map-side.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liftframe.functions.columns import alias_columns
from liftframe.llm.arrays import (
    find_equal_runs,
    merge_spans,
    sizes_to_offsets,
    find_segment_indices,
    concat_ranges,
)
from liftframe.llm.batches import SPANS_TYPE, map_text_batches
from liftframe.llm.documents import text_or_empty
from liftframe.llm.scratch import TempTables, materialize_result
from liftframe.llm.words import LOWERCASE_NO_PUNCTUATION_TABLE, WordBuffer
from liftframe.llm.wu_manber import WuManber
from liftframe.operators.frames import union_all
from liftframe.sources.workspace import materialize

DEFAULT_WINDOW_SIZE = 10
DEFAULT_SHARD_BYTES = 4 * 2**20

_HITS_TYPE = (
    f"struct<n_words: long, n_hit: long, spans: {SPANS_TYPE}, item_ids: array<string>>"
)

BenchmarkItem = tuple[str | None, bytes]


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = DEFAULT_WINDOW_SIZE,
    shard_bytes: int = DEFAULT_SHARD_BYTES,
) -> DataFrame:
    """Return ``n_words``, ``n_hit``, the matched word ``spans`` and ``item_ids`` for each document.

    ``benchmark`` has the columns ``item_id`` and ``text``. Item ids are returned as sorted, distinct
    strings; an item with a null id still matches but is not listed. A benchmark larger than
    ``shard_bytes`` is hash-partitioned into shards of about that size in the shared directory, which
    PyArrow must be able to read. Each shard requires one scan of the documents, and only the hits
    are materialized.
    """
    return _search_shards(
        docs.select("doc_id", "text"), benchmark, window, shard_bytes
    ).select("row.doc_id", "hits.*")


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = DEFAULT_WINDOW_SIZE,
    shard_bytes: int = DEFAULT_SHARD_BYTES,
) -> DataFrame:
    """Drop documents that match any benchmark window, leaving the other rows unchanged."""
    searched_df = _search_shards(docs, benchmark, window, shard_bytes)
    return searched_df.filter(F.col("hits.n_hit") == 0).select("row.*")


def _search_shards(
    docs: DataFrame, benchmark: DataFrame, window: int, shard_bytes: int
) -> DataFrame:
    """Return each document as a ``row`` struct, with its ``hits`` across all shards."""
    if window < 1:
        raise ValueError("A window needs at least one word")
    rows_df, null_hits = docs.select(F.struct("*").alias("row")), F.lit(None).cast(
        _HITS_TYPE
    )
    items_df = benchmark.select(
        *alias_columns(
            item_id=F.col("item_id").cast("string"), text=text_or_empty().cast("binary")
        )
    ).distinct()
    total_bytes = (
        items_df.agg(
            F.sum(F.length("text") + F.zeroifnull(F.length("item_id")))
        ).first()[0]
        or 0
    )
    if total_bytes <= shard_bytes:
        shard = _ShardIndex(
            [(item_id, bytes(text)) for item_id, text in items_df.collect()], window
        )
        return rows_df.select("row", _match_shard(shard, null_hits))

    shard_id = F.pmod(
        F.xxhash64("item_id", "text"),
        F.lit(math.ceil(total_bytes / max(shard_bytes, 1))),
    )
    sharded_df = items_df.withColumn("shard", shard_id).repartition("shard")
    shard_files = materialize(sharded_df, "shard").inputFiles()
    rows_df = rows_df.withColumn("digest", F.sha2(text_or_empty("row.text"), 256))
    hit_aggs = {
        name: F.flatten(F.collect_set(f"hits.{name}")) for name in ("spans", "item_ids")
    }
    with TempTables() as temp_tables:
        shard_results = [
            rows_df.select("digest", _match_shard(_StoredShard(f, window), null_hits))
            for f in shard_files
        ]
        hits_df = union_all(
            [temp_tables.keep(df.filter("hits.n_hit > 0")) for df in shard_results]
        )
        hits_df = materialize_result(
            hits_df.groupBy("digest").agg(
                F.struct(*alias_columns(**hit_aggs)).alias("found")
            )
        )
    # Searching an empty index just counts each document's words and merges the hits passed in.
    merged_hits = _match_shard(_ShardIndex([], window), F.col("found"))
    return rows_df.join(hits_df, "digest", "left").select("row", merged_hits)


def _match_shard(shard: _ShardIndex | _StoredShard, previous_hits: Column) -> Column:
    hits = map_text_batches(
        shard.search, _HITS_TYPE, previous_hits, text="row.text", slice_bytes=2**20
    )
    return hits.alias("hits")


class _StoredShard:
    """A Parquet file of benchmark items, from which each task lazily builds its own search index."""

    def __init__(self, file: str, window: int) -> None:
        # Convert Hadoop's s3a and s3n URI schemes to the s3 scheme that PyArrow expects.
        self._file = re.sub("^s3[an]:", "s3:", file)
        self._window = window
        self._shard: _ShardIndex | None = None

    def search(self, texts: Sequence[bytes], previous_hits: pa.Array) -> list[tuple]:
        if self._shard is None:
            items = pq.read_table(self._file, partitioning=None).to_pydict()
            self._shard = _ShardIndex(
                list(zip(items["item_id"], items["text"])), self._window
            )
        return self._shard.search(texts, previous_hits)


class _WindowIndex:
    """Inverted index from distinct windows of one length to the benchmark items that contain them."""

    def __init__(self, windows: np.ndarray, item_indices: np.ndarray) -> None:
        order = np.lexsort(windows.T)
        group_starts, group_sizes = find_equal_runs(*windows[order].T)
        self.matcher = WuManber(windows[order[group_starts]])
        self._items = item_indices[order]
        self._offsets = sizes_to_offsets(group_sizes)

    def items_of(self, pattern_ids: np.ndarray) -> np.ndarray:
        pattern_ids = np.unique(pattern_ids)
        starts = self._offsets[pattern_ids]
        return np.unique(
            self._items[concat_ranges(starts, self._offsets[pattern_ids + 1] - starts)]
        )


class _ShardIndex:
    """Search index for one shard. Short items get separate tables to keep Wu-Manber shifts long."""

    def __init__(self, items: Sequence[BenchmarkItem], window: int) -> None:
        self._item_ids = [item_id for item_id, _ in items]
        words = WordBuffer([text for _, text in items], LOWERCASE_NO_PUNCTUATION_TABLE)
        self._vocabulary = words.to_arrow().unique()
        word_ids = self._word_ids(words)
        word_counts = np.diff(words.offsets)
        window_lengths = np.minimum(word_counts, window)
        self._windows = []
        for length in np.unique(window_lengths[window_lengths > 0]):
            item_indices = np.flatnonzero(window_lengths == length)
            window_counts = word_counts[item_indices] - length + 1
            starts = concat_ranges(words.offsets[item_indices], window_counts)
            windows = word_ids[starts[:, None] + np.arange(length)]
            self._windows.append(
                _WindowIndex(windows, item_indices.repeat(window_counts))
            )

    def search(self, texts: Sequence[bytes], previous_hits: pa.Array) -> list[tuple]:
        """Return the hits for each text, merged with the hits from previous shards."""
        words = WordBuffer(texts, LOWERCASE_NO_PUNCTUATION_TABLE)
        spans = defaultdict(list)
        item_ids = defaultdict(set)
        for row, hits in enumerate(previous_hits.to_pylist()):
            if hits:
                spans[row] += [(span["start"], span["end"]) for span in hits["spans"]]
                item_ids[row].update(hits["item_ids"])
        for row, matched_spans, item_indices in self._occurrences(words):
            spans[row] += matched_spans
            item_ids[row].update(self._item_ids[index] for index in item_indices)
        results = []
        for row, n_words in enumerate(np.diff(words.offsets).tolist()):
            merged_spans = merge_spans(*np.array(spans[row]).T) if spans[row] else []
            n_hit = sum(end - start for start, end in merged_spans)
            results.append(
                (n_words, n_hit, merged_spans, sorted(item_ids[row] - {None}))
            )
        return results

    def _occurrences(self, words: WordBuffer) -> Iterator[tuple[int, list, np.ndarray]]:
        """Yield ``(row index, spans, item indices)`` for each text and window length with a match."""
        word_ids = self._word_ids(words)
        for window_index in self._windows:
            length = window_index.matcher.length
            starts, pattern_ids = window_index.matcher.find(word_ids)
            rows = find_segment_indices(words.offsets, starts)
            valid_matches = np.flatnonzero(starts + length <= words.offsets[rows + 1])
            valid_matches = valid_matches[np.argsort(rows[valid_matches])]
            for group_start, group_size in zip(*find_equal_runs(rows[valid_matches])):
                row_matches = valid_matches[group_start : group_start + group_size]
                row = int(rows[row_matches[0]])
                local_starts = starts[row_matches] - words.offsets[row]
                yield row, merge_spans(
                    local_starts, local_starts + length
                ), window_index.items_of(pattern_ids[row_matches])

    def _word_ids(self, words: WordBuffer) -> np.ndarray:
        """Map words to vocabulary indices. Out-of-vocabulary words all get ``len(vocabulary)``."""
        indices = pc.index_in(words.to_arrow(), self._vocabulary)
        return indices.fill_null(len(self._vocabulary)).to_numpy()
