"""Near-duplicate detection using an exact Jaccard similarity join and connected components.

Texts are nodes, and an edge connects two texts whose word shingles meet the similarity threshold.
Texts that share a PartEnum signature form a bucket, and every edge falls within some bucket. A
bucket may hold thousands of near duplicates, so its pairs are not enumerated. Instead:

1. Exact duplicates are collapsed into one node.
2. Each bucket member is compared with the bucket's pivot, the member whose signatures are shared
   most widely. The resulting edges give provisional components.
3. Additional edges only matter in buckets that still span multiple components. Their members are
   prefix-filtered on their rarest shingles, and the remaining candidate pairs are compared too.
   The filter has no false negatives, so the components match those of the full similarity graph.

When the edges themselves are needed, step 2 is skipped and each node is its own component.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from liftframe.functions.columns import alias_columns
from liftframe.llm.arrays import sizes_to_offsets
from liftframe.llm.batches import map_text_batches
from liftframe.llm.documents import get_first_row_per_group, text_or_empty
from liftframe.llm.part_enum import PartEnum, SimilarityConfig
from liftframe.llm.scratch import TempTables, materialize_result
from liftframe.operators.audiences.linking import connected_components
from liftframe.operators.groups import SaltedGroups, shuffled


class SimilarityJoinResult(NamedTuple):
    """Similarity join output. ``text_id`` is the smallest id among a text's exact duplicates."""

    # One row per edge between distinct texts: text_id, other_id (ordered after it), and jaccard.
    links: DataFrame
    # One row per document: doc_id, text_id, and n_links, the number of other rows it matches.
    members: DataFrame


def find_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each document's ``n_shingles`` and ``component_id``, its component's smallest id.

    Duplicate rows get identical results. ``component_id`` is null only if every id in the
    component is null.
    """
    keyed_docs = _add_text_digest(docs)
    return (
        SaltedGroups(keyed_docs.drop("text"), ["digest"], ["doc_id"])
        .join(_classes(keyed_docs, similarity))
        .select("doc_id", "n_shingles", "component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one unmodified row per component, the one with the smallest id.

    Documents with no words are all kept, deduplicated by id.
    """
    representatives = shuffled(
        _classes(_add_text_digest(docs), similarity).filter("leads")
    )
    return (
        get_first_row_per_group(docs, digest=_text_digest())
        .join(representatives, "digest", "left_semi")
        .select("row.*")
    )


def join_similar_texts(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> SimilarityJoinResult:
    """Return all edges between distinct texts, plus each document's text id and match count.

    Exact duplicates and repeated rows count towards ``n_links`` but are not listed as pairs. A
    document with no words is treated as a distinct text. The cost grows with the number of edges,
    so use :func:`find_near_duplicates` if only the components are needed.
    """
    keyed_docs = _add_text_digest(docs)
    with TempTables() as temp_tables:
        nodes = temp_tables.keep(_build_signature_nodes(keyed_docs, similarity))
        members = _find_bucket_members(nodes, temp_tables)
        texts = temp_tables.keep(_get_candidate_texts(members, nodes, keyed_docs))
        singletons = members.select(
            "signature", "node", "typicality", F.col("node").alias("root")
        )
        pairs = _find_cross_component_pairs(singletons, texts, similarity, temp_tables)
        links = temp_tables.keep(
            _compute_pair_jaccard(pairs, texts, similarity)
        ).filter(F.isnotnull("jaccard"))
        links = materialize_result(_join_edge_endpoints(links, nodes))
        degrees = materialize_result(_compute_degrees(links, nodes))
    first_id = F.col("ends")[0]["id"]
    second_id = F.col("ends")[1]["id"]
    doc_degrees = SaltedGroups(keyed_docs.drop("text"), ["digest"], ["doc_id"]).join(
        degrees
    )
    return SimilarityJoinResult(
        links.select(*alias_columns(text_id=first_id, other_id=second_id), "jaccard"),
        doc_degrees.select("doc_id", "text_id", "n_links"),
    )


def _text_digest() -> Column:
    """Return the text's SHA-256 truncated to 128 bits, or an id-based key if it has no words."""
    text = text_or_empty()
    fallback_key = F.concat_ws("", F.lit("id "), F.col("doc_id").cast("string")).cast(
        "binary"
    )
    return F.coalesce(
        F.when(text.rlike(r"\S"), F.unhex(F.sha2(text, 256).substr(1, 32))),
        fallback_key,
    )


def _add_text_digest(docs: DataFrame) -> DataFrame:
    return docs.select(
        "doc_id", *alias_columns(digest=_text_digest(), text=text_or_empty())
    )


def _classes(keyed_docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each distinct text's component id; ``leads`` flags the component's representative."""
    with TempTables() as temp_tables:
        nodes = temp_tables.keep(_build_signature_nodes(keyed_docs, similarity))
        members = _find_bucket_members(nodes, temp_tables)
        texts = temp_tables.keep(_get_candidate_texts(members, nodes, keyed_docs))

        non_pivots = members.filter(F.col("node") != F.col("pivot"))
        pivot_edges = _links(
            non_pivots.select(_canonical_pair("node", "pivot")), texts, similarity
        )
        roots = temp_tables.keep(connected_components(pivot_edges))
        candidates = non_pivots.filter(F.col("size") > 2).join(
            shuffled(roots), "node", "left"
        )
        candidates = candidates.withColumn("root", F.coalesce("root", "node")).drop(
            "size", "pivot"
        )
        pairs = _find_cross_component_pairs(
            temp_tables.keep(candidates), texts, similarity, temp_tables
        )
        cross_component_edges = temp_tables.keep(_links(pairs, texts, similarity))
        if not cross_component_edges.isEmpty():
            root_edges = roots.filter(F.col("node") != F.col("root")).toDF(
                "high", "low"
            )
            roots = connected_components(root_edges.union(cross_component_edges))
        return materialize_result(
            _assign_component_ids(nodes.drop("signatures"), roots, temp_tables)
        )


def _build_signature_nodes(
    keyed_docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Build a node per distinct text: smallest ``id``, row count, shingle count and signatures."""
    part_enum = PartEnum(similarity.percent)

    def compute_signatures(texts: Sequence[bytes]) -> pa.Array:
        sets = list(similarity.hashed_sets(texts))
        columns = [
            pa.array(map(len, sets), pa.int64()),
            _to_int64_list_array(map(part_enum.signatures, sets)),
        ]
        return pa.StructArray.from_arrays(columns, ["n_shingles", "signatures"])

    signature_col = map_text_batches(
        compute_signatures, "struct<n_shingles: long, signatures: array<long>>"
    )
    return (
        SaltedGroups(
            keyed_docs.select("doc_id", "digest", signature_col.alias("signed")),
            ["digest"],
            ["doc_id"],
        )
        .figures(id=F.min("doc_id"), copies=F.count("*"), signed=F.first("signed"))
        .withColumn("node", F.monotonically_increasing_id())
        .select("node", "digest", "slices", "id", "copies", "signed.*")
    )


def _find_bucket_members(nodes: DataFrame, temp_tables: TempTables) -> DataFrame:
    """Return the nodes of each shared signature, with the bucket's ``size`` and ``pivot``."""
    signatures = nodes.select("node", F.explode("signatures").alias("signature"))
    buckets = SaltedGroups(signatures, ["signature"], ["node"])
    shared_buckets = temp_tables.keep(
        buckets.figures(size=F.count("*")).filter(F.col("size") > 1)
    )
    pivot_score = F.sum("size").over(Window.partitionBy("node"))
    scored_members = temp_tables.keep(
        buckets.join(shared_buckets)
        .drop("slices")
        .withColumn("typicality", pivot_score)
    )
    buckets = SaltedGroups(scored_members, ["signature"], ["node"])
    pivots = buckets.figures(pivot=F.max_by("node", F.struct("typicality", "node")))
    return temp_tables.keep(buckets.join(pivots).drop("slices"))


def _get_candidate_texts(
    members: DataFrame, nodes: DataFrame, keyed_docs: DataFrame
) -> DataFrame:
    """Return the ``text`` of each ``node`` that belongs to at least one bucket."""
    candidate_nodes = nodes.join(
        shuffled(members.select("node").distinct()), "node", "left_semi"
    )
    distinct_texts = keyed_docs.groupBy("digest").agg(F.first("text").alias("text"))
    return distinct_texts.join(shuffled(candidate_nodes), "digest").select(
        "node", "text"
    )


def _canonical_pair(left_col: str, right_col: str) -> list[Column]:
    return alias_columns(
        high=F.greatest(left_col, right_col), low=F.least(left_col, right_col)
    )


def _links(
    pairs: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the distinct ``(high, low)`` pairs whose texts meet the similarity threshold."""
    return (
        _compute_pair_jaccard(pairs, texts, similarity)
        .filter(F.isnotnull("jaccard"))
        .drop("jaccard")
    )


def _compute_pair_jaccard(
    pairs: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the distinct pairs with their ``jaccard``, which is null if below the threshold."""
    jaccard = map_text_batches(
        lambda left_texts, right_texts: similarity.of_links(
            left_texts, right_texts.to_pylist()
        ),
        "double",
        F.col("other").cast("binary"),
    )
    return (
        pairs.distinct()
        .join(shuffled(texts.toDF("high", "text")), "high")
        .join(shuffled(texts.toDF("low", "other")), "low")
        .select("high", "low", jaccard.alias("jaccard"))
    )


def _find_cross_component_pairs(
    members: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    temp_tables: TempTables,
) -> DataFrame:
    """Return cross-component candidate pairs from the buckets that span multiple components.

    Uses positional filtering (Xiao et al., 2008): with shingles ordered from rare to common, the
    overlap of two sets is at most the shorter of their suffixes (``remains``) starting at the first
    shared shingle. The bound is checked once per group of sets with the same shingle, size and
    suffix length. Members of a shingle's ``main`` component are not paired with each other.
    """
    buckets = SaltedGroups(members, ["signature"], ["node"])
    mixed_members = buckets.join(
        buckets.figures(mixed=_has_multiple_components()).filter("mixed"), "left_semi"
    )
    nodes = (
        mixed_members.select("node", "root", "typicality")
        .distinct()
        .join(shuffled(texts), "node")
    )
    shingle_hashes = map_text_batches(
        lambda batch: _to_int64_list_array(similarity.hashed_sets(batch)), "array<long>"
    )
    sets = temp_tables.keep(nodes.withColumn("shingles", shingle_hashes).drop("text"))
    prefixes = temp_tables.keep(_select_prefix_shingles(sets, similarity))

    group_keys = ["shingle", "size", "remains"]
    prefix_groups = SaltedGroups(prefixes, group_keys, ["node"])
    non_main_prefixes = prefixes.filter(F.col("root") != F.col("main")).select(
        "shingle", F.struct("node", "root", "size", "remains").alias("other")
    )
    max_overlap = F.least("remains", "other.remains")
    candidates = non_main_prefixes.join(
        shuffled(prefix_groups.figures()), "shingle"
    ).filter(similarity.reached(max_overlap, F.col("size"), F.col("other.size")))
    return (
        prefix_groups.join(candidates)
        .filter(
            (F.col("root") == F.col("main")) | (F.col("root") < F.col("other.root"))
        )
        .select(_canonical_pair("node", "other.node"))
    )


def _select_prefix_shingles(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Select the shingles that could be the first one shared in a cross-component match."""
    size = F.col("size")
    suffix_length = F.col("remains")
    sets_with_size = sets.withColumn("size", F.size("shingles").cast("long"))
    exploded = sets_with_size.withColumn("shingle", F.explode("shingles")).drop(
        "shingles"
    )
    shingle_groups = SaltedGroups(exploded, ["shingle"], ["node"])
    # Break ties deterministically so a retried task gives every salt the same main component.
    main_component = F.max_by("root", F.struct("typicality", "root"))
    shingle_stats = shingle_groups.figures(
        mixed=_has_multiple_components(), sets=F.count("*"), main=main_component
    )
    by_frequency_desc = Window.partitionBy("node").orderBy(F.desc("sets"), "shingle")
    return (
        shingle_groups.join(shingle_stats.filter("mixed"))
        .withColumn("remains", F.row_number().over(by_frequency_desc).cast("long"))
        .filter(similarity.reached(suffix_length, size, suffix_length))
        .select("shingle", "size", "remains", "node", "root", "main")
    )


def _has_multiple_components() -> Column:
    return F.min("root") != F.max("root")


def _assign_component_ids(
    nodes: DataFrame, roots: DataFrame, temp_tables: TempTables
) -> DataFrame:
    connected_nodes = temp_tables.keep(
        nodes.select("node", "id", "digest").join(shuffled(roots), "node")
    )
    components = SaltedGroups(connected_nodes, ["root"], ["node"])
    representative = F.min(F.struct(F.isnull("id"), "id", "digest"))
    assignments = components.join(components.figures(leader=representative)).select(
        "node", "leader"
    )
    return nodes.join(shuffled(assignments), "node", "left").select(
        "digest",
        "slices",
        "n_shingles",
        F.coalesce("leader.id", "id").alias("component_id"),
        (F.coalesce("leader.digest", "digest") == F.col("digest")).alias("leads"),
    )


def _join_edge_endpoints(links: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return each edge's ``jaccard`` and its two endpoints (``ends``), sorted by id, nulls last."""
    node_attrs = F.struct(F.isnull("id").alias("lacks_id"), "id", "node", "copies")
    for endpoint, other_endpoint in (("high", "low"), ("low", "high")):
        edge_groups = SaltedGroups(links, [endpoint], [other_endpoint])
        endpoint_attrs = nodes.select(
            F.col("node").alias(endpoint), node_attrs.alias(f"{endpoint}_end")
        )
        links = edge_groups.join(
            edge_groups.figures().join(shuffled(endpoint_attrs), endpoint)
        ).drop("slices")
    return links.select(
        "jaccard", F.sort_array(F.array("high_end", "low_end")).alias("ends")
    )


def _compute_degrees(links: DataFrame, nodes: DataFrame) -> DataFrame:
    """For each text, count the other rows that a document with that text matches."""
    endpoints = F.col("ends")
    directed_edges = [
        F.struct(
            *alias_columns(node=endpoints[i]["node"], rows=endpoints[1 - i]["copies"])
        )
        for i in (0, 1)
    ]
    neighbor_counts = (
        links.select(F.inline(F.array(*directed_edges)))
        .groupBy("node")
        .agg(F.sum("rows").alias("rows"))
    )
    duplicate_count = F.when(F.col("n_shingles") > 0, F.col("copies") - 1).otherwise(0)
    return nodes.join(shuffled(neighbor_counts), "node", "left").select(
        "digest",
        "slices",
        *alias_columns(
            text_id="id", n_links=duplicate_count + F.coalesce("rows", F.lit(0))
        ),
    )


def _to_int64_list_array(arrays: Iterable[np.ndarray]) -> pa.ListArray:
    arrays = list(arrays)
    offsets = sizes_to_offsets([len(values) for values in arrays])
    return pa.ListArray.from_arrays(offsets, np.concatenate(arrays).view(np.int64))
