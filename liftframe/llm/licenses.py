"""License detection using MinHash LSH retrieval and exact containment, all in Spark SQL.

Documents and templates are split into three-word shingles, ignoring case and punctuation. Short
sliding windows of shingles are hashed into LSH bands, and a template becomes a candidate when it
shares a band hash with the document. Containment is computed only for candidate templates.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from liftframe.functions.columns import alias_columns
from liftframe.llm.documents import text_or_empty
from liftframe.llm.scratch import materialize_result

# Common license names, paired with identifying phrases from their public texts.
NOTICES = (
    ("MIT", "under the MIT License"),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy",
    ),
    ("Apache-2.0", "Apache License, Version 2.0"),
    (
        "BSD",
        "Redistribution and use in source and binary forms, with or without modification",
    ),
    (
        "ISC",
        "distribute this software for any purpose with or without fee is hereby granted",
    ),
    ("MPL-2.0", "Mozilla Public License, v. 2.0"),
    ("GPL-2.0", "GNU General Public License, version 2"),
    ("GPL-3.0", "GNU General Public License, version 3"),
    ("GPL", "terms of the GNU General Public License as published by"),
    ("LGPL", "GNU Lesser General Public License"),
    ("AGPL", "GNU Affero General Public License"),
    (
        "Unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
    ("CC0-1.0", "CC0 1.0 Universal"),
    ("CC-BY-4.0", "CC BY 4.0"),
    ("CC-BY-4.0", "Creative Commons Attribution 4.0"),
    ("CC-BY-SA-4.0", "CC BY-SA 4.0"),
    ("CC-BY-SA-4.0", "Creative Commons Attribution-ShareAlike 4.0"),
    ("CC-BY-NC-4.0", "CC BY-NC 4.0"),
    ("CC-BY-NC-4.0", "Creative Commons Attribution-NonCommercial 4.0"),
    ("CC-BY-ND-4.0", "CC BY-ND 4.0"),
    ("CC-BY-NC-SA-4.0", "CC BY-NC-SA 4.0"),
    ("CC-BY-NC-ND-4.0", "CC BY-NC-ND 4.0"),
    ("Proprietary", "All rights reserved"),
)

SHINGLE_WORDS = 3
MAX_BROADCAST_KEYS = 1_000_000

# GPL is covered by its version-specific tags, and Proprietary has no SPDX identifier.
_LICENSES_WITHOUT_SPDX_TAG = ("GPL", "Proprietary")

# Templates with at least this many shingles skip the extra bands that the shortest ones require.
_LONG_TEMPLATE_THRESHOLD = 100

_SEPARATOR_PATTERN = r"[^a-z0-9\x{C0}-\x{1FFF}\x{3040}-\x{10FFFF}]+"


@dataclass(frozen=True)
class LshConfig:
    """LSH settings: ``window`` shingles per window (stride 1) and ``rows`` MinHashes per band.

    The number of bands is derived from ``miss``, the maximum false negative probability for a
    template that is shorter than a window or has one mismatched shingle in every window. A
    template that shares a full window with a document is always retrieved.
    """

    window: int = 4
    rows: int = 2
    miss: float = 1e-4

    def __post_init__(self) -> None:
        if not (self.window > 1 and self.rows > 0 and 0 < self.miss < 1):
            raise ValueError(
                "Windows must overlap, bands need rows, and miss is a probability"
            )

    def bands(self, min_shingles: int) -> int:
        """Return the band count that meets ``miss`` for templates of ``min_shingles`` or more."""
        similarity = min(
            min_shingles / self.window, (self.window - 1) / (self.window + 1)
        )
        return math.ceil(math.log(self.miss) / math.log1p(-(similarity**self.rows)))


def load_default_templates() -> list[tuple[str, str]]:
    """Return the short notices, their SPDX tags, and the full license texts in this package.

    A file whose name is not in ``NOTICES``, such as ``BSD-3-Clause.txt``, is labeled with its
    license family.
    """
    license_names = dict(NOTICES)
    spdx_tags = [
        (name, f"SPDX-License-Identifier: {name}")
        for name in license_names
        if name not in _LICENSES_WITHOUT_SPDX_TAG
    ]
    full_texts = []
    for file in (resources.files(__package__) / "license_texts").iterdir():
        name = file.name.removesuffix(".txt")
        full_texts.append(
            (
                name if name in license_names else name.split("-")[0],
                file.read_text("utf-8"),
            )
        )
    return [*NOTICES, *spdx_tags, *sorted(full_texts)]


def create_notice_templates(
    spark: SparkSession, notices: Sequence[tuple[str, str]] = NOTICES
) -> DataFrame:
    """Create a template DataFrame from ``(license, text)`` pairs."""
    rows = [
        F.struct(*alias_columns(license=F.lit(name), text=F.lit(text)))
        for name, text in notices
    ]
    return spark.range(0, 1, 1, 1).select(F.inline(F.array(*rows)))


def read_license_templates(spark: SparkSession, directory: str) -> DataFrame:
    """Read each text file in a directory as a template; ``MIT.txt`` is labeled ``MIT``."""
    files = spark.read.text(directory, wholetext=True, pathGlobFilter="*.txt")
    license_name = F.regexp_replace("_metadata.file_name", r"\.txt$", "")
    return files.select(*alias_columns(license=license_name, text="value"))


def find_licenses(
    docs: DataFrame,
    templates: DataFrame,
    min_containment: float = 0.8,
    lsh_config: LshConfig = LshConfig(),
    max_broadcast_keys: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Return ``doc_id``, ``license`` and ``containment`` for each license found in a document.

    ``templates`` has the columns ``license`` and ``text``. Templates with a null license or fewer
    than three words are ignored. Containment is the fraction of a template's distinct shingles
    present in the document, maximized over the license's templates. Documents with no match are
    omitted, and duplicate rows count once. The LSH index is broadcast if it has at most
    ``max_broadcast_keys`` rows; otherwise a shuffle join is used.
    """
    template_shingles = materialize_result(
        templates.filter(F.isnotnull("license"))
        .select("license", _words().alias("words"))
        # Filtering on the shingles instead would make Spark re-split the text for every word.
        .filter(F.size("words") >= SHINGLE_WORDS)
        .select("license", _hash_shingles().alias("shingles"))
        .distinct()
        .withColumn("template", F.xxhash64("license", "shingles"))
    )
    max_bands = lsh_config.bands(
        template_shingles.agg(F.min(F.size("shingles"))).first()[0] or 1
    )
    num_bands = F.when(
        F.size("shingles") >= _LONG_TEMPLATE_THRESHOLD,
        lsh_config.bands(_LONG_TEMPLATE_THRESHOLD),
    )
    template_windows = _windows(
        template_shingles.withColumn("bands", num_bands.otherwise(max_bands)),
        lsh_config,
    )
    index = materialize_result(
        _explode_lsh_bands(template_windows, lsh_config)
        .select("band", "template")
        .distinct()
    )
    vocabulary = template_windows.groupBy("shingle").agg(F.max("bands").alias("bands"))
    if index.count() <= max_broadcast_keys:
        index, vocabulary, template_shingles = map(
            F.broadcast, (index, vocabulary, template_shingles)
        )

    doc_words = docs.select(
        "doc_id", *alias_columns(variant=F.hash(text_or_empty()), words=_words())
    )
    doc_shingles = doc_words.select(
        "doc_id", "variant", _hash_shingles().alias("shingles")
    )
    # A matching window starts with a template shingle, so prune the others before hashing.
    doc_windows = _windows(doc_shingles, lsh_config).join(vocabulary, "shingle")
    # Collect the candidates and the shingles that verify them in one scan to avoid shuffling text.
    # Both sets are bounded by the templates, regardless of document length or duplicate count.
    candidates = (
        _explode_lsh_bands(doc_windows, lsh_config)
        .join(index, "band", "left")
        .filter(F.isnotnull("template") | (F.col("band_number") == 0))
        .groupBy("doc_id", "variant")
        .agg(
            *alias_columns(
                templates=F.collect_set("template"), present=F.collect_set("shingle")
            )
        )
        .withColumn("template", F.explode("templates"))
    )
    overlap = F.size(F.array_intersect("shingles", "present"))
    return (
        candidates.join(template_shingles, "template")
        .groupBy("doc_id", "variant", "license")
        .agg(F.max(overlap / F.size(F.array_distinct("shingles"))).alias("containment"))
        .filter(F.col("containment") >= min_containment)
        .drop("variant")
    )


def _words() -> Column:
    return F.array_remove(F.split(F.lower(text_or_empty()), _SEPARATOR_PATTERN), "")


def _hash_shingles() -> Column:
    """Hash each n-gram of ``SHINGLE_WORDS`` words in the ``words`` column, preserving order."""
    num_shingles = F.size("words") - (SHINGLE_WORDS - 1)
    return F.transform(
        F.array_repeat(F.lit(0), num_shingles),
        lambda _, i: F.xxhash64(
            *[F.get("words", i + offset) for offset in range(SHINGLE_WORDS)]
        ),
    )


def _windows(df: DataFrame, lsh_config: LshConfig) -> DataFrame:
    """Explode ``shingles`` into one row per window, with its ``members`` and first ``shingle``."""
    last_index = F.size("shingles") - 1
    members = [
        F.get("shingles", F.least(F.col("start") + i, last_index))
        for i in range(lsh_config.window)
    ]
    # A non-outer explode would make Spark recompute the shingles to filter out empty arrays.
    exploded = df.select("*", F.posexplode_outer("shingles").alias("start", "shingle"))
    return exploded.withColumn("members", F.array(*members)).drop("shingles", "start")


def _explode_lsh_bands(windows: DataFrame, lsh_config: LshConfig) -> DataFrame:
    """Explode each window into ``bands`` rows, each with a ``band_number`` and ``band`` hash."""

    def min_hash(row_index: int) -> Column:
        seed = F.col("band_number") * lsh_config.rows + row_index
        return F.least(
            *[F.xxhash64(seed, F.get("members", i)) for i in range(lsh_config.window)]
        )

    band_numbers = F.sequence(F.lit(0), F.col("bands") - 1)
    exploded = windows.withColumn("band_number", F.explode(band_numbers))
    return exploded.withColumn(
        "band", F.xxhash64(*map(min_hash, range(lsh_config.rows)))
    )
