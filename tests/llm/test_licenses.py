"""Test license detection against brute-force shingle containment of every template in every text."""

from __future__ import annotations

import random
import re
from importlib import resources

import pytest

from liftframe.llm import __main__ as command_line
from liftframe.llm import jobs
from liftframe.llm.licenses import (
    NOTICES,
    LshConfig,
    create_notice_templates,
    find_licenses,
)
from tests.building import make_df
from tests.comparing import assert_same_rows, get_physical_plan, collect_rows
from tests.llm.corpus import (
    documents,
    replace_random_words,
    edge_case_documents,
    random_text,
    read_documents,
)

TEMPLATES_SCHEMA = "license string, text string"


def get_shingles(text):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return set(zip(words, words[1:], words[2:]))


def matches_by_brute_force(rows, templates):
    template_shingles = [
        (name, get_shingles(text))
        for name, text in templates
        if name and get_shingles(text)
    ]
    for doc_id, text in set(rows):
        doc_shingles = get_shingles(text)
        best_scores = dict(
            sorted(
                (name, len(shingles & doc_shingles) / len(shingles))
                for name, shingles in template_shingles
            )
        )
        yield from (
            (doc_id, name, containment)
            for name, containment in best_scores.items()
            if containment >= 0.8
        )


@pytest.mark.parametrize("max_broadcast_keys", [10**6, 0])
def test_matches_brute_force_with_and_without_broadcast(spark, max_broadcast_keys):
    rng = random.Random(9)
    license_text = random_text(rng, 200)
    invalid_templates = [(None, license_text), ("X", None), ("Y", "one")]
    templates = [
        *NOTICES,
        ("Long", license_text),
        ("Long", license_text),
        *invalid_templates,
    ]
    texts = [
        f"{random_text(rng, n % 7)} {text.upper()}\n{random_text(rng, n % 5)}"
        for n, (_, text) in enumerate(NOTICES * 12)
    ]
    texts += [
        f"{random_text(rng, 50)} {replace_random_words(rng, license_text, edits)}"
        for edits in range(0, 30, 2)
    ]
    texts += [
        "all rights",
        "All -- rights\n\treserved!",
        "GNU General Public License, version 4",
    ]
    rows = [*enumerate(texts), (0, texts[0]), (None, texts[1]), *edge_case_documents()]
    templates_df = make_df(spark, TEMPLATES_SCHEMA, templates)
    result_df = find_licenses(
        documents(spark, rows), templates_df, max_broadcast_keys=max_broadcast_keys
    )
    assert_same_rows(collect_rows(result_df), matches_by_brute_force(rows, templates))


@pytest.mark.parametrize(
    "shortest, similarity", [(1, 1 / 4), (2, 2 / 4), (3, 3 / 5), (500, 3 / 5)]
)
def test_uses_fewest_bands_that_meet_false_negative_bound(shortest, similarity):
    num_bands = LshConfig().bands(shortest)
    miss_probability = 1 - similarity**2
    assert miss_probability**num_bands <= 1e-4 < miss_probability ** (num_bands - 1)


def test_empty_documents_or_templates_return_no_matches(spark):
    docs_df = documents(spark, [(1, "All rights reserved")])
    assert find_licenses(docs_df, make_df(spark, TEMPLATES_SCHEMA, [])).collect() == []
    assert (
        find_licenses(documents(spark, []), create_notice_templates(spark)).collect()
        == []
    )


def test_job_matches_brute_force_in_one_scan_without_python_udfs(spark, sample_dir):
    result_df = jobs.license_notices(spark, sample_dir)
    plan = get_physical_plan(result_df)
    assert (
        plan.count("documents.parquet") == plan.count("split(") == 1
        and "Python" not in plan
    )
    assert_same_rows(
        collect_rows(result_df),
        matches_by_brute_force(read_documents(sample_dir), NOTICES),
    )


def test_job_detects_full_license_texts_and_spdx_tags_by_default(spark, tmp_path):
    def read_license_text(name):
        return (
            resources.files("liftframe.llm") / f"license_texts/{name}.txt"
        ).read_text("utf-8")

    # The wording changes are made up for this test.
    cases = [
        ("MIT", read_license_text("MIT").replace("free of charge", "free of cost")),
        ("ISC", read_license_text("ISC").replace("any purpose", "any reason")),
        (
            "BSD",
            read_license_text("BSD-2-Clause").replace("binary forms", "compiled forms"),
        ),
        ("MIT", "// SPDX-License-Identifier: MIT\nint main() {}"),
        ("BSD", "# SPDX-License-Identifier: BSD-3-Clause"),
        ("GPL-2.0", "/* SPDX-License-Identifier: GPL-2.0-or-later */"),
        ("CC-BY-NC-SA-4.0", "SPDX-License-Identifier: CC-BY-NC-SA-4.0"),
    ]
    names, texts = zip(*cases)
    rows = enumerate([*texts, "SPDX-License-Identifier: Zlib"])
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    result_df = jobs.license_notices(spark, str(tmp_path)).select("doc_id", "license")
    assert_same_rows(collect_rows(result_df), list(enumerate(names)))


def test_job_also_detects_custom_licenses_from_license_dir(
    spark, tmp_path, monkeypatch
):
    # The license is made up for this test.
    rng = random.Random(8)
    license_dir = tmp_path / "licenses"
    license_text = random_text(rng, 300)
    license_dir.mkdir()
    (license_dir / "Own-1.0.txt").write_text(
        license_text.replace(" ", "\n", 100), encoding="utf-8"
    )
    texts = [
        f"{random_text(rng, 50)} {replace_random_words(rng, license_text, 5)}",
        license_text[:500],
        "CC0 1.0 Universal",
    ]
    documents(spark, enumerate(texts)).write.parquet(f"{tmp_path}/documents.parquet")
    monkeypatch.setattr(command_line, "create_session", lambda master: spark)
    cli_args = [str(tmp_path), f"{tmp_path}/out", "--license-dir", str(license_dir)]
    command_line.main(["license_notices", *cli_args])
    result_df = spark.read.parquet(f"{tmp_path}/out").select("doc_id", "license")
    assert dict(result_df.collect()) == {0: "Own-1.0", 2: "CC0-1.0"}
    with pytest.raises(SystemExit):
        command_line.main(["toxicity_grades", *cli_args])
