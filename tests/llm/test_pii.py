"""Test PII patterns against reference regular expressions, and the tagger on held-out texts.

All names, addresses, numbers and secrets are made up for these tests.
"""

from __future__ import annotations

import random
import re
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from liftframe.llm import jobs, pii
from liftframe.llm.pii_patterns import Span, find_cue_spans, find_pattern_spans
from liftframe.llm.skip_chain import TokenGraph, SkipChainCrf
from tests.building import make_df
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import (
    COLLIDING_COLUMN_NAMES,
    digest,
    documents,
    edge_case_documents,
    random_text,
    read_documents,
    unique_word,
)

EXAMPLES_SCHEMA = f"text string, spans {pii.ENTITIES_TYPE}"
FRAGMENTS = [
    *"a@.+-( )0é",
    "1",
    "25",
    "256",
    ".1",
    "a@b.c",
    "1.2.3.4",
    "4" + "1" * 15,
    "5550123",
]


def spans_by_reference_regex(text):
    def extract_digits(match):
        return [int(character) for character in match if character in "0123456789"]

    def is_valid_card(match):
        luhn_terms = [
            digit * (1 + i % 2)
            for i, digit in enumerate(reversed(extract_digits(match)))
        ]
        return (
            13 <= len(luhn_terms) <= 19
            and sum(n // 10 + n % 10 for n in luhn_terms) % 10 == 0
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        "card": (r"[0-9]([ -]?[0-9])+", is_valid_card),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match: 9 <= len(extract_digits(match)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def texts_with_repeated_names(rng, count, repeats=1):
    """Yield texts and their name spans, where only the first mention of a name has a context cue."""
    for _ in range(count):
        name, place = (
            unique_word(rng.randrange(10**5, 10**6)).title() for _ in range(2)
        )
        parts = [
            f"greetings to {name}",
            f"shipped from {place}",
            *[name, place] * repeats,
        ]
        padded_parts = [
            f"{random_text(rng, 12, 30)} {part} {random_text(rng, 3, 30)}"
            for part in parts
        ]
        text = " ".join(["🙂", *padded_parts])
        yield text, [
            Span("name", *mention.span()) for mention in re.finditer(name, text)
        ]


@settings(deadline=None, database=None, max_examples=500)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_pattern_spans_match_reference_regex(text):
    assert find_pattern_spans(text) == spans_by_reference_regex(text)


def test_long_repetitive_inputs_match_in_linear_time():
    for text in (
        "a" * 10**6 + "@",
        "1" * 10**6,
        "1 " * 10**5,
        " @a.b" * 10**5,
        "+1" + "(" * 10**6,
    ):
        assert find_pattern_spans(text) == []
    assert find_pattern_spans("0" * 10**4 + ".1.1.1") == [("ip", 0, 10_006)]


def test_cues_label_every_mention():
    text = 'Dr. Ann Lee set token = "abcd1234"; Lee lost abcd1234. Mr. Smithy'
    assert [(kind, text[start:end]) for kind, start, end in find_cue_spans(text)] == [
        *[("name", "Ann"), ("name", "Lee"), ("secret", "abcd1234")],
        *[("name", "Lee"), ("secret", "abcd1234")],
    ]


def test_belief_propagation_approximates_exact_marginals():
    rng = np.random.default_rng(1)
    crf = SkipChainCrf(3)
    crf.unary[:6], crf.chain[:] = rng.normal(size=(6, 3)), rng.normal(size=(3, 3)) / 2
    exact_marginals = np.zeros((3, 6))
    for labels in map(np.array, product(range(3), repeat=6)):
        score = (
            crf.unary[range(6), labels].sum() + crf.chain[labels[:-1], labels[1:]].sum()
        )
        exact_marginals[labels, range(6)] += np.exp(
            score + crf.skip[labels[0], labels[5]]
        )
    graph = TokenGraph(
        np.arange(6)[None], np.zeros(0, int), np.array([0]), np.array([5])
    )
    assert crf.marginals(graph) == pytest.approx(
        exact_marginals / exact_marginals.sum(axis=0), abs=0.01
    )


def test_skip_edges_propagate_name_label_to_distant_mention(spark):
    rng = random.Random(7)
    train_df = make_df(spark, EXAMPLES_SCHEMA, texts_with_repeated_names(rng, 400))
    held_out = dict(texts_with_repeated_names(rng, 200))

    def exact_match_rate(skips):
        predictions = pii.fit_tagger(train_df, skips=skips).tag(list(held_out))
        return np.mean(
            [
                predicted == expected
                for predicted, expected in zip(predictions, held_out.values())
            ]
        )

    assert exact_match_rate(skips=True) > 0.9
    assert exact_match_rate(skips=False) < 0.5


def test_single_cue_masks_all_fifty_later_mentions(spark):
    rng = random.Random(7)
    examples = [
        example
        for repeats in (1, 3, 10, 50)
        for example in texts_with_repeated_names(rng, 100, repeats)
    ]
    tagger = pii.fit_tagger(make_df(spark, EXAMPLES_SCHEMA, examples))
    texts, spans = zip(*texts_with_repeated_names(rng, 20, repeats=50))
    for row in pii.mask_pii(documents(spark, enumerate(texts)), tagger).collect():
        _, start, end = spans[row.doc_id][0]
        assert texts[row.doc_id][start:end] not in row.text


@pytest.mark.parametrize("mentions", [51, 1_000])
@pytest.mark.parametrize("edges", ["skip", "chain"])
def test_evidence_propagates_to_both_ends_of_long_chain(edges, mentions):
    crf = SkipChainCrf(2)
    tokens = np.arange(mentions)
    empty = np.zeros(0, int)
    crf.unary[1, 1], cue_index = 20, mentions // 3
    getattr(crf, edges)[:] = 8 * np.eye(2)
    skip_endpoints = (tokens[:-1], tokens[1:]) if edges == "skip" else (empty, empty)
    marginals = crf.marginals(
        TokenGraph((tokens == cue_index).astype(int)[None], empty, *skip_endpoints)
    )
    assert marginals[1] == pytest.approx(
        (1 + np.tanh(4) ** abs(tokens - cue_index)) / 2, abs=0.001
    )


def test_weakly_supervised_tagger_adds_secrets_and_preserves_base_spans(spark):
    rng = random.Random(8)

    def make_text_with_pii():
        secret = f"{rng.getrandbits(160):040x}"
        email_address = f"me{rng.randrange(99)}@example.org"
        return f'{random_text(rng, 20)} token = "{secret}" {random_text(rng, 20)} {email_address} {random_text(rng, 9)}'

    texts = [
        random_text(rng, 300) if n % 4 else make_text_with_pii() for n in range(300)
    ]
    corpus_df = documents(spark, enumerate(texts))
    tagger = pii.fit_tagger(pii.label_by_patterns(corpus_df))
    rows = [(1, make_text_with_pii()), *edge_case_documents()]
    result_rows = pii.find_pii(documents(spark, rows), tagger).collect()
    assert_same_rows(
        [(row.doc_id, [tuple(span) for span in row.base_spans]) for row in result_rows],
        [(doc_id, spans_by_reference_regex(text)) for doc_id, text in rows],
    )
    [(doc_id, [email_span], [first_span, secret_span])] = [
        row for row in result_rows if row.spans
    ]
    assert (doc_id, first_span, secret_span.kind) == (1, email_span, "secret")
    assert rows[0][1][secret_span.start : secret_span.end] == rows[0][1].split('"')[1]


def test_finds_only_pattern_spans_without_usable_training_examples(spark):
    for examples in ([], [(None, None), ("a", [None, (None, 0, 1), ("other", 0, 1)])]):
        tagger = pii.fit_tagger(make_df(spark, EXAMPLES_SCHEMA, examples))
        docs_df = documents(spark, [(1, "Ann Ann Ann at é@b.c or a@b.c")])
        assert pii.find_pii(docs_df, tagger).first().spans == [("email", 24, 29)]
    assert pii.find_pii(documents(spark, []), tagger).collect() == []


def test_masking_replaces_all_spans_and_preserves_other_text(spark):
    tagger = pii.fit_tagger(make_df(spark, EXAMPLES_SCHEMA, []))
    masked_by_input = {
        "🙂 a@b.c, é 1.2.3.4 and 1.2.3.256": "🙂 [EMAIL], é [IP] and 1.2.3.256",
        "me@1.2.3.4.example.org": "[EMAIL]",
        "+4111 1111 1111 111 1 or +1 (555) 010-0123.": "+[CARD] or [PHONE].",
    }
    docs_df = documents(spark, [*enumerate(masked_by_input), *edge_case_documents()])
    expected = [
        (*row, *COLLIDING_COLUMN_NAMES)
        for row in (*enumerate(masked_by_input.values()), *edge_case_documents())
    ]
    assert_same_rows(collect_rows(pii.mask_pii(docs_df, tagger)), expected)
    assert pii.mask_pii(documents(spark, []), tagger).collect() == []


def test_job_preserves_base_spans_and_does_not_flag_plain_prose(spark, sample_dir):
    texts_by_id = dict(read_documents(sample_dir))
    num_docs_with_secrets = 0
    for row in jobs.personal_data_spans(spark, sample_dir).collect():
        text = texts_by_id.pop(row.doc_id)
        base_spans = spans_by_reference_regex(text)
        serialized_spans = [":".join(map(str, span)) for span in base_spans]
        counts = [
            sum(span[0] == kind for span in base_spans) for kind in pii.PII_KINDS[:4]
        ]
        assert row[1:6] == (*counts, digest(",".join(serialized_spans)))
        assert set(serialized_spans) <= set(row.spans.split(","))
        assert re.search("[0-9]", text) or not row.spans
        num_docs_with_secrets += "secret" in row.spans
    assert num_docs_with_secrets and not texts_by_id
