"""PII detection with validated regex patterns and a skip-chain conditional random field (CRF).

The patterns detect PII with a fixed format. The CRF adds entities learned from labelled spans,
such as names and secrets, and propagates labels between mentions of the same word.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liftframe.llm.arrays import find_equal_runs
from liftframe.llm.batches import map_text_batches
from liftframe.llm.documents import sample_by_hash, text_or_empty
from liftframe.llm.pii_patterns import (
    PII_KINDS,
    Span,
    find_cue_spans,
    find_pattern_spans,
)
from liftframe.llm.skip_chain import OUTSIDE_LABEL, TokenGraph, SkipChainCrf
from liftframe.llm.token_graph import TokenizedTexts

ENTITIES_TYPE = "array<struct<kind: string, start: long, end: long>>"

# Excluded from label propagation: a fragment of an address or number is not PII on its own.
_STRUCTURED_PII_KINDS = ("email", "ip", "card", "phone")

_NUM_BATCHES = 20
_NUM_EPOCHS = 8
# Train on the tokens near entities and digits, plus passages sampled at regular intervals.
_CONTEXT_SIZE = 6
_PASSAGE, _PASSAGE_EVERY = 16, 256


@dataclass(frozen=True)
class PiiTagger:
    """A CRF-based PII tagger whose labels are ``OUTSIDE_LABEL`` followed by ``kinds``."""

    crf: SkipChainCrf
    kinds: tuple[str, ...] = PII_KINDS
    skips: bool = True

    def tag(self, texts: Sequence[str]) -> list[list[Span]]:
        """Return each text's spans of tokens whose probability for one kind exceeds 0.5.

        Labels of unstructured kinds, such as names, propagate to all linked mentions of a word.
        """
        tokens = TokenizedTexts(texts)
        graph = tokens.graph(skips=self.skips)
        marginals = self.crf.marginals(graph)
        labels = np.full(len(tokens.starts), OUTSIDE_LABEL)
        for label in range(1, len(marginals)):
            labels[marginals[label] > 0.5] = label
        self._share_labels(labels, marginals, graph)
        run_starts, run_sizes = find_equal_runs(labels)
        is_entity = labels[run_starts] != OUTSIDE_LABEL
        spans = [[] for _ in texts]
        for first, last in zip(
            run_starts[is_entity], (run_starts + run_sizes - 1)[is_entity]
        ):
            text_idx = tokens.texts[first]
            bounds = tokens.starts[first], tokens.starts[last] + tokens.sizes[last]
            relative_bounds = (bounds - tokens.text_starts[text_idx]).tolist()
            spans[text_idx].append(
                Span(self.kinds[labels[first] - 1], *relative_bounds)
            )
        return spans

    def labelled(self, rows: Sequence) -> tuple[TokenGraph, np.ndarray]:
        """Return the graph and ground-truth labels of the tokens sampled for training."""
        tokens = TokenizedTexts([row.text for row in rows])
        labels = np.full(len(tokens.starts), OUTSIDE_LABEL)
        for text_start, row in zip(tokens.text_starts, rows):
            for span in row.spans or ():
                if span and None not in span and span.kind in self.kinds:
                    bounds = text_start + np.clip(
                        (span.start, span.end), 0, len(row.text)
                    )
                    first, end = tokens.starts.searchsorted(bounds)
                    labels[first:end] = self.kinds.index(span.kind) + 1
        is_informative = (labels != OUTSIDE_LABEL) | tokens.has_digit | tokens.is_break
        in_context = (
            np.convolve(is_informative, np.ones(2 * _CONTEXT_SIZE + 1))[
                _CONTEXT_SIZE:-_CONTEXT_SIZE
            ]
            > 0
        )
        selected = np.flatnonzero(
            in_context | (np.arange(len(labels)) % _PASSAGE_EVERY < _PASSAGE)
        )
        return tokens.graph(selected, self.skips), labels[selected]

    def _share_labels(
        self, labels: np.ndarray, marginals: np.ndarray, graph: TokenGraph
    ) -> None:
        """Assign each word's highest-confidence label to its unlabelled mentions, in place.

        Evidence decays along a chain of mentions, so marginals alone can miss distant ones.
        """
        mentions = np.concatenate((graph.earlier, graph.later))
        word_ids = np.tile(graph.words, 2)
        can_propagate = np.array(
            [False, *[kind not in _STRUCTURED_PII_KINDS for kind in self.kinds]]
        )
        mention_labels = labels[mentions]
        max_probs = np.zeros((len(graph.earlier), len(marginals)), np.float32)
        np.maximum.at(
            max_probs,
            (word_ids, mention_labels),
            marginals[mention_labels, mentions] * can_propagate[mention_labels],
        )
        labels[mentions] = np.where(
            mention_labels == OUTSIDE_LABEL,
            max_probs.argmax(axis=1)[word_ids],
            mention_labels,
        )


def fit_tagger(
    examples: DataFrame,
    kinds: Sequence[str] = PII_KINDS,
    max_examples: int = 2_000,
    max_length: int = 10_000,
    skips: bool = True,
) -> PiiTagger:
    """Train a tagger on rows of ``text`` and ``spans`` (each a ``kind``, ``start`` and ``end``).

    Samples at most ``max_examples`` rows, then drops those longer than ``max_length`` characters.
    Spans whose kind is not in ``kinds`` are treated as non-entities. A tagger trained without
    examples detects nothing.
    """
    examples_df = examples.select(_valid_utf8_text().alias("text"), "spans")
    sample_df = sample_by_hash(examples_df, max_examples, "text").filter(
        F.length("text") <= max_length
    )
    rows = sample_df.collect()
    tagger = PiiTagger(SkipChainCrf(len(kinds) + 1), tuple(kinds), skips)
    batches = [
        tagger.labelled(rows[i::_NUM_BATCHES]) for i in range(_NUM_BATCHES)[: len(rows)]
    ]
    tagger.crf.fit(batches, _NUM_EPOCHS)
    return tagger


def find_pii(docs: DataFrame, tagger: PiiTagger) -> DataFrame:
    """Detect PII and return ``doc_id``, ``base_spans`` and ``spans`` for each row.

    ``base_spans`` holds the pattern matches; ``spans`` adds the tagger spans that overlap none of
    them. Spans are end-exclusive code point ranges, ordered by kind and then by start. Rows are
    processed independently, including duplicates. Invalid UTF-8 bytes are decoded as replacement
    characters.
    """

    def detect_batch(encoded_texts: Sequence[bytes]) -> list[tuple]:
        return list(_detect_spans([text.decode() for text in encoded_texts], tagger))

    return_type = f"struct<base_spans: {ENTITIES_TYPE}, spans: {ENTITIES_TYPE}>"
    detections = map_text_batches(detect_batch, return_type, text=_valid_utf8_text())
    return docs.select("doc_id", detections.alias("found")).select("doc_id", "found.*")


def mask_pii(docs: DataFrame, tagger: PiiTagger) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder such as ``[EMAIL]``.

    Overlapping spans are merged into one placeholder with the kind of the earliest span. Null text
    stays null, and all other columns are unchanged.
    """

    def mask_batch(encoded_texts: Sequence[bytes]) -> list[str]:
        texts = [text.decode() for text in encoded_texts]
        return [
            _mask_spans(text, spans)
            for text, (_, spans) in zip(texts, _detect_spans(texts, tagger))
        ]

    masked_text = map_text_batches(mask_batch, "string", text=_valid_utf8_text())
    return docs.withColumn("text", F.when(F.isnotnull("text"), masked_text))


def label_by_patterns(docs: DataFrame) -> DataFrame:
    """Build weakly labelled training examples from pattern and cue matches in unlabelled text."""

    def label_batch(encoded_texts: Sequence[bytes]) -> list[list[Span]]:
        return [
            find_cue_spans(text) + find_pattern_spans(text)
            for text in map(bytes.decode, encoded_texts)
        ]

    return docs.select(
        "text",
        map_text_batches(label_batch, ENTITIES_TYPE, text=_valid_utf8_text()).alias(
            "spans"
        ),
    )


def _valid_utf8_text() -> Column:
    return F.make_valid_utf8(text_or_empty())


def _detect_spans(
    texts: Sequence[str], tagger: PiiTagger
) -> Iterator[tuple[list[Span], list[Span]]]:
    """Yield the pattern spans and the combined pattern and tagger spans for each text."""
    kind_order = {
        kind: rank
        for rank, kind in enumerate(dict.fromkeys((*PII_KINDS, *tagger.kinds)))
    }
    for text, tagger_spans in zip(texts, tagger.tag(texts)):
        base_spans = find_pattern_spans(text)
        spans = base_spans + _filter_overlapping_spans(
            base_spans, tagger_spans, len(text)
        )
        yield base_spans, sorted(
            spans, key=lambda span: (kind_order[span.kind], span.start)
        )


def _mask_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: span.start):
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])


def _filter_overlapping_spans(
    base_spans: list[Span], candidates: list[Span], text_length: int
) -> list[Span]:
    if not (base_spans and candidates):
        return candidates
    is_covered = np.zeros(text_length, bool)
    for span in base_spans:
        is_covered[span.start : span.end] = True
    return [span for span in candidates if not is_covered[span.start : span.end].any()]
