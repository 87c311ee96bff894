"""Regex patterns for fixed-format PII, and context cues for other PII.

Matches are leftmost and do not overlap within a kind. A match that fails validation is dropped
without retrying its substrings. Every search runs in time linear in the text length.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

PII_KINDS = ("email", "ip", "card", "phone", "name", "secret")

_EMAIL_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_EMAIL_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP_PATTERN = re.compile(r"[0-9](?<![0-9]{2})[0-9]*(?:\.[0-9]+){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NON_DIGIT_PATTERN = re.compile("[^0-9]+")

# Context cues that precede a name or secret; the capture group holds the value itself.
_CUE_PATTERNS = {
    "name": re.compile(
        r"\b(?:(?:Mr|Mrs|Ms|Dr|Prof)\.|[Mm]y name is) "
        r"([A-Z][a-z]{1,30}(?: [A-Z][a-z]{1,30}){1,2})\b"
    ),
    "secret": re.compile(
        r"""\b(?:token|secret|password|api[_-]?key) ?[=:] ?["']?([\w+/-]{8,})""",
        re.I | re.A,
    ),
}


class Span(NamedTuple):
    """An entity's kind and its end-exclusive range of code points."""

    kind: str
    start: int
    end: int


def find_pattern_spans(text: str) -> list[Span]:
    """Return spans for emails, IPv4 addresses, card numbers and phone numbers, in that order."""
    spans = list(_find_emails(text))
    if any(digit in text for digit in string.digits):
        numeric_rules = (
            ("ip", _IP_PATTERN, _is_valid_ip),
            ("card", _CARD_PATTERN, _is_valid_card),
            ("phone", _PHONE_PATTERN, _is_valid_phone),
        )
        for kind, pattern, is_valid in numeric_rules:
            matches = pattern.finditer(text)
            spans += [
                Span(kind, *match.span()) for match in matches if is_valid(match[0])
            ]
    return spans


def find_cue_spans(text: str) -> list[Span]:
    """Return spans for names and secrets that follow a cue, and other mentions of their words."""
    kind_by_word = {
        word: kind
        for kind, pattern in _CUE_PATTERNS.items()
        for match in pattern.finditer(text)
        for word in match[1].split()
    }
    word_matches = re.finditer(r"[\w+/-]+", text) if kind_by_word else ()
    return [
        Span(kind_by_word[match[0]], *match.span())
        for match in word_matches
        if match[0] in kind_by_word
    ]


def _find_emails(text: str) -> Iterator[Span]:
    """Yield email spans by matching the domain, then scanning backward for the local part.

    A left-to-right search would take quadratic time on long words.
    """
    min_start = 0
    for domain in _EMAIL_DOMAIN_PATTERN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_EMAIL_LOCAL_PART_CHARS)
        )
        if start < domain.start():
            yield Span("email", start, domain.end())
            min_start = domain.end()
        else:
            min_start = domain.start() + 1


def _is_valid_ip(match: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in match.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_valid_card(match: str) -> bool:
    """Return whether the match has 13 to 19 digits and passes the Luhn check."""
    digits = _NON_DIGIT_PATTERN.sub("", match)
    if not 13 <= len(digits) <= 19:
        return False
    doubled = [sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _is_valid_phone(match: str) -> bool:
    return 9 <= len(_NON_DIGIT_PATTERN.sub("", match)) <= 15
