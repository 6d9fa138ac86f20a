"""Regex-based PII detection for email addresses, IPv4 addresses, card numbers and phone numbers."""

from __future__ import annotations

import re
from typing import NamedTuple

import regex


class Span(NamedTuple):
    """A labelled text range in code point offsets, with an exclusive end."""

    kind: str
    start: int
    end: int


def _extract_digits(match: str) -> list[int]:
    return [int(character) for character in match if character.isdigit()]


def _is_ip(match: str) -> bool:
    octets = (octet.lstrip("0") for octet in match.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(match: str) -> bool:
    digits = _extract_digits(match)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(match: str) -> bool:
    return 8 <= len(_extract_digits(match)) <= 15


# Each kind maps to prefilter characters (the text must contain at least one), a pattern and a match validator. The
# lookbehinds do not affect the results. They prevent retrying a failed match at every character of a long run.
_DIGITS = "0123456789"
_PATTERNS = {
    "email": (
        "@",
        regex.compile(
            r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
        ),
        bool,
    ),
    "ip": (
        _DIGITS,
        re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"),
        _is_ip,
    ),
    "card": (_DIGITS, re.compile(r"[0-9](?:[ -]?[0-9])++"), _is_card),
    "phone": ("+", re.compile(r"\+[0-9][ ().0-9-]+[0-9]"), _is_phone),
}

PATTERN_KINDS = tuple(_PATTERNS)


def find_pattern_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches that pass validation, grouped by kind.

    A match that fails validation is not retried with a shorter span.
    """
    return [
        Span(kind, *match.span())
        for kind, (prefilter_chars, pattern, is_valid) in _PATTERNS.items()
        if any(character in text for character in prefilter_chars)
        for match in pattern.finditer(text)
        if is_valid(match[0])
    ]
