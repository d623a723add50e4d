"""Detect fixed-format PII using only regular expressions and validation checks."""

import re
from collections.abc import Iterator

# The first two patterns also consume non-matching prefixes, so long runs are scanned only once.
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?")
_IP = re.compile(r"[0-9][0-9]*+((?:\.[0-9]++){3})?")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_OCTET = re.compile("0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])")

PATTERN_KINDS = ("email", "ip", "card", "phone")


def find_pattern_spans(text: str) -> Iterator[tuple[str, int, int]]:
    """Yield `(kind, start, end)` character spans, ordered by kind and then by start offset.

    Matches of each kind are leftmost and non-overlapping. A match that fails validation is
    discarded entirely.
    """
    for match in _EMAIL.finditer(text) if "@" in text else ():
        if match[1]:
            yield "email", *match.span()
    if not any(digit in text for digit in "0123456789"):
        return
    for match in _IP.finditer(text):
        if match[1] and all(map(_OCTET.fullmatch, match[0].split("."))):
            yield "ip", *match.span()
    for match in _CARD.finditer(text):
        digits = _extract_digits(match[0])
        if 16 <= len(digits) <= 19 and _passes_luhn(digits):
            yield "card", *match.span()
    for match in _PHONE.finditer(text):
        if 8 <= len(_extract_digits(match[0])) <= 15:
            yield "phone", *match.span()


def _extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if character.isdigit()]


def _passes_luhn(digits: list[int]) -> bool:
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    return (sum(digits[::-2]) + sum(doubled)) % 10 == 0
