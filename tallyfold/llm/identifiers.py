"""Detect email addresses, IP addresses, card numbers and phone numbers in text."""

from __future__ import annotations

import re
from collections.abc import Iterator

IDENTIFIER_KINDS = ("email", "ip", "card", "phone")

# Matches every text that contains an identifier, with few false positives.
PREFILTER_PATTERN = "[@0-9]"

# The email pattern also consumes runs that turn out not to be addresses, and the IP pattern only
# matches from the start of a number. Otherwise the regex engine would retry a long run from every
# position.
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+)?")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGIT = re.compile("[^0-9]")


def find_identifiers(text: str) -> Iterator[tuple[str, int, int, str]]:
    """Yield each identifier's kind, start, end and normalised value, ordered by kind then position.

    Matches of one kind are leftmost and non-overlapping. A match that fails validation is dropped
    without searching for a shorter match inside it.
    """
    for match in _EMAIL.finditer(text) if "@" in text else ():
        if match[1]:
            yield "email", *match.span(), match[0].lower()
    for match in _IP.finditer(text):
        octets = [octet.lstrip("0") or "0" for octet in match[0].split(".")]
        if all(len(octet) <= 3 and int(octet) <= 255 for octet in octets):
            yield "ip", *match.span(), ".".join(octets)
    for match in _CARD.finditer(text):
        digits = _NOT_DIGIT.sub("", match[0])
        if 16 <= len(digits) <= 19 and _passes_luhn(digits):
            yield "card", *match.span(), digits
    for match in _PHONE.finditer(text):
        digits = _NOT_DIGIT.sub("", match[0])
        if 8 <= len(digits) <= 15:
            yield "phone", *match.span(), digits


def _passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(doubled) + sum(map(int, digits[::-2]))) % 10 == 0
