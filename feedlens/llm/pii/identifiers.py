"""Detectors for unobfuscated email addresses, IP addresses, card numbers and phone numbers."""

from collections.abc import Iterator
from typing import NamedTuple

import regex


class Span(NamedTuple):
    """A half-open range [start, end) of a text, in code points."""

    kind: str
    start: int
    end: int
    disguised: bool = False


def _extract_digits(found: str) -> list[int]:
    return [int(character) for character in found if character.isdigit()]


def _is_ip_address(found: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in found.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card_number(found: str) -> bool:
    digits = _extract_digits(found)
    luhn_sum = sum(digits[::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )
    return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone_number(found: str) -> bool:
    return 10 <= len(_extract_digits(found)) <= 15


# Pattern and validator for each kind. When a match fails at the start of a run, (*SKIP) avoids
# retrying inside it: those attempts would also fail, in time quadratic in the run's length.
_DETECTORS = {
    "email": (
        regex.compile(r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"),
        bool,
    ),
    "ip": (regex.compile(r"[0-9]++(*SKIP)(?:\.[0-9]++){3}"), _is_ip_address),
    "card": (regex.compile(r"[0-9](?:[ -]?[0-9]++)+"), _is_card_number),
    "phone": (regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"), _is_phone_number),
}
KINDS = tuple(_DETECTORS)

# Every identifier contains a match for this pattern.
PLAIN_PREFILTER_PATTERN = r"@|[0-9][ ().-]*[0-9]"


def find_plain_spans(text: str) -> Iterator[Span]:
    """Yield the leftmost non-overlapping matches of each kind, skipping invalid ones."""
    for kind, (pattern, is_valid) in _DETECTORS.items():
        for match in pattern.finditer(text):
            if is_valid(match[0]):
                yield Span(kind, *match.span())
