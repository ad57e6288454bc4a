"""Detect structured PII: email addresses, IP addresses, card numbers and phone numbers.

Each kind is matched independently, left to right and without overlaps. A match that fails
validation is discarded, and its substrings are not retried. All searches run in linear time.
"""

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

KINDS = ("email", "ip", "card", "phone")

# Every identifier contains one of these characters, so most texts can skip the full scan.
PREFILTER_PATTERN = "[0-9@]"

_LOCAL_PART_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_AT_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_NUMERIC_RUN = re.compile(r"[0-9+][\x20().0-9+-]+")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_NON_DIGIT = re.compile("[^0-9]")


class Mention(NamedTuple):
    """A detected identifier, with its code point span [`start`, `end`) and normalised value."""

    kind: str
    start: int
    end: int
    value: str


def find_identifiers(text: str) -> list[Mention]:
    """Return all identifiers in a text, ordered by kind (as in KINDS) and then by start offset."""
    numeric_spans = [run.span() for run in _NUMERIC_RUN.finditer(text)]
    detectors = (
        ("ip", _IP, _parse_ip),
        ("card", _CARD, _parse_card),
        ("phone", _PHONE, _parse_phone),
    )
    numeric_mentions = [
        Mention(kind, *match.span(), value)
        for kind, pattern, parse in detectors
        for span in numeric_spans
        for match in pattern.finditer(text, *span)
        if (value := parse(match[0]))
    ]
    return [*_find_emails(text), *numeric_mentions]


def _find_emails(text: str) -> Iterator[Mention]:
    """Scan outwards from each @, since matching the local part first is quadratic on long words."""
    min_start = 0
    for domain in _AT_DOMAIN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_LOCAL_PART_CHARACTERS)
        )
        if start < domain.start():
            yield Mention(
                "email", start, domain.end(), text[start : domain.end()].lower()
            )
            min_start = domain.end()
        else:
            min_start = domain.start() + 1


def _parse_ip(match: str) -> str | None:
    octets = [octet.lstrip("0") or "0" for octet in match.split(".")]
    return (
        ".".join(octets)
        if all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)
        else None
    )


def _parse_card(match: str) -> str | None:
    digits = _NON_DIGIT.sub("", match)
    if not 16 <= len(digits) <= 19:
        return None
    luhn_terms = (
        int(digit) * (1 + position % 2)
        for position, digit in enumerate(reversed(digits))
    )
    return (
        digits if sum(sum(divmod(term, 10)) for term in luhn_terms) % 10 == 0 else None
    )


def _parse_phone(match: str) -> str | None:
    digits = _NON_DIGIT.sub("", match)
    return digits if 8 <= len(digits) <= 15 else None
