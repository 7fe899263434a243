"""Regex patterns that generate candidate PII spans, and per-kind validators."""

import re
import string
from collections.abc import Callable, Iterator
from typing import NamedTuple

# A valid match of a base pattern is always PII. The model classifies all other candidates.
BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (
    *BASE_KINDS,
    "national_id",
    "iban",
    "secret",
    "birth_date",
    "address",
    "person",
)

_LOCAL_PART_CHARS = frozenset(string.ascii_letters + string.digits + "._%+-")
_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DIGIT_PATTERN = re.compile("[0-9]")
_NUMERIC_BASE_PATTERNS = {
    "ip": re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}"),
    "card": re.compile(r"[0-9](?:[\x20-]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}
_NUMERIC_EXTENDED_PATTERNS = {
    "ip": re.compile(r"(?<![\w:])(?:[0-9A-Fa-f]{1,4}::?){3,7}[0-9A-Fa-f]{1,4}\b"),
    "phone": re.compile(
        r"(?:\([0-9]{2,4}\) ?|\b[0-9]{3,4}[ ./-])[0-9]{3,4}[ .-][0-9]{4}\b"
    ),
    "national_id": re.compile(r"\b[0-9]{3}-[0-9]{2}-[0-9]{4}\b"),
    "iban": re.compile(r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?\b"),
    "secret": re.compile(
        r"(?<![\w-])(?=[A-Za-z_-]*[0-9])(?![0-9-]+\b)[A-Za-z0-9_-]{16,}"
    ),
    "birth_date": re.compile(
        r"\b(?:[0-9]{4}(?:-[0-9]{2}){2}|(?:[0-9]{1,2}[./]){2}[0-9]{4})\b"
    ),
    "address": re.compile(r"\b[0-9]{1,5}(?: [A-Z][a-z]+){2,3}\b"),
}
_OBFUSCATED_AT_PATTERN = re.compile(r"[\[(]at[\])]")
_OBFUSCATED_EMAIL_PATTERN = re.compile(
    r"(?<![\w.+-])[\w.+-]+ ?[\[(]at[\])] ?[\w-]+(?:(?: ?[\[(]dot[\])] ?|\.)[\w-]+)+"
)
# Match the second word in a lookahead so that it can also start the next pair.
_CAPITALISED_PAIR_PATTERN = re.compile(r"[A-Z][a-zà-ÿ]+ (?=([A-Z][a-zà-ÿ]+)\b)")
_MIN_FAILED_MATCH_LENGTH = 7


class Span(NamedTuple):
    """A range of text, with offsets in code points, end exclusive.

    ``origin`` is ``base`` for a valid match of a base pattern, ``failed`` for an invalid one
    (used only as a training example), and ``proposed`` for any other candidate.
    """

    kind: str
    start: int
    end: int
    origin: str


def find_candidate_spans(text: str) -> Iterator[Span]:
    """Yield all candidate PII spans in a text, in time linear in its length."""
    if "@" in text:
        yield from _find_emails(text)
    if _DIGIT_PATTERN.search(text):
        for kind, pattern in _NUMERIC_BASE_PATTERNS.items():
            for match in pattern.finditer(text):
                if VALIDATORS[kind](match[0]):
                    yield Span(kind, *match.span(), "base")
                elif len(match[0]) >= _MIN_FAILED_MATCH_LENGTH:
                    yield Span(kind, *match.span(), "failed")
        for kind, pattern in _NUMERIC_EXTENDED_PATTERNS.items():
            yield from (
                Span(kind, *match.span(), "proposed")
                for match in pattern.finditer(text)
            )
    if _OBFUSCATED_AT_PATTERN.search(text):
        for match in _OBFUSCATED_EMAIL_PATTERN.finditer(text):
            yield Span("email", *match.span(), "proposed")
    for match in _CAPITALISED_PAIR_PATTERN.finditer(text):
        yield Span("person", match.start(), match.end(1), "proposed")


def extract_digits(value: str) -> str:
    """Return only the ASCII digits of a value."""
    return "".join(_DIGIT_PATTERN.findall(value))


def _find_emails(text: str) -> Iterator[Span]:
    """Yield leftmost non-overlapping addresses. Anchoring on the @ avoids rescanning long words."""
    prev_end = 0
    for domain in _DOMAIN_PATTERN.finditer(text):
        start = domain.start()
        while start > prev_end and text[start - 1] in _LOCAL_PART_CHARS:
            start -= 1
        if start < domain.start():
            prev_end = domain.end()
            yield Span("email", start, domain.end(), "base")


def _is_ip(value: str) -> bool:
    if ":" in value:
        return value.count("::") == 1 or value.count(":") == 7
    octets = (octet.lstrip("0") for octet in value.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(value: str) -> bool:
    digits = extract_digits(value)
    if not 14 <= len(digits) <= 19:
        return False
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _is_national_id(value: str) -> bool:
    area, group, serial = map(int, value.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def _is_iban(value: str) -> bool:
    compact = value.replace(" ", "")
    return (
        int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97 == 1
    )


VALIDATORS: dict[str, Callable[[str], bool]] = {
    "ip": _is_ip,
    "card": _is_card,
    "phone": lambda value: 10 <= len(extract_digits(value)) <= 15,
    "national_id": _is_national_id,
    "iban": _is_iban,
}
