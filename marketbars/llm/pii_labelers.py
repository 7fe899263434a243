"""Noisy labeling functions that vote on a candidate span: 1 for PII, -1 for not PII, 0 to abstain."""

import re
import zlib
from typing import NamedTuple

from marketbars.llm.pii_patterns import VALIDATORS, Span

N_FEATURE_SLOTS = 1 << 16

_CONTEXT_CHARACTERS = 40
_CONTEXT_WORDS = 4
_WORD_PATTERN = re.compile(r"[^\W\d_]+")


def _words(text: str) -> frozenset[str]:
    return frozenset(text.split())


# The typical format of each kind.
_FORMAT_PATTERNS = {
    "email": re.compile(r".{1,64}(@|[\[(]at[\])]).{1,255}[A-Za-z]{2}"),
    "ip": re.compile(r"[1-9][0-9]{0,2}(\.[0-9]{1,3}){3}|[0-9A-Fa-f]{4}:.*"),
    "card": re.compile(r"[0-9]{4}([ -][0-9]{4,6}){2,3}"),
    "phone": re.compile(
        r"(\+[0-9]{1,3} ?)?(\([0-9]{2,4}\) ?|[0-9]{2,4}[.-])[0-9 .-]{7,9}"
    ),
    "secret": re.compile(r"(?=.*[a-z])(?=.*[A-Z])(?=(\D*\d){3}).{20,}|[A-Z0-9]{20}"),
}

# Gazetteers: common English, French, German and Spanish names, and words for non-person entities.
_GIVEN_NAMES = _words(
    "alice ana andreas anna antonio carlos carmen daniel david elizabeth emma hans james jane jean "
    "jennifer john josé juan julia laura linda maria marie mary michael paul peter pierre robert "
    "sarah sophie susan thomas william"
)
_FAMILY_NAMES = _words(
    "bernard brown davis doe dubois durand fischer garcia garcía gonzález johnson jones lópez "
    "martin meyer miller müller rodríguez schmidt schneider smith taylor weber williams wilson"
)
_NON_PERSON_WORDS = _words(
    "avenue bank city commons company foundation general group inc license ltd new north public "
    "road software south states street the this united university version"
)
_STREET_TYPES = _words(
    "ave avenue boulevard court drive lane place rd road square street way"
)

# Known prefixes and suffixes: top-level domains, card issuers, calling codes, IBAN country codes
# and API key prefixes.
_KNOWN_AFFIX_PATTERNS = {
    "email": re.compile(r"\b(com|de|edu|es|fr|gov|io|net|org|uk)$", re.IGNORECASE),
    "card": re.compile(r"^(34|37|4|5[1-5]|6011|65)"),
    "phone": re.compile(r"^\+(1|33|34|39|41|43|44|49|52|55|61|81|86|91)"),
    "iban": re.compile(r"^(AT|BE|CH|DE|ES|FR|GB|IE|IT|NL|PL|PT)"),
    "secret": re.compile(r"^(AIza|AKIA|ghp_|glpat-|sk[-_]|xox[bp]-)"),
}

# Context words that indicate each kind, and those that indicate a false positive.
_POSITIVE_CUES = {
    "email": _words("contact correo courriel email mail reach write"),
    "ip": _words("address client host ip login server"),
    "card": _words("amex card carte credit karte mastercard paid tarjeta visa"),
    "phone": _words(
        "call cell fax mobile phone tel telefon telephone teléfono téléphone"
    ),
    "national_id": _words("security social ssn taxpayer"),
    "iban": _words("account bank compte cuenta iban konto transfer"),
    "secret": _words("apikey bearer credential key passwd password secret token"),
    "birth_date": _words("birth birthday born dob geboren nacido née"),
    "address": _words("address adresse deliver dirección lives resides ship"),
    "person": _words(
        "dear dr frau herr madame monsieur mr mrs ms name prof señor señora signed"
    ),
}
_NEGATIVE_CUES = _words(
    "build checksum commit hash invoice isbn order published ref release serial sha sku ticket "
    "tracking updated version"
)


class Mention(NamedTuple):
    """A candidate value and its surrounding context."""

    kind: str
    value: str
    words: list[str]
    words_before: list[str]
    words_after: list[str]
    sign_before: str
    sign_after: str


def extract_mention(text: str, span: Span) -> Mention:
    """Extract a span's value and context window from a text."""
    value = text[span.start : span.end]
    before = text[max(0, span.start - _CONTEXT_CHARACTERS) : span.start]
    after = text[span.end : span.end + _CONTEXT_CHARACTERS]
    return Mention(
        span.kind,
        value,
        _WORD_PATTERN.findall(value.lower()),
        _WORD_PATTERN.findall(before.lower())[-_CONTEXT_WORDS:],
        _WORD_PATTERN.findall(after.lower())[:_CONTEXT_WORDS],
        before[-1:],
        after[:1],
    )


def regex_check(mention: Mention) -> int:
    """Vote by checksum or range validation, abstaining if the kind has no validator."""
    validator = VALIDATORS.get(mention.kind)
    return 0 if validator is None else 1 if validator(mention.value) else -1


def regex_layout(mention: Mention) -> int:
    """Vote 1 for a typical format, -1 for a placeholder with at most two distinct alphanumerics."""
    if len(set(filter(str.isalnum, mention.value))) <= 2:
        return -1
    format_pattern = _FORMAT_PATTERNS.get(mention.kind)
    return int(bool(format_pattern and format_pattern.fullmatch(mention.value)))


def gazetteer_opening(mention: Mention) -> int:
    """Vote 1 for a known given name, prefix or suffix, -1 for an unknown given name."""
    if mention.kind == "person":
        return 1 if mention.words[0] in _GIVEN_NAMES else -1
    affix_pattern = _KNOWN_AFFIX_PATTERNS.get(mention.kind)
    return int(bool(affix_pattern and affix_pattern.search(mention.value)))


def gazetteer_words(mention: Mention) -> int:
    """Vote 1 for a known family name or street type, -1 for a non-person word or no street type."""
    if mention.kind == "address":
        return 1 if _STREET_TYPES.intersection(mention.words[1:]) else -1
    if mention.kind != "person":
        return 0
    return (
        -1
        if _NON_PERSON_WORDS.intersection(mention.words)
        else int(mention.words[-1] in _FAMILY_NAMES)
    )


def context_words(mention: Mention) -> int:
    """Vote by the nearest positive or negative cue word before the span.

    Most dates and random strings are not PII, so they get a negative vote when there is no cue.
    """
    for word in reversed(mention.words_before):
        if word in _POSITIVE_CUES[mention.kind]:
            return 1
        if word in _NEGATIVE_CUES:
            return -1
    return -int(mention.kind in ("birth_date", "secret"))


def context_signs(mention: Mention) -> int:
    """Vote 1 for an assigned or quoted e-mail or secret, -1 for part of a longer word or path."""
    adjacent_chars = mention.sign_before + mention.sign_after
    if any(char.isalnum() or char in "/_" for char in adjacent_chars):
        return -1
    return int(
        mention.sign_before in ("=", '"', "<") and mention.kind in ("email", "secret")
    )


LABELERS = (
    regex_check,
    regex_layout,
    gazetteer_opening,
    gazetteer_words,
    context_words,
    context_signs,
)


def votes_on(mention: Mention) -> list[int]:
    """Return each labeler's vote, in ``LABELERS`` order."""
    return [labeler(mention) for labeler in LABELERS]


def features_of(mention: Mention, votes: list[int]) -> list[int]:
    """Return a fixed-length list of hashed feature indices for a mention.

    Features include word shape and neighbouring words as well as the votes, so the classifier can
    learn cues that no labeler covers.
    """
    shape = "".join(
        (
            "9"
            if char.isdigit()
            else "A" if char.isupper() else "a" if char.isalpha() else char
        )
        for char in mention.value[:20]
    )
    before = ["", "", *mention.words_before]
    after = [*mention.words_after, ""]
    vote_features = [f"vote {i} {vote}" for i, vote in enumerate(votes)]
    per_kind_features = [
        "",
        f"shape {shape}",
        f"length {len(mention.value).bit_length()}",
        f"word before {before[-1]}",
        f"word before {before[-2]}",
        f"word after {after[0]}",
        f"sign before {mention.sign_before}",
        f"sign after {mention.sign_after}",
        *vote_features,
    ]
    feature_names = [
        *vote_features,
        *(f"{mention.kind} {name}" for name in per_kind_features),
    ]
    return [zlib.crc32(name.encode()) % N_FEATURE_SLOTS for name in feature_names]
