"""Strict PII matching, candidate span generation and feature extraction for the classifier.

Every pattern runs in linear time on any input.
"""

import math
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import regex

PII_KINDS = ("email", "ip", "card", "phone", "iban", "ssn", "secret")

# Any text containing a strict match or a candidate also matches this pattern.
PREFILTER_PATTERN = r"(?i)[0-9@=:]|[\[({]at[\])}]| dot "

# Context keywords that tend to precede PII, and those that tend to precede similar-looking non-PII values.
PII_KEYWORDS = frozenset(
    "account amex api auth bearer call card client contact credit email fax host iban ip key mail "
    "mastercard mobile password phone secret security server ssn tel token visa".split()
)
NON_PII_KEYWORDS = frozenset(
    "article build checksum commit date digest ean hash invoice isbn order part price ref release "
    "revision section serial sha sku ticket timestamp total tracking uuid version".split()
)

# The lookbehinds are only an optimization: a match that fails at the start of a run fails throughout it.
_STRICT_PATTERNS = {
    "email": regex.compile(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
    ),
    "ip": re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9])++"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}

_AT = re.compile(r" ?@ ?| ?[\[({]at[\])}] ?| at (?=[\w-]{1,63} dot )", re.IGNORECASE)
_LOCAL_PART = re.compile(r"[\w.%+-]+\Z")
_DOMAIN = re.compile(
    r"[\w-]{1,63}(?:(?:\.| ?[\[({]dot[\])}] ?| dot )[\w-]{1,63}){0,6}", re.IGNORECASE
)
_NUMBER_RUN = re.compile(r"\+?\(?[0-9]++(?:[ ().-]{1,2}[0-9]++)*+")
_DIGIT_GROUP = re.compile(r"\+?\(?([0-9]+)")
_MAX_GROUPS = 6
_LOOSE_PATTERNS = (
    ("ip", re.compile(r"(?<![\w:])((?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4})(?!\w)")),
    (
        "iban",
        re.compile(r"([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?)(?!\w)"),
    ),
    (
        "secret",
        re.compile(r"(?<![\w+/-])((?=[A-Za-z_+/-]*+[0-9])[A-Za-z0-9_+/-]{20,}+={0,2})"),
    ),
    ("secret", re.compile(r"""[=:] ?["']?([^\s"'=:,;]{8,}+)""")),
)
_DATE = re.compile(
    r"(?:19|20)[0-9]{2}[.-][01][0-9][.-][0-3][0-9]|[0-3][0-9][.-][01][0-9][.-](?:19|20)[0-9]{2}"
)
_CONTEXT_CHARS = 32


class Span(NamedTuple):
    """A text span from `start` (inclusive) to `end` (exclusive), in code points."""

    kind: str
    start: int
    end: int


def find_strict_spans(text: str) -> list[Span]:
    """Return spans identified as PII by format alone: the leftmost matches of each kind that pass validation."""
    kinds = (kind for kind in _STRICT_PATTERNS if kind != "email" or "@" in text)
    matches = (
        (kind, match)
        for kind in kinds
        for match in _STRICT_PATTERNS[kind].finditer(text)
    )
    return [
        Span(kind, *match.span())
        for kind, match in matches
        if _passes_strict_check(kind, match[0])
    ]


def find_candidate_spans(text: str) -> list[Span]:
    """Return all candidate PII spans. They may overlap, and most are false positives."""
    loose_spans = (
        Span(kind, *match.span(1))
        for kind, pattern in _LOOSE_PATTERNS
        for match in pattern.finditer(text)
    )
    return sorted({*_addresses(text), *_numbers(text), *loose_spans})


def features(text: str, span: Span) -> list[float]:
    """Extract format and context features for a span."""
    value = text[span.start : span.end]
    before = text[max(0, span.start - _CONTEXT_CHARS) : span.start]
    after = text[span.end : span.end + 3]
    # Ignore digit groups for secrets, where the grouping is random.
    group_lengths = [
        len(group) for group in re.findall("[0-9]+", value) if span.kind != "secret"
    ] or [0]
    char_counts = Counter(value)
    preceding_words = re.findall("[a-z]+", before.lower())[-3:]
    return [
        *(span.kind == kind for kind in PII_KINDS),
        len(value),
        sum(group_lengths),
        len(group_lengths),
        group_lengths[0],
        group_lengths[-1],
        min(group_lengths),
        max(group_lengths),
        sum(count for character, count in char_counts.items() if character.isalpha())
        / len(value),
        value != value.lower() and value != value.upper(),
        -sum(count * math.log2(count / len(value)) for count in char_counts.values())
        / len(value),
        *(char_counts[separator] for separator in " -.:/"),
        char_counts["("] - char_counts[")"],
        "(" in char_counts,
        value.startswith("+"),
        "dot" in value.lower(),
        _has_valid_form(span.kind, value),
        bool(_DATE.search(value)),
        before[-1:].isalnum(),
        after[:1].isalnum(),
        bool(re.search(r"[0-9A-Za-z][.)-]\Z|[0-9]\) \Z|\+[0-9]{1,3} \Z", before)),
        bool(re.match(r"[.-][0-9]|\)[ -]?[0-9]| \([0-9]", after)),
        bool(re.search(r"[0-9] \Z", before)),
        bool(re.match(r" [0-9]", after)),
        bool(re.search(r"""[=:] ?["']?\Z""", before)),
        _keyword_proximity(preceding_words, PII_KEYWORDS)
        - _keyword_proximity(preceding_words, NON_PII_KEYWORDS),
    ]


def luhn_remainder(digits: str) -> int:
    """Return the Luhn checksum modulo 10, which is 0 if the check digit is valid."""
    values = [int(digit) for digit in reversed(digits)]
    return (
        sum(values[::2]) + sum(sum(divmod(2 * value, 10)) for value in values[1::2])
    ) % 10


def iban_remainder(iban: str) -> int:
    """Return the IBAN checksum modulo 97, which is 1 if the check digits are valid."""
    return (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
    )


def _extract_digits(value: str) -> str:
    return re.sub("[^0-9]+", "", value)


def _passes_strict_check(kind: str, value: str) -> bool:
    if kind == "ip":
        return all(
            len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
            for octet in value.split(".")
        )
    if kind == "card":
        return (
            16 <= len(_extract_digits(value)) <= 19
            and luhn_remainder(_extract_digits(value)) == 0
        )
    return kind != "phone" or 8 <= len(_extract_digits(value)) <= 15


def _has_valid_form(kind: str, value: str) -> bool:
    if kind == "ip":
        return (
            _passes_strict_check(kind, value)
            if "." in value
            else "::" in value or value.count(":") == 7
        )
    if kind == "card":
        return luhn_remainder(_extract_digits(value)) == 0
    return kind == "iban" and iban_remainder(value.replace(" ", "")) == 1


def _addresses(text: str) -> Iterator[Span]:
    for at_sign in _AT.finditer(text):
        local_part = _LOCAL_PART.search(
            text, max(0, at_sign.start() - 64), at_sign.start()
        )
        domain = _DOMAIN.match(text, at_sign.end())
        if local_part and domain:
            yield Span("email", local_part.start(), domain.end())


def _numbers(text: str) -> Iterator[Span]:
    """For each window of consecutive digit groups, yield a span for every kind whose length rules it meets."""
    for run in _NUMBER_RUN.finditer(text):
        groups = list(_DIGIT_GROUP.finditer(text, *run.span()))
        for index, first in enumerate(groups):
            n_digits = 0
            for n_groups, last in enumerate(groups[index : index + _MAX_GROUPS], 1):
                n_digits += len(last[1])
                matches_kind = {
                    "ip": n_groups == 4
                    and _STRICT_PATTERNS["ip"].fullmatch(
                        text, first.start(), last.end()
                    ),
                    "card": 13 <= n_digits <= 19,
                    "phone": 7 <= n_digits <= 15,
                    "ssn": n_groups == 3 and n_digits == 9,
                }
                yield from (
                    Span(kind, first.start(), last.end())
                    for kind in matches_kind
                    if matches_kind[kind]
                )


def _keyword_proximity(words: list[str], keywords: frozenset[str]) -> int:
    """Return 3 if the last word is a keyword, 2 if the one before it is, and so on; 0 if none is."""
    return max(
        (
            3 - distance
            for distance, word in enumerate(reversed(words))
            if word in keywords
        ),
        default=0,
    )
