"""Extraction of candidate PII spans from text.

Every pattern is either anchored to the start of a run of its characters or bounded in length, so
scanning takes linear time on any input.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

from squadlake.llm import lexicon

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (
    *BASE_KINDS,
    "national_id",
    "account",
    "secret",
    "birth_date",
    "address",
    "name",
)


class Candidate(NamedTuple):
    """A span ``[start, stop)`` in code points. ``base`` spans have passed strict validation."""

    kind: str
    start: int
    stop: int
    base: bool = False


_LOCAL_PART = string.ascii_letters + string.digits + "._%+-"
_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
_DIGIT_PATTERN = re.compile("[0-9]")

_BASE_NUMBER_PATTERNS = {
    "ip": re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]+){3}"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9]+)+"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}

_CAPITALISED = "[A-ZÀ-ÖØ-Þ][a-zß-öø-ÿ]{1,24}"
_DIALLING_CODES = r"(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ .-])"
_STREET_SUFFIXES = (
    "Street|St|Avenue|Ave|Road|Rd|Lane|Drive|Boulevard|Blvd|Way|Court|Square"
)

# High-recall patterns that catch what the strict ones miss, at the cost of many false positives.
_LOOSE_NUMBER_PATTERNS = {
    "ip": r"(?:[0-9A-Fa-f]{1,4}::?){2,7}[0-9A-Fa-f]{1,4}",
    "card": r"[0-9]{13,19}|[0-9]{4}([ .-])[0-9]{4}\1[0-9]{4}\1[0-9]{4}",
    "phone": _DIALLING_CODES + r"[0-9]{3,4}[ .-][0-9]{3,4}",
    "national_id": r"[0-9]{3}-[0-9]{2}-[0-9]{4}",
    "account": r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?",
    "secret": r"(?<!-)(?=[A-Za-z_-]{0,63}[0-9])(?=[0-9_-]{0,63}[A-Za-z])[A-Za-z0-9_-]{20,}+",
    "birth_date": r"[0-9]{1,2}[./][0-9]{1,2}[./][0-9]{4}|[0-9]{4}-[0-9]{2}-[0-9]{2}",
    "address": rf"[0-9]{{1,5}}(?: {_CAPITALISED}){{1,3}} (?:{_STREET_SUFFIXES})",
}
_LOOSE_NUMBER_PATTERNS = {
    kind: re.compile(rf"(?<![\w+])(?:{pattern})(?!\w)")
    for kind, pattern in _LOOSE_NUMBER_PATTERNS.items()
}

# Loose patterns are only applied within this many characters before or after a digit.
_CONTEXT_CHARS = 80
_DIGIT_REGION_PATTERN = re.compile(
    rf"[0-9]+(?:[^0-9]{{1,{2 * _CONTEXT_CHARS}}}+[0-9]+)*+[^0-9]{{0,{_CONTEXT_CHARS}}}[\w-]*"
)

_OBFUSCATED_AT_MARKERS = ("[at]", "(at)")
_OBFUSCATED_EMAIL_PATTERN = re.compile(
    r"(?<![\w.+-])[\w.+-]++ ?[\[(]at[\])] ?[\w-]++(?:(?: ?[\[(]dot[\])] ?|\.)[\w-]+)+"
)
_CAPITALISED_RUN_PATTERN = re.compile(rf"{_CAPITALISED}(?:[ -]{_CAPITALISED})+(?!\w)")
_NAME_AFTER_TITLE_PATTERN = re.compile(
    rf"(?:Mrs?|Ms|Dr|Prof|Sra?|Mme)\. ({_CAPITALISED})(?![\w-]| [A-ZÀ-Þ])"
)
_NAME_STOPWORDS = lexicon.FUNCTION_WORDS | lexicon.TITLES


def extract_digits(text: str) -> str:
    """Return only the ASCII digits in ``text``."""
    return "".join(_DIGIT_PATTERN.findall(text))


def passes_luhn(digits: str) -> bool:
    """Return whether ``digits`` passes the Luhn checksum used by payment cards."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(doubled) + sum(map(int, digits[::-2]))) % 10 == 0


def is_valid(kind: str, text: str) -> bool:
    """Return whether an ``ip``, ``card`` or ``phone`` span passes strict validation."""
    if kind == "ip":
        octets = [octet.lstrip("0") or "0" for octet in text.split(".")]
        return len(octets) == 4 and all(
            len(octet) <= 3 and int(octet) <= 255 for octet in octets
        )
    digits = extract_digits(text)
    if kind == "card":
        return 13 <= len(digits) <= 19 and passes_luhn(digits)
    return 9 <= len(digits) <= 15


def _find_emails(text: str) -> Iterator[Candidate]:
    """Find emails by scanning back from each @, since trying every start position is quadratic."""
    min_start = 0
    for domain in _DOMAIN_PATTERN.finditer(text):
        start = min_start + len(text[min_start : domain.start()].rstrip(_LOCAL_PART))
        if start < domain.start():
            yield Candidate("email", start, domain.end(), True)
        min_start = domain.end() if start < domain.start() else domain.start() + 1
    if any(marker in text for marker in _OBFUSCATED_AT_MARKERS):
        yield from (
            Candidate("email", *match.span())
            for match in _OBFUSCATED_EMAIL_PATTERN.finditer(text)
        )


def _find_numbers(text: str) -> Iterator[Candidate]:
    digit_regions = [match.span() for match in _DIGIT_REGION_PATTERN.finditer(text)]
    if not digit_regions:
        return
    for kind, pattern in _BASE_NUMBER_PATTERNS.items():
        for match in pattern.finditer(text):
            if is_valid(kind, match[0]):
                yield Candidate(kind, *match.span(), True)
    for start, stop in digit_regions:
        for kind, pattern in _LOOSE_NUMBER_PATTERNS.items():
            for match in pattern.finditer(text, max(start - _CONTEXT_CHARS, 0), stop):
                yield Candidate(kind, *match.span())


def _find_names(text: str) -> Iterator[Candidate]:
    for match in _CAPITALISED_RUN_PATTERN.finditer(text):
        start = match.start()
        for word in match[0].split(" "):
            if word.casefold() not in _NAME_STOPWORDS:
                yield Candidate("name", start, match.end())
                break
            start += len(word) + 1
    yield from (
        Candidate("name", *match.span(1))
        for match in _NAME_AFTER_TITLE_PATTERN.finditer(text)
    )


def candidates(text: str) -> list[Candidate]:
    """Return all candidate spans in ``text``, deduplicated by kind and offsets. They may overlap."""
    unique_candidates: dict[tuple, Candidate] = {}
    for finder in (_find_emails, _find_numbers, _find_names):
        for candidate in finder(text):
            unique_candidates.setdefault(candidate[:3], candidate)
    return list(unique_candidates.values())
