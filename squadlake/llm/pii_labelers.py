"""Labeling functions that vote on a candidate span: PII (1), not PII (-1) or abstain (0).

No labeler is treated as ground truth. Their accuracies are estimated from their agreement.
"""

from __future__ import annotations

import ipaddress
import re
from collections.abc import Callable, Collection
from dataclasses import dataclass

from squadlake.llm import lexicon
from squadlake.llm.pii_candidates import Candidate, extract_digits, is_valid

_WORD_PATTERN = re.compile(r"[^\W\d_]+")
_CONTEXT_CHARACTERS, _CONTEXT_WORDS = 48, 4

# Keywords that typically precede each kind of PII.
CONTEXT_KEYWORDS = {
    kind: frozenset(words.split())
    for kind, words in {
        "email": "contact correo courriel email mail mailto reach write",
        "ip": "address client host ip login server",
        "card": "amex card carte charge credit debit kreditkarte mastercard tarjeta visa",
        "phone": "call cell fax mobile phone reach ring tel telefon telephone teléfono téléphone",
        "national_id": "security social ssn taxpayer",
        "account": "account bank compte cuenta iban konto transfer",
        "secret": "apikey auth bearer credential key passwd password secret token",
        "birth_date": "birth birthday born dob geboren nacida nacido né née",
        "address": "address deliver home live lives resides ship",
        "name": "author called contact dear name named patient regards signed sincerely",
    }.items()
}

# Keywords that typically precede a non-personal number, such as a version or order ID.
NON_PII_KEYWORDS = frozenset(
    "build checksum commit digest hash invoice isbn md order part published release released"
    " revision serial sha sku ticket tracking updated version".split()
)


@dataclass(frozen=True)
class Gazetteer:
    """Case-folded word lists. The defaults are small; use larger lists for a production corpus."""

    given_names: Collection[str] = lexicon.GIVEN_NAMES
    family_names: Collection[str] = lexicon.FAMILY_NAMES
    institutions: Collection[str] = frozenset(
        "avenue bank city commons company corporation foundation general inc institute license"
        " ltd national new north public road south states street united university".split()
    )
    mail_providers: Collection[str] = frozenset(
        "aol gmail gmx hotmail icloud mail orange outlook proton yahoo".split()
    )


@dataclass(frozen=True)
class Mention:
    """Labeler input for a candidate span: its text, its words and the surrounding context words."""

    kind: str
    base: bool
    text: str
    words: list[str]
    before: list[str]
    after: list[str]

    @classmethod
    def of(cls, text: str, candidate: Candidate) -> Mention:
        """Build a mention from a candidate span and its context in ``text``."""
        kind, start, stop, is_base = candidate
        before, words, after = (
            _WORD_PATTERN.findall(text[window_start:window_stop].casefold())
            for window_start, window_stop in (
                (max(start - _CONTEXT_CHARACTERS, 0), start),
                (start, stop),
                (stop, stop + _CONTEXT_CHARACTERS),
            )
        )
        return cls(
            kind, is_base, text[start:stop], words, before[-_CONTEXT_WORDS:], after[:1]
        )


def _is_ipv6(text: str) -> bool:
    try:
        ipaddress.IPv6Address(text)
    except ValueError:
        return False
    return True


def _is_iban(text: str) -> bool:
    compact = text.replace(" ", "")
    return (
        int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97 == 1
    )


_VALIDATORS: dict[str, Callable[[str], object]] = {
    "ip": _is_ipv6,
    "card": lambda text: is_valid("card", text),
    "phone": lambda text: is_valid("phone", text),
    "national_id": re.compile("(?!000|666|9)...-(?!00)..-(?!0000)").match,
    "account": _is_iban,
}

_COMMON_FORMATS = {
    "email": re.compile(r".*\W[A-Za-z]{2,6}"),
    "card": re.compile(r"\d{4}(?:\D\d{4}){3}"),
    "phone": re.compile(r"[+(].*|\d{3}([.-])\d{3}\1\d{4}"),
    "secret": re.compile(r"(?:AKIA|AIza|gh[pos]_|sk[-_]|xox[bp]-).*|[0-9a-f]{32,64}"),
    "address": re.compile(r"\d{1,4} \w+ \w+"),
}


def validator(mention: Mention, _: Gazetteer) -> int:
    """Regex: vote on whether the span passes the checksum or range check for its kind."""
    if mention.base or mention.kind not in _VALIDATORS:
        return int(mention.base)
    if not _VALIDATORS[mention.kind](mention.text):
        return -1
    # Abstain on phone numbers: a valid digit count is too weak a signal for a positive vote.
    return int(mention.kind != "phone")


def usual_layout(mention: Mention, known: Gazetteer) -> int:
    """Regex: vote PII if the span has a common format for its kind and no non-PII context."""
    pattern = _COMMON_FORMATS.get(mention.kind)
    return int(
        bool(pattern and pattern.fullmatch(mention.text))
        and not harmless_cue(mention, known)
    )


def filler(mention: Mention, _: Gazetteer) -> int:
    """Regex: vote not PII for placeholders such as 0000 0000, and overlong or repetitive names."""
    if mention.kind == "name":
        return -(len(mention.words) > 4 or len(set(mention.words)) < len(mention.words))
    return -(len(set(filter(str.isalnum, mention.text))) <= 1)


def given_name(mention: Mention, known: Gazetteer) -> int:
    """Gazetteer: vote PII if a name or email address starts with a known given name."""
    is_name_or_email = mention.kind in ("name", "email")
    return int(
        is_name_or_email
        and any(word in known.given_names for word in mention.words[:1])
    )


def family_name(mention: Mention, known: Gazetteer) -> int:
    """Gazetteer: vote PII if a name ends with a known family name."""
    return int(mention.kind == "name" and mention.words[-1] in known.family_names)


def unlisted_name(mention: Mention, known: Gazetteer) -> int:
    """Gazetteer: vote not PII if a name has no title and contains no known given or family name."""
    is_known_name = (
        word in known.given_names or word in known.family_names
        for word in mention.words
    )
    return -(
        mention.kind == "name" and not any(is_known_name) and not title(mention, known)
    )


def ordinary_words(mention: Mention, known: Gazetteer) -> int:
    """Gazetteer: vote not PII if a name contains a function word or an institution or place term."""
    is_common_word = (
        word in lexicon.FUNCTION_WORDS or word in known.institutions
        for word in mention.words
    )
    return -(mention.kind == "name" and any(is_common_word))


def known_issuer(mention: Mention, known: Gazetteer) -> int:
    """Gazetteer: vote PII for a known email provider, and not PII for an unknown card prefix."""
    if mention.kind == "card":
        return -(extract_digits(mention.text)[0] not in "23456")
    return int(
        mention.kind == "email"
        and any(word in known.mail_providers for word in mention.words)
    )


def cue(mention: Mention, _: Gazetteer) -> int:
    """Context: vote PII if a keyword for this kind appears shortly before the span."""
    return int(not CONTEXT_KEYWORDS[mention.kind].isdisjoint(mention.before))


def title(mention: Mention, _: Gazetteer) -> int:
    """Context: vote PII if a name follows a title."""
    return int(
        mention.kind == "name" and not lexicon.TITLES.isdisjoint(mention.before[-1:])
    )


def harmless_cue(mention: Mention, _: Gazetteer) -> int:
    """Context: vote not PII if a number follows a keyword such as "version" or "order"."""
    is_numeric = mention.kind not in ("name", "email")
    return -(is_numeric and not NON_PII_KEYWORDS.isdisjoint(mention.before[-2:]))


LABELERS = (
    *(validator, usual_layout, filler),
    *(given_name, family_name, unlisted_name, ordinary_words, known_issuer),
    *(cue, title, harmless_cue),
)
