"""Text cleaning and join key normalization for manually entered ids."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from squadlake.functions.building import built_once

# The characters with the Unicode White_Space property.
WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Manually entered placeholders that indicate a missing value.
PLACEHOLDERS = (
    "n/a",
    "n.a.",
    "n.a",
    "none",
    "null",
    "-",
    "--",
    "not available",
    "tbd",
    "tba",
    "nan",
)

UUID_PATTERN = "[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}"
ZERO_UUID = "00000000-0000-0000-0000-000000000000"

# A Unicode noncharacter, reserved for internal use by applications.
SENTINEL = "\ufdd0"


def to_column(value: Column | str) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def replace_literal(text: Column | str, old: str, new: str) -> Column:
    """Replace every occurrence of ``old`` with ``new``, treating both as literal strings."""
    return F.replace(text, F.lit(old), F.lit(new))


@built_once
def stripped(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITESPACE))


@built_once
def lowered(text: Column | str) -> Column:
    """Trim spaces and lowercase the text. Used as the join key for stored tables."""
    return F.lower(F.trim(text))


@built_once
def folded(text: Column | str) -> Column:
    """Strip and case-fold the text so that ``ß`` equals ``SS``. Used for allowlist matching.

    Uppercasing and then lowercasing folds all but three letters: it turns the dotless i into a
    dotted i, and leaves the capital sharp s and the final sigma unfolded. A replacement must stay
    between the two conversions, or the optimizer eliminates the first one.
    """
    upper = F.upper(replace_literal(stripped(text), "ı", SENTINEL))
    return replace_literal(
        replace_literal(F.lower(replace_literal(upper, "ẞ", "SS")), SENTINEL, "ı"),
        "ς",
        "σ",
    )


@built_once
def has_text(text: Column | str) -> Column:
    """Check whether the text is non-blank. Null input gives null."""
    return stripped(text) != ""


def null_if_empty(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


@built_once
def without_placeholder(
    text: Column | str, placeholders: Sequence[str] = PLACEHOLDERS
) -> Column:
    """Return the stripped text, or null if it is blank or a placeholder (case-insensitive)."""
    return F.when(~folded(text).isin("", *placeholders), stripped(text))


def _format_uuid(hex_digits: Column) -> Column:
    return F.regexp_replace(hex_digits, "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-")


@built_once
def as_uuid(text: Column | str) -> Column:
    """Normalize a UUID to lowercase 8-4-4-4-12 form. Return null unless the whole text is a UUID."""
    text = to_column(text)
    cleaned = F.regexp_replace(text, "urn:uuid:|[{}-]", "")
    hex_digits = F.lower(F.regexp_extract(cleaned, r"^[0-9a-fA-F]{32}\z", 0))
    return F.when(text.rlike(rf"^{UUID_PATTERN}\z"), text).otherwise(
        null_if_empty(_format_uuid(hex_digits))
    )


@built_once
def find_uuid(text: Column | str) -> Column:
    """Return the first hyphenated UUID in free text, lowercased, or null if there is none."""
    return F.lower(F.regexp_substr(text, F.lit(f"(?i){UUID_PATTERN}")))


def deterministic_uuid(*parts: Column | str) -> Column:
    """Generate an id by hashing ``parts``. Unlike a random UUID, it is stable across task retries."""
    hash_input = F.concat_ws(
        "\x1f", *(to_column(part).cast("string") for part in parts)
    )
    return _format_uuid(F.substring(F.sha2(hash_input, 256), 1, 32))


@built_once
def digits_as_number(text: Column | str) -> Column:
    """Cast the trimmed text to bigint, or return null if it is not all digits or overflows."""
    return F.when(
        to_column(text).rlike(r"^ *[0-9]+ *\z"), to_column(text).try_cast("bigint")
    )


def split_comma_list(text: Column | str) -> Column:
    """Split comma-separated text into distinct, stripped, non-empty values, preserving order."""
    parts = F.transform(F.split(text, ","), lambda part: stripped(part))
    return F.array_distinct(F.array_remove(parts, ""))
