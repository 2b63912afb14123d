"""Typed field extraction from vendor JSON documents.

Vendors send numbers as strings, ids as numbers and invalid values for both. Each field is
therefore declared with its target type, and is null when it is missing or cannot be converted::

    with_fields(stats, "stats_payload", load=number("total_player_load"))

A single ``from_json`` pass extracts only the declared paths, as strings. This cannot distinguish
``true`` from ``"true"``, so the document is also parsed as a variant, but only for such ambiguous
values. That is much cheaper than reading every field from a variant.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from squadlake.functions import documents
from squadlake.functions.building import built_once
from squadlake.functions.text import to_column
from squadlake.functions.times import END_EPOCH_SECONDS, MIN_EPOCH_SECONDS

# Accepted string values for boolean flags (case-insensitive).
TRUE_VALUES = ("true", "t", "yes", "y", "on", "1")
FALSE_VALUES = ("false", "f", "no", "n", "off", "0")

# Extracted values that are ambiguous: they could come from a string or from another JSON type.
_BOOLEAN_OR_FLOAT_PATTERN = r"^(true|false|-?[0-9]+\.[0-9]+(E-?[0-9]+)?)\z"
_MAYBE_NON_STRING_PATTERN = rf'^([\[{{"]|{_BOOLEAN_OR_FLOAT_PATTERN})'

# Numbers guaranteed to be finite, followed by all accepted numeric string formats.
_BOUNDED_NUMBER_PATTERN = r"^-?[0-9]{1,20}(\.[0-9]+)?(E-?[0-9]{1,2})?\z"
_NUMBER_PATTERN = r"(?U)^\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*\z"
_INTEGER_PATTERN = r"(?U)^\s*([+-]?[0-9]+)\s*\z"

# Timestamps Spark can cast directly, then all accepted formats. Spark needs seconds before an offset.
_COMMON_TIMESTAMP_PATTERN = (
    r"^[12]\d{3}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?\z"
)
_ISO_TIMESTAMP_PATTERN = r"^\s*(\d{4}-\d\d-\d\d([T ]\d\d(:\d\d(:\d\d([.,]\d+)?)?(Z|[+-]\d\d(:?\d\d)?)?)?)?)\s*\z"
_MISSING_SECONDS_PATTERN = r"(?<=[T ]\d\d:\d\d)(?!:)"


@dataclass(frozen=True)
class Field:
    """A SQL expression over the raw JSON (``_document``) and the strings at ``paths`` (``_texts``)."""

    paths: tuple[str, ...]
    sql: str


def to_camel_case(name: str) -> str:
    """Convert a snake_case name to camelCase."""
    first, *rest = name.split("_")
    return first + "".join(word.capitalize() for word in rest)


def _build_schema(paths: Iterable[str], leaf_type: str = "STRING") -> str:
    subpaths: dict[str, list[str]] = defaultdict(list)
    for path in paths:
        key, _, rest = path.partition(".")
        subpaths[key] += [rest] if rest else []
    field_defs = (
        f"`{key}`: {_build_schema(rest, leaf_type) if rest else leaf_type}"
        for key, rest in subpaths.items()
    )
    return f"STRUCT<{', '.join(field_defs)}>"


def _quote_path(path: str) -> str:
    return ".".join(f"`{key}`" for key in path.split("."))


def _text_sql(path: str) -> str:
    return f"_texts.{_quote_path(path)}"


def _is_string_sql(path: str) -> str:
    # Cheap pre-check: in a document without escapes, a string value appears verbatim in quotes.
    quoted = f"""concat('"', {_text_sql(path)}, '"')"""
    may_be_string = rf"contains(_document, {quoted}) OR contains(_document, '\\')"
    variant = f"from_json(_document, '{_build_schema([path], 'VARIANT')}').{_quote_path(path)}"
    return f"(({may_be_string}) IS TRUE AND schema_of_variant({variant}) <=> 'STRING')"


def _finite_sql(double_sql: str) -> str:
    return f"IF(abs({double_sql}) < double('inf'), {double_sql}, NULL)"


def text(path: str) -> Field:
    """Extract a string, or a whole number as a string. Dots in ``path`` address nested objects."""
    value = _text_sql(path)
    return Field(
        (path,),
        rf"""CASE
        WHEN {value} IS NULL OR {value} NOT RLIKE r'{_MAYBE_NON_STRING_PATTERN}' THEN {value}
        WHEN {_is_string_sql(path)} THEN {value}
        WHEN try_cast({value} AS DOUBLE) % 1 = 0 THEN string(try_cast({value} AS DECIMAL(38, 0)))
    END""",
    )


def number(path: str, booleans: bool = True) -> Field:
    """Parse a finite double from a number or numeric string. Booleans map to 1 and 0 if enabled."""
    value = _text_sql(path)
    from_boolean = (
        f"IF({_is_string_sql(path)}, NULL, double({value} = 'true'))"
        if booleans
        else "NULL"
    )
    parsed = f"try_cast(regexp_extract({value}, r'{_NUMBER_PATTERN}') AS DOUBLE)"
    return Field(
        (path,),
        f"""CASE
        WHEN {value} IS NULL OR {value} RLIKE r'{_BOUNDED_NUMBER_PATTERN}' THEN double({value})
        WHEN {value} IN ('true', 'false') THEN {from_boolean}
        WHEN {value} RLIKE r'{_NUMBER_PATTERN}' THEN {_finite_sql(parsed)}
    END""",
    )


def integer(path: str, width: str = "BIGINT") -> Field:
    """Parse an integer from a number (truncated), a boolean or an optionally signed digit string."""
    value = _text_sql(path)
    return Field(
        (path,),
        f"""CASE
        WHEN {value} IS NULL OR {value} NOT RLIKE r'{_BOOLEAN_OR_FLOAT_PATTERN}'
            THEN try_cast(nullif(regexp_extract({value}, r'{_INTEGER_PATTERN}'), '') AS {width})
        WHEN {_is_string_sql(path)} THEN NULL
        WHEN {value} IN ('true', 'false') THEN CAST({value} = 'true' AS {width})
        ELSE try_cast(double({value}) AS {width})
    END""",
    )


def boolean(path: str) -> Field:
    """Extract a strict JSON boolean. Other values, including the string ``"true"``, give null."""
    value = _text_sql(path)
    return Field(
        (path,),
        f"""CASE
        WHEN {value} IN ('true', 'false') THEN IF({_is_string_sql(path)}, NULL, {value} = 'true')
    END""",
    )


def flag(path: str) -> Field:
    """Parse a boolean from a JSON boolean, the numbers 1 and 0, or a string such as ``yes``."""
    value = _text_sql(path)
    return Field(
        (path,),
        f"""CASE
        WHEN lower(trim({value})) IN {FALSE_VALUES} THEN false
        WHEN lower(trim({value})) IN {TRUE_VALUES} THEN true
        WHEN {value} IN ('1.0', '0.0', '-0.0') THEN IF({_is_string_sql(path)}, NULL, {value} = '1.0')
    END""",
    )


def timestamp(path: str) -> Field:
    """Parse an ISO-8601 date or datetime in the years 1-9999, assuming UTC if it has no offset."""
    value = _text_sql(path)
    normalized = (
        f"replace(regexp_extract({value}, r'{_ISO_TIMESTAMP_PATTERN}'), ',', '.')"
    )
    parsed = f"try_cast(regexp_replace({normalized}, r'{_MISSING_SECONDS_PATTERN}', ':00') AS TIMESTAMP)"
    return Field(
        (path,),
        f"""CASE
        WHEN {value} IS NULL OR {value} RLIKE r'{_COMMON_TIMESTAMP_PATTERN}' THEN try_cast({value} AS TIMESTAMP)
        WHEN unix_seconds({parsed}) BETWEEN {MIN_EPOCH_SECONDS} AND {END_EPOCH_SECONDS - 1} THEN {parsed}
    END""",
    )


def _container_field(path: str, opener: str) -> Field:
    value = _text_sql(path)
    return Field(
        (path,),
        f"""CASE
        WHEN startswith({value}, '{opener}') THEN IF({_is_string_sql(path)}, NULL, {value})
    END""",
    )


def json_object(path: str) -> Field:
    """Extract an object as a JSON string."""
    return _container_field(path, "{")


def json_list(path: str) -> Field:
    """Extract an array as a JSON string."""
    return _container_field(path, "[")


def joined_text(path: str) -> Field:
    """Extract a string, or join an array's elements with commas. An empty array gives null."""
    items = f"nullif(from_json({json_list(path).sql}, 'ARRAY<STRING>'), array())"
    return Field((path,), f"coalesce(array_join({items}, ','), {text(path).sql})")


def is_object() -> Field:
    """Check whether the document itself is a JSON object."""
    return Field((), "_texts IS NOT NULL")


def is_not_null(path: str) -> Field:
    """Check whether the path exists and is not a JSON null."""
    return Field((path,), f"{_text_sql(path)} IS NOT NULL")


def first_non_empty(
    make_field: Callable[[str], Field],
    *paths: str,
    skip_zero: bool = False,
    last_may_be_empty: bool = False,
) -> Field:
    """Extract the first alias that is not null or empty. ``skip_zero`` also skips the number 0.

    If that alias cannot be converted, the result is null; later aliases are not tried.
    """
    cases = []
    for path in paths:
        value = _text_sql(path)
        has_value = f"{value} <> ''"
        if skip_zero:
            has_value = f"IF({value} IN ('0', '0.0', '-0.0'), {_is_string_sql(path)}, {has_value})"
        cases.append(f"WHEN {has_value} THEN {make_field(path).sql}")
    if last_may_be_empty:
        cases[-1] = f"ELSE {make_field(paths[-1]).sql}"
    return Field(paths, f"CASE {' '.join(cases)} END")


def first_non_blank(*paths: str) -> Field:
    """Extract the first alias that yields a non-blank string."""
    cases = [
        rf"IF({_text_sql(path)} RLIKE r'(?U)\S', {text(path).sql}, NULL)"
        for path in paths
    ]
    return Field(paths, f"coalesce({', '.join(cases)})")


def _build_texts_schema(fields: Mapping[str, Field]) -> str:
    return _build_schema(path for field in fields.values() for path in field.paths)


def _struct_sql(fields: Mapping[str, Field]) -> str:
    return f"struct({', '.join(f'{field.sql} AS `{name}`' for name, field in fields.items())})"


@built_once
def _extract_texts(given: str) -> Column:
    extracted = documents.unwrap_document(
        F.col("_read"), documents.is_valid("_document")
    )
    return F.explode(F.array(F.coalesce(F.expr(given), extracted)))


def with_fields(
    rows: DataFrame, document: Column | str, texts: str = "NULL", /, **fields: Field
) -> DataFrame:
    """Add one column per field, parsing each row's JSON ``document`` once.

    Instead of a document, a row may supply pre-extracted strings in the struct column ``texts``.
    Their JSON types are inferred from the text alone. Flatten other struct columns first:
    Spark 4.1 loses track of nested fields when it prunes them through these generators.
    """
    parsed = documents.framed("_document", _build_texts_schema(fields))
    # Downstream filters cannot be pushed below a generator, so they do not repeat the parsing.
    return (
        documents.with_materialized_column(
            rows.withColumn("_document", to_column(document)), "_read", parsed
        )
        .withColumn("_texts", _extract_texts(texts))
        .selectExpr(
            "* EXCEPT (_document, _read, _texts)",
            f"inline(array({_struct_sql(fields)}))",
        )
    )


def fields_sql(document: str, /, **fields: Field) -> str:
    """Build SQL for a struct of fields from a valid JSON fragment, such as an array element."""
    texts_sql = f"from_json(_document, '{_build_texts_schema(fields)}')"
    extract_sql = f"transform(array({texts_sql}), _texts -> {_struct_sql(fields)})[0]"
    return f"transform(array({document}), _document -> {extract_sql})[0]"
