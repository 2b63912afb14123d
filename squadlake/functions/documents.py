"""Parsing and traversal of JSON documents whose schema is not known in advance.

Document fragments are handled as JSON text, which preserves key order and is much cheaper than
a variant. ``from_json`` strips the quotes from strings, so a string containing JSON would be
indistinguishable from an array or object. :func:`mark_json_like_strings` marks such strings
before parsing, and :func:`unguarded` restores them in the extracted fragments.
"""

from __future__ import annotations

import secrets
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from squadlake.functions.building import built_once
from squadlake.functions.text import SENTINEL, to_column, replace_literal

# By default, Spark omits null fields and truncates timestamps to milliseconds.
JSON_WRITE_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

# The first two options disable non-standard extensions that Spark's JSON parser allows by default.
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "misfit",
}

# Markers are generated randomly at import time so they cannot collide with document content.
_END_KEY, _LAYER_KEY, _LAYER_BREAK, _NUMBER_TAG = (
    secrets.token_hex(8) for _ in range(4)
)

# The parser allows 1000 levels of nesting; wrapper objects and envelopes use a few of them.
MAX_DEPTH = 990

# Documents deeper than MAX_DEPTH are split into layers of this many levels.
LAYER_DEPTH = 64

# The total number of steps exceeds the parser's nesting limit.
_STEP_BATCH_SIZES = [4, 4, 8, 16, 32, 64, 128, 256, 512]

_STRING_BODY_PATTERN = r'(?:[^"\\]++|\\.)*+'
_STRING_PATTERN = f'"({_STRING_BODY_PATTERN})"'

# Any JSON number, and the subset guaranteed to round-trip through the parser unchanged.
_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][-+]?+\d++)?+"
_SAFE_NUMBER_PATTERN = r"-?(?:\d++|(?!0\.000)\d{1,7}\.(?:0|\d{0,7}[1-9]))(?![\d.eE])"
_NEXT_UNSAFE_NUMBER_PATTERN = rf'\G((?:[^"\d-]++|"{_STRING_BODY_PATTERN}"|{_SAFE_NUMBER_PATTERN})*+)({_NUMBER_PATTERN})(?=[ \t\r\n]*+[,\]}}])'

# Matches everything up to and including the next bracket outside a string literal.
_NEXT_BRACKET_PATTERN = rf'(?s)(?:[^\[\]{{}}"]++|"{_STRING_BODY_PATTERN}"?)*+.?'


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def with_materialized_column(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column so that downstream filters cannot inline and re-evaluate it."""
    return df.withColumn(name, F.explode(F.array(value)))


def wrap_text(prefix: str, text: Column | str, suffix: str) -> Column:
    """Add a literal prefix and suffix to the text."""
    return F.concat(F.lit(prefix), text, F.lit(suffix))


def _has_valid_end_marker(wrapper: Column) -> Column:
    return F.map_keys(wrapper).eqNullSafe(F.expr(f"array('value', '{_END_KEY}')"))


@built_once
def is_valid(document: Column | str) -> Column:
    """Check whether the text is exactly one JSON value.

    The parser stops after the first value and ignores trailing content. To detect it, the text is
    parsed as the first member of a wrapper object and must be followed directly by an end marker.
    """
    wrapped = wrap_text('{"value":', document, f',"{_END_KEY}":null}}')
    return _has_valid_end_marker(
        F.from_json(wrapped, "MAP<STRING, STRING>", _STRICT_JSON_OPTIONS)
    )


@built_once
def framed(document: Column | str, schema: str) -> Column:
    """Wrap a document and parse it in one pass. Extract the value with :func:`unwrap_document`."""
    wrapped = wrap_text('{"frame":{"value":', document, f',"{_END_KEY}":null}}}}')
    return F.from_json(
        wrapped, f"frame MAP<STRING, {schema}>, misfit STRING", _STRICT_JSON_OPTIONS
    )


def unwrap_document(parsed: Column, allow_mismatch: Column) -> Column:
    """Extract the value from a :func:`framed` result, or null if it is invalid.

    The parser does not distinguish schema mismatches from syntax errors, so ``allow_mismatch``
    decides whether to accept a record flagged as corrupt.
    """
    is_accepted = _has_valid_end_marker(parsed["frame"]) & (
        parsed["misfit"].isNull() | allow_mismatch
    )
    return F.when(is_accepted, parsed["frame"]["value"])


def parse_document(document: Column | str, schema: str) -> Column:
    """Parse a document with ``schema``. Mismatched fields become null; invalid JSON returns null."""
    return let(
        framed(document, schema),
        lambda parsed: unwrap_document(parsed, is_valid(document)),
    )


@built_once
def parsed_exactly(document: Column | str, schema: str) -> Column:
    """Parse a document with ``schema``, returning null if any part of it does not match."""
    return let(
        framed(document, schema), lambda parsed: unwrap_document(parsed, F.lit(False))
    )


def _split_into_layers(name: str) -> Column:
    """Split the document in column ``name`` into shallow documents by scanning its brackets.

    The first layer is the root. Each container at a depth that is a multiple of :data:`LAYER_DEPTH`
    becomes its own layer and is replaced by a placeholder object holding that layer's index.
    Depth needs no running sum: if the k-th opening bracket is the n-th bracket overall, it is
    preceded by n - k closing brackets.
    """
    is_opener = "right(p.text, 1) IN ('[', '{')"
    is_boundary = f"p.depth > 0 AND p.depth % {LAYER_DEPTH} = 0"

    def build_fragment_sql(depth: str, text: str) -> str:
        return f"struct(greatest({depth}, 0) DIV {LAYER_DEPTH} AS band, p.n AS n, {text} AS text)"

    placeholder = f"""left(p.text, length(p.text) - 1) || '{{"{_LAYER_KEY}":' || (k + 1) || '}}'"""
    layers_sql = f"""split(array_join(sort_array(concat(
        transform(filter(pieces, p -> NOT {is_opener}), (p, k) -> {build_fragment_sql("p.n - 2 * k", "p.text")}),
        transform(filter(openers, p -> NOT ({is_boundary})), p -> {build_fragment_sql("p.depth", "p.text")}),
        transform(cuts, (p, k) -> {build_fragment_sql("p.depth - 1", placeholder)}),
        transform(cuts, p -> {build_fragment_sql("p.depth", f"'<{_LAYER_BREAK}>' || right(p.text, 1)")})
    )).text, ''), '<{_LAYER_BREAK}>')"""
    bindings = {
        "pieces": f"""transform(regexp_extract_all({name}, r'{_NEXT_BRACKET_PATTERN}', 0),
            (text, n) -> struct(n AS n, text AS text))""",
        "openers": f"""transform(filter(pieces, p -> {is_opener}),
            (p, k) -> struct(2 * k + 1 - p.n AS depth, p.n AS n, p.text AS text))""",
        "cuts": f"sort_array(filter(openers, p -> {is_boundary}))",
    }
    for variable, value in reversed(bindings.items()):
        layers_sql = f"transform(array({value}), {variable} -> {layers_sql})[0]"
    return F.expr(layers_sql)


@built_once
def deep_layers(name: str) -> Column:
    """Split valid JSON that exceeds the parser's nesting limit into layers; otherwise return null.

    The document is valid if and only if all its layers are. Start from the first layer and follow
    the placeholders with :func:`resolve_layer`.
    """
    valid_layers = let(
        _split_into_layers(name),
        lambda layers: F.when(F.forall(layers, lambda x: is_valid(x)), layers),
    )
    return F.when(
        (F.octet_length(name) > 2 * MAX_DEPTH) & ~is_valid(name), valid_layers
    )


def resolve_layer(part: Column, layers: Column) -> Column:
    """Resolve a :func:`deep_layers` placeholder to its layer; return other fragments unchanged."""
    layer_index = F.regexp_extract(part, r":(\d+)", 1).cast("int")
    return F.when(part.startswith(f'{{"{_LAYER_KEY}"'), layers[layer_index]).otherwise(
        part
    )


def is_list(document: Column | str) -> Column:
    """Check whether the text starts like a JSON array."""
    return to_column(document).rlike(r"^\s*\[")


def mark_json_like_strings(document: Column | str, openers: str = "{[") -> Column:
    """Insert a sentinel into each string that starts like a JSON array or object."""
    for opener in openers:
        document = replace_literal(document, f'"{opener}', f'"{SENTINEL}{opener}')
    return document


def preserve_number_literals(document: Column | str) -> Column:
    """Replace each number that the parser might reformat or round with a tagged string."""
    return F.regexp_replace(
        document, _NEXT_UNSAFE_NUMBER_PATTERN, f'$1"{_NUMBER_TAG}$2"'
    )


def unguarded(part: Column | str) -> Column:
    """Undo :func:`mark_json_like_strings` and :func:`preserve_number_literals` on a fragment."""
    part = to_column(part)
    untagged = F.regexp_replace(part, f'"{_NUMBER_TAG}([^"]*+)"', "$1")
    return replace_literal(
        F.when(part.contains(_NUMBER_TAG), untagged).otherwise(part),
        f'"{SENTINEL}',
        '"',
    )


def split_json_array(json_array: Column | str) -> Column:
    """Return a JSON array's elements as strings, or null if the input is not an array."""
    return parsed_exactly(json_array, "ARRAY<STRING>")


def members(json_object: Column | str, *keys: str) -> Column:
    """Extract ``keys`` into a struct of strings, or return null if the input is not an object."""
    return parsed_exactly(
        json_object, f"STRUCT<{', '.join(f'`{key}`: STRING' for key in keys)}>"
    )


def minify_json(document: Column | str) -> Column:
    """Serialize an array or object on one line, normalizing string escapes and double formatting."""
    return parsed_exactly(document, "STRING")


def filter_json_objects(fragments: Column) -> Column:
    """Keep the fragments of a marked document that are objects, and remove their markers."""
    return F.transform(
        F.filter(fragments, lambda part: part.startswith("{")),
        lambda obj: unguarded(obj),
    )


def extract_verbatim_objects(json_array: Column) -> Column:
    """Return a JSON array's objects with their original formatting, or null if it is not an array.

    The parser strips whitespace and rewrites escapes, so each object is also extracted with a
    regex. The raw match is used whenever it is equivalent to the parsed object.
    """
    flat_content_pattern = r'''[^{}"]++|"(?:[^"\\]++|\\.)*+"'''
    object_pattern = (
        rf"\{{(?:{flat_content_pattern}|\{{(?:{flat_content_pattern})*+\}})*+\}}"
    )
    raw_objects = F.regexp_extract_all(json_array, F.lit(object_pattern), 0)
    objects = F.zip_with(
        filter_json_objects(
            split_json_array(
                mark_json_like_strings(preserve_number_literals(json_array), "{")
            )
        ),
        raw_objects,
        lambda parsed, raw: F.when(
            minify_json(raw) == minify_json(parsed), raw
        ).otherwise(parsed),
    )
    return F.array_compact(objects)


def select_json_keys(json_object: Column, *keys: str) -> Column:
    """Return a JSON object containing only the given keys."""
    schema = f"STRUCT<{', '.join(f'`{key}`: VARIANT' for key in keys)}>"
    return let(F.to_json(parse_document(json_object, schema)), unguarded)


def distinct_keys(json_object: Column | str) -> Column:
    """Return an object's distinct keys, including null-valued ones, or null for a non-object."""
    return F.array_distinct(F.json_object_keys(json_object))


@built_once
def canonical(json_object: Column | str) -> Column:
    """Return a canonical form of an object, independent of key order, whitespace and escapes.

    At any magnitude, 1.0 equals 1.00 and 1e0 but not 1. Keys are sorted by converting to a variant.
    That would also reformat numbers, so they are first encoded as strings that cannot collide
    with real string values.
    """
    stringified = F.regexp_replace(
        minify_json(json_object), rf"{_STRING_PATTERN}|(-?\d[\d.E-]*+)", '"$2|$1"'
    )
    return F.to_json(F.try_parse_json(stringified))


@built_once
def with_member(record: Column | str, key: str, value: Column | str) -> Column:
    """Set ``key`` to ``value`` in a minified JSON object. ``value`` must not be null."""
    record = to_column(record)
    # A variant reformats even 5.0, so encode every number as a tagged string first.
    next_number_pattern = (
        rf'\G((?:[^"\d-]++|"{_STRING_BODY_PATTERN}")*+)({_NUMBER_PATTERN})'
    )
    tagged = F.regexp_replace(record, next_number_pattern, f'$1"{_NUMBER_TAG}$2"')
    entries = F.try_parse_json(tagged).cast("MAP<STRING, VARIANT>")
    without_key = let(
        F.to_json(F.map_filter(entries, lambda name, _: name != key)), unguarded
    )
    other_members = F.when(record.contains(f'"{key}"'), without_key).otherwise(record)
    new_member = F.to_json(F.struct(to_column(value).alias(key)))
    prefix = F.left(new_member, F.length(new_member) - 1)
    return let(
        other_members,
        lambda rest: F.when(rest == "{}", new_member).otherwise(
            F.concat(prefix, F.lit(","), F.substr(rest, F.lit(2)))
        ),
    )


def to_json_line(columns: Sequence[str], raw_json_col: str) -> Column:
    """Serialize columns as one JSON line. ``raw_json_col`` already holds JSON and is written last."""
    serialized = F.to_json(
        F.struct(*(name for name in columns if name != raw_json_col)),
        JSON_WRITE_OPTIONS,
    )
    single_line = replace_literal(
        replace_literal(F.coalesce(raw_json_col, F.lit("null")), "\n", " "), "\r", " "
    )
    prefix = F.regexp_replace(serialized, r"\}\z", f',"{raw_json_col}":')
    return F.concat(prefix, single_line, F.lit("}")).alias("line")


def traverse_document(
    root: Column, expand: Callable[[Column], Column], layers: Column | None = None
) -> Column:
    """Traverse a document iteratively and return the completed nodes in document order.

    A node is a struct with a ``done`` flag. Each step replaces every pending node with the array
    ``expand(node)``. ``aggregate`` cannot exit early and copies its state even on a no-op step, so
    steps run in batches of doubling size, and whole batches are skipped once all nodes are done.
    If ``layers`` is given, extra batches are added to cover the document's maximum possible depth.
    """

    def build_state(nodes: Column) -> Column:
        return F.struct(
            nodes.alias("nodes"), F.forall(nodes, lambda n: n["done"]).alias("done")
        )

    def expand_node(node: Column) -> Column:
        return F.when(node["done"], F.array(node)).otherwise(
            F.coalesce(expand(node), F.array())
        )

    def run_step(state: Column, _: Column) -> Column:
        expanded = F.flatten(F.transform(state["nodes"], expand_node))
        return F.when(state["done"], state).otherwise(let(expanded, build_state))

    def run_batch(state: Column, num_steps: Column) -> Column:
        next_state = F.aggregate(F.sequence(F.lit(1), num_steps), state, run_step)
        return F.when(state["done"], state).otherwise(next_state)

    initial_state = F.struct(F.array(root).alias("nodes"), F.lit(False).alias("done"))
    batch_sizes = F.lit(_STEP_BATCH_SIZES)
    max_batch_size = _STEP_BATCH_SIZES[-1]
    if layers is not None:
        extra_batches = F.zeroifnull(
            F.array_size(layers) / (max_batch_size // LAYER_DEPTH)
        ).cast("int")
        batch_sizes = F.concat(
            batch_sizes, F.array_repeat(F.lit(max_batch_size), extra_batches)
        )
    return F.aggregate(batch_sizes, initial_state, run_batch)["nodes"]
