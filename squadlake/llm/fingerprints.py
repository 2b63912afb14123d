"""Document fingerprints for finding the paragraphs that differ between two versions.

A fingerprint is an invertible Bloom lookup table, or IBLT (Eppstein, Goodrich, Uyeda and Varghese,
"What's the difference?", 2011). Each paragraph's digest is inserted into three cells. Subtracting
two tables cancels all shared paragraphs, however many there are. The difference is then decoded by
peeling: a pure cell holds exactly one digest, and removing that digest can make other cells pure.

Everything is built from column expressions, with no shuffle or Python UDF, and takes O(n log n)
time for n paragraphs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from squadlake.functions.documents import let
from squadlake.llm.expressions import to_padded_hex

# Number of equal-width subtables. Each digest hashes to one cell in each subtable.
_NUM_PARTS = 3

# Default cells per subtable, enough to decode a difference of about a dozen paragraphs.
WIDTH = 8

_GROWTH_FACTOR = 4
_MAX_CELLS = 2**31 - 2

# Maximum peeling rounds before decoding counts as failed. Larger tables need fewer rounds.
_ROUNDS = 32


def _make_cell(count: Column, digest: Column, checksum: Column) -> Column:
    return F.struct(
        count.alias("count"), digest.alias("digest"), checksum.alias("check")
    )


def _combine_cells(left: Column, right: Column, sign: int) -> Column:
    """Add two cells, or subtract ``right`` from ``left`` if ``sign`` is negative."""
    return _make_cell(
        left["count"] + sign * right["count"],
        left["digest"].bitwiseXOR(right["digest"]),
        left["check"].bitwiseXOR(right["check"]),
    )


def _apply_entries(cells: Column, entries: Column, width: Column, sign: int) -> Column:
    """Add single-digest ``entries`` to the table, or subtract them if ``sign`` is negative.

    Arguments are evaluated repeatedly, so they must be cheap. Entries are grouped by sorting keys
    that pack the cell index in the high bits and the 1-based entry index in the low bits, along
    with one sentinel key per cell. A cell's entries then lie between its sentinel and the next.
    """
    stride = 2**32

    def build_sort_keys(subtable: int) -> Column:
        def encode_key(entry: Column, idx: Column) -> Column:
            bucket = F.pmod(F.xxhash64(entry["digest"], width + subtable), width)
            return (subtable * width + bucket) * stride + idx + 1

        return F.transform(entries, encode_key)

    def update_cell(
        keys: Column, boundaries: Column, cell: Column, idx: Column
    ) -> Column:
        num_entries = boundaries[idx + 1] - boundaries[idx] - 1
        updated = F.aggregate(
            F.slice(keys, boundaries[idx] + 2, num_entries),
            cell,
            lambda acc, key: _combine_cells(acc, entries[key % stride - 1], sign),
        )
        return F.when(num_entries == 0, cell).otherwise(updated)

    def update_table(keys: Column) -> Column:
        positions = F.sequence(F.lit(0), F.size(keys) - 1)
        return let(
            F.filter(positions, lambda idx: keys[idx] % stride == 0),
            lambda boundaries: F.transform(
                cells, lambda cell, idx: update_cell(keys, boundaries, cell, idx)
            ),
        )

    sentinels = F.sequence(
        F.lit(0).cast("long"), width * (_NUM_PARTS * stride), F.lit(stride)
    )
    return let(
        F.sort_array(F.concat(sentinels, *map(build_sort_keys, range(_NUM_PARTS)))),
        update_table,
    )


def paragraph_digests(text: Column) -> Column:
    """Return the distinct 64-bit digests of a text's trimmed, non-blank lines."""
    lines = F.split(F.coalesce(text, F.lit("")), "\n")
    trimmed = F.transform(lines, lambda line: F.btrim(line, F.lit(" \t\r")))
    paragraphs = F.filter(trimmed, lambda line: line != "")
    return F.array_distinct(F.transform(paragraphs, lambda line: F.xxhash64(line)))


def sketch(digests: Column, width: Column | int = WIDTH) -> Column:
    """Build an IBLT of ``digests``. Cells hold a ``count`` and XORed ``digest`` and ``check``."""
    width, zero = F.lit(width), F.lit(0).cast("long")
    empty_table = F.array_repeat(_make_cell(F.lit(0), zero, zero), width * _NUM_PARTS)
    entries = F.transform(
        digests, lambda digest: _make_cell(F.lit(1), digest, F.xxhash64(digest))
    )
    return let(
        entries,
        lambda bound_entries: _apply_entries(empty_table, bound_entries, width, 1),
    )


def cells_to_hex(cells: Column) -> Column:
    """Serialise a table as a hex string with 40 digits per cell."""
    return F.array_join(
        F.transform(
            cells,
            lambda cell: F.concat(
                to_padded_hex(cell["count"], 8),
                to_padded_hex(cell["digest"]),
                to_padded_hex(cell["check"]),
            ),
        ),
        "",
    )


def decode_difference(old: Column, new: Column, width: Column | int = WIDTH) -> Column:
    """Decode two tables into the ``removed`` and ``added`` digests and the number of ``cells``.

    Returns null if the tables are too small to decode their difference.
    """
    width = F.lit(width)

    def is_pure(cell: Column) -> Column:
        return (F.abs(cell["count"]) == 1) & (
            F.xxhash64(cell["digest"]) == cell["check"]
        )

    def make_state(cells: Column, decoded: Column) -> Column:
        has_pure_cell = F.exists(cells, is_pure)
        return F.struct(
            cells.alias("cells"), decoded.alias("found"), has_pure_cell.alias("open")
        )

    def get_pure_cells(cells: Column) -> Column:
        # Deduplicate: a digest can be pure in several cells but must be subtracted only once.
        return let(
            F.sort_array(F.filter(cells, is_pure)),
            lambda pure: F.filter(
                pure, lambda cell, idx: ~cell.eqNullSafe(F.get(pure, idx - 1))
            ),
        )

    def peel_once(state: Column, _: Column) -> Column:
        next_state = let(
            get_pure_cells(state["cells"]),
            lambda pure: let(
                _apply_entries(state["cells"], pure, width, -1),
                lambda cells: make_state(cells, F.concat(state["found"], pure)),
            ),
        )
        return F.when(state["open"], next_state).otherwise(state)

    def build_result(state: Column) -> Column:
        def get_digests(sign: int) -> Column:
            return F.sort_array(
                F.filter(state["found"], lambda cell: cell["count"] == sign)["digest"]
            )

        is_decoded = F.forall(
            state["cells"], lambda cell: (cell["count"] == 0) & (cell["check"] == 0)
        )
        num_cells = F.size(state["cells"]).alias("cells")
        return F.when(
            is_decoded,
            F.struct(
                get_digests(1).alias("removed"),
                get_digests(-1).alias("added"),
                num_cells,
            ),
        )

    difference = F.zip_with(
        old, new, lambda left, right: _combine_cells(left, right, -1)
    )
    initial_state = let(
        difference, lambda cells: make_state(cells, F.slice(cells, 1, 0))
    )
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(_ROUNDS)), initial_state, peel_once, build_result
    )


def _retry_with_larger_tables(
    result: Column, old: Column, new: Column, width: int
) -> Column:
    """Return ``result`` if non-null, else retry decoding with progressively larger tables."""
    widths = [width * _GROWTH_FACTOR**step for step in range(1, 16)]

    def try_decode(acc: Column, retry_width: Column) -> Column:
        is_too_small = F.abs(F.size(old) - F.size(new)) > retry_width * _NUM_PARTS
        decoded = decode_difference(
            sketch(old, retry_width), sketch(new, retry_width), retry_width
        )
        return F.when(acc.isNotNull() | is_too_small, acc).otherwise(decoded)

    return F.aggregate(
        F.lit([w for w in widths if w * _NUM_PARTS <= _MAX_CELLS]), result, try_decode
    )


def with_fingerprint(
    df: DataFrame, output_col: str, text: Column, width: int = WIDTH
) -> DataFrame:
    """Add a struct column with the text's paragraph ``digests`` and their IBLT ``cells``.

    Texts with the same set of paragraphs have the same cells, regardless of order or duplicates.
    """
    return df.withColumn(
        output_col,
        let(
            paragraph_digests(text),
            lambda digests: F.struct(
                digests.alias("digests"), sketch(digests, width).alias("cells")
            ),
        ),
    )


def with_difference(
    df: DataFrame, output_col: str, old_col: str, new_col: str, width: int = WIDTH
) -> DataFrame:
    """Add a struct column with the difference between two :func:`with_fingerprint` columns.

    It holds the sorted ``removed`` and ``added`` digests, the number of ``cells`` used to decode
    them, and ``likeness``, the Jaccard similarity of the paragraph sets. Two texts with no
    paragraphs, including null texts, have likeness 1. The difference is always fully decoded.
    """
    old, new = F.col(old_col), F.col(new_col)

    def with_similarity(diff: Column) -> Column:
        old_count = (
            F.aggregate(old["cells"]["count"], F.lit(0), lambda acc, x: acc + x)
            / _NUM_PARTS
        )
        jaccard = F.try_divide(
            old_count - F.size(diff["removed"]), old_count + F.size(diff["added"])
        )
        return diff.withField("likeness", F.coalesce(jaccard, F.lit(1.0)))

    first_attempt = decode_difference(old["cells"], new["cells"], width)
    diff = _retry_with_larger_tables(
        first_attempt, old["digests"], new["digests"], width
    )
    return df.withColumn(output_col, let(diff, with_similarity))
