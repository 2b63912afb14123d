"""Parse and clean athlete rows from manually maintained roster sheets with JSON literal cells."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from squadlake.functions import fields
from squadlake.functions.text import (
    PLACEHOLDERS,
    find_uuid,
    stripped,
    without_placeholder,
)
from squadlake.operators.spreading import spread

# The first row is a header if all of these keywords appear somewhere in its cells.
HEADER_KEYWORDS = ("strength", "api")

# Keywords a header cell must contain to identify each column; later keyword sets are fallbacks.
COLUMN_KEYWORDS = {
    "last_name": [("last", "name")],
    "first_name": [("first", "name")],
    "strength_id": [("strength", "api"), ("strength",)],
    "profile_id": [("profile",)],
    "tracking_id": [("tracking", "athlete")],
    "jersey": [("tracking", "jersey")],
}

# Zero-based column positions for sheets without a header.
LEGACY_POSITIONS = {"last_name": 1, "first_name": 2, "strength_id": 3}


def _column_position_sql(keyword_sets: Sequence[Sequence[str]]) -> str:
    """Build SQL for the index of the first header cell matching a keyword set, or null."""
    predicates = (
        " AND ".join(f"contains(title, '{keyword}')" for keyword in keywords)
        for keywords in keyword_sets
    )
    positions = (
        f"nullif(array_position(transform(titles, title -> {p}), true), 0)"
        for p in predicates
    )
    return f"int(coalesce({', '.join(positions)})) - 1"


def _parse_headers(sheets_df: DataFrame) -> DataFrame:
    """Return one row per sheet that has a header, with the position of each column."""
    title_sql = fields.fields_sql(
        """concat('{"cell":', cell, '}')""", cell=fields.text("cell")
    )
    is_header = " AND ".join(
        f"contains(array_join(titles, ' '), '{keyword}')" for keyword in HEADER_KEYWORDS
    )
    return (
        sheets_df.filter("row_no = 0")
        .selectExpr(
            "sheet_id",
            f"explode(array(transform(cells, cell -> lower({title_sql}.cell)))) titles",
        )
        .filter(is_header)
        .selectExpr(
            "sheet_id",
            "'header' AS layout",
            *(
                f"{_column_position_sql(keyword_sets)} AS {name}_at"
                for name, keyword_sets in COLUMN_KEYWORDS.items()
            ),
        )
    )


def _row_to_json() -> Column:
    """Convert a sheet row to a JSON object keyed by column name."""
    members = []
    for name in COLUMN_KEYWORDS:
        position_sql = (
            f"IF(layout = 'header', {name}_at, {LEGACY_POSITIONS.get(name, 'NULL')})"
        )
        cell_sql = f"get(cells, {position_sql})"
        literal_sql = f"IF(json_array_length(concat('[', {cell_sql}, ']')) = 1, {cell_sql}, 'null')"
        members.append(f"""concat('"{name}":', {literal_sql})""")
    return F.expr(f"concat('{{', concat_ws(',', {', '.join(members)}), '}}')")


def _validate_rows(sheets_df: DataFrame) -> DataFrame:
    """Return every data row with typed cells and its rejection reason, if any, in ``problem``."""
    rows_df = spread(sheets_df, "sheet_id", "row_no").join(
        _parse_headers(sheets_df), "sheet_id", "left"
    )
    typed_df = fields.with_fields(
        rows_df.filter("layout IS NULL OR row_no <> 0"),
        _row_to_json(),
        **{
            name: fields.text(name) for name in COLUMN_KEYWORDS if name != "strength_id"
        },
        strength_id=fields.integer("strength_id"),
        tick_box=fields.boolean("strength_id"),
        has_id=fields.is_not_null("strength_id"),
    )
    rejection_reason_sql = """CASE
        WHEN layout = 'header' AND (last_name_at IS NULL OR first_name_at IS NULL)
            THEN 'sheet lacks a name column'
        WHEN NOT has_id THEN 'no strength id'
        WHEN strength_id IS NULL OR tick_box IS NOT NULL THEN 'strength id is no integer'
    END"""
    return typed_df.withColumn("problem", F.expr(rejection_reason_sql))


def get_rejected_rows(sheets_df: DataFrame) -> DataFrame:
    """Return the non-empty data rows that fail validation, each with its ``problem``."""
    non_empty_df = _validate_rows(sheets_df).filter(
        "exists(cells, cell -> cell IS NOT NULL)"
    )
    return non_empty_df.filter("problem IS NOT NULL").selectExpr(
        "sheet_id",
        "row_no",
        "problem",
        "last_name",
        "first_name",
        "concat('[', array_join(cells, ',', 'null'), ']') AS cells_json",
    )


def parse_sheet_entries(
    sheets_df: DataFrame, placeholders: Sequence[str] = PLACEHOLDERS
) -> DataFrame:
    """Return one entry per row with a valid strength id. Each sheet's row 0 determines its layout.

    A sheet whose header lacks a name column has no entries.
    """
    return (
        _validate_rows(sheets_df)
        .filter("problem IS NULL")
        .select(
            "sheet_id",
            "row_no",
            F.expr("coalesce(layout, 'legacy') AS layout"),
            "strength_id",
            F.coalesce(stripped("last_name"), F.lit("")).alias("last_name"),
            F.coalesce(stripped("first_name"), F.lit("")).alias("first_name"),
            find_uuid("profile_id").alias("profile_id"),
            find_uuid("tracking_id").alias("tracking_id"),
            without_placeholder("jersey", placeholders).alias("jersey"),
        )
    )


def get_roster_entries(roster_df: DataFrame) -> DataFrame:
    """Convert synced roster rows to entries, cleaned like sheet cells, with null tracking ids."""
    return roster_df.select(
        "strength_id",
        find_uuid("profile_id").alias("profile_id"),
        F.lit(None).cast("string").alias("tracking_id"),
        without_placeholder("jersey").alias("jersey"),
    )
