"""Split JSON files of any size and layout into single-record segments, with many tasks per file.

A file is read as *chunks* delimited by closing braces, so Spark may split it anywhere. Whether a
brace ends a record depends on all preceding text: it must be outside a string literal and at the
nesting depth of the array's elements. Both conditions come from running sums, of quotes and of
brackets. These are computed within each split, and only the split totals are combined per file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from squadlake.operators.keys import KeySet
from squadlake.session import written_out

_SPLIT_KEYS = ["file", "split"]
_POSITION_EXPR = "struct(split, piece)"


def _depth_change_sql(brackets_expr: str) -> str:
    return rf"2 * regexp_count({brackets_expr}, r'[\[{{]') - length({brackets_expr})"


def _read_chunks(spark: SparkSession, path: str) -> DataFrame:
    """Read all files into chunks in a single scan. A chunk changes the nesting depth by
    ``outside`` if it starts outside a string literal, and by ``inside`` otherwise."""
    delimiters_sql = r"""regexp_replace(value, r'(?s)\\.?|[^\\"\[\]{]++', '') || '}'"""
    unquoted_sql = r"""regexp_replace(marks, r'"[^"]*+"?', '')"""
    return written_out(
        spark.read.text(path, lineSep="}", recursiveFileLookup=True)
        .selectExpr(
            "_metadata.file_path AS file",
            "_metadata.file_modification_time AS modified",
            "_metadata.file_block_start AS split",
            "monotonically_increasing_id() AS piece",
            "value AS text",
            f"{delimiters_sql} AS marks",
        )
        .selectExpr("*", """replace(marks, '"', '') AS brackets""")
        .selectExpr(
            "* EXCEPT (marks, brackets)",
            r"text RLIKE r'^\s*\[' AS opens_array",
            r"text RLIKE r'^[\r\n]' AS opens_line",
            "length(marks) - length(brackets) AS quotes",
            f"{_depth_change_sql(unquoted_sql)} AS outside",
            f"{_depth_change_sql('brackets')} - outside AS inside",
        )
    )


def _add_preceding_sum(
    chunks_df: DataFrame, output_col: str, value: Column
) -> DataFrame:
    """Add a column with the sum of ``value`` over all preceding chunks of the same file."""
    chunks_df = chunks_df.withColumn("_value", value.cast("long"))
    split_totals_df = chunks_df.groupBy(*_SPLIT_KEYS).agg(
        F.sum("_value").alias("_value")
    )
    file_running_sum = F.sum("_value").over(Window.partitionBy("file").orderBy("split"))
    split_offsets = KeySet(
        split_totals_df.select(
            *_SPLIT_KEYS, (file_running_sum - F.col("_value")).alias("_start")
        )
    )
    split_running_sum = F.sum("_value").over(
        Window.partitionBy(*_SPLIT_KEYS).orderBy("piece")
    )
    preceding_sum = F.col("_start") + split_running_sum - F.col("_value")
    return (
        chunks_df.join(split_offsets.rows, _SPLIT_KEYS)
        .withColumn(output_col, preceding_sum)
        .drop("_start", "_value")
    )


def read_json_segments(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``text`` of each ``file`` under a path as numbered ``segment`` rows.

    If ``is_array`` is true, each segment is a small standalone array that ends with the next
    object or holds the file's tail. All segments are valid JSON if and only if the file is. Other
    files are split at line boundaries. For an array with unbalanced quotes or brackets, only the
    last chunk is returned, as an invalid segment, so no task collects the rest of a malformed file.
    """
    chunks_df = _read_chunks(spark, path)
    files_df = chunks_df.groupBy("file").agg(
        F.expr(f"min_by(opens_array, {_POSITION_EXPR}) AS is_array"),
        F.expr(f"max({_POSITION_EXPR}) AS last"),
    )
    chunks_df = chunks_df.join(KeySet(files_df).rows, "file").selectExpr(
        "*", f"{_POSITION_EXPR} = last AS is_last"
    )
    chunks_df = _add_preceding_sum(
        chunks_df, "quotes_before", F.col("quotes")
    ).selectExpr(
        "*",
        "IF(quotes_before % 2 = 0, outside, inside) AS change",
        "(quotes_before + quotes) % 2 = 0 AS ends_outside",
    )
    chunks_df = _add_preceding_sum(chunks_df, "depth", F.col("change"))
    # A balanced file ends at depth -1: its last chunk counts a closing brace that is not there.
    is_malformed = "is_array AND is_last AND NOT (ends_outside AND depth + change = -1)"
    malformed_files = KeySet(
        chunks_df.filter(is_malformed).selectExpr("file", "true AS broken")
    )
    is_boundary = F.expr(
        "IF(is_array, ends_outside AND depth + change = 1, opens_line)"
    )
    closing_brace_sql = r"IF(is_last AND (is_array OR text RLIKE r'\s\z'), '', '}')"
    return (
        _add_preceding_sum(chunks_df, "cuts", is_boundary)
        .join(malformed_files.rows, "file", "left")
        .filter("broken IS NULL OR is_last")
        .withColumn("segment", F.expr("cuts + int(opens_line AND NOT is_array)"))
        .groupBy("file", "segment", "modified", "is_array", "broken")
        .agg(
            F.expr(
                f"sort_array(collect_list(struct({_POSITION_EXPR}, text || {closing_brace_sql} AS text))) AS parts"
            ),
            F.bool_or("is_last").alias("is_tail"),
        )
        .selectExpr(
            *("file", "segment", "modified", "is_array"),
            """concat(
                CASE WHEN broken THEN '...' WHEN is_array AND segment > 0 THEN '[[]' ELSE '' END,
                array_join(parts.text, ''),
                IF(is_array AND NOT is_tail, ']', '')) AS text""",
        )
    )
