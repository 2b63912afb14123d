"""Change detection across repeated pulls of a record."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from squadlake.operators.latest import LOAD_ORDER

# Each slice of a key's rows spans at most 2**SLICE_BITS ingest ids or pull ids.
SLICE_BITS = 15


def _raw_slice() -> Column:
    ingest_slice = F.struct(
        "etl_ingested_at", F.shiftright("ingest_id", SLICE_BITS).alias("ids")
    )
    return F.struct(
        "pull_order.pull_date",
        F.shiftright("pull_order.pull_id", SLICE_BITS).alias("pulls"),
        F.when(F.col("pull_order").isNull(), ingest_slice).alias("delivered"),
    )


def with_versions(
    df: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str],
    order_by: Sequence[str] = LOAD_ORDER,
    slice_expr: Column | None = None,
) -> DataFrame:
    """Order each key's raw rows from oldest to newest and number the runs of equal ``value_cols``.

    Returns the key, ordering and value columns plus three more: ``version``, starting at 1;
    ``is_change``, true on a version's first row; and ``previous``, the preceding row as a struct.
    Comparisons are null-safe.

    To handle skew, a key's rows are never sorted in a single task. They are compared within slices
    covering one date and a bounded id range, and per-slice summaries carry state to the next slice.
    A custom ``order_by`` must be unique and needs a ``slice_expr`` that is non-decreasing in it.
    """
    slice_keys = [*keys, "_slice"]
    slice_window = Window.partitionBy(*slice_keys).orderBy(*order_by)
    key_window = Window.partitionBy(*keys).orderBy("_slice")
    current_row = F.struct(*order_by, *value_cols)

    def has_changed(row: Column, prev: Column) -> Column:
        return F.struct(*(row[c] for c in value_cols)) != F.struct(
            *(prev[c] for c in value_cols)
        )

    flagged_df = (
        df.select(*keys, *order_by, *value_cols)
        .withColumn("_slice", _raw_slice() if slice_expr is None else slice_expr)
        .withColumn("_before", F.lag(current_row).over(slice_window))
        .withColumn(
            "_change",
            F.col("_before").isNotNull() & has_changed(current_row, F.col("_before")),
        )
    )
    prev_slice_row = F.col("_carried")
    summary_df = (
        flagged_df.groupBy(*slice_keys)
        .agg(
            F.min(current_row).alias("_first"),
            F.max(current_row).alias("_last"),
            F.count_if("_change").alias("_changes"),
        )
        .withColumn("_carried", F.lag("_last").over(key_window))
        .withColumn(
            "_opens",
            prev_slice_row.isNull() | has_changed(F.col("_first"), prev_slice_row),
        )
        .select(
            *(F.col(name).alias(f"_of_{name}") for name in slice_keys),
            "_carried",
            "_opens",
            (
                F.expr("sum(_changes + int(_opens))").over(key_window)
                - F.col("_changes")
            ).alias("_first_version"),
        )
    )
    join_condition = [
        F.col(name).eqNullSafe(F.col(f"_of_{name}")) for name in slice_keys
    ]
    return (
        flagged_df.withColumn("_changes", F.count_if("_change").over(slice_window))
        .join(summary_df, join_condition)
        .selectExpr(
            *keys,
            *order_by,
            *value_cols,
            "_first_version + _changes AS version",
            "IF(_before IS NULL, _opens, _change) AS is_change",
            "coalesce(_before, _carried) AS previous",
        )
    )
