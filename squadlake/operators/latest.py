"""Deduplicate to one row per key. Each function reduces its input partitions before the shuffle."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Sorts raw rows from oldest to newest. Pulled rows sort by pull order, regardless of load time.
# Delivered rows have a null pull order and sort first, by load time and then by ingest id.
LOAD_ORDER = ("pull_order", "etl_ingested_at", "ingest_id")


def first_per_key(
    df: DataFrame, keys: Sequence[Column | str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row for each key, sorted by ``order_by``."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def latest_per_key(
    df: DataFrame, keys: Sequence[Column | str], order_by: Sequence[str] = LOAD_ORDER
) -> DataFrame:
    """Return the last row for each key, sorted by ``order_by``."""
    return first_per_key(df, keys, [F.desc(name) for name in order_by])


def get_current_rows(raw_df: DataFrame, natural_key: Sequence[str]) -> DataFrame:
    """Return the latest raw row for each natural key.

    Sorts by a hash of the key first, because the ids share long prefixes and are slow to compare.
    """
    return latest_per_key(raw_df, [F.xxhash64(*natural_key), *natural_key])


def latest_with_totals(
    df: DataFrame, keys: Sequence[str], **totals: Column
) -> DataFrame:
    """Return the latest raw row for each key, with aggregates over all of that key's rows."""
    payload = F.struct(*(name for name in df.columns if name not in keys))
    return (
        df.groupBy(*keys)
        .agg(
            F.max_by(payload, F.struct(*LOAD_ORDER)).alias("_newest"),
            *(expr.alias(name) for name, expr in totals.items()),
        )
        .select(*keys, "_newest.*", *totals)
    )


def merge_latest(
    existing_df: DataFrame,
    incoming_df: DataFrame,
    keys: Sequence[str],
    combiners: Mapping[str, Callable[[Column, Column], Column]],
) -> DataFrame:
    """Return the rows to upsert for the keys in ``incoming_df``.

    Both inputs must have one row per key. Values come from the newer row by :data:`LOAD_ORDER`,
    regardless of arrival order. Columns in ``combiners`` are combined from both sides instead.
    """
    value_cols = [name for name in incoming_df.columns if name not in keys]
    old, new = F.col("_old"), F.col("_new")
    old_order, new_order = (
        F.struct(*(side[name] for name in LOAD_ORDER)) for side in (old, new)
    )
    latest = F.when(old_order > new_order, old).otherwise(new)

    def merge_column(name: str) -> Column:
        if name not in combiners:
            return latest[name]
        return F.when(old.isNull(), new[name]).otherwise(
            combiners[name](old[name], new[name])
        )

    return (
        incoming_df.select(*keys, F.struct(*value_cols).alias("_new"))
        .join(
            existing_df.select(*keys, F.struct(*value_cols).alias("_old")),
            list(keys),
            "left",
        )
        .select(*keys, *(merge_column(name).alias(name) for name in value_cols))
    )
