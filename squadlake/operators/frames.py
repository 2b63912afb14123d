"""Putting frames together."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def union_by_name(frames: Iterable[DataFrame]) -> DataFrame:
    """All rows of all frames. Columns are aligned by name, and those a frame lacks are null."""
    return reduce(
        lambda top, rest: top.unionByName(rest, allowMissingColumns=True), frames
    )


def split_by_null(rows: DataFrame, name: str) -> tuple[DataFrame, DataFrame]:
    """The rows that have a value in a column, and those that have none."""
    return rows.filter(F.col(name).isNotNull()), rows.filter(F.col(name).isNull())


def with_group_totals(
    rows: DataFrame, keys: Sequence[str], **totals: Column
) -> DataFrame:
    """Put aggregates of each row's group beside it.

    A window would bring a whole group into one task. Here the aggregates are combined from
    partial results, and the join that hands them back is split where a group is hot.
    """
    groups = rows.groupBy(*keys).agg(
        *(total.alias(name) for name, total in totals.items())
    )
    groups = groups.withColumnsRenamed({key: f"_{key}" for key in keys})
    same_group = [F.col(key).eqNullSafe(F.col(f"_{key}")) for key in keys]
    return rows.join(groups, same_group).select(*rows.columns, *totals)


def left_join_lookup(
    rows: DataFrame, lookup: DataFrame, row_id: str, /, **keys: Column
) -> DataFrame:
    """Left-join a frame with one row per key. ``keys`` gives each key column's value for a row.

    Rows with a null key match nothing, and there may be very many. They are scattered by their
    ``row_id``, so that they do not all wait in one task.
    """
    found = {name: F.col(f"_{name}") for name in keys}
    lookup = lookup.withColumnsRenamed({name: f"_{name}" for name in keys})

    def salt(values: Iterable[Column], if_null: Column) -> Column:
        return F.when(reduce(or_, map(F.isnull, values)), if_null).otherwise(0)

    same_salt = salt(keys.values(), F.xxhash64(row_id)) == salt(
        found.values(), F.lit(1)
    )
    same_keys = [value == found[name] for name, value in keys.items()]
    return rows.join(lookup, [*same_keys, same_salt], "left").drop(
        *(f"_{name}" for name in keys)
    )
