"""Look up and update rows of a stored table, at a cost proportional to the affected folders.

Updates are copy-on-write, using an anti-join and a union: folders that contain an outdated row are
rewritten without it, together with the new rows. All other folders are neither read nor modified.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from squadlake.operators.keys import KeySet
from squadlake.session import written_out
from squadlake.sources.lake import DELIVERY, Lake, Load
from squadlake.sources.tables import Table

log = logging.getLogger(__name__)


class _KeyLookup:
    """A lookup of the table rows that match a row of ``wanted`` on the SQL expressions ``keys``."""

    def __init__(
        self, lake: Lake, table: Table, wanted: DataFrame, keys: Sequence[str]
    ) -> None:
        self._lake, self._table = lake, table
        self._terms = {f"_key{i}": F.expr(key) for i, key in enumerate(keys)}
        self._has_bloom_filter = keys[0] == table.bloom_filtered
        self._by_directory = bool(table.lookup) and set(table.lookup) <= set(keys)
        partition_hint = _lookup_hash(table) if self._by_directory else table.part()
        aggregates = {} if self._by_directory else {"parts": F.collect_set("_hint")}
        key_columns = (expr.alias(name) for name, expr in self._terms.items())
        self.keys = KeySet(
            wanted.select(*key_columns, partition_hint.alias("_hint")),
            list(self._terms),
            **aggregates,
        )

    def _parts(self) -> list[int]:
        if not self._by_directory:
            return self.keys.totals["parts"]
        index_df = self._lake.read(self._table.directory).withColumnRenamed(
            "lookup_hash", "_hint"
        )
        index_df = self.keys.pinpoint(index_df, "_hint").join(
            self.keys.rows, "_hint", "left_semi"
        )
        return [
            partition for (partition,) in index_df.select("home").distinct().collect()
        ]

    def found(self, folders: Sequence[str]) -> DataFrame:
        """Return the matching rows in the given folders, each with its ``folder``."""
        if self._table.partition and set(folders) - {DELIVERY}:
            suffixes = (DELIVERY, *(f"/part={part}" for part in self._parts()))
            folders = [folder for folder in folders if folder.endswith(suffixes)]
        df = self._lake.read_with_folders(self._table, folders).withColumns(self._terms)
        df = self.keys.pinpoint(df, "_key0") if self._has_bloom_filter else df
        return self.keys.keep(df).drop(*self._terms)

    def others(self, folders: Sequence[str]) -> DataFrame:
        """Return the unmatched rows in the given folders."""
        df = self._lake.read(self._table, folders).withColumns(self._terms)
        return df.join(self.keys.rows, list(self._terms), "left_anti").drop(
            *self._terms
        )


def _lookup_hash(table: Table) -> Column:
    return F.xxhash64(*map(F.expr, table.lookup))


def _build_partition_index(table: Table, rows: DataFrame) -> DataFrame:
    return (
        rows.select(_lookup_hash(table), table.part())
        .toDF("lookup_hash", "home")
        .distinct()
    )


def find_matching_rows(
    lake: Lake, table: Table, wanted: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the stored rows that match ``wanted`` on ``keys`` (non-null columns or SQL expressions).

    For a partitioned table, only partitions with matching rows are read, so ``keys`` must either
    include the table's ``lookup`` or determine its ``partition``.
    """
    if not (folders := lake.folders(table)):
        return table.no_rows(lake.spark)
    return _KeyLookup(lake, table, wanted, keys).found(folders).drop("folder")


def find_matching_rows_after_load(
    load: Load, table: Table, wanted: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Like :func:`find_matching_rows`, but on the post-commit state of a table ``load`` wrote."""
    folders = [
        name for name in load.folders(table) if table.delivered or name != DELIVERY
    ]
    return _KeyLookup(load.lake, table, wanted, keys).found(folders).drop("folder")


def overwrite_table(load: Load, table: Table, rows: DataFrame) -> None:
    """Overwrite a table with ``rows``, and rebuild its partition index if it has one."""
    load.replace(table, rows)
    if table.lookup:
        load.replace(
            table.directory, _build_partition_index(table, load.written(table))
        )


def replace_matching(
    load: Load,
    table: Table,
    rows: DataFrame,
    outdated_df: DataFrame,
    keys: Sequence[str],
) -> None:
    """Replace stored rows matching ``outdated_df`` with ``rows``; see :func:`find_matching_rows`."""
    if not (folders := load.lake.folders(table)):
        overwrite_table(load, table, rows)
        return
    lookup = _KeyLookup(load.lake, table, outdated_df, keys)
    if lookup.keys.is_empty:
        return
    # The first update rewrites a source table into the store, which also partitions it.
    affected_folders = [folder for folder in folders if folder == DELIVERY]
    if stored_folders := [folder for folder in folders if folder != DELIVERY]:
        matched_folders_df = lookup.found(stored_folders).select("folder").distinct()
        affected_folders += [folder for (folder,) in matched_folders_df.collect()]
    log.info(
        "%s: %d keys change, in %s", table.name, lookup.keys.count, affected_folders
    )
    rows = table.conformed(rows)
    load.append(
        table,
        lookup.others(affected_folders).unionByName(rows),
        in_place_of=affected_folders,
    )
    if table.lookup:
        unindexed_df = load.written(table) if DELIVERY in affected_folders else rows
        load.append(table.directory, _build_partition_index(table, unindexed_df))


def merge_matching(
    load: Load,
    table: Table,
    incoming_df: DataFrame,
    keys: Sequence[str],
    resolve: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Merge rows into a stored table with a single lookup, and return the matched stored rows.

    ``resolve`` receives those rows and selects their replacements from them and ``incoming_df``.
    """
    lookup = _KeyLookup(load.lake, table, incoming_df, keys)
    matched_df = written_out(lookup.found(load.lake.folders(table)))
    affected_folders = [
        folder for (folder,) in matched_df.select("folder").distinct().collect()
    ]
    merged_df = table.conformed(resolve(matched_df := matched_df.drop("folder")))
    load.append(
        table,
        lookup.others(affected_folders).unionByName(merged_df),
        in_place_of=affected_folders,
    )
    if table.lookup:
        load.append(table.directory, _build_partition_index(table, incoming_df))
    return matched_df


def upsert(
    load: Load, table: Table, rows: DataFrame, replacing: DataFrame | None = None
) -> DataFrame:
    """Insert or update rows by the table's key, and return the upserted rows.

    ``replacing`` holds the stored rows that ``rows`` supersede. Those whose key is absent from
    ``rows`` are deleted, and those that are unchanged cause no folder rewrite.
    """
    if not load.lake.folders(table):
        overwrite_table(load, table, rows)
        return load.written(table)
    key_columns = list(table.key)
    value_columns = [name for name in table.columns if name not in table.key]
    changes_df = table.conformed(rows).select(
        *key_columns, F.struct(*value_columns).alias("after")
    )
    if replacing is not None:
        before_df = replacing.select(
            *key_columns, F.struct(*value_columns).alias("before")
        )
        changes_df = changes_df.join(before_df, key_columns, "full").filter(
            "after IS DISTINCT FROM before"
        )
    changes_df = written_out(
        changes_df.selectExpr(*key_columns, "after.*", "after IS NULL AS _gone")
    )
    upserted_df = changes_df.filter("NOT _gone").drop("_gone")
    replace_matching(load, table, upserted_df, changes_df, key_columns)
    return upserted_df
