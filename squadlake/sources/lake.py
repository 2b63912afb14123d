"""Read and write tables atomically, so an interrupted job leaves no partial writes visible.

A *load* writes each of its tables to a new folder, ``<store_dir>/<table>/load=<name>``, and then
creates the commit marker ``<store_dir>/_loads/<name>``. The marker lists the folders that make up
each of those tables after the commit, so they all change atomically, and reading a table is a plain
scan of its folders. No file is ever overwritten or deleted.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Collection, Iterator
from concurrent.futures import Executor, Future, ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from dataclasses import replace

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from squadlake import session
from squadlake.filesystem import StoragePath
from squadlake.functions.documents import to_json_line
from squadlake.operators.frames import union_by_name
from squadlake.sources.tables import Table

log = logging.getLogger(__name__)

# Sentinel in a table's folder list that represents its delivered source files.
DELIVERY = "delivery"

HISTORY = Table(
    "history", "load STRING, finished_at TIMESTAMP, table_name STRING, n_rows BIGINT"
)


class Lake:
    """The delivered source tables in ``data_dir``, overlaid with job output in ``store_dir``.

    Source files are read in place and never modified, so each ``store_dir`` acts as an
    independent copy of them. Only one job at a time may write a given table in a store.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, store_dir: str | None = None
    ) -> None:
        session.configure_session(spark)
        self.spark = spark
        self.data_dir = str(data_dir).rstrip("/")
        self.store_dir = (
            str(store_dir).rstrip("/")
            if store_dir
            else session.new_checkpoint_path(spark)
        )
        self._markers = self._at("_loads")

    def delivered_path(self, table: Table) -> str:
        """Return the path of a source table's file or folder."""
        return f"{self.data_dir}/{table.name}.parquet"

    def was_delivered(self, table: Table) -> bool:
        """Return whether the table exists in ``data_dir``."""
        return StoragePath(self.spark, self.delivered_path(table)).exists()

    def delivered(self, table: Table) -> DataFrame:
        """Read a source table from ``data_dir``, ignoring changes made by loads."""
        df = self.spark.read.schema(table.ddl).parquet(self.delivered_path(table))
        session.scale_shuffle_partitions(self.spark, session.input_bytes(df))
        return df

    def read(self, table: Table, folders: Collection[str] | None = None) -> DataFrame:
        """Read a snapshot of the table or some of its folders. Later loads do not affect it."""
        return self.read_with_folders(table, folders).drop("folder")

    def read_with_folders(
        self, table: Table, folders: Collection[str] | None = None
    ) -> DataFrame:
        """Return the rows of :meth:`read` with a ``folder`` column giving each row's location."""
        folders = self.folders(table) if folders is None else folders
        dfs = []
        if stored_folders := [folder for folder in folders if folder != DELIVERY]:
            folder_sql = "'load=' || load" + (
                " || '/part=' || part" if table.partition else ""
            )
            dfs = [
                self._scan(table, stored_folders).selectExpr(
                    *table.columns, f"{folder_sql} AS folder"
                )
            ]
        if DELIVERY in folders:
            null_columns = {
                field.name: F.lit(None).cast(field.dataType)
                for field in table.added_fields
            }
            dfs.append(
                self.delivered(table).withColumns(
                    null_columns | {"folder": F.lit(DELIVERY)}
                )
            )
        return union_by_name(
            dfs or [table.no_rows(self.spark).withColumn("folder", F.lit(""))]
        )

    def folders(self, table: Table) -> list[str]:
        """Return the names of the folders that make up the table, oldest first."""
        return [
            name
            for name in self._named(table.name)
            if table.delivered or name != DELIVERY
        ]

    def holds(self, table: Table) -> bool:
        """Return whether a committed load has written the table, even with zero rows."""
        return self._last_load(table.name) is not None

    def greatest_id(self, table: Table) -> int:
        """Return the maximum ``ingest_id`` of a raw table, with a minimum of 0.

        The latest load is scanned first. Its maximum is a lower bound that lets Spark skip the
        other files using their statistics.
        """
        max_id = 0
        folders = self.folders(replace(table, delivered=self.was_delivered(table)))
        for folder_batch in filter(None, (folders[-1:], folders[:-1])):
            newer_df = self.read(table, folder_batch).filter(
                F.col("ingest_id") > max_id
            )
            max_id = newer_df.agg(F.max("ingest_id")).first()[0] or max_id
        return max_id

    def missing_columns(self, table: Table) -> list[str]:
        """Return the columns missing from a table's source files, unless those were replaced."""
        if DELIVERY not in self.folders(table):
            return []
        actual_columns = self.spark.read.parquet(self.delivered_path(table)).columns
        return [
            name for name in self.delivered(table).columns if name not in actual_columns
        ]

    def has_load(self, label: str) -> bool:
        """Return whether a load with this label has been committed."""
        return any(name.split("_", 2)[-1] == label for name in self._markers.names())

    def history(self) -> DataFrame:
        """Return one row per committed load and table written, with the row count."""
        marker_paths = [
            f"{self.store_dir}/_loads/{name}" for name in self._markers.names()
        ]
        if not marker_paths:
            return HISTORY.no_rows(self.spark)
        tables_sql = "from_json(value, 'MAP<STRING, STRUCT<n: BIGINT>>')"
        return self.spark.read.text(marker_paths).selectExpr(
            "_metadata.file_name AS load",
            "_metadata.file_modification_time AS finished_at",
            f"explode(transform_values({tables_sql}, (_, table) -> table.n)) AS (table_name, n_rows)",
        )

    def unused_folders(self) -> list[str]:
        """Return replaced or uncommitted paths, which are safe to delete while no job is running."""
        unused_paths = []
        for table_name in self._at().names():
            active_folders = set(self._named(table_name))
            partially_used_loads = self._used_loads(table_name) - active_folders
            for load_folder in (
                name
                for name in self._at(table_name).names()
                if name.startswith("load=")
            ):
                partitions = (
                    part
                    for part in self._at(table_name, load_folder).names()
                    if part.startswith("part=")
                )
                candidates = (
                    [f"{load_folder}/{part}" for part in partitions]
                    if load_folder in partially_used_loads
                    else [load_folder]
                )
                unused_paths += [
                    f"{self.store_dir}/{table_name}/{name}"
                    for name in candidates
                    if name not in active_folders
                ]
        return unused_paths

    @contextmanager
    def load(self, label: str) -> Iterator[Load]:
        """Run the writes in a ``with`` block concurrently, and commit once all have finished."""
        load_name = (
            f"{len(self._markers.names()) + 1:09d}_{uuid.uuid4().hex[:12]}_{label}"
        )
        with ExitStack() as cleanup, ThreadPoolExecutor() as pool:
            load = Load(self, load_name, pool, cleanup)
            yield load
            marker = load.marker()
        staging_path = self._at("_drafts", load_name)
        staging_path.create(json.dumps(marker))
        staging_path.move_to(self._at("_loads", load_name))
        log.info("%s wrote %s to %s", label, load.row_counts(), self.store_dir)
        for table in load.tables:
            if table.for_other_tools:
                self._set_aside_unused(table)

    def publish(self, table: Table, rows: DataFrame) -> DataFrame:
        """Overwrite a table with ``rows``, and return them as read back from storage."""
        with self.load(table.name) as load:
            load.replace(table, rows)
        return load.written(table)

    def _at(self, *path_parts: str) -> StoragePath:
        return StoragePath(self.spark, "/".join((self.store_dir, *path_parts)))

    def _last_load(self, table_name: str) -> str | None:
        folders = (
            name
            for name in self._at(table_name).names()[::-1]
            if name.startswith("load=")
        )
        load_names = (folder.removeprefix("load=") for folder in folders)
        return next(
            (
                load_name
                for load_name in load_names
                if self._at("_loads", load_name).exists()
            ),
            None,
        )

    def _named(self, table_name: str) -> list[str]:
        if (load_name := self._last_load(table_name)) is None:
            return [DELIVERY]
        return json.loads(self._at("_loads", load_name).read())[table_name]["folders"]

    def _used_loads(self, table_name: str) -> set[str]:
        """Return the load folders with current rows, plus the latest, which locates the marker."""
        referenced_loads = {
            folder.partition("/")[0] for folder in self._named(table_name)
        }
        return referenced_loads | {f"load={self._last_load(table_name)}"}

    def _scan(self, table: Table, folders: Collection[str]) -> DataFrame:
        base_path = f"{self.store_dir}/{table.name}"
        partition_ddl = "load STRING, part BIGINT" if table.partition else "load STRING"
        return (
            self.spark.read.format(table.format)
            .schema(f"{table.stored_ddl}, {partition_ddl}")
            .options(basePath=base_path, **table.options, **table.read_options)
            .load([f"{base_path}/{folder}" for folder in folders])
        )

    def _set_aside_unused(self, table: Table) -> None:
        """Archive a table's unused load folders, for external tools that ignore commit markers."""
        active_loads = self._used_loads(table.name)
        for name in self._at(table.name).names():
            if name.startswith("load=") and name not in active_loads:
                self._at(table.name, name).move_to(
                    self._at("_replaced", table.name, name)
                )


class Load:
    """The writes of one load, at most one per table. Each starts immediately in the background."""

    def __init__(
        self, lake: Lake, name: str, pool: Executor, cleanup: ExitStack
    ) -> None:
        self.lake = lake
        self.name = name
        self.tables: list[Table] = []
        self._folder = f"load={name}"
        self._pool = pool
        self._cleanup = cleanup
        self._writes: dict[str, Future[dict]] = {}

    def __contains__(self, table: Table) -> bool:
        return table.name in self._writes

    def shared(self, rows: DataFrame) -> DataFrame:
        """Cache a DataFrame used by several writes until the load ends."""
        self._cleanup.callback(rows.unpersist)
        return rows.persist()

    def append(
        self, table: Table, rows: DataFrame, in_place_of: Collection[str] = ()
    ) -> None:
        """Append rows, optionally replacing some of the table's folders.

        Columns are matched by name; those missing from ``rows`` are filled with null.
        """
        if table in self:
            raise ValueError(f"this load has already written {table.name}")
        retained_folders = [
            name for name in self.lake._named(table.name) if name not in in_place_of
        ]
        write_fn = inheritable_thread_target(self.lake.spark)(self._write)
        self.tables.append(table)
        self._writes[table.name] = self._pool.submit(
            write_fn, table, table.conformed(rows), retained_folders
        )

    def replace(self, table: Table, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``."""
        self.append(table, rows, in_place_of={DELIVERY, *self.lake.folders(table)})

    def written(self, table: Table) -> DataFrame:
        """Wait for this load's write to a table, and read the written rows back from storage."""
        self._writes[table.name].result()
        return self.lake._scan(table, [self._folder]).select(table.columns)

    def folders(self, table: Table) -> list[str]:
        """Wait for this load's write to a table, and return the table's post-commit folders."""
        return self._writes[table.name].result()["folders"]

    def marker(self) -> dict[str, dict]:
        """Wait for all writes, and return each table's rows written (``n``) and ``folders``."""
        return {name: future.result() for name, future in self._writes.items()}

    def row_counts(self) -> dict[str, int]:
        """Wait for all writes, and return the number of rows written to each table."""
        return {name: entry["n"] for name, entry in self.marker().items()}

    def _write(
        self, table: Table, rows: DataFrame, retained_folders: list[str]
    ) -> dict:
        row_count = self._save(table, rows)
        new_folders = [self._folder] if row_count else []
        if table.partition and table.format == "parquet":
            names = self.lake._at(table.name, self._folder).names()
            new_folders = [
                f"{self._folder}/{name}" for name in names if name.startswith("part=")
            ]
        return {"n": row_count, "folders": retained_folders + new_folders}

    def _save(self, table: Table, rows: DataFrame) -> int:
        if table.verbatim:
            rows = rows.select(to_json_line(rows.columns, table.verbatim))
        if table.partition:
            rows = rows.withColumn("part", table.part())
            rows = rows.hint("rebalance", "part") if table.gathered else rows
        if sort_columns := ["part"] * bool(table.partition) + list(table.sorted_by):
            rows = rows.sortWithinPartitions(*sort_columns)
        observation = Observation()
        path_parts = (table.name, self._folder)
        writer = rows.observe(observation, F.count("*").alias("rows")).write.options(
            **table.write_options
        )
        writer = writer.partitionBy("part") if table.partition else writer
        writer = writer.format("text" if table.verbatim else table.format)
        writer.save("/".join((self.lake.store_dir, *path_parts)))
        if table.verbatim:
            self.lake._at(*path_parts).change_suffixes(".txt", f".{table.format}")
        metrics = session.observed(observation)
        return (
            metrics["rows"]
            if metrics
            else self.lake._scan(table, [self._folder]).count()
        )
