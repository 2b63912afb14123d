"""Detect the raw rows that have not been merged into a derived table yet.

Each derived table has a ledger with a checksum of the raw rows for each load time. Any load time
missing from the ledger counts as new regardless of its age, so late-arriving data cannot be skipped
as it could with a high-water mark. The checksums are aggregated from *tallies* (row counts and id
hash sums) computed once per delivered file and stored folder, so a nightly run reads only new data.
For a table without load times, the ledger lists the processed files instead.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from squadlake.operators.frames import union_by_name
from squadlake.operators.keys import KeySet
from squadlake.session import written_out
from squadlake.sources.lake import DELIVERY, Lake, Load
from squadlake.sources.merging import upsert
from squadlake.sources.tables import Table


def _sum_hashes(col_name: str) -> Column:
    return F.sum(F.xxhash64(col_name).cast("decimal(28, 0)"))


def table_checksum(*tables: DataFrame) -> int:
    """Return a checksum that changes when any row of ``tables`` is inserted, deleted or updated."""
    rows = union_by_name(
        table.select(F.to_json(F.struct("*")).alias("row")) for table in tables
    )
    return rows.agg(F.xxhash64(F.count("*"), _sum_hashes("row"))).first()[0]


def _file_metadata_columns() -> dict[str, Column]:
    fields = ("file_modification_time", "file_path", "file_size")
    return {field: F.col(f"_metadata.{field}") for field in fields}


def file_ledger_table(derived: Table) -> Table:
    """Define the ledger of delivered files already processed into a derived table."""
    metadata_ddl = (
        "file_modification_time TIMESTAMP, file_path STRING, file_size BIGINT"
    )
    return Table(f"{derived.name}_files", metadata_ddl)


def _list_delivered_files(lake: Lake, table: Table) -> DataFrame:
    files = lake.spark.read.format("binaryFile").load(lake.delivered_path(table))
    return files.select(
        *(column.alias(name) for name, column in _file_metadata_columns().items())
    )


def find_new_files(lake: Lake, table: Table, ledger: Table) -> KeySet:
    """Find delivered files that are new or changed relative to the ledger, without opening them."""
    current_files = _list_delivered_files(lake, table)
    return KeySet(
        current_files.join(lake.read(ledger), current_files.columns, "left_anti")
    )


def _read_with_file_metadata(lake: Lake, table: Table, files: KeySet) -> DataFrame:
    return files.keep(
        files.pinpoint(
            lake.delivered(table).withColumns(_file_metadata_columns()), "file_path"
        )
    )


def read_file_rows(lake: Lake, table: Table, files: KeySet) -> DataFrame:
    """Read files from :func:`find_new_files`, pruning the scan by modification time or path."""
    return _read_with_file_metadata(lake, table, files).drop(*_file_metadata_columns())


@dataclass(frozen=True)
class Increment:
    """Raw ``rows`` to merge into a derived table, or to fully rebuild it from if ``is_whole``."""

    rows: DataFrame
    is_whole: bool
    entries: DataFrame


class Backlog:
    """The raw rows not yet merged into a derived table, as of when the backlog is created.

    Only delivered files and stored folders that have no tally yet are scanned to find them. A file
    is identified by its path, size and modification time.
    """

    def __init__(self, lake: Lake, derived: Table, raw: Table) -> None:
        self._lake = lake
        self._raw = raw
        self._folders = lake.folders(raw)
        self._ledger = Table(
            f"{derived.name}_merged",
            "etl_ingested_at TIMESTAMP, checksum BIGINT",
            key=("etl_ingested_at",),
        )
        self._tally_table = Table(
            f"{derived.name}_tallies",
            f"""raw_folder STRING, {file_ledger_table(derived).ddl}, etl_ingested_at TIMESTAMP,
            n_rows BIGINT, id_total DECIMAL(38, 0)""",
        )
        self._tallies = written_out(self._present_tallies())

    def _present_tallies(self) -> DataFrame:
        lake = self._lake
        existing_tallies = self._lake.read(self._tally_table)
        metadata_cols = list(_file_metadata_columns())
        stored_folders = set(self._folders) - {DELIVERY}
        valid_tallies = [
            existing_tallies.filter(F.col("raw_folder").isin(stored_folders))
        ]
        new_rows = [
            lake.read_with_folders(
                self._raw,
                sorted(stored_folders - _collect_raw_folders(existing_tallies)),
            )
        ]
        if DELIVERY in self._folders:
            valid_tallies.append(
                existing_tallies.join(
                    _list_delivered_files(lake, self._raw), metadata_cols, "left_semi"
                )
            )
            new_files = find_new_files(lake, self._raw, self._tally_table)
            new_rows.append(
                _read_with_file_metadata(lake, self._raw, new_files).withColumn(
                    "folder", F.lit(DELIVERY)
                )
            )
        new_tallies = (
            union_by_name([*new_rows, self._tally_table.no_rows(lake.spark)])
            .groupBy(
                F.col("folder").alias("raw_folder"), *metadata_cols, "etl_ingested_at"
            )
            .agg(
                F.count("*").alias("n_rows"), _sum_hashes("ingest_id").alias("id_total")
            )
        )
        return union_by_name([*valid_tallies, new_tallies])

    def _rows_of(self, load_times: KeySet) -> DataFrame:
        matching_tallies = load_times.keep(self._tallies)
        folders = _collect_raw_folders(matching_tallies)
        dfs = [self._lake.read(self._raw, sorted(folders - {DELIVERY}))]
        if DELIVERY in folders:
            files = KeySet(
                matching_tallies.filter(F.col("raw_folder") == DELIVERY).select(
                    *_file_metadata_columns()
                )
            )
            dfs.append(read_file_rows(self._lake, self._raw, files))
        return load_times.keep(union_by_name(dfs))

    def next_increment(self, due: Column | None = None) -> Increment | None:
        """Return the unmerged rows whose load time satisfies ``due``, or ``None`` if none do.

        Only files containing such rows are read. In the rare case that rows were added to or
        deleted from an already merged load time, the increment is the entire raw table.
        """
        checksum = F.xxhash64(F.sum("n_rows"), F.sum("id_total")).alias("checksum")
        merged_checksums = self._lake.read(self._ledger).withColumnRenamed(
            "checksum", "merged"
        )
        mismatches = (
            self._tallies.groupBy("etl_ingested_at")
            .agg(checksum)
            .join(merged_checksums, "etl_ingested_at", "full")
            .filter("checksum IS DISTINCT FROM merged")
        )
        due_mismatches = mismatches if due is None else mismatches.filter(due)
        unmerged = KeySet(due_mismatches, self._ledger.key, amended=F.count("merged"))
        if unmerged.is_empty:
            return None
        if unmerged.totals["amended"]:
            return Increment(
                self._lake.read(self._raw, self._folders), True, mismatches
            )
        return Increment(self._rows_of(unmerged), False, unmerged.rows)

    def record(self, load: Load, increment: Increment) -> None:
        """Mark an increment as merged, as part of the same load that merges it."""
        upsert(load, self._ledger, increment.entries)
        load.replace(self._tally_table, self._tallies)


def _collect_raw_folders(tallies: DataFrame) -> set[str]:
    return {folder for (folder,) in tallies.select("raw_folder").distinct().collect()}
