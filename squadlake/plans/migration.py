"""Schema migration for tables with a legacy layout."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from squadlake.functions.times import timestamp_literal
from squadlake.operators.frames import union_by_name
from squadlake.sources.lake import Lake
from squadlake.sources.tables import DELIVERED_TABLES


def migrate_table(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    table_name: str = "stats_raw",
    as_of: datetime | None = None,
) -> DataFrame:
    """Add the columns missing from a delivered table's legacy schema, and return the table.

    A previously keyed raw table gets a surrogate ``ingest_id`` and ``as_of`` as its ingestion time,
    after which it accepts duplicate natural keys. Any other missing column, such as a roster's
    jersey, is filled with nulls. Readers see the old files until the new ones are complete. The
    migration is idempotent: a table with no missing columns is left unchanged.
    """
    tables_by_name = {table.name: table for table in DELIVERED_TABLES}
    if table_name not in tables_by_name:
        raise ValueError(
            f"unknown table {table_name!r}; choose from {tuple(tables_by_name)}"
        )
    table = tables_by_name[table_name]
    lake = Lake(spark, data_dir, store_dir)
    missing_columns = lake.missing_columns(table)
    if missing_columns:
        # The rows come directly from a file scan, so the ids are deterministic across task retries.
        # Negative ids never collide with ids assigned by a load, and sort as older than them.
        defaults = {
            "ingest_id": -1 - F.monotonically_increasing_id(),
            "etl_ingested_at": timestamp_literal(as_of),
        }
        new_columns = {
            name: defaults[name] for name in missing_columns if name in defaults
        }
        if new_columns:
            target_table = table.loaded_rows()
            lake.publish(
                target_table,
                union_by_name(
                    [
                        lake.delivered(table).withColumns(new_columns),
                        lake.read(target_table),
                    ]
                ),
            )
        else:
            lake.publish(table, lake.read(table))
    return lake.read(table)
