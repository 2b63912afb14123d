"""Streaming jobs for raw wearable records."""

from __future__ import annotations

import operator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from squadlake.domain.wearable import RECORD_KEY, TIME_FIELDS
from squadlake.functions import fields
from squadlake.operators.latest import merge_latest, latest_with_totals
from squadlake.sources.lake import Lake, Load
from squadlake.sources.merging import find_matching_rows, upsert
from squadlake.sources.tables import (
    PULL_ORDER_DDL,
    WEARABLE_RAW,
    Table,
    week_partition_expr,
)
from squadlake.streaming.batches import read_table_stream, store_new_batches

_KEY_DDL = "resource STRING, user_id STRING, record_id STRING"
CHANGES = Table(
    "wearable_changes",
    f"{_KEY_DDL}, payload STRING, score_state STRING",
    added="week BIGINT, version_hash BIGINT, digest BINARY",
    partition="week",
    sorted_by=RECORD_KEY,
    bloom_filtered="version_hash",
)
LATEST = Table(
    "wearable_latest",
    f"""{_KEY_DDL}, ingest_id BIGINT, payload STRING, etl_ingested_at TIMESTAMP,
    n_deliveries BIGINT""",
    key=RECORD_KEY,
    added=PULL_ORDER_DDL,
    partition=week_partition_expr("etl_ingested_at"),
    lookup=RECORD_KEY,
)


def to_versions(records_df: DataFrame) -> DataFrame:
    """Deduplicate records by key and payload, and convert them to the change table's schema."""
    time_fields = {name: TIME_FIELDS[name] for name in ("start", "created_at")}
    parsed_df = fields.with_fields(
        records_df.select(*RECORD_KEY, "payload").distinct(),
        "payload",
        score_state=fields.text("score_state"),
        **time_fields,
    )
    return CHANGES.conformed(
        parsed_df.withColumns(
            {
                "week": F.expr(
                    f"coalesce({week_partition_expr('coalesce(start, created_at)')}, 0)"
                ),
                "version_hash": F.xxhash64(*RECORD_KEY, "payload"),
                "digest": F.unhex(F.sha2("payload", 256)),
            }
        )
    )


def find_stored_versions(lake: Lake, versions_df: DataFrame) -> DataFrame:
    """Return change table rows that are candidate matches for the output of :func:`to_versions`."""
    return find_matching_rows(lake, CHANGES, versions_df, ["version_hash", "week"])


def stream_drop_repulls(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append each wearable record version to a change table once, however late duplicates arrive.

    A duplicate has the same event time as the original, so a batch is checked only against its own
    week partitions. Within those, Bloom filters let a small batch skip most files. Versions are
    compared by SHA-256 digest, so stored payloads are never re-read. Returns the change table.
    """
    lake = Lake(spark, data_dir, store_dir)

    def process_batch(load: Load, batch_df: DataFrame) -> None:
        versions_df = load.shared(to_versions(batch_df))
        existing_df = find_stored_versions(lake, versions_df)
        load.append(
            CHANGES, versions_df.join(existing_df, ["digest", *RECORD_KEY], "left_anti")
        )

    store_new_batches(
        lake,
        CHANGES.name,
        read_table_stream(lake, WEARABLE_RAW, files_per_batch),
        process_batch,
    )
    return lake.read(CHANGES).drop(*CHANGES.added_fields.names)


def stream_wearable_upsert(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert the latest version of each wearable record, along with its delivery count.

    An out-of-order row is counted but does not overwrite a newer one. Records are partitioned by
    the week of their latest delivery, and a batch reads and writes only the affected partitions.
    """
    lake = Lake(spark, data_dir, store_dir)

    def process_batch(load: Load, batch_df: DataFrame) -> None:
        records_df = WEARABLE_RAW.conformed(batch_df)
        updates_df = latest_with_totals(
            records_df, RECORD_KEY, n_deliveries=F.count("*")
        )
        existing_df = find_matching_rows(lake, LATEST, batch_df, RECORD_KEY)
        combiners = {"n_deliveries": operator.add}
        upsert(
            load, LATEST, merge_latest(existing_df, updates_df, RECORD_KEY, combiners)
        )

    store_new_batches(
        lake,
        LATEST.name,
        read_table_stream(lake, WEARABLE_RAW, files_per_batch),
        process_batch,
    )
    return lake.read(LATEST).drop("pull_order")
