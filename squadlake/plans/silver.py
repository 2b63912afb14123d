"""Deduplicated silver tables, updated incrementally from the append-only raw tables."""

from __future__ import annotations

import operator
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from squadlake.domain import stats, strength, wearable
from squadlake.domain.identity import get_strength_owners, with_strength_owner
from squadlake.functions.times import as_utc
from squadlake.operators.keys import KeySet
from squadlake.operators.latest import merge_latest
from squadlake.plans.increments import Backlog, Increment
from squadlake.sources.lake import Lake, Load
from squadlake.sources.merging import find_matching_rows, overwrite_table, upsert
from squadlake.sources.tables import (
    ATHLETE_IDENTITY,
    PULL_ORDER_DDL,
    STATS_RAW,
    STRENGTH_SETS,
    WEARABLE_RAW,
    Table,
    week_partition_expr,
)

STATS_SILVER = Table(
    "stats_silver",
    """activity_id STRING, athlete_tag STRING, ingest_id BIGINT, athlete_id STRING,
    etl_ingested_at TIMESTAMP, day DATE, total_player_load DOUBLE, total_distance DOUBLE,
    n_versions BIGINT, first_ingested_at TIMESTAMP""",
    key=stats.STATS_KEY,
    added=PULL_ORDER_DDL,
    partition=week_partition_expr("day"),
    lookup=("activity_id",),
    sorted_by=stats.STATS_KEY,
)
SETS_SILVER = Table(
    "strength_sets_silver",
    """set_reference STRING, ingest_id BIGINT, recorded_at TIMESTAMP, day DATE, strength_id BIGINT,
    internal_key STRING, exercise STRING, bar_weight DOUBLE, rep_count INT, mean_velocity DOUBLE,
    peak_velocity DOUBLE, n_versions BIGINT""",
    key=("set_reference",),
    added=f"etl_ingested_at TIMESTAMP, {PULL_ORDER_DDL}",
    partition=week_partition_expr("day"),
    lookup=("set_reference",),
    sorted_by=("strength_id", "recorded_at"),
)
SET_OWNERS = Table(
    "strength_sets_silver_owners", "strength_id BIGINT, internal_key STRING"
)
WEARABLE_DAILY = Table(
    "wearable_daily",
    """user_id STRING, day DATE, sleep_hours DOUBLE, recovery_score DOUBLE,
    resting_heart_rate DOUBLE, hrv DOUBLE, day_strain DOUBLE, n_workouts BIGINT""",
    key=("user_id", "day"),
    partition=week_partition_expr("day"),
    sorted_by=("user_id", "day"),
)
WEARABLE_RECORDS = Table(
    "wearable_daily_records",
    """resource STRING, user_id STRING, record_id STRING, etl_ingested_at TIMESTAMP,
    ingest_id BIGINT, day DATE, start TIMESTAMP, end TIMESTAMP, nap BOOLEAN, recovery_score DOUBLE,
    resting_heart_rate DOUBLE, hrv DOUBLE, strain DOUBLE""",
    key=wearable.RECORD_KEY,
    added=PULL_ORDER_DDL,
    partition=week_partition_expr("day"),
    lookup=wearable.RECORD_KEY,
    sorted_by=("user_id", "day"),
)


def _merge_increment(
    load: Load,
    table: Table,
    increment: Increment,
    updates_df: DataFrame,
    combiners: Mapping[str, Callable],
) -> None:
    """Merge an increment's ``updates_df`` (one row per key) into a table with lookup columns."""
    if increment.is_whole:
        upsert(load, table, updates_df, replacing=load.lake.read(table))
    else:
        existing_df = find_matching_rows(load.lake, table, increment.rows, table.lookup)
        upsert(load, table, merge_latest(existing_df, updates_df, table.key, combiners))


def stats_silver_merge(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    cuts: Sequence[datetime] = (),
) -> DataFrame:
    """Merge unprocessed raw stats into a table with one row per activity and athlete.

    A long history can be split into several loads at the ingestion timestamps in ``cuts``, without
    affecting the result. An interrupted run resumes after its last committed load, and a rerun is
    a no-op. Raw files that were already merged are skipped, and only the weekly partitions that
    contain a load's activities are read and rewritten. Returns the merged table.
    """
    lake = Lake(spark, data_dir, store_dir)
    backlog = Backlog(lake, STATS_SILVER, STATS_RAW)
    combiners = {"n_versions": operator.add, "first_ingested_at": F.least}
    for batch_filter in (
        *(F.col("etl_ingested_at") < cutoff for cutoff in sorted(map(as_utc, cuts))),
        None,
    ):
        if (increment := backlog.next_increment(batch_filter)) is None:
            continue
        with lake.load(STATS_SILVER.name) as load:
            backlog.record(load, increment)
            _merge_increment(
                load,
                STATS_SILVER,
                increment,
                stats.build_silver_stats(increment.rows),
                combiners,
            )
    return lake.read(STATS_SILVER).drop("pull_order")


def _sync_set_owners(lake: Lake) -> None:
    """Store the ``strength_id`` to owner mapping, and update stored sets whose owner changed."""
    owners_df = get_strength_owners(lake.read(ATHLETE_IDENTITY))
    previous_df = lake.read(SET_OWNERS).withColumnRenamed("internal_key", "before")
    joined_df = owners_df.join(previous_df, "strength_id", "full")
    changed_keys = KeySet(
        joined_df.filter("internal_key IS DISTINCT FROM before").select("strength_id")
    )
    if changed_keys.is_empty:
        return
    with lake.load(SET_OWNERS.name) as load:
        load.replace(SET_OWNERS, owners_df)
        if lake.folders(SETS_SILVER):
            sets_df = changed_keys.keep(lake.read(SETS_SILVER)).drop("internal_key")
            upsert(load, SETS_SILVER, with_strength_owner(sets_df, owners_df))


def strength_sets_silver(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Upsert the latest version of each strength set, cleaned, with a parsed timestamp and owner.

    Only new raw files and loads are read, and only the weekly partitions that contain their sets
    are rewritten. A crosswalk change updates the affected athletes' sets from the silver table,
    without reading raw rows. With no new data and no crosswalk change, no load is committed.
    """
    lake = Lake(spark, data_dir, store_dir)
    _sync_set_owners(lake)
    backlog = Backlog(lake, SETS_SILVER, STRENGTH_SETS)
    if (increment := backlog.next_increment()) is not None:
        with lake.load(SETS_SILVER.name) as load:
            backlog.record(load, increment)
            updates_df = with_strength_owner(
                strength.build_silver_sets(increment.rows), lake.read(SET_OWNERS)
            )
            _merge_increment(
                load, SETS_SILVER, increment, updates_df, {"n_versions": operator.add}
            )
    return lake.read(SETS_SILVER).drop(*SETS_SILVER.added_fields.names)


def wearable_daily_metrics(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Upsert sleep, recovery and strain per wearable user and day, writing only changes.

    Only new raw rows are parsed. They are merged into a narrow table of current records, and only
    the affected days are recomputed, including the previous day of any record whose day changed.
    """
    lake = Lake(spark, data_dir, store_dir)
    backlog = Backlog(lake, WEARABLE_DAILY, WEARABLE_RAW)
    if (increment := backlog.next_increment()) is None:
        return lake.read(WEARABLE_DAILY)
    record_key = list(WEARABLE_RECORDS.key)
    daily_key = list(WEARABLE_DAILY.key)
    with lake.load(WEARABLE_DAILY.name) as load:
        backlog.record(load, increment)
        updates_df = wearable.build_daily_records(increment.rows)
        if increment.is_whole or not lake.folders(WEARABLE_RECORDS):
            overwrite_table(load, WEARABLE_RECORDS, updates_df)
            records_df, stale_df = load.written(WEARABLE_RECORDS), lake.read(
                WEARABLE_DAILY
            )
        else:
            existing_df = load.shared(
                find_matching_rows(lake, WEARABLE_RECORDS, increment.rows, record_key)
            )
            merged_df = upsert(
                load,
                WEARABLE_RECORDS,
                merge_latest(existing_df, updates_df, record_key, {}),
            )
            affected_df = merged_df.unionByName(existing_df).dropna(subset="day")
            unchanged_df = find_matching_rows(
                lake, WEARABLE_RECORDS, affected_df, daily_key
            ).join(merged_df, record_key, "left_anti")
            records_df = merged_df.unionByName(unchanged_df)
            stale_df = find_matching_rows(lake, WEARABLE_DAILY, affected_df, daily_key)
        upsert(
            load,
            WEARABLE_DAILY,
            wearable.aggregate_daily_metrics(records_df),
            replacing=stale_df,
        )
    return lake.read(WEARABLE_DAILY)
