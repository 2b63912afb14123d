"""Dashboard views over the raw tables. They are computed on read and are not materialized."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from squadlake.domain import cohort, stats, strength, wide
from squadlake.sources.lake import Lake
from squadlake.sources.responses import PAGED_RESOURCES
from squadlake.sources.tables import (
    ACCOUNT_LINKS,
    ATHLETE_IDENTITY,
    PROFILES_RAW,
    ROSTER,
    STATS_RAW,
    STRENGTH_SETS,
    WEARABLE_RAW,
    Table,
)


def _read_raw_table(lake: Lake, table: Table) -> DataFrame:
    return lake.read(table).drop("pull_order")


def stats_flat_view(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Flatten the common raw stats fields into typed columns. Invalid values become null."""
    return stats.flatten_stats(
        _read_raw_table(Lake(spark, data_dir, store_dir), STATS_RAW)
    )


def cohort_stats(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Filter the raw stats to the approved roster, matching on athlete ID or jersey."""
    lake = Lake(spark, data_dir, store_dir)
    lookup_dfs = map(lake.read, (ATHLETE_IDENTITY, ROSTER))
    return cohort.filter_stats_by_roster(_read_raw_table(lake, STATS_RAW), *lookup_dfs)


def cohort_sets(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Filter the raw strength sets to the approved roster."""
    lake = Lake(spark, data_dir, store_dir)
    return cohort.filter_sets_by_roster(
        _read_raw_table(lake, STRENGTH_SETS), lake.read(ROSTER)
    )


def cohort_profiles(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Join the raw profiles to the approved roster, repeating each per matching roster row."""
    lake = Lake(spark, data_dir, store_dir)
    return cohort.join_profiles_to_roster(
        _read_raw_table(lake, PROFILES_RAW), lake.read(ROSTER)
    )


def cohort_wearable(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Filter the raw wearable records to users linked to the approved roster.

    Also registers one temp view per resource: ``cohort_sleep``, ``cohort_workout`` and so on.
    """
    lake = Lake(spark, data_dir, store_dir)
    lookup_dfs = map(lake.read, (ACCOUNT_LINKS, ROSTER))
    cohort_df = cohort.filter_wearable_by_roster(
        _read_raw_table(lake, WEARABLE_RAW), *lookup_dfs
    )
    for resource in PAGED_RESOURCES:
        cohort_df.filter(F.col("resource") == resource).createOrReplaceTempView(
            f"cohort_{resource}"
        )
    return cohort_df


def roster_from_stats(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    jersey_first: bool = False,
) -> DataFrame:
    """Return each rostered athlete's latest team, position and jersey from the raw stats.

    Athletes without any ID collapse to one row per activity, unless ``jersey_first`` is set.
    """
    lake = Lake(spark, data_dir, store_dir)
    return cohort.get_latest_positions(
        *map(lake.read, (STATS_RAW, ATHLETE_IDENTITY, ROSTER)), jersey_first
    )


def _resolve_stats_identities(lake: Lake) -> DataFrame:
    stats_df = stats.with_stats_day(lake.read(STATS_RAW))
    return wide.with_person(stats_df, lake.read(ATHLETE_IDENTITY), lake.read(ROSTER))


def stats_identity_resolution(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Resolve each raw stats row to its crosswalk row, roster row and latest profile."""
    lake = Lake(spark, data_dir, store_dir)
    resolved_df = wide.with_profile(
        _resolve_stats_identities(lake), lake.read(PROFILES_RAW)
    )
    return resolved_df.select(
        "ingest_id", "matched_by", *wide.PERSON_COLUMNS, *wide.PROFILE_COLUMNS
    )


def stats_same_day_sets(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Join each raw stats row to the athlete's strength sets from the same day."""
    lake = Lake(spark, data_dir, store_dir)
    sets_df = strength.typed_sets(lake.read(STRENGTH_SETS))
    joined_df = wide.with_sets(
        _resolve_stats_identities(lake), sets_df, ["strength_id", "day"]
    )
    return joined_df.select(
        "ingest_id", "day", "strength_id", "n_sets", "set_references", "sets_json"
    )


def stats_same_day_sleep(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Join each raw stats row to the last ingested sleep record starting on the same UTC day."""
    lake = Lake(spark, data_dir, store_dir)
    joined_df = wide.with_sleep(
        _resolve_stats_identities(lake),
        lake.read(WEARABLE_RAW),
        ["wearable_user_id", "day"],
    )
    return joined_df.select(
        "ingest_id",
        "day",
        "wearable_user_id",
        "sleep_id",
        "sleep_payload",
        "sleep_ingested_at",
    )


def roster_only_rows(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return roster athletes with no jersey, joined to their profile, all sets and latest sleep."""
    lake = Lake(spark, data_dir, store_dir)
    source_tables = (
        ROSTER,
        ATHLETE_IDENTITY,
        PROFILES_RAW,
        STRENGTH_SETS,
        WEARABLE_RAW,
    )
    return wide.build_roster_only_rows(*map(lake.read, source_tables))


def wide_athlete_table(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Join raw stats to identity, profile, sets and sleep, and append athletes without a jersey.

    The result is also registered as the temp view ``wide_athlete_table``.
    """
    lake = Lake(spark, data_dir, store_dir)
    source_tables = (
        STATS_RAW,
        ATHLETE_IDENTITY,
        ROSTER,
        PROFILES_RAW,
        STRENGTH_SETS,
        WEARABLE_RAW,
    )
    wide_df = wide.build_wide_table(*map(lake.read, source_tables))
    wide_df.createOrReplaceTempView("wide_athlete_table")
    return wide_df
