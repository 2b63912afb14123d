"""Identity resolution jobs: the vendor id crosswalk, and profile groups, history and merges."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from squadlake.domain import crosswalk, identity, profiles, stats, strength
from squadlake.functions.times import timestamp_literal
from squadlake.plans.inputs import read_roster_entries, load_owners
from squadlake.sources.lake import Lake
from squadlake.sources.merging import upsert
from squadlake.sources.tables import (
    ACCOUNT_LINKS,
    ATHLETE_IDENTITY,
    PROFILES_RAW,
    STATS_RAW,
    STRENGTH_SETS,
    WEARABLE_RAW,
    Table,
)

EXTERNAL_IDS = Table(
    "athlete_external_ids",
    "internal_key STRING, source STRING, external_id STRING, n_holders BIGINT, is_owner BOOLEAN",
)
SHARED_IDS = Table(
    "shared_external_ids",
    "source STRING, external_id STRING, n_holders BIGINT, owner STRING",
)
IMPORT_PROBLEMS = Table(
    "crosswalk_import_problems",
    "strength_id BIGINT, field STRING, value STRING, problem STRING",
)


def crosswalk_import(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    run_time: datetime | None = None,
) -> DataFrame:
    """Upsert the roster sheets into the crosswalk, adding new athletes and filling missing values.

    Manually entered values are preserved. An id that is already assigned, or is a candidate for
    several athletes, is skipped so that the import never creates a duplicate mapping.
    ``crosswalk_import_problems`` lists the issues that need manual review. Returns the crosswalk
    with each row's ``action``: ``inserted``, ``filled`` or ``kept``.
    """
    lake = Lake(spark, data_dir, store_dir)
    existing_df = lake.read(ATHLETE_IDENTITY)
    links_df = lake.read(ACCOUNT_LINKS)
    with lake.load("crosswalk_import") as load:
        candidates_df = load.shared(
            crosswalk.evaluate_candidates(
                load.shared(read_roster_entries(lake)), links_df, existing_df
            )
        )
        updates_df = crosswalk.build_upsert_rows(
            candidates_df, load.name, timestamp_literal(run_time)
        )
        updates_df = upsert(load, ATHLETE_IDENTITY, updates_df)
        load.replace(IMPORT_PROBLEMS, crosswalk.find_import_problems(candidates_df))
    actions_df = (
        updates_df.select("internal_key")
        .join(
            existing_df.selectExpr("internal_key", "'filled' AS action"),
            "internal_key",
            "left",
        )
        .selectExpr("internal_key", "coalesce(action, 'inserted') AS action")
    )
    return (
        lake.read(ATHLETE_IDENTITY)
        .join(actions_df, "internal_key", "left")
        .selectExpr(
            *(
                "internal_key",
                "display_name",
                "strength_id",
                *crosswalk.CANDIDATE_ID_COLUMNS,
                "management_id",
            ),
            "coalesce(action, 'kept') AS action",
        )
    )


def athlete_external_ids(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Write the crosswalk in long format, with one row per athlete and vendor id.

    Ids mapped to more than one athlete are listed in ``shared_external_ids``.
    """
    lake = Lake(spark, data_dir, store_dir)
    with lake.load(EXTERNAL_IDS.name) as load:
        load.replace(
            EXTERNAL_IDS, identity.build_external_ids(lake.read(ATHLETE_IDENTITY))
        )
        shared_ids_df = load.written(EXTERNAL_IDS).filter("n_holders > 1 AND is_owner")
        load.replace(
            SHARED_IDS, shared_ids_df.withColumnRenamed("internal_key", "owner")
        )
    return lake.read(EXTERNAL_IDS)


def unmapped_vendor_ids(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return the vendor ids that appear in raw data but are missing from the crosswalk."""
    lake = Lake(spark, data_dir, store_dir)
    sessions_df = stats.with_stats_day(lake.read(STATS_RAW))
    sets_df = strength.typed_sets(lake.read(STRENGTH_SETS))
    return identity.find_unmapped_ids(
        sessions_df, sets_df, lake.read(WEARABLE_RAW), load_owners(lake)
    )


def identity_components(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Group crosswalk rows linked by shared vendor ids into one connected component per person."""
    return identity.cluster_identities(
        Lake(spark, data_dir, store_dir).read(ATHLETE_IDENTITY)
    )


def profile_group_members(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    tenant_id: str | None = None,
    group_id: str | None = None,
    profile_ids: Sequence[str] | None = None,
) -> DataFrame:
    """Return current group members, optionally filtered by tenant, group or profile ids."""
    profiles_df = Lake(spark, data_dir, store_dir).read(PROFILES_RAW)
    return profiles.group_members(profiles_df, tenant_id, group_id, profile_ids)


def profile_change_history(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Build an SCD Type 2 history from profile pulls, with a validity period for each version."""
    return profiles.change_history(Lake(spark, data_dir, store_dir).read(PROFILES_RAW))


def profile_merge_chains(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Resolve each profile's chain of pending merges to the surviving profile."""
    return profiles.merge_chains(Lake(spark, data_dir, store_dir).read(PROFILES_RAW))
