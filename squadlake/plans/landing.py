"""Jobs that inspect landed API responses without loading them into the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from squadlake.domain import events, sightings, strength, tracking
from squadlake.functions.text import has_text
from squadlake.plans.rejects import build_rejects_table, get_fault_rejects
from squadlake.session import written_out
from squadlake.sources.lake import Lake
from squadlake.sources.responses import (
    LINEAGE_COLUMNS,
    select_responses,
    get_quarantined_responses,
    filter_valid_records,
)
from squadlake.sources.tables import API_RESPONSES, Table

QUARANTINE = Table(
    "response_quarantine", f"{API_RESPONSES.ddl}, reason STRING, bad_lines INT"
)
QUARANTINE_COUNTS = Table(
    "response_quarantine_counts", "resource STRING, reason STRING, count BIGINT"
)
EVENT_REJECTS = build_rejects_table("event_leaves")


def response_quarantine(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Quarantine every response that a load would fully or partially skip, including its body.

    The counts per resource and reason are stored in ``response_quarantine_counts``.
    """
    lake = Lake(spark, data_dir, store_dir)
    with lake.load(QUARANTINE.name) as load:
        load.replace(QUARANTINE, get_quarantined_responses(lake.read(API_RESPONSES)))
        load.replace(
            QUARANTINE_COUNTS,
            load.written(QUARANTINE).groupBy("resource", "reason").count(),
        )
    return lake.read(QUARANTINE).select(
        "response_id", "pull_id", "resource", "status", "reason", "bad_lines"
    )


def first_listed_activities(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    limit: int = 100,
) -> DataFrame:
    """Return the activities to export: the first ``limit`` of each pull, in the vendor's order.

    A ``limit`` of zero or less returns all activities.
    """
    activities = tracking.activities(
        Lake(spark, data_dir, store_dir).read(API_RESPONSES)
    )
    first_activities = tracking.limit_activities_per_pull(
        activities.filter(has_text("activity_id")), limit
    )
    return first_activities.select(
        "pull_id", "place", "activity_id", "activity_name", "day"
    )


def event_leaves_flatten(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Flatten events responses to one row per movement event, jump or not, at any nesting depth.

    Unreadable responses are written to ``event_leaves_rejects`` with the reason.
    """
    lake = Lake(spark, data_dir, store_dir)
    leaves = written_out(
        events.event_leaves(
            select_responses(lake.read(API_RESPONSES), "events"), with_faults=True
        )
    )
    lake.publish(EVENT_REJECTS, get_fault_rejects(leaves))
    return filter_valid_records(leaves).select(
        *LINEAGE_COLUMNS, "activity_id", "athlete_id", *events.LEAF_FIELDS, "is_jump"
    )


def pulled_tenants(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return the tenants listed in each pull, which are the ones its profile load processes."""
    return sightings.tenants(Lake(spark, data_dir, store_dir).read(API_RESPONSES))


def profiles_flatten(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Flatten profiles responses of any shape, without merging or allowlist filtering."""
    responses = Lake(spark, data_dir, store_dir).read(API_RESPONSES)
    profile_rows = sightings.sightings(select_responses(responses, "profiles"))
    return profile_rows.select(
        *LINEAGE_COLUMNS, "tenant_id", "shape", "profile_id", "group_id"
    )


def strength_catalog_scan(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Catalog the strength vendor's athletes, staff, exercises, and analysis and activity types."""
    return strength.build_catalog(Lake(spark, data_dir, store_dir).read(API_RESPONSES))
