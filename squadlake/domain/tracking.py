"""Parse activities, participants and per-athlete stats from the tracking vendor's responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from squadlake.domain.allowlist import Allowlist
from squadlake.functions import documents, fields
from squadlake.functions.text import ZERO_UUID, as_uuid, has_text
from squadlake.functions.times import from_epoch
from squadlake.sources.responses import (
    LINEAGE_COLUMNS,
    RESPONSE_ORDER,
    select_responses,
    parse_list_records,
)

# Vendor field names for the athlete ID and jersey, in order of precedence.
ATHLETE_ID_ALIASES = (
    "athlete_id",
    "participating_athlete.id",
    "participating_athlete_id",
)
JERSEY_ALIASES = (
    "athlete_jersey",
    "jersey",
    "jersey_number",
    "player_jersey",
    "athleteJersey",
)

STATS_ID_FIELDS = {
    "stated_id": fields.first_non_empty(
        fields.text, *ATHLETE_ID_ALIASES, skip_zero=True
    ),
    "athlete_jersey": fields.text("athlete_jersey"),
}


def activities(responses: DataFrame) -> DataFrame:
    """Return one row per listed activity record, with its ID, name and start date."""
    records = parse_list_records(select_responses(responses, "activities")).drop(
        "activity_id"
    )
    return fields.with_fields(
        records,
        "record",
        activity_id=fields.text("id"),
        activity_name=fields.text("name"),
        start_time=fields.number("start_time"),
    ).select(
        "pull_id",
        *RESPONSE_ORDER,
        "activity_id",
        "activity_name",
        F.to_date(from_epoch("start_time")).alias("day"),
    )


def limit_activities_per_pull(activity_records: DataFrame, limit: int) -> DataFrame:
    """Keep each pull's first ``limit`` activities in response order, or all if ``limit <= 0``."""
    row_number = F.row_number().over(
        Window.partitionBy("pull_id").orderBy(*RESPONSE_ORDER)
    )
    ranked = activity_records.withColumn("place", row_number)
    return ranked.filter(F.col("place") <= limit) if limit > 0 else ranked


def scoped_stats(
    records: DataFrame, allowlist: Allowlist | None, **more: fields.Field
) -> DataFrame:
    """Parse ``stated_id``, jersey and ``more`` fields from stats, then apply any allowlist."""
    records = fields.with_fields(records, "record", **STATS_ID_FIELDS, **more)
    return allowlist.keep_tracking(records) if allowlist else records


def scoped_participants(records: DataFrame, allowlist: Allowlist | None) -> DataFrame:
    """Parse ``stated_id`` and jersey from participant records, then apply any allowlist."""
    records = fields.with_fields(
        records,
        "record",
        stated_id=fields.text("id"),
        athlete_jersey=fields.first_non_blank(*JERSEY_ALIASES),
    )
    return allowlist.keep_tracking(records) if allowlist else records


def extract_activity_ids(responses: DataFrame, limit: int = 0) -> DataFrame:
    """Return ``pull_id`` and ``activity_id`` per activity record, optionally limited per pull."""
    activity_records = activities(responses).filter(has_text("activity_id"))
    return (
        limit_activities_per_pull(activity_records, limit)
        if limit > 0
        else activity_records
    ).select("pull_id", "activity_id")


def parse_stats_responses(
    responses: DataFrame, allowlist: Allowlist | None
) -> DataFrame:
    """Parse stats responses into records tagged with their activity ID, including fault rows."""
    return with_source_activity(
        scoped_stats(parse_list_records(responses, with_faults=True), allowlist)
    )


def listed_stats(
    responses: DataFrame, allowlist: Allowlist | None, max_activities: int = 0
) -> DataFrame:
    """Return stats records, including fault rows, for activities listed in the same pull."""
    activity_ids = extract_activity_ids(responses, max_activities).distinct()
    return parse_stats_responses(
        select_responses(responses, "stats", among=activity_ids), allowlist
    )


def with_source_activity(records: DataFrame) -> DataFrame:
    """Add the requested activity ID to each JSON record, since the vendor omits it."""
    enriched_record = documents.with_member(
        "record", "source_activity_id", "activity_id"
    )
    return records.withColumn("record", enriched_record)


def parse_stats_exports(
    export_records: DataFrame, allowlist: Allowlist | None
) -> DataFrame:
    """Parse stats records from export files, where each record includes its activity ID."""
    records = scoped_stats(export_records, allowlist)
    return fields.with_fields(
        records, "record", activity_id=fields.text("source_activity_id")
    )


def stage_stats(records: DataFrame, *extra_columns: str) -> DataFrame:
    """Map stats records, parsed with fault rows, to the raw table schema plus ``extra_columns``.

    Except on fault rows, ``activity_id`` is set to null if it is not a valid UUID.
    """
    athlete_id = as_uuid("stated_id")
    is_record = F.col("fault").isNull()
    activity_id = F.when(is_record, as_uuid("activity_id")).otherwise(
        F.col("activity_id")
    )
    return records.select(
        *LINEAGE_COLUMNS,
        *("page", "resource", "status", "fault", "faulty_body", *extra_columns),
        activity_id.alias("activity_id"),
        athlete_id.alias("athlete_id"),
        F.coalesce(athlete_id, F.lit(ZERO_UUID)).alias("athlete_key"),
        F.col("record").alias("stats_payload"),
        F.col("fetched_at").alias("synced_at"),
    )
