"""Build the approved roster and filter the raw tables by it at read time.

These matching rules are more permissive than the ingestion allowlist: a stats row can match by
id or by jersey, and a zero-padded number matches its strength id.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from squadlake.domain.stats import with_payload_fields
from squadlake.functions.text import digits_as_number, has_text, lowered
from squadlake.functions.times import timestamp_literal
from squadlake.operators.latest import latest_per_key

MATCH_FLAGS = ("by_id", "by_payload", "by_jersey")


def build_roster_rows(entries: DataFrame, updated_at: datetime | None) -> DataFrame:
    """Build one roster row per athlete from the athlete's latest sheet entry."""
    return latest_per_key(entries, ["strength_id"], ["sheet_id", "row_no"]).select(
        "strength_id",
        "profile_id",
        F.expr(
            "nullif(btrim(last_name || ', ' || first_name, ', '), '') AS display_label"
        ),
        "jersey",
        timestamp_literal(updated_at).alias("updated_at"),
    )


def _add_match_flag(
    df: DataFrame, flag: str, join_key: Column, lookup_df: DataFrame
) -> DataFrame:
    distinct_keys = lookup_df.toDF("_known").filter(has_text("_known")).distinct()
    joined_df = df.join(distinct_keys, join_key == F.col("_known"), "left")
    return joined_df.selectExpr("* EXCEPT (_known)", f"_known IS NOT NULL AS {flag}")


def _match_stats_to_roster(
    stats: DataFrame, identity: DataFrame, roster: DataFrame, *payload_fields: str
) -> DataFrame:
    """Return the raw stats rows that match the roster by any of three rules, with a flag for each.

    ``by_id`` matches the athlete id column exactly, ``by_payload`` matches the payload's nested id
    case-insensitively, and ``by_jersey`` matches the jersey. Each is an equi-join against distinct
    keys, so no rows are duplicated. The requested ``payload_fields`` are also returned.
    """
    roster_ids = identity.join(roster, "strength_id", "left_semi")
    df = with_payload_fields(
        stats, "athlete_jersey", "nested_athlete_id", *payload_fields
    )
    df = _add_match_flag(
        df, "by_id", F.col("athlete_id"), roster_ids.select(F.trim("tracking_id"))
    )
    df = _add_match_flag(
        df,
        "by_payload",
        lowered("nested_athlete_id"),
        roster_ids.select(lowered("tracking_id")),
    )
    df = _add_match_flag(
        df, "by_jersey", lowered("athlete_jersey"), roster.select(lowered("jersey"))
    )
    return df.filter(" OR ".join(MATCH_FLAGS)).select(
        *stats.columns, *MATCH_FLAGS, *payload_fields
    )


def filter_stats_by_roster(
    stats: DataFrame, identity: DataFrame, roster: DataFrame
) -> DataFrame:
    """Filter raw stats to the roster, adding ``by_id``, ``by_payload`` and ``by_jersey`` flags.

    Rows are matched without their payloads, which are joined back once on the unique ``ingest_id``.
    """
    matched_df = _match_stats_to_roster(stats, identity, roster).select(
        "ingest_id", *MATCH_FLAGS
    )
    return stats.join(matched_df, "ingest_id")


def filter_sets_by_roster(sets: DataFrame, roster: DataFrame) -> DataFrame:
    """Return the raw sets whose athlete reference is all digits and parses to a roster id."""
    join_condition = digits_as_number("athlete_reference") == F.col("strength_id")
    return sets.join(roster.select("strength_id"), join_condition, "left_semi")


def join_profiles_to_roster(profiles: DataFrame, roster: DataFrame) -> DataFrame:
    """Join raw profiles to the roster on profile id, adding ``strength_id``. One row per match."""
    roster_ids = roster.filter(has_text("profile_id")).select(
        "strength_id", lowered("profile_id").alias("id")
    )
    return profiles.join(roster_ids, lowered("profile_id") == F.col("id")).select(
        "ingest_id",
        "strength_id",
        *(name for name in profiles.columns if name != "ingest_id"),
    )


def filter_wearable_by_roster(
    wearable: DataFrame, links: DataFrame, roster: DataFrame
) -> DataFrame:
    """Return the raw wearable rows of users whose ``state_label`` parses to a roster id."""
    roster_users = (
        links.filter(has_text("user_id"))
        .select("user_id", digits_as_number("state_label").alias("strength_id"))
        .join(roster, "strength_id", "left_semi")
    )
    return wearable.join(roster_users, "user_id").select(
        *wearable.columns, "strength_id"
    )


def get_latest_positions(
    stats: DataFrame, identity: DataFrame, roster: DataFrame, jersey_first: bool = False
) -> DataFrame:
    """Return the team, position and jersey from each rostered athlete's latest synced stats row.

    Rows with no athlete id are keyed by activity instead, so they deduplicate to one row per
    activity. With ``jersey_first``, team, jersey and position take precedence as the fallback key.
    """
    label_cols = ("team_name", "position_name", "athlete_jersey")
    activity_key = "nullif(trim(source_activity_id), '')"
    label_key = """IF(coalesce(team_name, athlete_jersey, position_name) IS NULL, NULL,
        array_join(array(team_name, athlete_jersey, position_name), chr(1), ''))"""
    key_exprs = (
        "athlete_id",
        "nullif(trim(nested_athlete_id), '')",
        "nullif(nullif(trim(flat_athlete_id), ''), '0')",
        *((label_key, activity_key) if jersey_first else (activity_key, label_key)),
        "activity_id",
    )
    keyed_df = _match_stats_to_roster(
        stats,
        identity,
        roster,
        *label_cols,
        "nested_athlete_id",
        "flat_athlete_id",
        "source_activity_id",
    ).withColumn("roster_key", F.expr(f"coalesce({', '.join(key_exprs)})"))
    latest_df = latest_per_key(
        keyed_df, ["roster_key"], ["synced_at", "activity_id", "ingest_id"]
    )
    return latest_df.selectExpr(
        "roster_key",
        "athlete_id",
        "athlete_key",
        *label_cols,
        "synced_at AS last_synced_at",
    )
