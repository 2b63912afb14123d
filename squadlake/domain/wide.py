"""Denormalized dashboard table: sessions enriched with identity, profile, strength and sleep data.

Every lookup is reduced to one row per join key and left equi-joined, so the stats row count never
changes. Rows with a null join key are distributed across partitions to avoid skew.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from squadlake.domain.profiles import latest_profiles
from squadlake.domain.stats import with_stats_day
from squadlake.domain.strength import typed_sets
from squadlake.functions import fields
from squadlake.functions.documents import JSON_WRITE_OPTIONS
from squadlake.functions.text import has_text, lowered
from squadlake.operators.frames import union_by_name, left_join_lookup
from squadlake.operators.latest import LOAD_ORDER, latest_per_key

PERSON_COLUMNS = (
    "identity_id",
    "internal_key",
    "display_name",
    "strength_id",
    "profile_id",
    "wearable_user_id",
    "roster_label",
    "roster_jersey",
)
PROFILE_COLUMNS = (
    "given_name",
    "family_name",
    "email",
    "date_of_birth",
    "profile_ingested_at",
)
DETAIL_COLUMNS = (
    *PERSON_COLUMNS,
    *PROFILE_COLUMNS,
    "set_references",
    "sets_json",
    "sleep_payload",
    "sleep_ingested_at",
)
SESSION_COLUMNS = (
    "ingest_id",
    "etl_ingested_at",
    "activity_id",
    "athlete_id",
    "stats_date",
    "start_time",
    "total_player_load",
    "total_distance",
    "field_time",
    "athlete_jersey",
    "day",
)
SET_DETAIL_COLUMNS = (
    "set_reference",
    "recorded",
    "exercise_name",
    "mean_power",
    "peak_velocity",
    "etl_ingested_at",
)

_IDENTITY_STRUCT = """struct(internal_key, identity_id, display_name, strength_id, profile_id,
    wearable_user_id) AS identity"""
_ROSTER_ROW_STRUCT = (
    "struct(strength_id, profile_id, display_label, jersey) AS roster_row"
)
_PERSON_EXPRS = (
    "identity.identity_id",
    "identity.internal_key",
    "identity.display_name",
    "coalesce(identity.strength_id, roster_row.strength_id) AS strength_id",
    "coalesce(identity.profile_id, roster_row.profile_id) AS profile_id",
    "identity.wearable_user_id",
    "roster_row.display_label AS roster_label",
    "roster_row.jersey AS roster_jersey",
)


def _join_lookup(
    df: DataFrame, lookup: DataFrame, *key_names: str, **key_exprs: Column
) -> DataFrame:
    row_id = "ingest_id" if "ingest_id" in df.columns else "strength_id"
    return left_join_lookup(
        df, lookup, row_id, **{name: F.col(name) for name in key_names}, **key_exprs
    )


def with_person(df: DataFrame, identity: DataFrame, roster: DataFrame) -> DataFrame:
    """Add ``matched_by`` and :data:`PERSON_COLUMNS` to rows with athlete ID and jersey columns.

    The crosswalk is matched on exact athlete ID, falling back to jersey via the roster. The roster
    row comes from the crosswalk match, falling back to jersey. Ties go to the smallest key.
    """
    crosswalk = identity.selectExpr(
        "strength_id", "trim(tracking_id) AS athlete_id", _IDENTITY_STRUCT
    )
    roster_rows = roster.selectExpr(
        "strength_id", "lower(trim(jersey)) AS _jersey", _ROSTER_ROW_STRUCT
    )
    best_match = F.expr("min_by(struct(identity, roster_row), identity.internal_key)")
    id_lookup = (
        crosswalk.filter(has_text("athlete_id"))
        .join(roster_rows, "strength_id", "left")
        .groupBy("athlete_id")
        .agg(best_match.alias("by_id"))
    )
    strength_id_lookup = crosswalk.groupBy("strength_id").agg(
        F.min("identity").alias("identity")
    )
    jersey_lookup = (
        roster_rows.filter(has_text("_jersey"))
        .join(strength_id_lookup, "strength_id", "left")
        .groupBy("_jersey")
        .agg(best_match.alias("by_jersey"), F.min("roster_row").alias("wearer"))
    )
    joined_by_id = _join_lookup(df, id_lookup, "athlete_id")
    return (
        _join_lookup(joined_by_id, jersey_lookup, _jersey=lowered("athlete_jersey"))
        .selectExpr(
            *df.columns,
            "CASE WHEN by_id IS NOT NULL THEN 'id' WHEN by_jersey IS NOT NULL THEN 'jersey' END"
            " AS matched_by",
            "coalesce(by_id, by_jersey).identity AS identity",
            "coalesce(coalesce(by_id, by_jersey).roster_row, wearer) AS roster_row",
        )
        .selectExpr(*df.columns, "matched_by", *_PERSON_EXPRS)
    )


def with_profile(df: DataFrame, profiles: DataFrame) -> DataFrame:
    """Add :data:`PROFILE_COLUMNS` from the latest version of each profile across all tenants."""
    latest = latest_profiles(profiles).selectExpr(
        "profile_id", *PROFILE_COLUMNS[:-1], "etl_ingested_at AS profile_ingested_at"
    )
    return _join_lookup(df, latest, profile_id=lowered("profile_id"))


def with_sets(df: DataFrame, sets: DataFrame, join_keys: Sequence[str]) -> DataFrame:
    """Add ``n_sets``, ``set_references`` and ``sets_json`` from raw sets matching ``join_keys``.

    ``sets`` must have the :func:`typed_sets` columns. Sets are listed latest ingested first and
    are not deduplicated across pulls. Both string columns are null if no set matches.
    """
    sortable_set = F.struct(*LOAD_ORDER, F.struct(*SET_DETAIL_COLUMNS).alias("set"))
    sets_by_key = (
        sets.dropna(subset=list(join_keys))
        .groupBy(*join_keys)
        .agg(F.sort_array(F.collect_list(sortable_set), asc=False)["set"].alias("sets"))
        .select(
            *join_keys,
            F.expr("bigint(size(sets)) AS n_sets"),
            F.array_join("sets.set_reference", ",").alias("set_references"),
            F.to_json("sets", JSON_WRITE_OPTIONS).alias("sets_json"),
        )
    )
    return _join_lookup(df, sets_by_key, *join_keys).fillna(0, ["n_sets"])


def with_sleep(
    df: DataFrame, wearable: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Add the latest ingested sleep matching ``join_keys``. A sleep's ``day`` is its start date."""
    sleeps = wearable.filter((F.col("resource") == "sleep") & has_text("user_id"))
    sleeps = sleeps.withColumnRenamed("user_id", "wearable_user_id")
    if "day" in join_keys:
        sleeps = fields.with_fields(sleeps, "payload", start=fields.timestamp("start"))
        sleeps = sleeps.withColumn("day", F.to_date("start"))
    latest = latest_per_key(sleeps, join_keys).selectExpr(
        *join_keys,
        "record_id AS sleep_id",
        "payload AS sleep_payload",
        "etl_ingested_at AS sleep_ingested_at",
    )
    return _join_lookup(df, latest, *join_keys)


def build_roster_only_rows(
    roster: DataFrame,
    identity: DataFrame,
    profiles: DataFrame,
    sets: DataFrame,
    wearable: DataFrame,
) -> DataFrame:
    """Build rows for roster athletes without a jersey, with all their sets and latest sleep.

    Each athlete gets one row per matching crosswalk row, or a single row if none match.
    """
    athletes = roster.filter("coalesce(trim(jersey), '') = ''").selectExpr(
        "strength_id", _ROSTER_ROW_STRUCT
    )
    df = athletes.join(
        identity.selectExpr("strength_id", _IDENTITY_STRUCT), "strength_id", "left"
    )
    athlete_sets = typed_sets(sets).join(athletes, "strength_id", "left_semi")
    df = with_sleep(
        with_profile(df.selectExpr(*_PERSON_EXPRS), profiles),
        wearable,
        ["wearable_user_id"],
    )
    return with_sets(df, athlete_sets, ["strength_id"]).selectExpr(
        "concat('roster:', strength_id, ':', coalesce(internal_key, '')) AS row_key",
        *DETAIL_COLUMNS,
    )


def build_wide_table(
    stats: DataFrame,
    identity: DataFrame,
    roster: DataFrame,
    profiles: DataFrame,
    sets: DataFrame,
    wearable: DataFrame,
) -> DataFrame:
    """Build exactly one row per raw stats row, unioned with :func:`build_roster_only_rows`.

    The lookup joins run on a narrow projection. Stats payloads are joined back last, on the unique
    ``ingest_id``, so they are shuffled at most once.
    """
    df = with_stats_day(stats, "total_player_load", "total_distance", "field_time")
    df = with_profile(
        with_person(df.select(*SESSION_COLUMNS), identity, roster), profiles
    )
    df = with_sleep(df, wearable, ["wearable_user_id", "day"])
    df = with_sets(df, typed_sets(sets), ["strength_id", "day"])
    sessions = df.join(
        stats.select("ingest_id", "stats_payload"), "ingest_id"
    ).selectExpr(
        "concat('stats:', ingest_id) AS row_key",
        *SESSION_COLUMNS,
        *DETAIL_COLUMNS,
        "stats_payload",
    )
    return union_by_name(
        [sessions, build_roster_only_rows(roster, identity, profiles, sets, wearable)]
    )
