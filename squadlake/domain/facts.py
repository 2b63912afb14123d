"""Record-level fact tables behind the dashboard marts: latest records with athlete and day."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from squadlake.domain import jumps, stats, strength, wearable
from squadlake.domain.daily import ATHLETE_DAY_KEY
from squadlake.domain.identity import OwnerResolver
from squadlake.functions.numbers import finite_or_null
from squadlake.functions.text import lowered
from squadlake.functions.times import MICROS_PER_HOUR
from squadlake.operators.frames import union_by_name
from squadlake.operators.latest import LOAD_ORDER

# Contribution sources. A contribution is keyed by source and ``unit``, the record's natural key.
SESSIONS = "sessions"
JUMPS = "jumps"
SETS = "sets"
SLEEPS = "sleeps"
_JUMP_UNIT_KEY = ("activity_id", "athlete_id")


def build_session_facts(stats_raw: DataFrame, resolver: OwnerResolver) -> DataFrame:
    """Return the latest version of each stats row with its activity name."""
    measures = ("total_player_load", "total_distance", "field_time")
    return resolver.of_stats(
        stats.get_latest_stats(stats_raw, "activity_name", *measures)
    ).select("ingest_id", *ATHLETE_DAY_KEY, "activity_id", "activity_name", *measures)


def build_set_facts(sets: DataFrame, resolver: OwnerResolver) -> DataFrame:
    """Return the latest version of each strength set with its exercise name."""
    return resolver.of_strength(strength.get_latest_sets(sets)).select(
        *("ingest_id", *ATHLETE_DAY_KEY, "set_reference", "exercise_name", "rep_count"),
        *(finite_or_null(name).alias(name) for name in ("bar_weight", "peak_velocity")),
    )


def build_sleep_facts(wearable_raw: DataFrame, resolver: OwnerResolver) -> DataFrame:
    """Return each main sleep with its duration in ``hours``, attributed to its end date."""
    sleeps = wearable.get_latest_records(wearable_raw, ["sleep"]).filter(
        wearable.is_main_sleep()
    )
    return resolver.of_wearable(sleeps).selectExpr(
        *("ingest_id", "internal_key", "to_date(end) AS day", "record_id"),
        f"(unix_micros(end) - unix_micros(start)) / {MICROS_PER_HOUR} AS hours",
    )


def _select_contributions(
    df: DataFrame, source: str, unit_key: Sequence[str], *exprs: str
) -> DataFrame:
    unit_key = f"to_json(array({', '.join(unit_key)})) AS unit"
    return df.selectExpr(f"'{source}' AS source", unit_key, *exprs)


def session_shares(stats_raw: DataFrame) -> DataFrame:
    """Return each latest stats row's daily contribution, to be attributed by id or jersey."""
    return _select_contributions(
        stats.get_latest_stats(stats_raw, "total_player_load", "total_distance"),
        SESSIONS,
        stats.STATS_KEY,
        *("athlete_id", "athlete_jersey", "day", *LOAD_ORDER, "1L AS n_sessions"),
        *("total_player_load AS player_load", "total_distance AS distance"),
    )


def set_shares(sets: DataFrame) -> DataFrame:
    """Return each latest strength set's contribution to the athlete's daily totals."""
    return _select_contributions(
        strength.get_latest_sets(sets).withColumn(
            "best_peak_velocity", finite_or_null("peak_velocity")
        ),
        SETS,
        ["set_reference"],
        *("strength_id", "day", *LOAD_ORDER, "1L AS n_sets", "best_peak_velocity"),
    )


def sleep_shares(wearable_raw: DataFrame) -> DataFrame:
    """Return each latest sleep record's contribution to its start date, including naps."""
    return _select_contributions(
        wearable.get_latest_records(wearable_raw, ["sleep"]),
        SLEEPS,
        ["user_id", "record_id"],
        *("user_id", "to_date(start) AS day", *LOAD_ORDER, "1L AS n_sleeps"),
    )


def jump_shares(events: DataFrame) -> DataFrame:
    """Return daily jump count contributions per lowercased activity id and athlete id."""
    key_cols = (lowered(name).alias(name) for name in _JUMP_UNIT_KEY)
    counts_df = (
        jumps.jumps(events)
        .groupBy(*key_cols, F.to_date("event_time").alias("day"))
        .count()
    )
    return _select_contributions(
        counts_df, JUMPS, _JUMP_UNIT_KEY, "athlete_id", "day", "count AS jumps"
    )


def get_jump_units(events: DataFrame) -> DataFrame:
    """Return the source and unit of each activity-athlete pair, including those with no jumps."""
    pairs = events.select(
        *(lowered(name).alias(name) for name in _JUMP_UNIT_KEY)
    ).distinct()
    return _select_contributions(pairs, JUMPS, _JUMP_UNIT_KEY)


def aggregate_athlete_days(
    contributions: DataFrame, resolver: OwnerResolver
) -> DataFrame:
    """Aggregate contributions into the athlete-day mart. An unknown athlete or day is null."""
    source = F.col("source")
    count_cols = ("n_sessions", "jumps", "n_sets", "n_sleeps")
    resolved_df = union_by_name(
        [
            resolver.of_stats(contributions.filter(source.isin(SESSIONS, JUMPS))),
            resolver.of_strength(contributions.filter(source == SETS)),
            resolver.of_wearable(contributions.filter(source == SLEEPS)),
        ]
    )
    return (
        resolved_df.groupBy(*ATHLETE_DAY_KEY)
        .agg(
            *(F.zeroifnull(F.sum(name)).alias(name) for name in count_cols),
            *(F.sum(name).alias(name) for name in ("player_load", "distance")),
            F.max("best_peak_velocity").alias("best_peak_velocity"),
        )
        .withColumn("load_index", F.try_divide("player_load", "jumps"))
    )
