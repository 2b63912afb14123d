"""Time-based joins between tracking sessions and wearable sleep and workout records."""

from __future__ import annotations

from pyspark.sql import DataFrame

from squadlake.domain import stats, wearable
from squadlake.domain.identity import OwnerResolver
from squadlake.functions.numbers import positive_or_null
from squadlake.functions.times import (
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    MICROS_PER_SECOND,
    from_epoch,
)
from squadlake.operators import intervals
from squadlake.operators.latest import LOAD_ORDER


def _get_mapped_sessions(stats_raw: DataFrame, resolver: OwnerResolver) -> DataFrame:
    df = resolver.of_stats(
        stats.get_latest_stats(stats_raw, "end_time", "total_player_load")
    )
    return df.select(
        "internal_key",
        from_epoch(positive_or_null("start_time")).alias("start"),
        from_epoch("end_time").alias("end"),
        "ingest_id",
        "activity_id",
        "total_player_load",
    ).filter("internal_key IS NOT NULL AND start IS NOT NULL")


def _get_mapped_wearable_records(
    wearable_raw: DataFrame, resolver: OwnerResolver, resource: str
) -> DataFrame:
    df = resolver.of_wearable(
        wearable.get_latest_records(wearable_raw, [resource], "strain")
    )
    return df.filter("internal_key IS NOT NULL AND start < end")


def join_preceding_sleep(
    stats_raw: DataFrame, wearable_raw: DataFrame, resolver: OwnerResolver
) -> DataFrame:
    """As-of join each session to the athlete's latest main sleep ending in the prior 24 hours."""
    sleeps = _get_mapped_wearable_records(wearable_raw, resolver, "sleep").filter(
        wearable.is_main_sleep()
    )
    return intervals.asof_join(
        _get_mapped_sessions(stats_raw, resolver).drop("end"),
        sleeps.select("internal_key", "end", *LOAD_ORDER, "record_id", "start"),
        key="internal_key",
        times=("start", "end"),
        max_age_micros=MICROS_PER_DAY,
    ).selectExpr(
        "ingest_id",
        "activity_id",
        "internal_key",
        "start AS session_start",
        "total_player_load",
        "event.record_id AS sleep_id",
        f"(unix_micros(event.end) - unix_micros(event.start)) / {MICROS_PER_HOUR} AS sleep_hours",
        f"(unix_micros(start) - unix_micros(event.end)) / {MICROS_PER_HOUR} AS hours_awake",
    )


def match_workouts_to_sessions(
    wearable_raw: DataFrame, stats_raw: DataFrame, resolver: OwnerResolver
) -> DataFrame:
    """Join each workout to the athlete's session with the largest time overlap."""
    workouts = _get_mapped_wearable_records(wearable_raw, resolver, "workout")
    return intervals.max_overlap_join(
        workouts.select(
            "record_id", "user_id", "internal_key", "strain", "start", "end"
        ),
        _get_mapped_sessions(stats_raw, resolver).filter("start < end"),
        key="internal_key",
    ).selectExpr(
        "user_id",
        "record_id AS workout_id",
        "internal_key",
        "strain",
        "match.activity_id",
        "match.total_player_load",
        f"overlap_micros / {MICROS_PER_SECOND} AS overlap_s",
    )
