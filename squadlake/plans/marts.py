"""Dashboard marts: athlete-day aggregates, session summaries and trends."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from squadlake.domain import marts, sessions, trends, wellness
from squadlake.functions.times import DateRange, timestamp_literal
from squadlake.plans.inputs import load_owners, load_daily_series
from squadlake.sources.lake import Lake
from squadlake.sources.merging import upsert
from squadlake.sources.tables import (
    JUMP_EVENTS,
    PROFILES_RAW,
    STATS_RAW,
    STRENGTH_SETS,
    WEARABLE_RAW,
    WELLNESS_DAILY,
    Table,
    week_partition_expr,
)

ATHLETE_DAYS = Table(
    "mart_athlete_day",
    """internal_key STRING, day DATE, n_sessions BIGINT, player_load DOUBLE, distance DOUBLE,
    jumps BIGINT, load_index DOUBLE, n_sets BIGINT, best_peak_velocity DOUBLE, n_sleeps BIGINT""",
)
UNASSIGNED_ROWS = Table(
    "mart_athlete_day_unplaced",
    "source STRING, n_rows BIGINT, without_owner BIGINT, without_day BIGINT",
)
SESSION_SUMMARIES = Table(
    "mart_session_summary",
    """activity_id STRING, activity_name STRING, team_name STRING, day DATE, n_athletes BIGINT,
    total_load DOUBLE, mean_load DOUBLE, max_load DOUBLE, total_distance DOUBLE, jumps BIGINT,
    load_index DOUBLE""",
)
DAILY_LOAD = Table(
    "mart_daily_load",
    "internal_key STRING, day DATE, n_sessions BIGINT, player_load DOUBLE",
    key=("internal_key", "day"),
    partition=week_partition_expr("day"),
)
WELLNESS_QUARANTINE = Table(
    "wellness_quarantine", f"{WELLNESS_DAILY.ddl}, reason STRING"
)


def athlete_day_mart(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Write one row per athlete and day, combining tracking, jump, strength and sleep data.

    Rows with no owner or no day are counted per source in ``mart_athlete_day_unplaced``.
    """
    lake = Lake(spark, data_dir, store_dir)
    series = load_daily_series(
        lake, STATS_RAW, JUMP_EVENTS, STRENGTH_SETS, WEARABLE_RAW
    )
    with lake.load(ATHLETE_DAYS.name) as load:
        daily_df = load.shared(
            marts.build_athlete_days(replace(series, keep_unplaced=True))
        )
        load.replace(
            ATHLETE_DAYS,
            daily_df.filter("internal_key IS NOT NULL AND day IS NOT NULL"),
        )
        load.replace(UNASSIGNED_ROWS, marts.count_unassigned_rows(daily_df))
    return lake.read(ATHLETE_DAYS)


def session_summary_mart(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Write one row per session with its athlete count, load, distance and jumps."""
    lake = Lake(spark, data_dir, store_dir)
    summaries_df = marts.summarize_sessions(
        lake.read(STATS_RAW), lake.read(JUMP_EVENTS)
    )
    return lake.publish(SESSION_SUMMARIES, summaries_df)


def athlete_timeline(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return each athlete's daily series in long format, so any series can be filtered out."""
    sources = (STATS_RAW, JUMP_EVENTS, STRENGTH_SETS, WEARABLE_RAW, WELLNESS_DAILY)
    return marts.build_timeline(
        load_daily_series(Lake(spark, data_dir, store_dir), *sources)
    )


def wellness_overlay(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Join each training day's load and jumps to the reported soreness and wellbeing scores.

    Invalid submissions, such as out-of-range scores, are written to ``wellness_quarantine``.
    """
    lake = Lake(spark, data_dir, store_dir)
    with lake.load(WELLNESS_QUARANTINE.name) as load:
        load.replace(
            WELLNESS_QUARANTINE,
            wellness.find_invalid_submissions(lake.read(WELLNESS_DAILY)),
        )
        return marts.join_wellness_scores(
            load_daily_series(lake, STATS_RAW, JUMP_EVENTS, WELLNESS_DAILY)
        )


def roster_source_coverage(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return source coverage and data freshness for each rostered athlete."""
    lake = Lake(spark, data_dir, store_dir)
    series = load_daily_series(lake, STATS_RAW, STRENGTH_SETS, WEARABLE_RAW)
    return marts.compute_source_coverage(series, lake.read(PROFILES_RAW))


def daily_load_backfill(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    start: date,
    end: date,
    stored_as_of: datetime | None = None,
) -> DataFrame:
    """Backfill a date range of the daily-load mart after late-arriving data or corrections.

    Rows in the range are overwritten; all other days are unchanged. If the mart does not exist,
    it is first built from the data ingested before ``stored_as_of`` (default: now). Returns the
    full mart.
    """
    date_range = DateRange(start, end)
    lake = Lake(spark, data_dir, store_dir)
    series = load_daily_series(lake, STATS_RAW)
    if not lake.holds(DAILY_LOAD):
        snapshot_df = series.stats_raw.filter(
            F.col("etl_ingested_at") < timestamp_literal(stored_as_of)
        )
        lake.publish(DAILY_LOAD, replace(series, stats_raw=snapshot_df).load())
    in_range = F.col("day").between(date_range.first, date_range.last)
    with lake.load("daily_load_backfill") as load:
        stale_df = lake.read(DAILY_LOAD).filter(in_range)
        upsert(load, DAILY_LOAD, series.load().filter(in_range), replacing=stale_df)
    return lake.read(DAILY_LOAD).withColumn("backfilled", in_range)


def load_trends(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Compare weekly, monthly and seasonal load, jumps and load index with the prior period."""
    series = load_daily_series(Lake(spark, data_dir, store_dir), STATS_RAW, JUMP_EVENTS)
    return trends.compute_period_trends(marts.build_training_days(series))


def acute_chronic_load(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Compare acute (one-week) with chronic (four-week) rolling load per athlete and day."""
    return trends.compute_acute_chronic_load(
        load_daily_series(Lake(spark, data_dir, store_dir), STATS_RAW).load()
    )


def fitness_fatigue_curve(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return fitness (slow-decaying load) and fatigue (fast-decaying load) per athlete and day."""
    return trends.compute_fitness_fatigue(
        load_daily_series(Lake(spark, data_dir, store_dir), STATS_RAW).load()
    )


def sleep_before_session(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Join each session to the athlete's latest preceding main sleep, regardless of date."""
    lake = Lake(spark, data_dir, store_dir)
    return sessions.join_preceding_sleep(
        lake.read(STATS_RAW), lake.read(WEARABLE_RAW), load_owners(lake)
    )


def workout_session_overlap(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Match each wearable workout to the session it overlaps most, to compare strain with load."""
    lake = Lake(spark, data_dir, store_dir)
    return sessions.match_workouts_to_sessions(
        lake.read(WEARABLE_RAW), lake.read(STATS_RAW), load_owners(lake)
    )
