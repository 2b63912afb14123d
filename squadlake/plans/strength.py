"""Reports on the raw strength sets table."""

from __future__ import annotations

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from squadlake.domain import strength
from squadlake.functions.times import DateRange
from squadlake.sources.lake import Lake
from squadlake.sources.tables import STRENGTH_SETS


def strength_sets_changed_since(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    start: date,
    end: date,
    cursor: datetime | None = None,
) -> DataFrame:
    """Return current sets in a date range modified at or after ``cursor``, or all if it is None."""
    sets_df = Lake(spark, data_dir, store_dir).read(STRENGTH_SETS)
    return strength.get_sets_changed_since(sets_df, DateRange(start, end), cursor)


def strength_chunk_counts(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    start: date,
    end: date,
    chunk_days: int = strength.CHUNK_DAYS,
) -> DataFrame:
    """Split a backfill range into chunks that the vendor API accepts, and count sets per chunk."""
    sets_df = Lake(spark, data_dir, store_dir).read(STRENGTH_SETS)
    return strength.count_sets_per_chunk(sets_df, DateRange(start, end), chunk_days)


def strength_lookback_volume(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    as_of: datetime | None = None,
    lookback_days: int = 7,
) -> DataFrame:
    """Compute lifting volume per athlete over the calendar, script and rolling lookback windows."""
    sets_df = Lake(spark, data_dir, store_dir).read(STRENGTH_SETS)
    return strength.compute_lookback_volume(
        sets_df, as_of or datetime.now(UTC), lookback_days
    )


def strength_personal_bests(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return the sets in which an athlete exceeded their previous best weight for the exercise."""
    return strength.find_personal_bests(
        Lake(spark, data_dir, store_dir).read(STRENGTH_SETS)
    )


def load_velocity_profile(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Fit a load-velocity profile per athlete and exercise, and estimate the one-rep max."""
    return strength.fit_load_velocity_profiles(
        Lake(spark, data_dir, store_dir).read(STRENGTH_SETS)
    )
