"""Date-dependent jobs pinned to fixed dates in the sample data's 2023-24 season.

Their output is deterministic, and the SQL definitions specify the expected rows. To process a
club's own data, call the underlying jobs directly.
"""

from __future__ import annotations

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from squadlake.plans import marts, models, roster, silver, strength

NEW_YEAR = datetime(2024, 1, 1, tzinfo=UTC)
MID_JANUARY = datetime(2024, 1, 15, tzinfo=UTC)


def roster_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the roster with a run time of 1 February."""
    return roster.roster_sync(
        spark, data_dir, run_time=datetime(2024, 2, 1, tzinfo=UTC)
    )


def eligible_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accounts eligible for sync as of 03:00 UTC on 29 January."""
    return roster.eligible_accounts(
        spark, data_dir, as_of=datetime(2024, 1, 29, 3, tzinfo=UTC)
    )


def stats_silver_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the season's raw stats into the silver table in three incremental loads."""
    return silver.stats_silver_merge(spark, data_dir, cuts=(NEW_YEAR, MID_JANUARY))


def daily_load_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill one week into the mid-January snapshot of the daily loads."""
    date_range = {"start": date(2024, 1, 13), "end": date(2024, 1, 19)}
    return marts.daily_load_backfill(
        spark, data_dir, **date_range, stored_as_of=MID_JANUARY
    )


def strength_sets_changed_since(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sets from 1-21 January that changed on or after 15 January."""
    date_range = {"start": NEW_YEAR.date(), "end": date(2024, 1, 21)}
    return strength.strength_sets_changed_since(
        spark, data_dir, **date_range, cursor=MID_JANUARY
    )


def strength_chunk_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sets in each chunk of a backfill from 30 October to 26 January."""
    date_range = {"start": date(2023, 10, 30), "end": date(2024, 1, 26)}
    return strength.strength_chunk_counts(spark, data_dir, **date_range)


def strength_lookback_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the past week's lifting volume as of 14:00 UTC on 22 January."""
    as_of = datetime(2024, 1, 22, 14, tzinfo=UTC)
    return strength.strength_lookback_volume(spark, data_dir, as_of=as_of)


def recovery_driver_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict recovery with a model trained on data from before 15 January."""
    return models.recovery_driver_model(
        spark, data_dir, train_before=MID_JANUARY.date()
    )


def soreness_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast soreness with a model trained on data from before 15 January."""
    return models.soreness_forecast(spark, data_dir, train_before=MID_JANUARY.date())
