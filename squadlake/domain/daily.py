"""Aggregate each source to one row per athlete and day, the grain at which sources are joined.

All aggregates are grouped by the same two columns, so joining them needs no additional shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from squadlake.domain import jumps, stats, strength, wearable, wellness
from squadlake.domain.identity import OwnerResolver
from squadlake.functions.numbers import finite_or_null

ATHLETE_DAY_KEY = ["internal_key", "day"]


def moved(daily_df: DataFrame, offset_days: int, **aliases: str) -> DataFrame:
    """Shift daily values forward by ``offset_days``, selecting columns given as ``new="old"``."""
    return daily_df.select(
        "internal_key",
        F.date_add("day", offset_days).alias("day"),
        *(F.col(old).alias(new) for new, old in aliases.items()),
    )


@dataclass(frozen=True)
class DailySeries:
    """Daily time series per athlete. A table is required only if one of its series is used.

    Re-ingested and duplicate rows are counted once. Rows with no resolved athlete or day are
    dropped, unless ``keep_unplaced`` is set, in which case they are grouped under a null key.
    """

    owners: OwnerResolver
    stats_raw: DataFrame | None = None
    jump_events: DataFrame | None = None
    strength_sets: DataFrame | None = None
    wearable_raw: DataFrame | None = None
    wellness_daily: DataFrame | None = None
    keep_unplaced: bool = False

    def _per_day(self, df: DataFrame, *agg_exprs: Column) -> DataFrame:
        if not self.keep_unplaced:
            df = df.filter("internal_key IS NOT NULL AND day IS NOT NULL")
        return df.groupBy(*ATHLETE_DAY_KEY).agg(*agg_exprs)

    def load(self) -> DataFrame:
        """Aggregate the latest stats rows into ``n_sessions``, ``player_load`` and ``distance``."""
        df = stats.get_latest_stats(
            self.stats_raw, "total_player_load", "total_distance"
        )
        return self._per_day(
            self.owners.of_stats(df),
            F.count("*").alias("n_sessions"),
            F.sum("total_player_load").alias("player_load"),
            F.sum("total_distance").alias("distance"),
        )

    def jumping(self, measured_only: bool = False) -> DataFrame:
        """Return ``jumps`` and mean ``jump_height``, optionally for finite heights > 0 only."""
        events = self.jump_events
        if measured_only:
            events = events.filter("jump_height > 0 AND jump_height < double('inf')")
        jumps_df = jumps.jumps(events).withColumn("day", F.to_date("event_time"))
        daily_totals = jumps_df.groupBy("athlete_id", "day").agg(
            F.count("*").alias("jumps"),
            F.count("jump_height").alias("n_heights"),
            F.sum("jump_height").alias("sum_height"),
        )
        return self._per_day(
            self.owners.of_tracking(daily_totals),
            F.sum("jumps").alias("jumps"),
            F.expr("try_divide(sum(sum_height), sum(n_heights)) AS jump_height"),
        )

    def lifting(self) -> DataFrame:
        """Aggregate the latest sets into ``n_sets``, ``best_peak_velocity`` and ``volume_kg``."""
        return self._per_day(
            self.owners.of_strength(strength.get_latest_sets(self.strength_sets)),
            F.count("*").alias("n_sets"),
            F.max(finite_or_null("peak_velocity")).alias("best_peak_velocity"),
            F.sum(finite_or_null("bar_weight") * F.col("rep_count")).alias("volume_kg"),
        )

    def sleeps_begun(self) -> DataFrame:
        """Count the latest sleep records, including naps, by start date as ``n_sleeps``."""
        df = wearable.get_latest_records(self.wearable_raw, ["sleep"])
        df = df.select("user_id", F.to_date("start").alias("day"))
        return self._per_day(
            self.owners.of_wearable(df), F.count("*").alias("n_sleeps")
        )

    def rest(self, with_recovery: bool = True) -> DataFrame:
        """Return ``sleep_hours`` for main sleeps by end date, and the mean ``recovery_score``."""
        resources = ("sleep", "recovery") if with_recovery else ("sleep",)
        df = wearable.get_latest_records(self.wearable_raw, resources, "recovery_score")
        return self._per_day(
            self.owners.of_wearable(df.withColumn("day", wearable.record_day())),
            wearable.sleep_hours().alias("sleep_hours"),
            F.expr(
                "avg(recovery_score) FILTER (WHERE resource = 'recovery') AS recovery_score"
            ),
        )

    def scores(self, *metrics: str) -> DataFrame:
        """Return the reported wellness scores for the given metrics, or all metrics by default."""
        return wellness.pivot_latest_scores(
            self.wellness_daily, metrics or wellness.METRICS
        )
