"""Dashboard data marts at athlete-day and session grain."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from squadlake.domain import jumps, stats, strength, wearable, wellness
from squadlake.domain.daily import ATHLETE_DAY_KEY, DailySeries, moved
from squadlake.functions.text import has_text, lowered
from squadlake.operators.frames import union_by_name
from squadlake.operators.latest import LOAD_ORDER

# Maps each source to its row count column in the daily mart.
SOURCE_COUNTS = {
    "stats": "n_sessions",
    "jumps": "jumps",
    "sets": "n_sets",
    "sleeps": "n_sleeps",
}


def build_athlete_days(series: DailySeries) -> DataFrame:
    """Build one row per athlete-day present in the tracking, jump, lifting or sleep data."""
    count_aggs = (
        F.expr(f"coalesce(max({name}), 0) AS {name}") for name in SOURCE_COUNTS.values()
    )
    metric_aggs = (
        F.max(name).alias(name)
        for name in ("player_load", "distance", "best_peak_velocity")
    )
    return (
        union_by_name(
            [series.load(), series.jumping(), series.lifting(), series.sleeps_begun()]
        )
        .groupBy(*ATHLETE_DAY_KEY)
        .agg(*count_aggs, *metric_aggs)
        .withColumn("load_index", F.try_divide("player_load", "jumps"))
    )


def count_unassigned_rows(athlete_days_df: DataFrame) -> DataFrame:
    """Count each source's rows in :func:`build_athlete_days` that have no owner or no day."""
    stack_args = ", ".join(
        f"'{source}', {name}" for source, name in SOURCE_COUNTS.items()
    )
    return (
        athlete_days_df.selectExpr(
            *ATHLETE_DAY_KEY, f"stack({len(SOURCE_COUNTS)}, {stack_args}) (source, n)"
        )
        .groupBy("source")
        .agg(
            F.sum("n").alias("n_rows"),
            F.expr("sum(IF(internal_key IS NULL, n, 0)) AS without_owner"),
            F.expr("sum(IF(day IS NULL, n, 0)) AS without_day"),
        )
    )


def summarize_sessions(raw_stats_df: DataFrame, jump_events_df: DataFrame) -> DataFrame:
    """Summarize each activity, taking labels from its latest stats row. Not filtered by roster."""
    label_cols = ("activity_name", "team_name")
    sessions_df = (
        stats.get_latest_stats(
            raw_stats_df, *label_cols, "total_player_load", "total_distance"
        )
        .groupBy("activity_id")
        .agg(
            F.max_by(F.struct(*label_cols, "day"), F.struct(*LOAD_ORDER)).alias(
                "newest"
            ),
            F.count("*").alias("n_athletes"),
            F.sum("total_player_load").alias("total_load"),
            F.avg("total_player_load").alias("mean_load"),
            F.max("total_player_load").alias("max_load"),
            F.sum("total_distance").alias("total_distance"),
        )
    )
    jump_counts_df = jumps.jumps(jump_events_df).groupBy("activity_id").count()
    return sessions_df.join(jump_counts_df, "activity_id", "left").selectExpr(
        "activity_id",
        "newest.*",
        "* EXCEPT (activity_id, newest, count)",
        "coalesce(count, 0) AS jumps",
        "total_load / count AS load_index",
    )


def build_timeline(series: DailySeries) -> DataFrame:
    """Return all daily series in long format, with one row per athlete, day and non-null metric."""

    def unpivot_metrics(source: str, daily_df: DataFrame, **metrics: str) -> DataFrame:
        stack_args = ", ".join(
            f"'{metric}', double({name})" for metric, name in metrics.items()
        )
        return daily_df.selectExpr(
            *ATHLETE_DAY_KEY,
            f"'{source}' AS source",
            f"stack({len(metrics)}, {stack_args}) (metric, value)",
        )

    matched_scores_df = series.scores().join(
        series.owners.identity, "internal_key", "left_semi"
    )
    return union_by_name(
        [
            unpivot_metrics("tracking", series.load(), player_load="player_load"),
            unpivot_metrics(
                "tracking", series.jumping(), jumps="jumps", jump_height="jump_height"
            ),
            unpivot_metrics(
                "strength", series.lifting(), peak_velocity="best_peak_velocity"
            ),
            unpivot_metrics(
                "wearable",
                series.rest(),
                sleep_hours="sleep_hours",
                recovery_score="recovery_score",
            ),
            unpivot_metrics(
                "wellness",
                matched_scores_df,
                **{metric: metric for metric in wellness.METRICS},
            ),
        ]
    ).filter("value IS NOT NULL")


def build_training_days(series: DailySeries) -> DataFrame:
    """Return load, jump count and jump height for each athlete-day with a session or a jump."""
    return (
        series.load()
        .join(series.jumping(), ATHLETE_DAY_KEY, "full")
        .selectExpr(
            *ATHLETE_DAY_KEY,
            "player_load",
            "coalesce(jumps, 0) AS jumps",
            "jump_height",
        )
    )


def join_wellness_scores(series: DailySeries) -> DataFrame:
    """Join each training day to its wellness scores and the next day's soreness."""
    next_day_df = moved(series.scores("soreness"), -1, next_day_soreness="soreness")
    training_days_df = build_training_days(series).join(
        series.scores(), ATHLETE_DAY_KEY, "left"
    )
    return training_days_df.join(next_day_df, ATHLETE_DAY_KEY, "left")


def compute_source_coverage(series: DailySeries, profiles_df: DataFrame) -> DataFrame:
    """Return each roster row's latest day with data per source and its count of missing sources."""
    resolver = series.owners

    def get_latest_day(df: DataFrame, key: str, output_col: str) -> DataFrame:
        return df.groupBy(key).agg(F.max("day").alias(output_col))

    sessions_df = resolver.of_stats(stats.get_latest_stats(series.stats_raw))
    sleeps_df = wearable.get_latest_records(series.wearable_raw, ["sleep"])
    sleeps_df = resolver.of_wearable(
        sleeps_df.groupBy("user_id").agg(F.max(wearable.record_day()).alias("day"))
    )
    sets_df = strength.get_latest_sets(series.strength_sets)
    profile_ids_df = profiles_df.filter(has_text("profile_id")).select(
        lowered("profile_id").alias("pulled")
    )
    day_cols = ("last_session_day", "last_lift_day", "last_sleep_day")
    return (
        resolver.of_strength(resolver.roster)
        .join(
            get_latest_day(sets_df, "strength_id", "last_lift_day"),
            "strength_id",
            "left",
        )
        .join(
            profile_ids_df.distinct(), lowered("profile_id") == F.col("pulled"), "left"
        )
        .join(
            get_latest_day(sessions_df, "internal_key", "last_session_day"),
            "internal_key",
            "left",
        )
        .join(
            get_latest_day(sleeps_df, "internal_key", "last_sleep_day"),
            "internal_key",
            "left",
        )
        .selectExpr(
            "strength_id",
            "internal_key",
            *day_cols,
            "pulled IS NOT NULL AS has_profile",
            " + ".join(f"int({name} IS NULL)" for name in (*day_cols, "pulled"))
            + " AS n_missing",
        )
    )


def restated_athletes(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Diff two athlete-day marts, returning day changes and new totals per athlete in either."""
    count_cols = ("n_sessions", "jumps", "n_sets", "n_sleeps")
    old_df, new_df = (
        mart_df.select(
            *ATHLETE_DAY_KEY,
            F.struct(*count_cols).alias(name),
            F.col("player_load").alias(load_col),
        )
        for mart_df, name, load_col in (
            (before_df, "old", "load_before"),
            (after_df, "new", "load_after"),
        )
    )
    return (
        old_df.join(new_df, ATHLETE_DAY_KEY, "full")
        .groupBy("internal_key")
        .agg(
            F.expr("count_if(old IS NULL) AS days_added"),
            F.expr("count_if(new IS NULL) AS days_removed"),
            F.expr("count_if(old <> new) AS days_changed"),
            *(F.zeroifnull(F.sum(f"new.{name}")).alias(name) for name in count_cols),
            *(F.sum(name).alias(name) for name in ("load_before", "load_after")),
        )
    )
