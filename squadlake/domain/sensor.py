"""Deduplication, aggregation and session metrics for stored 10 Hz sensor streams.

A *stream* is one athlete's data in one activity. Its *samples* are the distinct rows with a valid
timestamp, and an *instant* is the per-timestamp maximum of each reading. Timestamps are stored
exactly as ``tick``, in hundredths of a second since the epoch.

Stream lengths are heavily skewed, so order-dependent computations are partitioned into
ten-minute slices to bound the sort size per task. The per-slice results are then merged.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from squadlake.functions.numbers import finite_or_null, floor_div, positive_or_null
from squadlake.functions.text import to_column
from squadlake.functions.times import (
    END_EPOCH_SECONDS,
    MIN_EPOCH_SECONDS,
    MICROS_PER_SECOND,
)
from squadlake.operators.frames import with_group_totals
from squadlake.operators.spreading import estimate_partition_count, portioned

STREAM_KEY = ["activity_id", "athlete_id"]

TICKS_PER_SECOND = 100
MICROS_PER_TICK = MICROS_PER_SECOND // TICKS_PER_SECOND
INSTANTS_PER_SECOND = 10
SLICE_TICKS = 600 * TICKS_PER_SECOND

# Lower bounds of heart rate zones 2 to 5, in tenths of the athlete's maximum heart rate.
ZONE_THRESHOLD_TENTHS = (6, 7, 8, 9)


def has_valid_time() -> Column:
    """Return whether ``ts`` and ``cs`` are set and ``ts`` is in the years 1-9999. Never null."""
    in_range = F.col("ts").between(MIN_EPOCH_SECONDS, END_EPOCH_SECONDS - 1)
    return F.expr("ts IS NOT NULL AND cs IS NOT NULL") & in_range


def tick_to_timestamp(tick: Column | str) -> Column:
    """Convert a tick to a timestamp."""
    return F.timestamp_micros(to_column(tick) * MICROS_PER_TICK)


def with_tick(df: DataFrame) -> DataFrame:
    """Filter to rows with a valid timestamp and add the ``tick`` column."""
    return df.filter(has_valid_time()).selectExpr(
        "*", f"ts * {TICKS_PER_SECOND} + cs AS tick"
    )


def _repartition_by_slice(df: DataFrame) -> DataFrame:
    """Add the ``slice`` column and repartition so that each task holds a few complete slices."""
    return portioned(
        df.withColumn("slice", floor_div("tick", SLICE_TICKS)), *STREAM_KEY, "slice"
    )


def deduplicate_samples(readings_df: DataFrame) -> DataFrame:
    """Return the distinct rows with a valid timestamp, adding the ``tick`` column."""
    if estimate_partition_count(readings_df) is None:
        return with_tick(readings_df.distinct())
    return _repartition_by_slice(with_tick(readings_df)).distinct().drop("slice")


def aggregate_by_tick(readings_df: DataFrame, *columns: str) -> DataFrame:
    """Return one row per stream and tick, with the maximum finite value of each given column."""
    max_aggs = (F.max(finite_or_null(name)).alias(name) for name in columns)
    return with_tick(readings_df).groupBy(*STREAM_KEY, "tick").agg(*max_aggs)


def _aggregate_by_slice_and_tick(readings_df: DataFrame, *columns: str) -> DataFrame:
    """Like :func:`aggregate_by_tick`, plus ``slice``. Later per-slice steps reuse its shuffle."""
    sliced_df = _repartition_by_slice(
        with_tick(readings_df).select(*STREAM_KEY, "tick", *columns)
    )
    max_aggs = (F.max(finite_or_null(name)).alias(name) for name in columns)
    return sliced_df.groupBy(*STREAM_KEY, "slice", "tick").agg(*max_aggs)


def _slice_window() -> WindowSpec:
    return Window.partitionBy(*STREAM_KEY, "slice").orderBy("tick")


def get_first_instants(readings_df: DataFrame, count: int = 3) -> DataFrame:
    """Return each stream's ``count`` earliest instants, numbered by ``place``.

    Each input partition is first filtered to its own earliest ticks to minimize the shuffle.
    """
    stream_window = Window.partitionBy(*STREAM_KEY).orderBy("tick")
    partition_window = Window.partitionBy(*STREAM_KEY, "part").orderBy("tick")
    reading_cols = ("v", "a", "hr", "x", "y")
    candidates_df = (
        with_tick(readings_df)
        .select(
            *STREAM_KEY,
            "ts",
            "cs",
            "tick",
            *reading_cols,
            F.spark_partition_id().alias("part"),
        )
        .withColumn("rank", F.dense_rank().over(partition_window))
        .filter(F.col("rank") <= count)
    )
    return (
        aggregate_by_tick(candidates_df.drop("tick"), *reading_cols)
        .withColumn("place", F.row_number().over(stream_window))
        .filter(F.col("place") <= count)
        .select(
            *STREAM_KEY,
            "place",
            tick_to_timestamp("tick").alias("sample_time"),
            *reading_cols,
        )
    )


def aggregate_time_buckets(readings_df: DataFrame, seconds: int = 10) -> DataFrame:
    """Aggregate speed and heart rate per stream into epoch-aligned buckets of ``seconds``."""
    if seconds < 1:
        raise ValueError("a bucket is at least one second long")
    bucket_ticks = seconds * TICKS_PER_SECOND
    bucket_start = tick_to_timestamp(floor_div("tick", bucket_ticks) * bucket_ticks)
    return (
        deduplicate_samples(readings_df)
        .groupBy(*STREAM_KEY, bucket_start.alias("bucket_start"))
        .agg(
            F.count("*").alias("n_samples"),
            F.avg(finite_or_null("v")).alias("mean_v"),
            F.max(finite_or_null("v")).alias("max_v"),
            F.avg(positive_or_null("hr")).alias("mean_hr"),
            F.max(positive_or_null("hr")).alias("max_hr"),
        )
    )


def aggregate_sliding_windows(distinct_df: DataFrame) -> DataFrame:
    """Compute partial aggregates per stream for one-minute windows that slide every 30 seconds.

    Samples are pre-aggregated into 30-second panes, and each pane is assigned to its two windows.
    """
    slide_ticks = 30 * TICKS_PER_SECOND
    panes_df = (
        with_tick(distinct_df)
        .groupBy(*STREAM_KEY, floor_div("tick", slide_ticks).alias("half"))
        .agg(
            F.count("*").alias("n_samples"),
            F.count(finite_or_null("v")).alias("n_speeds"),
            F.sum(finite_or_null("v")).alias("sum_v"),
            F.max(finite_or_null("v")).alias("max_v"),
            F.max(positive_or_null("hr")).alias("max_hr"),
        )
    )
    window_starts = F.array(
        *(
            tick_to_timestamp((F.col("half") - offset) * slide_ticks)
            for offset in (0, 1)
        )
    )
    return panes_df.withColumn("window_start", F.explode(window_starts)).drop("half")


def merge_windows(partials_df: DataFrame) -> DataFrame:
    """Merge the partial aggregates of :func:`aggregate_sliding_windows` per stream and window."""
    return partials_df.groupBy(*STREAM_KEY, "window_start").agg(
        *(F.sum(name).alias(name) for name in ("n_samples", "n_speeds", "sum_v")),
        *(F.max(name).alias(name) for name in ("max_v", "max_hr")),
    )


def build_manifest(archived_df: DataFrame, file_path: Column) -> DataFrame:
    """Build one manifest row per archived stream. ``file_path`` is each sample's source file."""
    return merge_manifests(
        with_tick(archived_df.withColumn("storage_url", file_path))
        .groupBy(*STREAM_KEY, "storage_url", "stream_type", "synced_at")
        .agg(
            F.count("*").alias("row_count"),
            tick_to_timestamp(F.min("tick")).alias("first_at"),
            tick_to_timestamp(F.max("tick")).alias("last_at"),
        )
    )


def merge_manifests(partials_df: DataFrame) -> DataFrame:
    """Merge partial manifest rows into one row per stream, with their common path prefix."""
    common_path = r"""regexp_extract(
        concat_ws(' ', min(storage_url), max(storage_url)), r'^(\S*)(?=[/ ])\S* \1(?:/|$)')"""
    return partials_df.groupBy(*STREAM_KEY).agg(
        F.expr(f"{common_path} AS storage_url"),
        F.sum("row_count").alias("row_count"),
        F.min("first_at").alias("first_at"),
        *(F.max(name).alias(name) for name in ("stream_type", "last_at", "synced_at")),
    )


def summarize_streams(readings_df: DataFrame) -> DataFrame:
    """Summarize each stream's duration, gaps, distance, load, speed and heart rate.

    Distance and load sum the positive deltas of the device's cumulative counters. A decrease is
    treated as a counter reset and contributes nothing.
    """

    def positive_delta(
        window: WindowSpec, current_col: str, previous_col: str
    ) -> Column:
        """Return ``current_col`` minus the prior non-null ``previous_col``; 0 if negative or null."""
        previous_value = F.last(previous_col, ignorenulls=True).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.greatest(F.col(current_col) - previous_value, F.lit(0))

    def boundary_value(agg_func: Callable[..., Column], name: str) -> Column:
        return agg_func(name, F.when(F.col(name).isNotNull(), F.col("tick")))

    counter_cols = ("tick", "o", "pl")
    gap_count = F.count_if(F.col("tick_step") > TICKS_PER_SECOND)
    slices_df = (
        _aggregate_by_slice_and_tick(readings_df, "o", "pl", "v", "hr")
        .withColumns(
            {
                "hr": positive_or_null("hr"),
                **{
                    f"{c}_step": positive_delta(_slice_window(), c, c)
                    for c in counter_cols
                },
            }
        )
        .groupBy(*STREAM_KEY, "slice")
        .agg(
            *(
                boundary_value(F.min_by, name).alias(f"first_{name}")
                for name in counter_cols
            ),
            *(
                boundary_value(F.max_by, name).alias(f"last_{name}")
                for name in counter_cols
            ),
            *(F.count(name).alias(f"n_{name}") for name in ("tick", "v", "hr")),
            *(
                F.sum(name).alias(f"sum_{name}")
                for name in ("o_step", "pl_step", "v", "hr")
            ),
            *(F.max(name).alias(f"max_{name}") for name in ("v", "hr")),
            gap_count.alias("inner_gaps"),
        )
    )
    stream_window = Window.partitionBy(*STREAM_KEY).orderBy("slice")
    boundary_deltas = {
        f"{c}_step": positive_delta(stream_window, f"first_{c}", f"last_{c}")
        for c in counter_cols
    }
    return (
        slices_df.withColumns(boundary_deltas)
        .groupBy(*STREAM_KEY)
        .agg(
            F.sum("n_tick").alias("n_instants"),
            ((F.max("last_tick") - F.min("first_tick")) / TICKS_PER_SECOND).alias(
                "duration_s"
            ),
            (F.sum("inner_gaps") + gap_count).alias("n_gaps"),
            F.expr("sum(sum_o_step + o_step) AS distance"),
            F.expr("sum(sum_pl_step + pl_step) AS player_load"),
            F.expr("try_divide(sum(sum_v), sum(n_v)) AS mean_v"),
            F.max("max_v").alias("max_v"),
            F.expr("try_divide(sum(sum_hr), sum(n_hr)) AS mean_hr"),
            F.max("max_hr").alias("max_hr"),
        )
    )


def find_peak_minutes(readings_df: DataFrame) -> DataFrame:
    """Return each stream's peak rolling one-minute distance and compare it to the athlete's best.

    The rolling sum is the difference of two cumulative sums, so its cost is independent of the
    window length. Each slice is padded with the last minute of the previous slice.
    """
    minute_ticks = 60 * TICKS_PER_SECOND
    own_slice = floor_div("tick", SLICE_TICKS)

    def cumulative_speed(offset: int) -> Column:
        window = _slice_window().rangeBetween(Window.unboundedPreceding, offset)
        return F.coalesce(F.sum("v").over(window), F.lit(0.0))

    peaks_df = (
        aggregate_by_tick(readings_df.filter(finite_or_null("v").isNotNull()), "v")
        .withColumn(
            "slice",
            F.explode(
                F.sequence(
                    own_slice, floor_div(F.col("tick") + minute_ticks, SLICE_TICKS)
                )
            ),
        )
        .withColumn(
            "distance",
            (cumulative_speed(0) - cumulative_speed(-minute_ticks))
            / INSTANTS_PER_SECOND,
        )
        .filter(F.col("slice") == own_slice)
        .groupBy(*STREAM_KEY)
        .agg(F.max("distance").alias("peak_distance"))
    )
    return with_group_totals(
        peaks_df, ["athlete_id"], athlete_best=F.max("peak_distance")
    ).selectExpr(
        "*", "IF(athlete_best > 0, peak_distance / athlete_best, NULL) AS share_of_best"
    )


def detect_speed_efforts(
    readings_df: DataFrame,
    min_speed: float = 3.0,
    max_gap_s: float = 0.2,
    min_duration_s: float = 1.0,
) -> DataFrame:
    """Find runs of instants at or above ``min_speed`` that last at least ``min_duration_s``.

    A slower instant or a gap longer than ``max_gap_s`` ends a run.
    """
    max_gap_ticks, min_duration_ticks = (
        round(s * TICKS_PER_SECOND) for s in (max_gap_s, min_duration_s)
    )
    fast_tick = F.when(F.col("v") >= min_speed, F.col("tick"))
    continues_run = (
        F.col("tick") - F.lag(fast_tick).over(_slice_window()) <= max_gap_ticks
    )
    partial_runs_df = (
        _aggregate_by_slice_and_tick(readings_df, "v")
        .withColumns(
            {
                "begins": ~continues_run.eqNullSafe(True),
                "opens_slice": F.lag("tick").over(_slice_window()).isNull(),
                "closes_slice": F.lead("tick").over(_slice_window()).isNull(),
            }
        )
        .filter(fast_tick.isNotNull())
        .withColumn("piece", F.count_if("begins").over(_slice_window()))
        .groupBy(*STREAM_KEY, "slice", "piece")
        .agg(
            F.min("tick").alias("first_tick"),
            F.max("tick").alias("last_tick"),
            F.count("*").alias("n"),
            F.max("v").alias("peak_v"),
            F.sum("v").alias("sum_v"),
            F.bool_or("opens_slice").alias("opens_slice"),
            F.bool_or("closes_slice").alias("closes_slice"),
        )
    )
    # Only partial runs at a slice boundary can merge; any other gets its own window partition.
    boundary_window = Window.partitionBy(*STREAM_KEY, "alone").orderBy("first_tick")
    previous_end = F.lag(F.when(F.col("closes_slice"), F.col("last_tick"))).over(
        boundary_window
    )
    spans_boundary = F.col("opens_slice") & (
        F.col("first_tick") - previous_end <= max_gap_ticks
    )
    return (
        partial_runs_df.selectExpr(
            "*", "IF(opens_slice OR closes_slice, NULL, first_tick) AS alone"
        )
        .withColumn("begins", ~spans_boundary.eqNullSafe(True))
        .withColumn("run", F.count_if("begins").over(boundary_window))
        .groupBy(*STREAM_KEY, "alone", "run")
        .agg(
            F.min("first_tick").alias("first_tick"),
            F.max("last_tick").alias("last_tick"),
            F.sum("n").alias("n_instants"),
            F.max("peak_v").alias("peak_v"),
            F.expr("sum(sum_v) / sum(n) AS mean_v"),
        )
        .filter(f"last_tick - first_tick >= {min_duration_ticks}")
        .select(
            *STREAM_KEY,
            tick_to_timestamp("first_tick").alias("start_at"),
            tick_to_timestamp("last_tick").alias("end_at"),
            "n_instants",
            "peak_v",
            "mean_v",
        )
    )


def compute_heart_rate_zones(readings_df: DataFrame) -> DataFrame:
    """Compute each stream's time in five heart rate zones, based on the athlete's all-time maximum.

    Instants are pre-aggregated by heart rate, so the join on athlete shuffles only those counts.
    """
    valid_df = readings_df.filter(positive_or_null("hr").isNotNull() & has_valid_time())
    max_hr_df = valid_df.groupBy("athlete_id").agg(F.max("hr").alias("athlete_max_hr"))
    zone_expr = " + ".join(
        ["1", *(f"int(10 * hr >= {k} * athlete_max_hr)" for k in ZONE_THRESHOLD_TENTHS)]
    )
    return (
        aggregate_by_tick(valid_df, "hr")
        .groupBy(*STREAM_KEY, "hr")
        .count()
        .join(max_hr_df, "athlete_id")
        .groupBy(*STREAM_KEY, F.expr(f"{zone_expr} AS zone"), "athlete_max_hr")
        .agg(F.sum("count").alias("n"))
        .selectExpr(
            "* EXCEPT (n)",
            f"n / {INSTANTS_PER_SECOND} AS seconds",
            "n / sum(n) OVER (PARTITION BY activity_id, athlete_id) AS share",
        )
    )


def compute_speed_quantiles(readings_df: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Approximate each athlete's speed percentiles while moving, within ``1 / accuracy`` in rank."""
    percentiles = (50, 90, 99)
    quantiles = F.percentile_approx(
        "v", [percentile / 100 for percentile in percentiles], accuracy
    )
    return (
        deduplicate_samples(readings_df.filter(positive_or_null("v").isNotNull()))
        .groupBy("athlete_id")
        .agg(
            F.count("*").alias("n_samples"),
            F.max("v").alias("max_v"),
            quantiles.alias("speeds"),
        )
        .selectExpr(
            "* EXCEPT (speeds)",
            *(f"speeds[{i}] AS v_p{p}" for i, p in enumerate(percentiles)),
        )
    )
