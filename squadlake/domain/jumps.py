"""Transforms for stored movement events: jumps, sensor context, spike classification and bouts."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from squadlake.domain import sensor
from squadlake.domain.identity import OwnerResolver
from squadlake.domain.sensor import MICROS_PER_TICK, STREAM_KEY
from squadlake.functions.numbers import finite_or_null, floor_div, positive_or_null
from squadlake.functions.times import MICROS_PER_SECOND, is_valid_time
from squadlake.operators.frames import union_by_name
from squadlake.operators.keys import fits_broadcast, estimate_row_bytes
from squadlake.operators.spreading import portioned
from squadlake.session import checkpointed_with_totals, input_bytes

# Extent of a jump's context window before and after takeoff, in microseconds.
APPROACH_MICROS = 2 * MICROS_PER_SECOND
LANDING_MICROS = 1 * MICROS_PER_SECOND

# Maximum gap between consecutive jumps in the same bout, in microseconds.
BOUT_GAP_MICROS = 30 * MICROS_PER_SECOND


def is_jump() -> Column:
    """Return whether an event has a valid timestamp and a finite, positive jump attribute."""
    attribute = F.col("jump_attribute")
    return is_valid_time("event_time") & (attribute > 0) & (attribute < math.inf)


def jumps(events_df: DataFrame) -> DataFrame:
    """Return deduplicated jump events, with non-finite heights set to null."""
    return (
        events_df.filter(is_jump())
        .distinct()
        .withColumn("jump_height", finite_or_null("jump_height"))
    )


def _join_takeoff_samples(events_df: DataFrame, readings_df: DataFrame) -> DataFrame:
    """Return aggregated samples for each takeoff and each tick in its context window.

    This is a range join keyed on stream and time bucket. Both sides have one row per timestamp,
    so each takeoff matches a bounded number of ticks regardless of stream length or density.
    ``offset`` is the tick's time relative to takeoff, in microseconds.
    """
    width = APPROACH_MICROS + LANDING_MICROS
    event_micros = F.unix_micros("event_time")
    buckets = F.sequence(
        floor_div(event_micros - APPROACH_MICROS, width),
        floor_div(event_micros + LANDING_MICROS, width),
    )
    takeoffs_df = (
        events_df.filter(is_jump())
        .join(readings_df.select(*STREAM_KEY).distinct(), STREAM_KEY, "left_semi")
        .withColumn("bucket", F.explode(buckets))
        .groupBy(*STREAM_KEY, "bucket", "event_time")
        .agg(F.max(finite_or_null("jump_height")).alias("jump_height"))
    )
    takeoffs_df, totals = checkpointed_with_totals(
        takeoffs_df, size=F.sum(estimate_row_bytes(takeoffs_df))
    )
    join_keys = [*STREAM_KEY, "bucket"]
    bucketed_df = sensor.with_tick(readings_df).withColumn(
        "bucket", floor_div(F.col("tick") * MICROS_PER_TICK, width)
    )
    larger_df = max(events_df, readings_df, key=input_bytes)
    if fits_broadcast(totals["size"]):
        takeoffs_df = F.broadcast(takeoffs_df)
        bucketed_df = bucketed_df.join(takeoffs_df, join_keys, "left_semi")
    else:
        takeoffs_df = portioned(takeoffs_df, *join_keys, source=larger_df).hint(
            "shuffle_hash"
        )
    ticks_df = (
        portioned(bucketed_df, *join_keys, source=larger_df)
        .distinct()
        .groupBy(*join_keys, "tick")
        .agg(
            F.count("*").alias("n_samples"),
            F.max(finite_or_null("v")).alias("v"),
            F.max(F.abs(finite_or_null("a"))).alias("accel"),
            F.sum(positive_or_null("hr")).alias("sum_hr"),
            F.count(positive_or_null("hr")).alias("n_hr"),
        )
    )
    return (
        takeoffs_df.join(ticks_df, join_keys)
        .withColumn("offset", F.col("tick") * MICROS_PER_TICK - event_micros)
        .filter(F.col("offset").between(-APPROACH_MICROS, LANDING_MICROS))
    )


def compute_sensor_context(events_df: DataFrame, readings_df: DataFrame) -> DataFrame:
    """Compute approach speed, peak acceleration and mean heart rate per takeoff with samples."""
    return (
        _join_takeoff_samples(events_df, readings_df)
        .groupBy(*STREAM_KEY, "event_time", "jump_height")
        .agg(
            F.sum("n_samples").alias("n_samples"),
            F.expr("max(v) FILTER (WHERE offset <= 0) AS approach_v"),
            F.max("accel").alias("peak_accel"),
            F.expr("try_divide(sum(sum_hr), sum(n_hr)) AS mean_hr"),
        )
    )


@dataclass(frozen=True)
class SpikeRule:
    """Thresholds for classifying a spike by approach speed, braking and relative jump height."""

    approach_v: float = 2.0
    braking_share: float = 0.2
    height_share: float = 0.9
    min_instants: int = 5


def classify_spikes(
    events_df: DataFrame, readings_df: DataFrame, rule: SpikeRule
) -> DataFrame:
    """Classify each takeoff that has nearby samples and return the supporting metrics.

    Blockers and setters jump from standing, whereas attackers run up and then brake to convert
    speed into height. ``kind`` is ``spike`` if the approach, braking and height thresholds are all
    met, ``running`` if the approach threshold is met but not both others, and ``standing`` if it
    is not met. ``spike_score`` is the lowest metric-to-threshold ratio, so a spike scores at
    least 1. Height is relative to the athlete's own mean and is ignored when null. A takeoff with
    too few preceding speed readings is ``unclassified``, with an explanation in ``reason``.
    """
    mean_height_df = events_df.filter(is_jump()).distinct().groupBy("athlete_id")
    mean_height_df = mean_height_df.agg(
        F.avg(positive_or_null("jump_height")).alias("usual_height")
    )
    approach_filter = "FILTER (WHERE offset <= 0 AND v IS NOT NULL)"
    return (
        _join_takeoff_samples(events_df, readings_df)
        .groupBy(*STREAM_KEY, "event_time", "jump_height")
        .agg(
            F.expr(f"count(*) {approach_filter} AS n_instants"),
            F.expr(f"max(v) {approach_filter} AS approach_v"),
            F.expr(f"max_by(v, offset) {approach_filter} AS take_off_v"),
        )
        .join(mean_height_df, "athlete_id", "left")
        .selectExpr(
            *STREAM_KEY,
            *("event_time", "jump_height", "n_instants", "approach_v", "take_off_v"),
            "IF(approach_v <= 0, 0, 1 - take_off_v / approach_v) AS braking_share",
            "round(jump_height / usual_height, 6) AS height_share",
            f"""IF(n_instants >= {max(rule.min_instants, 1)},
                   least(approach_v / {rule.approach_v}, braking_share / {rule.braking_share},
                         height_share / {rule.height_share}), NULL) AS spike_score""",
            "spike_score >= 1 AS is_spike",
            f"""CASE WHEN is_spike IS NULL THEN 'unclassified' WHEN is_spike THEN 'spike'
                     WHEN approach_v >= {rule.approach_v} THEN 'running'
                     ELSE 'standing' END AS kind""",
            "IF(is_spike IS NULL, 'too few speeds before the take-off', NULL) AS reason",
        )
    )


def count_daily_spikes(
    events_df: DataFrame, classified_df: DataFrame, resolver: OwnerResolver
) -> DataFrame:
    """Count total jumps, classified jumps and spikes for each athlete-day with a jump."""
    combined_df = union_by_name(
        [
            jumps(events_df).selectExpr("athlete_id", "event_time", "true AS jump"),
            classified_df,
        ]
    )
    return (
        resolver.of_tracking(combined_df)
        .filter("internal_key IS NOT NULL")
        .groupBy("internal_key", F.to_date("event_time").alias("day"))
        .agg(
            F.count("jump").alias("n_jumps"),
            F.count("kind").alias("n_with_signal"),
            F.count("is_spike").alias("n_classified"),
            F.count_if("is_spike").alias("n_spikes"),
            F.expr("avg(int(is_spike)) AS spike_share"),
            F.expr("avg(jump_height) FILTER (WHERE is_spike) AS spike_height"),
            F.expr("max(approach_v) FILTER (WHERE is_spike) AS best_approach_v"),
        )
        .withColumn("coverage", F.col("n_classified") / F.col("n_jumps"))
    )


def _merge_partial_bouts(partial_bouts_df: DataFrame, group_key: Column) -> DataFrame:
    """Merge partial bouts into one row per stream and ``group_key``."""
    return (
        partial_bouts_df.groupBy(*STREAM_KEY, group_key.alias("group"))
        .agg(
            F.min("start_at").alias("start_at"),
            F.max("end_at").alias("end_at"),
            *(
                F.sum(name).alias(name)
                for name in ("n_jumps", "n_heights", "sum_height")
            ),
            F.max("max_height").alias("max_height"),
        )
        .drop("group")
    )


def build_partial_bouts(distinct_jumps_df: DataFrame) -> DataFrame:
    """Pre-aggregate jumps into time buckets of :data:`BOUT_GAP_MICROS`.

    Jumps in the same bucket always belong to the same bout.
    """
    height = finite_or_null("jump_height")
    single_jump_bouts_df = distinct_jumps_df.select(
        *STREAM_KEY,
        F.col("event_time").alias("start_at"),
        F.col("event_time").alias("end_at"),
        F.lit(1).alias("n_jumps"),
        height.isNotNull().cast("int").alias("n_heights"),
        height.alias("sum_height"),
        height.alias("max_height"),
    )
    return _merge_partial_bouts(
        single_jump_bouts_df, floor_div(F.unix_micros("start_at"), BOUT_GAP_MICROS)
    )


def merge_bouts(partial_bouts_df: DataFrame) -> DataFrame:
    """Sessionize a stream's partial or complete bouts with a gap of :data:`BOUT_GAP_MICROS`.

    A stream has at most two partial bouts per minute, regardless of its jump count.
    """
    stream_window = Window.partitionBy(*STREAM_KEY).orderBy("start_at")
    previous_end = F.max("end_at").over(
        stream_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    sessionized_df = partial_bouts_df.withColumn(
        "pause", F.unix_micros("start_at") - F.unix_micros(previous_end)
    ).withColumn(
        "bout", F.count_if(F.col("pause") > BOUT_GAP_MICROS).over(stream_window)
    )
    return _merge_partial_bouts(sessionized_df, F.col("bout"))
