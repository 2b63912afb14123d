"""Validate and pivot self-reported daily wellness scores."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from squadlake.functions.text import lowered
from squadlake.functions.times import (
    MIN_EPOCH_SECONDS,
    MICROS_PER_SECOND,
    is_valid_time,
)

METRICS = ("soreness", "mental_wellbeing", "physical_wellbeing")
LOWEST_SCORE, HIGHEST_SCORE = 1, 10


def invalid_reason() -> Column:
    """Return the reason a submission fails validation, or null if it is valid."""
    return (
        F.when(F.col("internal_key").isNull(), "no athlete")
        .when(~is_valid_time("survey_date").eqNullSafe(True), "no date")
        .when(
            ~F.col("score").between(LOWEST_SCORE, HIGHEST_SCORE).eqNullSafe(True),
            "score off the scale",
        )
        .when(~lowered("metric").isin(*METRICS).eqNullSafe(True), "unknown metric")
    )


def find_invalid_submissions(wellness: DataFrame) -> DataFrame:
    """Return the submissions that fail validation, each with its ``reason``."""
    return wellness.withColumn("reason", invalid_reason()).filter("reason IS NOT NULL")


def pivot_latest_scores(
    wellness: DataFrame, metrics: Sequence[str] = METRICS
) -> DataFrame:
    """Pivot to one row per athlete and ``day``, with the latest valid score for each metric.

    Submissions without a valid timestamp sort earliest, and ties go to the highest score.
    Timestamp and score are packed into one integer so Spark can take the max without sorting.
    """
    micros_since_min_time = (
        F.unix_micros("submitted_at") - MIN_EPOCH_SECONDS * MICROS_PER_SECOND
    )
    sort_key = F.when(
        is_valid_time("submitted_at"), micros_since_min_time + 1
    ).otherwise(0)
    radix = HIGHEST_SCORE + 1

    def latest_score(metric: str) -> Column:
        return F.expr(
            f"int(max(entry) FILTER (WHERE metric = '{metric}') % {radix}) AS {metric}"
        )

    return (
        wellness.filter(lowered("metric").isin(*metrics) & invalid_reason().isNull())
        .withColumns(
            {"metric": lowered("metric"), "entry": sort_key * radix + F.col("score")}
        )
        .groupBy("internal_key", F.col("survey_date").alias("day"))
        .agg(*map(latest_score, metrics))
    )
