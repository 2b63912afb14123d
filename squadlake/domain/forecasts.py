"""Features and models for morning recovery, next-day soreness and session clustering."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from squadlake.domain import stats
from squadlake.domain.daily import ATHLETE_DAY_KEY, DailySeries, moved
from squadlake.domain.wellness import HIGHEST_SCORE, LOWEST_SCORE
from squadlake.operators import clustering
from squadlake.operators.regression import LinearModel, Moments

RECOVERY_FEATURES = ("sleep_hours", "previous_load")

BASELINE_FEATURES = ("soreness", "player_load")
HISTORY_FEATURES = ("usual_soreness", "earlier_soreness")

INTENSITY_FEATURES = ("minutes", "load_per_minute", "metres_per_minute")


def rmse(prediction: Column, label_col: str) -> Column:
    """Return an aggregate expression for the root mean squared error of a prediction."""
    return F.sqrt(F.avg(F.pow(prediction - F.col(label_col), 2)))


def build_recovery_examples(series: DailySeries, train_before: date) -> DataFrame:
    """Return the days with both sleep and a recovery score, joined to the previous day's load."""
    return (
        series.rest()
        .filter("sleep_hours IS NOT NULL AND recovery_score IS NOT NULL")
        .join(
            moved(series.load(), 1, previous_load="player_load"),
            ATHLETE_DAY_KEY,
            "left",
        )
        .fillna(0.0, ["previous_load"])
        .withColumn("is_training", F.col("day") < train_before)
        .select(*ATHLETE_DAY_KEY, "is_training", *RECOVERY_FEATURES, "recovery_score")
    )


def build_soreness_examples(series: DailySeries, train_before: date) -> DataFrame:
    """Return the days with both a soreness score and a next-day label. No feature looks ahead."""
    window = Window.partitionBy("internal_key").orderBy("day")
    return (
        series.scores("soreness")
        .join(series.load(), ATHLETE_DAY_KEY, "left")
        .select(
            *ATHLETE_DAY_KEY,
            "soreness",
            F.coalesce("player_load", F.lit(0.0)).alias("player_load"),
            F.lead("soreness").over(window).alias("next_soreness"),
            F.lead("day").over(window).alias("label_day"),
            F.avg("soreness").over(window).alias("usual_soreness"),
            F.coalesce(F.lag("soreness").over(window), "soreness").alias(
                "earlier_soreness"
            ),
        )
        .filter("label_day = date_add(day, 1)")
        .withColumn("is_training", F.col("label_day") < train_before)
    )


def fit_soreness_models(train_df: DataFrame) -> tuple[LinearModel, LinearModel]:
    """Return the selected model and a baseline that uses only same-day soreness and load.

    History features are included only if they improve the information criterion. With no training
    data, both models fall back to a naive forecast that predicts today's score for tomorrow.
    """
    moments = Moments.of(
        train_df, ["next_soreness", *BASELINE_FEATURES, *HISTORY_FEATURES]
    )
    if not moments.count:
        naive_model = LinearModel(0.0, {"soreness": 1.0}, 0, 0.0)
        return naive_model, naive_model
    feature_sets = (
        moments.varying([*BASELINE_FEATURES, *HISTORY_FEATURES[:n]])
        for n in range(len(HISTORY_FEATURES) + 1)
    )
    # A small ridge penalty keeps the fit solvable when features are perfectly collinear.
    candidates = [
        moments.fit("next_soreness", features, ridge=1e-8) for features in feature_sets
    ]
    return min(candidates, key=LinearModel.information_criterion), candidates[0]


def clip_to_score_scale(prediction: Column) -> Column:
    """Clip a prediction to the score range, rounding away noise caused by summation order."""
    return F.least(
        F.greatest(F.round(prediction, 4), F.lit(LOWEST_SCORE)), F.lit(HIGHEST_SCORE)
    )


def compute_session_intensities(stats_raw: DataFrame) -> DataFrame:
    """Compute duration and intensity of latest stats rows with positive time, load and distance."""
    return (
        stats.get_latest_stats(stats_raw, *stats.NARROW_METRICS)
        .filter(" AND ".join(f"{name} > 0" for name in stats.NARROW_METRICS))
        .selectExpr(
            "ingest_id",
            "field_time / 60 AS minutes",
            "total_player_load / minutes AS load_per_minute",
            "total_distance / minutes AS metres_per_minute",
        )
    )


@dataclass(frozen=True)
class SessionClusters:
    """K-means session clusters, ordered by ascending load per minute, and their feature scaling."""

    offsets: np.ndarray
    spreads: np.ndarray
    centres: np.ndarray
    means: np.ndarray
    ending: clustering.ConvergenceStats

    @staticmethod
    def _scaled(
        sessions: DataFrame, means: np.ndarray, stddevs: np.ndarray
    ) -> DataFrame:
        return sessions.withColumns(
            {
                f"z_{name}": (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
                for name, mean, stddev in zip(
                    INTENSITY_FEATURES, means.tolist(), stddevs.tolist()
                )
            }
        )

    @classmethod
    def fit(cls, sessions: DataFrame, k: int) -> SessionClusters:
        """Fit k-means on :func:`compute_session_intensities` output, scanning it multiple times."""
        moments = Moments.of(sessions, INTENSITY_FEATURES)
        stddevs = np.array([moments.spread(name) for name in INTENSITY_FEATURES])
        centroids = means = np.zeros((1, len(INTENSITY_FEATURES)))
        convergence = clustering.ConvergenceStats(0, 0.0, True)
        if moments.count:
            scaled_df = cls._scaled(sessions, moments.means, stddevs)
            centroids, means, convergence = clustering.k_means(
                scaled_df, [f"z_{n}" for n in INTENSITY_FEATURES], k
            )
        order = np.argsort(
            means[:, INTENSITY_FEATURES.index("load_per_minute")], kind="stable"
        )
        means = moments.means + means[order] * stddevs
        return cls(moments.means, stddevs, centroids[order], means, convergence)

    def assign(self, sessions: DataFrame) -> DataFrame:
        """Add a ``cluster`` column with the index of each session's nearest centroid."""
        cluster = clustering.nearest_centre_index(
            [f"z_{name}" for name in INTENSITY_FEATURES], self.centres
        )
        scaled_df = self._scaled(sessions, self.offsets, self.spreads)
        return scaled_df.select(*sessions.columns, cluster.alias("cluster"))
