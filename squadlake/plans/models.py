"""Modeling jobs: jump height analysis, recovery and soreness prediction, and session clustering."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from squadlake.domain import forecasts, readiness
from squadlake.domain.daily import ATHLETE_DAY_KEY
from squadlake.operators.regression import LinearModel, Moments
from squadlake.plans.inputs import load_daily_series
from squadlake.session import checkpointed
from squadlake.sources.lake import Lake
from squadlake.sources.tables import (
    JUMP_EVENTS,
    STATS_RAW,
    STRENGTH_SETS,
    WEARABLE_RAW,
    WELLNESS_DAILY,
    Table,
)

_JUMP_CONTEXT_TABLES = (JUMP_EVENTS, STATS_RAW, WEARABLE_RAW, WELLNESS_DAILY)

_COEFFICIENTS_DDL = "term STRING, coefficient DOUBLE"
_ERRORS_DDL = "predictor STRING, n_held_out BIGINT, rmse DOUBLE"
CAUSE_MODEL = Table("cause_model", _COEFFICIENTS_DDL)
CAUSE_FIT = Table("cause_model_fit", "n_days BIGINT, rmse DOUBLE, r_squared DOUBLE")
RECOVERY_MODEL = Table("recovery_model", _COEFFICIENTS_DDL)
RECOVERY_ERRORS = Table("recovery_model_errors", _ERRORS_DDL)
SORENESS_MODEL = Table("soreness_model", _COEFFICIENTS_DDL)
SORENESS_ERRORS = Table("soreness_model_errors", _ERRORS_DDL)
SESSION_TYPES = Table(
    "session_types",
    "cluster INT, feature STRING, cluster_mean DOUBLE, overall_mean DOUBLE, overall_stddev DOUBLE",
)
SESSION_TYPES_FIT = Table(
    "session_types_fit", "passes INT, moving_share DOUBLE, converged BOOLEAN"
)


def _terms(spark: SparkSession, table: Table, model: LinearModel | None) -> DataFrame:
    coefficients = model.terms() if model else {}
    return table.constant_rows(
        spark, [{"term": t, "coefficient": c} for t, c in coefficients.items()]
    )


def _compute_holdout_rmse(
    examples_df: DataFrame, label: str, predictions: Mapping[str, Column]
) -> DataFrame:
    metrics = (
        F.struct(
            F.lit(name).alias("predictor"),
            F.count("*").alias("n_held_out"),
            forecasts.rmse(prediction, label).alias("rmse"),
        )
        for name, prediction in predictions.items()
    )
    return (
        examples_df.filter("NOT is_training")
        .agg(F.array(*metrics).alias("e"))
        .select(F.inline("e"))
    )


def jump_height_baseline(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Compare daily jump height with the athlete's recent baseline; add sleep, soreness and load."""
    return readiness.compute_height_baselines(
        load_daily_series(Lake(spark, data_dir, store_dir), *_JUMP_CONTEXT_TABLES)
    )


def jump_driver_correlation(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Correlate each athlete's jump height with sleep, soreness and the previous day's load."""
    return readiness.compute_height_correlations(
        load_daily_series(Lake(spark, data_dir, store_dir), *_JUMP_CONTEXT_TABLES)
    )


def performance_root_causes(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    min_change: float = 0.03,
) -> DataFrame:
    """Rank likely causes on days when jump height deviates from baseline by ``min_change`` or more.

    One pooled model, stored as ``cause_model``, is fitted on the deviations of load, lifting, sleep
    and wellness from each athlete's own baseline. ``cause_model_fit`` reports the explained
    variance; the ranking is unreliable when ``r_squared`` is low.
    """
    lake = Lake(spark, data_dir, store_dir)
    deviations_df = checkpointed(
        readiness.compute_baseline_deviations(
            load_daily_series(lake, *_JUMP_CONTEXT_TABLES, STRENGTH_SETS)
        )
    )
    model = readiness.fit_cause_model(deviations_df)
    with lake.load(CAUSE_MODEL.name) as load:
        load.replace(CAUSE_MODEL, _terms(spark, CAUSE_MODEL, model))
        load.replace(CAUSE_FIT, readiness.evaluate_model_fit(deviations_df, model))
    return readiness.rank_causes(deviations_df, model, min_change)


def recovery_driver_model(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    train_before: date,
) -> DataFrame:
    """Return daily recovery scores with predictions based on sleep and the previous day's load.

    One linear model is fitted on the days before ``train_before`` and stored as
    ``recovery_model``, with its holdout error in ``recovery_model_errors``. The prediction is
    null if no model can be fitted to the training data.
    """
    lake = Lake(spark, data_dir, store_dir)
    label = "recovery_score"
    features = forecasts.RECOVERY_FEATURES
    series = load_daily_series(lake, WEARABLE_RAW, STATS_RAW)
    examples_df = checkpointed(forecasts.build_recovery_examples(series, train_before))
    model = Moments.of(examples_df.filter("is_training"), [label, *features]).fit(
        label, features
    )
    prediction = model.prediction() if model else F.lit(None).cast("double")
    with lake.load(RECOVERY_MODEL.name) as load:
        load.replace(RECOVERY_MODEL, _terms(spark, RECOVERY_MODEL, model))
        load.replace(
            RECOVERY_ERRORS,
            _compute_holdout_rmse(examples_df, label, {"model": prediction}),
        )
    return examples_df.withColumn("expected_score", prediction)


def soreness_forecast(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    train_before: date,
) -> DataFrame:
    """Predict next-day soreness for each holdout day, using only data available up to that day.

    The model is trained on scores reported before ``train_before`` and stored as
    ``soreness_model``; ``soreness_model_errors`` compares it with the baseline.
    """
    lake = Lake(spark, data_dir, store_dir)
    series = load_daily_series(lake, WELLNESS_DAILY, STATS_RAW)
    examples_df = checkpointed(forecasts.build_soreness_examples(series, train_before))
    model, baseline = forecasts.fit_soreness_models(examples_df.filter("is_training"))
    prediction = forecasts.clip_to_score_scale(model.prediction())
    with lake.load(SORENESS_MODEL.name) as load:
        load.replace(SORENESS_MODEL, _terms(spark, SORENESS_MODEL, model))
        predictions = {"model": prediction, "baseline": baseline.prediction()}
        load.replace(
            SORENESS_ERRORS,
            _compute_holdout_rmse(examples_df, "next_soreness", predictions),
        )
    return examples_df.filter("NOT is_training").select(
        *ATHLETE_DAY_KEY,
        "soreness",
        "player_load",
        "next_soreness",
        prediction.alias("predicted"),
    )


def session_type_clusters(
    spark: SparkSession, data_dir: str, store_dir: str | None = None, *, kinds: int = 4
) -> DataFrame:
    """Cluster athletes' sessions into ``kinds`` training types by duration and intensity.

    The centroids and scaling parameters are stored as ``session_types``, and the convergence
    status as ``session_types_fit``.
    """
    lake = Lake(spark, data_dir, store_dir)
    sessions_df = checkpointed(
        forecasts.compute_session_intensities(lake.read(STATS_RAW))
    )
    model = forecasts.SessionClusters.fit(sessions_df, kinds)
    centroid_rows = [
        dict(
            zip(
                SESSION_TYPES.columns,
                (cluster, feature, centroid[i], model.offsets[i], model.spreads[i]),
            )
        )
        for cluster, centroid in enumerate(model.means)
        for i, feature in enumerate(forecasts.INTENSITY_FEATURES)
    ]
    with lake.load(SESSION_TYPES.name) as load:
        load.replace(SESSION_TYPES, SESSION_TYPES.constant_rows(spark, centroid_rows))
        load.replace(
            SESSION_TYPES_FIT,
            SESSION_TYPES_FIT.constant_rows(spark, [model.ending._asdict()]),
        )
    return model.assign(sessions_df)
