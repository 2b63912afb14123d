"""Jump height as a readiness indicator: baselines, correlations and change attribution."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from squadlake.domain.daily import ATHLETE_DAY_KEY, DailySeries, moved
from squadlake.domain.wellness import METRICS
from squadlake.functions.numbers import EPSILON, snap_to_zero
from squadlake.operators.frames import union_by_name
from squadlake.operators.regression import LinearModel, Moments

# An athlete's baseline is a trailing mean that requires a minimum number of days with data.
BASELINE_DAYS = 28
MIN_BASELINE_DAYS = 3

MIN_CORRELATION_PAIRS = 5
CONTEXT_COLUMNS = ("sleep_hours", "soreness", "previous_load")

# Maps each candidate cause of a jump height change to its source category.
CAUSE_CATEGORIES = {
    "previous_day_load": "load",
    "weekly_load": "load",
    "recent_lifting_kg": "lifting",
    "sleep_hours": "sleep",
    "soreness": "wellness",
    "mental_wellbeing": "wellness",
    "physical_wellbeing": "wellness",
}

# The causes are correlated (daily load is part of weekly load), so apply light L2 regularization.
CAUSE_RIDGE_PENALTY = 0.05


def _athlete_window() -> WindowSpec:
    return Window.partitionBy("internal_key").orderBy(F.unix_date("day"))


def _trailing_window(days: int) -> WindowSpec:
    return _athlete_window().rangeBetween(-days, -1)


def _rolling_baseline(column: Column | str) -> Column:
    window = _trailing_window(BASELINE_DAYS)
    return F.when(
        F.count(column).over(window) >= MIN_BASELINE_DAYS, F.avg(column).over(window)
    )


def _join_height_context(series: DailySeries) -> DataFrame:
    return (
        series.jumping(measured_only=True)
        .join(series.rest(with_recovery=False), ATHLETE_DAY_KEY, "left")
        .join(series.scores("soreness"), ATHLETE_DAY_KEY, "left")
        .join(
            moved(series.load(), 1, previous_load="player_load"),
            ATHLETE_DAY_KEY,
            "left",
        )
        .fillna(0.0, ["previous_load"])
    )


def compute_height_baselines(series: DailySeries) -> DataFrame:
    """Compare daily mean jump height to the athlete's baseline, with sleep, soreness and load."""
    return (
        _join_height_context(series)
        .withColumn("baseline", _rolling_baseline("jump_height"))
        .selectExpr(
            *ATHLETE_DAY_KEY,
            "jumps AS n_jumps",
            "jump_height",
            "baseline",
            "try_divide(jump_height, baseline) AS height_ratio",
            *CONTEXT_COLUMNS,
        )
    )


def compute_height_correlations(series: DailySeries) -> DataFrame:
    """Compute each athlete's Pearson correlation of daily jump height with each context column."""
    stack_args = ", ".join(f"'{name}', double({name})" for name in CONTEXT_COLUMNS)
    has_variance = F.expr(
        f"least(max(x) - min(x), max(jump_height) - min(jump_height)) >= {EPSILON}"
    )
    pearson = F.expr(
        "covar_pop(x, jump_height) / (stddev_pop(x) * stddev_pop(jump_height))"
    )
    return (
        _join_height_context(series)
        .selectExpr(
            "internal_key",
            "jump_height",
            f"stack({len(CONTEXT_COLUMNS)}, {stack_args}) (driver, x)",
        )
        .filter("x IS NOT NULL")
        .groupBy("internal_key", "driver")
        .agg(
            F.count("*").alias("n_days"),
            F.when(has_variance, snap_to_zero(pearson)).alias("correlation"),
        )
        .filter(F.col("n_days") >= MIN_CORRELATION_PAIRS)
    )


def compute_baseline_deviations(series: DailySeries) -> DataFrame:
    """Compute each jump day's relative height ``change`` and each cause's deviation from baseline.

    Each cause has three columns: its value, ``usual_<cause>`` (its baseline over recent jump days)
    and ``off_<cause>`` (their difference). A missing value is treated as zero deviation.
    """
    metric_cols = ("jump_height", "player_load", "volume_kg", "sleep_hours", *METRICS)
    source_dfs = [
        series.jumping(measured_only=True),
        series.load(),
        series.lifting(),
        series.rest(with_recovery=False),
        series.scores(),
    ]

    def trailing_sum(name: str, days: int) -> Column:
        """Sum a column over the preceding ``days``; null if the athlete's history is shorter."""
        first_day = F.first("day").over(_athlete_window())
        window_sum = F.coalesce(F.sum(name).over(_trailing_window(days)), F.lit(0.0))
        return F.when(F.datediff("day", first_day) >= days, window_sum)

    return (
        union_by_name(source_dfs)
        .groupBy(*ATHLETE_DAY_KEY)
        .agg(*(F.max(name).cast("double").alias(name) for name in metric_cols))
        .withColumns(
            {
                "previous_day_load": trailing_sum("player_load", 1),
                "weekly_load": trailing_sum("player_load", 7),
                "recent_lifting_kg": trailing_sum("volume_kg", 2),
            }
        )
        .filter("jump_height IS NOT NULL")
        .withColumns(
            {
                "baseline": _rolling_baseline("jump_height"),
                **{f"usual_{c}": _rolling_baseline(c) for c in CAUSE_CATEGORIES},
            }
        )
        .filter("baseline > 0")
        .selectExpr(
            "* EXCEPT (player_load, volume_kg)",
            "jump_height / baseline - 1 AS change",
            *(
                f"coalesce({cause} - usual_{cause}, 0) AS off_{cause}"
                for cause in CAUSE_CATEGORIES
            ),
        )
    )


def fit_cause_model(deviations_df: DataFrame) -> LinearModel | None:
    """Fit a ridge regression of jump height change on cause deviations, pooled across athletes."""
    feature_cols = [f"off_{cause}" for cause in CAUSE_CATEGORIES]
    moments = Moments.of(deviations_df, ["change", *feature_cols])
    return moments.fit("change", moments.varying(feature_cols), CAUSE_RIDGE_PENALTY)


def evaluate_model_fit(
    deviations_df: DataFrame, model: LinearModel | None
) -> DataFrame:
    """Return a single row with the number of days fitted and the model's RMSE and R-squared."""
    mse = F.avg(F.pow(F.col("change") - (model.prediction() if model else 0), 2))
    return deviations_df.agg(
        F.count("*").alias("n_days"),
        F.sqrt(mse).alias("rmse"),
        (1 - F.try_divide(mse, F.var_pop("change"))).alias("r_squared"),
    )


def rank_causes(
    deviations_df: DataFrame, model: LinearModel | None, min_change: float
) -> DataFrame:
    """Rank all causes for each day that deviates from baseline by at least ``min_change``.

    A cause's ``effect`` is its weight times its deviation from the athlete's baseline, as a
    fraction of jump height. The largest effects in the direction of the change rank first, and
    opposing effects rank last. A final ``unexplained`` row holds the residual, so each day's
    effects sum to its change. These are associations, not proof of causation.
    """
    weights = model.weights if model else {}
    cause_structs = ", ".join(
        f"""named_struct(
            'effect', off_{cause} * {weights.get(f"off_{cause}", 0.0)!r}D, 'cause', '{cause}',
            'source', '{source}', 'value', {cause}, 'usual', usual_{cause})"""
        for cause, source in CAUSE_CATEGORIES.items()
    )
    residual_struct = """named_struct(
        'effect', change - aggregate(strongest_first, 0D, (sum, c) -> sum + c.effect),
        'cause', 'unexplained', 'source', 'none', 'value', NULL, 'usual', NULL)"""
    base_cols = (*ATHLETE_DAY_KEY, "jump_height", "baseline", "change")
    return (
        deviations_df.filter(F.abs("change") >= min_change)
        .selectExpr(*base_cols, f"sort_array(array({cause_structs})) AS rising")
        .selectExpr(
            *base_cols, "IF(change < 0, rising, reverse(rising)) AS strongest_first"
        )
        .selectExpr(
            *base_cols,
            f"posexplode(array_append(strongest_first, {residual_struct})) AS (place, c)",
        )
        .selectExpr(
            *base_cols,
            "place + 1 AS rank",
            *(f"c.{name}" for name in ("cause", "source", "value", "usual", "effect")),
            "try_divide(c.effect, change) AS share_of_change",
        )
    )
