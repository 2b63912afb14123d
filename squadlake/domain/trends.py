"""Training load trends. Inputs have one row per athlete and day, which bounds window size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from squadlake.domain.daily import ATHLETE_DAY_KEY

# Maps each trend grain to its date truncation unit.
GRAINS = {"week": "week", "month": "month", "season": "year"}

ACUTE_DAYS, CHRONIC_DAYS = 7, 28
FATIGUE_DAYS, FITNESS_DAYS = 7, 42

# Exponentially weighted sums reset their scale factor at this interval to avoid overflow.
_BLOCK_DAYS = 512


def compute_period_trends(training_days: DataFrame) -> DataFrame:
    """Compute load, jumps and their ratio per week, month and season, with prior-period load."""
    stack_args = ", ".join(
        f"'{grain}', trunc(day, '{unit}'), trunc(date_sub(trunc(day, '{unit}'), 1), '{unit}')"
        for grain, unit in GRAINS.items()
    )
    period_window = Window.partitionBy("internal_key", "grain").orderBy("period_start")
    is_consecutive = F.lag("period_start").over(period_window) == F.col(
        "previous_start"
    )
    return (
        training_days.selectExpr(
            "*",
            f"stack({len(GRAINS)}, {stack_args}) (grain, period_start, previous_start)",
        )
        .groupBy("internal_key", "grain", "period_start", "previous_start")
        .agg(
            F.count("*").alias("active_days"),
            F.expr("coalesce(sum(player_load), 0) AS player_load"),
            F.sum("jumps").alias("jumps"),
        )
        .withColumn("load_index", F.try_divide("player_load", "jumps"))
        .withColumn(
            "previous_load",
            F.when(is_consecutive, F.lag("player_load").over(period_window)),
        )
        .selectExpr(
            "* EXCEPT (previous_start)",
            "try_divide(player_load, previous_load) AS load_ratio",
        )
    )


def fill_rest_days(daily_load: DataFrame) -> DataFrame:
    """Fill date gaps between each athlete's first and last day, defaulting the load to 0.0.

    ``day_no`` is the zero-based offset from the athlete's first day.
    """
    athlete_window = Window.partitionBy("internal_key").orderBy("day")
    return (
        daily_load.select(
            "internal_key",
            "player_load",
            F.col("day").alias("session_day"),
            F.first("day").over(athlete_window).alias("first_day"),
            F.coalesce(F.date_sub(F.lead("day").over(athlete_window), 1), "day").alias(
                "rest_until"
            ),
        )
        .selectExpr(
            "*", "explode(sequence(0, datediff(rest_until, session_day))) AS days_on"
        )
        .selectExpr(
            "internal_key",
            "date_add(session_day, days_on) AS day",
            "IF(days_on = 0, coalesce(player_load, 0), 0) AS player_load",
            "datediff(session_day, first_day) + days_on AS day_no",
        )
    )


def compute_acute_chronic_load(daily_load: DataFrame) -> DataFrame:
    """Compute the 7-day and 28-day rolling mean load. Each is null until its window is full."""

    def rolling_mean(days: int) -> Column:
        window = (
            Window.partitionBy("internal_key").orderBy("day").rowsBetween(1 - days, 0)
        )
        return F.when(
            F.col("day_no") >= days - 1, F.sum("player_load").over(window) / days
        )

    return (
        fill_rest_days(daily_load)
        .withColumns(
            {
                "acute_load": rolling_mean(ACUTE_DAYS),
                "chronic_load": rolling_mean(CHRONIC_DAYS),
            }
        )
        .selectExpr(
            "* EXCEPT (day_no)", "try_divide(acute_load, chronic_load) AS load_ratio"
        )
    )


def compute_fitness_fatigue(daily_load: DataFrame) -> DataFrame:
    """Compute slow (fitness) and fast (fatigue) exponentially weighted moving averages of load.

    The recurrence ``level = decay * level + load / days`` unrolls to a running sum of loads scaled
    by powers of ``decay``, which a window computes in one pass. To avoid overflow on long
    histories, the exponent resets in each block of days and earlier blocks are carried forward.
    """
    block_window = Window.partitionBy("internal_key", "block").orderBy("day")
    prior_blocks_window = (
        Window.partitionBy("internal_key")
        .orderBy("block")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    decay_factors = {"fitness": 1 - 1 / FITNESS_DAYS, "fatigue": 1 - 1 / FATIGUE_DAYS}
    block_offset = F.col("day_no") % _BLOCK_DAYS

    def block_ewma(decay: float) -> Column:
        scale = F.pow(decay, block_offset)
        return (
            F.sum(F.col("player_load") / scale).over(block_window) * scale * (1 - decay)
        )

    block_end = F.when(
        block_offset == _BLOCK_DAYS - 1, F.struct("day_no", *decay_factors)
    )
    return (
        fill_rest_days(daily_load)
        .selectExpr("*", f"day_no div {_BLOCK_DAYS} AS block")
        .withColumns({name: block_ewma(decay) for name, decay in decay_factors.items()})
        .withColumn("block_ends", F.collect_list(block_end).over(prior_blocks_window))
        .selectExpr(
            *ATHLETE_DAY_KEY,
            "player_load",
            *(
                f"""aggregate(block_ends, {name}, (level, past) ->
                    level + past.{name} * pow({decay!r}D, day_no - past.day_no)) AS {name}"""
                for name, decay in decay_factors.items()
            ),
        )
        .selectExpr("*", "IF(fitness > 0, fatigue / fitness, NULL) AS strain_ratio")
    )
