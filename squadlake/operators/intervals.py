"""Temporal joins that select one match per row without enumerating all candidate pairs.

Both sides are unioned, deduplicated by time, and scanned in time order. The scan runs in slices
of a few minutes, with per-slice summaries carrying state between them, so even a single day of a
hot key is spread across many tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from squadlake.functions.numbers import floor_div
from squadlake.functions.times import MICROS_PER_DAY, MICROS_PER_SECOND
from squadlake.operators.frames import union_by_name
from squadlake.session import written_out

SLICE_MICROS = 300 * MICROS_PER_SECOND


def _with_running_max(
    df: DataFrame,
    group_cols: Sequence[str],
    time_col: str,
    **specs: tuple[Column, Callable[[str], Column]],
) -> DataFrame:
    """Add running maximums within each group, ordered by ``time_col``.

    ``specs`` maps each output column to a value and a sort direction. Rows with the same time are
    included in each other's window frame.
    """
    sliced_df = df.withColumn("_slice", floor_div(time_col, SLICE_MICROS)).repartition(
        *group_cols, "_slice"
    )
    summary_df = sliced_df.groupBy(*group_cols, "_slice").agg(
        *(F.max(value).alias(name) for name, (value, _) in specs.items())
    )
    for name, (value, direction) in specs.items():
        slice_window = Window.partitionBy(*group_cols, "_slice").orderBy(
            direction(time_col)
        )
        group_window = Window.partitionBy(*group_cols).orderBy(direction("_slice"))
        sliced_df = sliced_df.withColumn(
            f"{name}_within", F.max(value).over(slice_window)
        )
        summary_df = summary_df.withColumn(
            name,
            F.max(name).over(group_window.rowsBetween(Window.unboundedPreceding, -1)),
        )
    return sliced_df.join(summary_df, [*group_cols, "_slice"]).select(
        *df.columns, *(F.greatest(name, f"{name}_within").alias(name) for name in specs)
    )


def asof_join(
    df: DataFrame,
    events_df: DataFrame,
    key: str,
    times: tuple[str, str],
    max_age_micros: int,
) -> DataFrame:
    """Add ``event``: the latest event with the same key at or before each row's timestamp.

    ``times`` names the timestamp columns of ``df`` and ``events_df``. Ties are broken by the
    greatest values of the event's other columns, in column order. ``event`` is null if there is
    no match within ``max_age_micros``.
    """
    row_time, event_time = times
    event = F.struct(
        event_time, *(c for c in events_df.columns if c not in (key, event_time))
    )
    union_df = written_out(
        union_by_name(
            [
                df.withColumn("_at", F.unix_micros(row_time)),
                events_df.select(
                    key, F.unix_micros(event_time).alias("_at"), event.alias("_event")
                ),
            ]
        )
    )
    timeline_df = union_df.groupBy(key, "_at").agg(F.max("_event").alias("_event"))
    latest_df = _with_running_max(
        timeline_df, [key], "_at", event=(F.col("_event"), F.asc)
    ).drop("_event")
    age = F.col("_at") - F.unix_micros(F.col("event")[event_time])
    return (
        union_df.filter("_event IS NULL")
        .join(latest_df.filter(age <= max_age_micros), [key, "_at"], "left")
        .select(*df.columns, "event")
    )


def _explode_by_start_day(intervals_df: DataFrame, key: str) -> DataFrame:
    """Repeat each interval for every ``_day`` it covers on which an interval of its key starts.

    An overlap always begins at the start of an interval, so other days can be skipped.
    """
    dated_df = intervals_df.withColumn("_day", floor_div("_start", MICROS_PER_DAY))
    last_day = floor_div(F.col("_end") - 1, MICROS_PER_DAY)
    start_days_df = dated_df.groupBy(key).agg(F.collect_set("_day").alias("_days"))
    later_days = F.filter(
        "_days", lambda day: (day > F.col("_day")) & (day <= last_day)
    )
    multi_day_df = dated_df.filter(last_day > F.col("_day")).join(start_days_df, key)
    return dated_df.unionByName(
        multi_day_df.withColumn("_day", F.explode(later_days)).drop("_days")
    )


def _rank_by_start(intervals_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Add each interval's zero-based ``_rank`` by start in its group, and the group's ``_size``."""
    sliced_df = intervals_df.withColumn("_slice", floor_div("_start", SLICE_MICROS))
    group_window = Window.partitionBy(*group_cols)
    counts_df = (
        sliced_df.groupBy(*group_cols, "_slice")
        .count()
        .withColumns(
            {
                "_before": F.sum("count").over(group_window.orderBy("_slice"))
                - F.col("count"),
                "_size": F.sum("count").over(group_window),
            }
        )
    )
    row_number = F.row_number().over(
        Window.partitionBy(*group_cols, "_slice").orderBy("_start")
    )
    return (
        sliced_df.withColumn("_place", row_number)
        .join(counts_df, [*group_cols, "_slice"])
        .selectExpr(*intervals_df.columns, "_before + _place - 1 AS _rank", "_size")
    )


def max_overlap_join(df: DataFrame, candidates_df: DataFrame, key: str) -> DataFrame:
    """Add ``match``, the same-key candidate with the largest overlap, and ``overlap_micros``.

    Both sides need ``start`` and ``end`` timestamps with ``start < end``. Ties are broken by the
    greatest values of the candidate's other columns, in column order. Both new columns are null
    if nothing overlaps; intervals that only share an endpoint do not overlap.

    Intervals are ranked by start and recursively halved, so each row and candidate are compared
    in exactly one block, in which it is known which of the two starts first. Once a block is
    sorted by end, its candidates rank by overlap independently of the row, so a running maximum
    in each direction finds the best match. This takes O(n log n) steps rather than O(n^2).
    """
    payload_cols = [
        name for name in candidates_df.columns if name not in (key, "start", "end")
    ]
    interval_keys = [key, "_start", "_end"]
    bound_exprs = ("unix_micros(start) AS _start", "unix_micros(end) AS _end")
    union_df = written_out(
        union_by_name(
            [
                df.selectExpr("*", *bound_exprs),
                candidates_df.selectExpr(
                    key, *bound_exprs, f"struct({', '.join(payload_cols)}) AS _match"
                ),
            ]
        )
    )
    intervals_df = union_df.groupBy(*interval_keys, F.isnull("_match")).agg(
        F.max("_match").alias("_match")
    )
    ranked_df = _rank_by_start(
        _explode_by_start_day(intervals_df.select(*interval_keys, "_match"), key),
        [key, "_day"],
    )
    blocks_df = (
        written_out(ranked_df)
        .withColumn(
            "_level", F.expr("explode(sequence(0, length(bin(_size - 1)) - 1))")
        )
        .selectExpr(
            "*",
            "shiftright(_rank, _level + 1) AS _block",
            "(getbit(_rank, _level) = 0) = (_match IS NOT NULL) AS _candidates_start_first",
        )
    )
    start_penalty = "IF(_candidates_start_first, 0, _start)"

    def score_candidate(score: str) -> Column:
        return F.expr(
            f"IF(_match IS NULL, NULL, struct({score} AS score, _match, _start, _end))"
        )

    def compute_overlap(candidate: str) -> Column:
        overlap = (
            f"least(_end, {candidate}._end) - greatest(_start, {candidate}._start)"
        )
        result = f"struct({overlap} AS micros, {candidate}._match AS match)"
        return F.expr(f"IF({candidate} IS NOT NULL AND {overlap} > 0, {result}, NULL)")

    running_max_df = _with_running_max(
        blocks_df,
        [key, "_day", "_level", "_block", "_candidates_start_first"],
        "_end",
        _ends_earlier=(score_candidate(f"_end - {start_penalty}"), F.asc),
        _ends_later=(score_candidate(f"- {start_penalty}"), F.desc),
    )
    best_match = F.max(
        F.greatest(compute_overlap("_ends_earlier"), compute_overlap("_ends_later"))
    )
    matches_df = (
        running_max_df.filter("_match IS NULL")
        .groupBy(*interval_keys)
        .agg(best_match.alias("best"))
    )
    return (
        union_df.filter("_match IS NULL")
        .join(matches_df, interval_keys, "left")
        .selectExpr(*df.columns, "best.match", "best.micros AS overlap_micros")
    )
