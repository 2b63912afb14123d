"""Operations over a global sort order that avoid shuffling all rows into a single partition."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from squadlake.functions.documents import JSON_WRITE_OPTIONS
from squadlake.llm.expressions import constant_array, bisect_last_at_most

MAX_RANGES = 2**17
_SAMPLES_PER_RANGE = 32


class KeyRanges:
    """A range partitioner over a struct ``key``, with about ``rows_per_range`` rows per range.

    Each lower bound is an existing key, and the first is the minimum. Bounds are sampled by hash
    rather than at random, so they are deterministic across runs and task retries.
    """

    def __init__(self, rows: DataFrame, key: Column, rows_per_range: int) -> None:
        keys_df = rows.select(key.alias("key"))
        num_rows = keys_df.count()
        parallelism = rows.sparkSession.sparkContext.defaultParallelism
        target_ranges = min(
            max(-(-num_rows // rows_per_range), parallelism), MAX_RANGES
        )
        stride = max(num_rows // (target_ranges * _SAMPLES_PER_RANGE), 1)
        sampled_keys = F.collect_set(
            F.when(F.pmod(F.xxhash64("key"), stride) == 0, F.col("key"))
        )
        sorted_sample = F.sort_array(
            F.array_compact(F.array_union(sampled_keys, F.array(F.min("key"))))
        )
        sample_size = F.size("sample")
        bounds = F.filter(
            "sample",
            lambda _, i: i.cast("long") * target_ranges % sample_size < target_ranges,
        )
        sample_df = keys_df.agg(sorted_sample.alias("sample"))
        bounds_json, num_bounds = sample_df.select(
            F.to_json(bounds, JSON_WRITE_OPTIONS), F.size(bounds)
        ).first()
        self.count = max(num_bounds, 1)
        self._bounds = F.from_json(
            F.lit(bounds_json), ArrayType(keys_df.schema["key"].dataType)
        )

    def range_of(self, key: Column) -> Column:
        """Return the zero-based ID of the range containing ``key``."""
        return bisect_last_at_most(self._bounds, self.count, key)

    def first_key(self, range_id: Column) -> Column:
        """Return the minimum key of a range."""
        return F.get(self._bounds, range_id)

    def deal(self, rows: DataFrame) -> DataFrame:
        """Repartition ``rows`` into one partition per value of the ``range`` column."""
        return rows.repartitionById(self.count, "range")


def with_running_totals(
    rows: DataFrame, key: str, size_col: str, rows_per_range: int = 2**20
) -> DataFrame:
    """Add a zero-based ``rank`` and a running total ``stop``, ordered by a unique struct ``key``.

    ``stop`` sums ``size_col`` up to and including the current row. ``rows`` is scanned several times.
    """
    ranges = KeyRanges(rows, F.col(key), rows_per_range)
    ranged_df = rows.withColumn("range", ranges.range_of(F.col(key)))
    totals = ranged_df.groupBy("range").agg(
        F.count("*").alias("rows"), F.sum(size_col).alias("size")
    )
    totals = {row["range"]: row for row in totals.collect()}

    def get_range_offset(metric: str) -> Column:
        range_totals = (
            totals[i][metric] if i in totals else 0 for i in range(ranges.count)
        )
        prefix_sums = accumulate(range_totals, initial=0)
        return constant_array(list(prefix_sums), "long")[F.col("range")]

    running_window = (
        Window.partitionBy("range")
        .orderBy(key)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return ranges.deal(ranged_df).select(
        *rows.columns,
        (get_range_offset("rows") + F.row_number().over(running_window) - 1).alias(
            "rank"
        ),
        (get_range_offset("size") + F.sum(size_col).over(running_window)).alias("stop"),
    )
