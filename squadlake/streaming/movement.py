"""Streaming jobs for sensor samples and jump events.

Rows are deduplicated across micro-batches. Each stream stores digests of the rows it has
processed, partitioned by week, and checks a batch only against the weeks that the batch covers.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from squadlake.domain import jumps, sensor
from squadlake.domain.sensor import STREAM_KEY
from squadlake.operators.spreading import portioned, configure_split_size
from squadlake.sources.lake import Lake, Load
from squadlake.sources.merging import find_matching_rows, upsert
from squadlake.sources.tables import (
    JUMP_EVENTS,
    SENSOR_SAMPLES,
    Table,
    week_partition_expr,
)
from squadlake.streaming.batches import read_table_stream, store_new_batches

SAMPLE_DEDUP_STATE = Table(
    "sensor_windows_counted",
    "activity_id STRING, athlete_id STRING, week BIGINT, digest BINARY",
    partition="week",
    gathered=False,
)
WINDOWS = Table(
    "sensor_windows",
    """activity_id STRING, athlete_id STRING, window_start TIMESTAMP, n_samples BIGINT,
    n_speeds BIGINT, sum_v DOUBLE, max_v DOUBLE, max_hr DOUBLE""",
    key=(*STREAM_KEY, "window_start"),
    partition=week_partition_expr("window_start"),
)
JUMP_DEDUP_STATE = replace(SAMPLE_DEDUP_STATE, name="jump_bouts_counted")
BOUTS = Table(
    "jump_bouts",
    """activity_id STRING, athlete_id STRING, start_at TIMESTAMP, end_at TIMESTAMP,
    n_jumps BIGINT, n_heights BIGINT, sum_height DOUBLE, max_height DOUBLE""",
    key=(*STREAM_KEY, "start_at"),
    partition=week_partition_expr("start_at"),
    lookup=tuple(STREAM_KEY),
)


def _read_stream_with_sized_splits(
    lake: Lake, table: Table, files_per_batch: int | None
) -> DataFrame:
    """Read a table as a stream, setting the split size first because batches arrive pre-split."""
    configure_split_size(lake.delivered(table))
    return read_table_stream(lake, table, files_per_batch)


def _deduplicate_batch(
    lake: Lake, load: Load, state_table: Table, batch_df: DataFrame, time_col: str
) -> DataFrame:
    """Return the batch's distinct unseen rows and append their digests to ``state_table``."""
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    hash_inputs = [*batch_df.columns, *(F.isnull(name) for name in batch_df.columns)]
    hex_hashes = (
        F.lpad(F.hex(F.xxhash64(F.lit(seed), *hash_inputs)), 16, "0") for seed in (0, 1)
    )
    dedup_cols = {
        "week": F.expr(week_partition_expr(time_col)),
        "digest": F.unhex(F.concat(*hex_hashes)),
    }
    seen_df = find_matching_rows(
        lake, state_table, batch_df.withColumns(dedup_cols), ["week", *STREAM_KEY]
    )
    bucketed_df = batch_df.withColumn("minute", F.expr(f"bigint({time_col}) DIV 60"))
    distinct_df = (
        portioned(bucketed_df, *STREAM_KEY, "minute").distinct().drop("minute")
    )
    new_df = load.shared(
        distinct_df.withColumns(dedup_cols).join(seen_df, "digest", "left_anti")
    )
    load.append(state_table, new_df)
    return new_df.drop(*dedup_cols)


def stream_sensor_windows(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Aggregate speed and heart rate per sensor stream in 1-minute windows sliding by 30 seconds.

    Windows are stored as sums and maxima, so data that is days late can be merged incrementally.
    """
    lake = Lake(spark, data_dir, store_dir)

    def process_batch(load: Load, batch_df: DataFrame) -> None:
        windows_df = sensor.aggregate_sliding_windows(
            _deduplicate_batch(lake, load, SAMPLE_DEDUP_STATE, batch_df, "ts")
        )
        existing_df = find_matching_rows(
            lake, WINDOWS, windows_df, ["window_start", *STREAM_KEY]
        )
        upsert(load, WINDOWS, sensor.merge_windows(windows_df.unionByName(existing_df)))

    samples_df = _read_stream_with_sized_splits(
        lake, SENSOR_SAMPLES, files_per_batch
    ).filter(sensor.has_valid_time())
    store_new_batches(lake, WINDOWS.name, samples_df, process_batch)
    return lake.read(WINDOWS).selectExpr(
        *WINDOWS.key,
        "n_samples",
        "try_divide(sum_v, n_speeds) AS mean_v",
        "max_v",
        "max_hr",
    )


def stream_jump_bouts(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Sessionize jumps into bouts of repeated jumping per athlete and activity.

    Late-arriving jumps are included. If one bridges two existing bouts, they are merged.
    """
    lake = Lake(spark, data_dir, store_dir)

    def process_batch(load: Load, batch_df: DataFrame) -> None:
        new_df = _deduplicate_batch(
            lake, load, JUMP_DEDUP_STATE, batch_df, "event_time"
        )
        existing_df = find_matching_rows(lake, BOUTS, new_df, STREAM_KEY)
        bouts_df = jumps.merge_bouts(
            jumps.build_partial_bouts(new_df).unionByName(existing_df)
        )
        upsert(load, BOUTS, bouts_df, replacing=existing_df)

    events_df = _read_stream_with_sized_splits(
        lake, JUMP_EVENTS, files_per_batch
    ).filter(jumps.is_jump())
    store_new_batches(lake, BOUTS.name, events_df, process_batch)
    return lake.read(BOUTS).selectExpr(
        *BOUTS.key,
        "end_at",
        "n_jumps",
        "try_divide(sum_height, n_heights) AS mean_height",
        "max_height",
    )
