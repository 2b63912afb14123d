"""Test that task count, not task size, grows with sensor data, and that results are unchanged."""

from __future__ import annotations

import os
import re

import pytest
from pyspark.sql import DataFrame

from squadlake.definitions import get_job_sql
from squadlake.domain.sensor import aggregate_time_buckets
from squadlake.operators import keys, spreading
from squadlake.plans import sensor
from squadlake.session import input_bytes
from squadlake.sources.lake import Lake, Load
from squadlake.sources.tables import JUMP_EVENTS, SENSOR_SAMPLES, Table
from squadlake.streaming import movement
from squadlake.streaming.movement import stream_sensor_windows
from tests.support.compare import assert_same_rows, query


@pytest.fixture
def portions(spark, dirty_dir, monkeypatch) -> int:
    """Lower the target partition size and return the minimum partition count for the samples."""
    min_partitions = 2 * spark.sparkContext.defaultParallelism
    size_bytes = input_bytes(Lake(spark, dirty_dir).read(SENSOR_SAMPLES))
    monkeypatch.setattr(spreading, "BYTES_PER_PORTION", size_bytes // min_partitions)
    return min_partitions


def count_fixed_shuffle_partitions(df: DataFrame) -> int:
    """Return the largest partition count among shuffles that AQE cannot coalesce."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return max(map(int, re.findall(r"(\d+)\), REPARTITION_BY_NUM", plan)), default=0)


def test_partitioning_is_left_to_aqe_when_input_size_is_unknown(spark):
    df = spark.createDataFrame(spark.sparkContext.parallelize([(1,)]), "id BIGINT")
    assert count_fixed_shuffle_partitions(spreading.portioned(df, "id")) == 0


@pytest.mark.parametrize(
    "job",
    [
        sensor.sensor_session_summary,
        sensor.sensor_speed_efforts,
    ],
)
def test_samples_are_repartitioned_by_input_size(spark, dirty_dir, portions, job):
    result_df = job(spark, dirty_dir)
    assert count_fixed_shuffle_partitions(result_df) >= portions
    assert_same_rows(result_df, query(dirty_dir, get_job_sql(job)))


def test_sample_deduplication_repartitions_by_input_size(spark, dirty_dir, portions):
    assert (
        count_fixed_shuffle_partitions(
            aggregate_time_buckets(Lake(spark, dirty_dir).read(SENSOR_SAMPLES))
        )
        >= portions
    )
    downsampled_df = sensor.sensor_downsample(spark, dirty_dir)
    assert_same_rows(
        downsampled_df, query(dirty_dir, get_job_sql(sensor.sensor_downsample))
    )


def test_micro_batch_deduplication_repartitions_by_input_size(
    spark, dirty_dir, portions, monkeypatch
):
    partition_counts = []
    original_shared = Load.shared
    monkeypatch.setattr(
        Load,
        "shared",
        lambda load, df: partition_counts.append(count_fixed_shuffle_partitions(df))
        or original_shared(load, df),
    )
    windows_df = stream_sensor_windows(spark, dirty_dir)
    assert max(partition_counts) >= portions
    assert_same_rows(windows_df, query(dirty_dir, get_job_sql(stream_sensor_windows)))


@pytest.mark.parametrize("broadcast_bytes", [keys.BROADCAST_BYTES, 0])
def test_jump_sample_join_repartitions_with_or_without_broadcast(
    spark, dirty_dir, portions, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(keys, "BROADCAST_BYTES", broadcast_bytes)
    context_df = sensor.jump_sensor_context(spark, dirty_dir)
    assert count_fixed_shuffle_partitions(context_df) >= portions
    assert_same_rows(
        context_df, query(dirty_dir, get_job_sql(sensor.jump_sensor_context))
    )


def force_small_splits(lake: Lake, table: Table, monkeypatch) -> int:
    """Make the table span over 200 partitions and return its file's expected split count."""
    partition_bytes = input_bytes(lake.read(table)) // 210
    monkeypatch.setattr(spreading, "BYTES_PER_PORTION", partition_bytes)
    return os.path.getsize(lake.delivered_path(table)) // partition_bytes


def test_large_sample_scan_is_split_across_many_tasks(spark, dirty_dir, monkeypatch):
    lake = Lake(spark.newSession(), dirty_dir)
    min_splits = force_small_splits(lake, SENSOR_SAMPLES, monkeypatch)
    efforts_df = sensor.sensor_speed_efforts(lake.spark, dirty_dir)
    scan = efforts_df._jdf.queryExecution().sparkPlan().collectLeaves().head()
    assert scan.inputRDD().getNumPartitions() >= min_splits > 1
    assert_same_rows(
        efforts_df, query(dirty_dir, get_job_sql(sensor.sensor_speed_efforts))
    )


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (movement.stream_sensor_windows, SENSOR_SAMPLES),
        (movement.stream_jump_bouts, JUMP_EVENTS),
    ],
)
def test_large_micro_batch_scan_is_split_across_many_tasks(
    spark, dirty_dir, monkeypatch, job, table
):
    lake = Lake(spark.newSession(), dirty_dir)
    partition_counts = []
    min_splits = force_small_splits(lake, table, monkeypatch)
    monkeypatch.setattr(
        movement,
        "portioned",
        lambda df, *_: partition_counts.append(df.rdd.getNumPartitions()) or df,
    )
    job(lake.spark, dirty_dir)
    assert min(partition_counts) >= min_splits > 1


def test_split_size_is_unchanged_for_small_input_or_user_override(
    spark, dirty_dir, portions, monkeypatch
):
    lake = Lake(spark.newSession(), dirty_dir)
    conf_key = "spark.sql.files.maxPartitionBytes"
    sensor.sensor_speed_efforts(lake.spark, dirty_dir)
    assert lake.spark.conf.get(conf_key, None) is None

    force_small_splits(lake, SENSOR_SAMPLES, monkeypatch)
    lake.spark.conf.set(conf_key, "64m")
    sensor.sensor_speed_efforts(lake.spark, dirty_dir)
    assert lake.spark.conf.get(conf_key) == "64m"
