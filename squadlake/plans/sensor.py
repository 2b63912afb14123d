"""Jobs that ingest, archive and aggregate the 10 Hz sensor streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from squadlake.domain import jumps, sensor, sensor_responses
from squadlake.plans.increments import file_ledger_table, find_new_files, read_file_rows
from squadlake.plans.inputs import load_owners
from squadlake.plans.rejects import to_rejects, build_rejects_table
from squadlake.sources.lake import Lake
from squadlake.sources.merging import find_matching_rows, upsert
from squadlake.sources.responses import select_responses, is_good
from squadlake.sources.tables import (
    API_RESPONSES,
    JUMP_EVENTS,
    SENSOR_SAMPLES,
    Table,
    week_partition_expr,
)

LANDED_SAMPLES = Table(
    "landed_sensor_samples",
    f"""pull_id BIGINT, response_id BIGINT, sample_no INT, activity_id STRING, athlete_id STRING,
    stream_type STRING, device_id STRING, ts BIGINT, cs INT,
    {", ".join(f"{name} DOUBLE" for name in sensor_responses.READING_JSON_KEYS)}""",
)
ARCHIVE = Table(
    "sensor_archive",
    SENSOR_SAMPLES.ddl,
    partition=week_partition_expr("ts"),
    sorted_by=(*sensor.STREAM_KEY, "ts", "cs"),
    for_other_tools=True,
)
ARCHIVED_FILES = file_ledger_table(ARCHIVE)
UNTIMED_ROWS = Table(
    "sensor_untimed", SENSOR_SAMPLES.ddl, partition=week_partition_expr("synced_at")
)
MANIFEST = Table(
    "sensor_manifest",
    """activity_id STRING, athlete_id STRING, storage_url STRING, row_count BIGINT,
    stream_type STRING, first_at TIMESTAMP, last_at TIMESTAMP, synced_at TIMESTAMP""",
    key=tuple(sensor.STREAM_KEY),
    partition=week_partition_expr("first_at"),
    lookup=tuple(sensor.STREAM_KEY),
)
BUCKETS = Table(
    "sensor_buckets",
    """activity_id STRING, athlete_id STRING, bucket_start TIMESTAMP, n_samples BIGINT,
    mean_v DOUBLE, max_v DOUBLE, mean_hr DOUBLE, max_hr DOUBLE""",
)


def sensor_samples_ingest(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Explode the landed sensor responses into a Parquet table with one row per sample.

    Responses that failed or contain no samples are written to ``landed_sensor_samples_rejects``.
    """
    lake = Lake(spark, data_dir, store_dir)
    responses_df = lake.read(API_RESPONSES)
    with lake.load(LANDED_SAMPLES.name) as load:
        load.replace(
            LANDED_SAMPLES,
            sensor_responses.explode_samples(select_responses(responses_df, "sensor")),
        )
        ingested_ids_df = load.written(LANDED_SAMPLES).select("response_id").distinct()
        rejected_df = select_responses(responses_df, "sensor").join(
            ingested_ids_df, "response_id", "left_anti"
        )
        reason = F.when(is_good(), "empty").otherwise("failed")
        load.replace(
            build_rejects_table(LANDED_SAMPLES.name), to_rejects(rejected_df, reason)
        )
    return lake.read(LANDED_SAMPLES)


def sensor_stream_profile(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Profile each landed sensor stream: type, device, sample count and available columns."""
    responses_df = Lake(spark, data_dir, store_dir).read(API_RESPONSES)
    return sensor_responses.profile_streams(select_responses(responses_df, "sensor"))


def sensor_stream_head(
    spark: SparkSession, data_dir: str, store_dir: str | None = None, *, count: int = 3
) -> DataFrame:
    """Return the first ``count`` readings of each stored stream as a preview."""
    return sensor.get_first_instants(
        Lake(spark, data_dir, store_dir).read(SENSOR_SAMPLES), count
    )


def sensor_archive_manifest(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Archive deduplicated samples as Parquet files, and return a manifest of the streams.

    Only new or modified input files are read. The archive is append-only: incoming samples are
    deduplicated against those already archived for the same weeks and streams. ``storage_url`` is
    the stream's file path, or a common directory if it spans several files. The manifest is
    computed from the written files and committed atomically with them. Rows without a valid
    timestamp are deduplicated and written to ``sensor_untimed``.
    """
    lake = Lake(spark, data_dir, store_dir)
    if (new_files := find_new_files(lake, SENSOR_SAMPLES, ARCHIVED_FILES)).is_empty:
        return lake.read(MANIFEST)
    samples_df = read_file_rows(lake, SENSOR_SAMPLES, new_files)

    def exclude_existing(table: Table, df: DataFrame) -> DataFrame:
        partition_expr = f"coalesce({table.partition}, 0)"
        return df.subtract(
            find_matching_rows(lake, table, df, [*sensor.STREAM_KEY, partition_expr])
        )

    with lake.load(ARCHIVE.name) as load:
        load.append(
            ARCHIVE,
            exclude_existing(ARCHIVE, samples_df.filter(sensor.has_valid_time())),
        )
        load.append(
            UNTIMED_ROWS,
            exclude_existing(UNTIMED_ROWS, samples_df.filter(~sensor.has_valid_time())),
        )
        load.append(ARCHIVED_FILES, new_files.stored)
        new_manifest_df = load.shared(
            sensor.build_manifest(load.written(ARCHIVE), F.col("_metadata.file_path"))
        )
        existing_manifest_df = find_matching_rows(
            lake, MANIFEST, new_manifest_df, sensor.STREAM_KEY
        )
        upsert(
            load,
            MANIFEST,
            sensor.merge_manifests(new_manifest_df.unionByName(existing_manifest_df)),
        )
    return lake.read(MANIFEST)


def sensor_downsample(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    bucket_seconds: int = 10,
) -> DataFrame:
    """Downsample to time buckets and write a table small enough for a dashboard database."""
    lake = Lake(spark, data_dir, store_dir)
    return lake.publish(
        BUCKETS,
        sensor.aggregate_time_buckets(lake.read(SENSOR_SAMPLES), bucket_seconds),
    )


def sensor_session_summary(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Aggregate distance, load, speed, heart rate and recording gaps per athlete and session."""
    return sensor.summarize_streams(
        Lake(spark, data_dir, store_dir).read(SENSOR_SAMPLES)
    )


def sensor_peak_minute(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Find each stream's peak-intensity minute and compare it with the athlete's best."""
    return sensor.find_peak_minutes(
        Lake(spark, data_dir, store_dir).read(SENSOR_SAMPLES)
    )


def sensor_speed_efforts(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    min_speed: float = 3.0,
    min_duration_s: float = 1.0,
) -> DataFrame:
    """Detect sustained high-speed efforts in the sensor streams."""
    samples_df = Lake(spark, data_dir, store_dir).read(SENSOR_SAMPLES)
    return sensor.detect_speed_efforts(
        samples_df, min_speed=min_speed, min_duration_s=min_duration_s
    )


def sensor_pulse_zones(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Compute time in heart-rate zones per session, relative to the athlete's recorded maximum."""
    return sensor.compute_heart_rate_zones(
        Lake(spark, data_dir, store_dir).read(SENSOR_SAMPLES)
    )


def approx_speed_quantiles(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Compute approximate speed percentiles per athlete, used to set individual speed bands."""
    return sensor.compute_speed_quantiles(
        Lake(spark, data_dir, store_dir).read(SENSOR_SAMPLES)
    )


def jump_sensor_context(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Enrich each jump with approach speed, acceleration and heart rate from nearby samples."""
    lake = Lake(spark, data_dir, store_dir)
    return jumps.compute_sensor_context(
        lake.read(JUMP_EVENTS), lake.read(SENSOR_SAMPLES)
    )


def spike_detection(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    approach_v: float = jumps.SpikeRule.approach_v,
    braking_share: float = jumps.SpikeRule.braking_share,
    height_share: float = jumps.SpikeRule.height_share,
    min_instants: int = jumps.SpikeRule.min_instants,
) -> DataFrame:
    """Classify jumps as attacking spikes or other jumps by approach speed, braking and height.

    There is no labelled training data, so the thresholds are parameters. Returns one row per
    take-off with any sensor data. Take-offs with fewer than ``min_instants`` preceding speed
    samples are left unclassified.
    """
    lake = Lake(spark, data_dir, store_dir)
    rule = jumps.SpikeRule(approach_v, braking_share, height_share, min_instants)
    return jumps.classify_spikes(
        lake.read(JUMP_EVENTS), lake.read(SENSOR_SAMPLES), rule
    )


def daily_spike_load(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Count spikes and total jumps per athlete and day, with the fraction that was classified."""
    lake = Lake(spark, data_dir, store_dir)
    classified_df = spike_detection(spark, data_dir, store_dir)
    return jumps.count_daily_spikes(
        lake.read(JUMP_EVENTS), classified_df, load_owners(lake)
    )
