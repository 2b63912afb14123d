"""Streaming jobs for landed API responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from squadlake.domain import load_index, stats, tracking
from squadlake.operators.frames import split_by_null, union_by_name
from squadlake.operators.keys import KeySet
from squadlake.operators.spreading import spread
from squadlake.plans.ingest import LOADED_STATS
from squadlake.plans.inputs import load_allowlist
from squadlake.plans.load_index import ACTIVITY_COLUMNS, LOAD_INDEX, RUN_COLUMNS
from squadlake.plans.pulls import read_appended_rows, add_ingest_metadata
from squadlake.plans.rejects import to_rejects, build_rejects_table, get_fault_rejects
from squadlake.sources.lake import Lake, Load
from squadlake.sources.merging import upsert
from squadlake.sources.responses import (
    LINEAGE_COLUMNS,
    answer_ids,
    is_good,
    filter_valid_records,
)
from squadlake.sources.tables import API_RESPONSES, STATS_RAW, Table
from squadlake.streaming.batches import read_table_stream, store_new_batches

STREAM_REJECTS = build_rejects_table("stream_stats")
SEEN_CALLS = Table(
    "load_index_calls",
    """response_id BIGINT, pull_id BIGINT, pull_date DATE, resource STRING, activity_id STRING,
    athlete_id STRING, tenant_id STRING, user_id STRING, page INT, is_good_list BOOLEAN""",
    sorted_by=("pull_id",),
)
SEEN_METRICS = Table(
    "load_index_figures",
    """response_id BIGINT, pull_id BIGINT, resource STRING, activity_id STRING, athlete_id STRING,
    page INT, pos INT, activity_name STRING, day DATE, player_load DOUBLE, jumps BIGINT""",
    sorted_by=("pull_id",),
)
CURRENT_RUNS = Table("load_index_current_run", RUN_COLUMNS, key=("pull_id",))
CURRENT_ACTIVITIES = Table(
    "load_index_current_activity",
    f"pull_id BIGINT, {ACTIVITY_COLUMNS}",
    key=("pull_id", "activity_id"),
)


def stream_stats_ingest(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append newly landed stats for rostered athletes to the raw table, exactly once.

    Every response is ingested, even if its request is retried later. Invalid responses and records
    are written to ``stream_stats_rejects``. Returns the rows appended so far.
    """
    lake = Lake(spark, data_dir, store_dir)
    allowlist = load_allowlist(lake)
    allowlist.require(allowlist.tracking_kind)

    def process_batch(load: Load, batch_df: DataFrame) -> None:
        records_df = tracking.parse_stats_responses(
            spread(batch_df, "response_id"), allowlist
        )
        staged_df = load.shared(tracking.stage_stats(records_df, "pull_date"))
        valid_df, invalid_df = split_by_null(
            filter_valid_records(staged_df), "activity_id"
        )
        load.append(LOADED_STATS, add_ingest_metadata(lake, STATS_RAW, valid_df, None))
        uuid_rejects_df = to_rejects(
            invalid_df,
            "activity id is no UUID",
            "stats_payload",
            skipped_in=LOADED_STATS,
        )
        load.append(
            STREAM_REJECTS,
            union_by_name([get_fault_rejects(staged_df), uuid_rejects_df]),
        )

    responses_df = read_table_stream(lake, API_RESPONSES, files_per_batch).filter(
        "resource = 'stats'"
    )
    store_new_batches(lake, "stats", responses_df, process_batch)
    return stats.with_payload_fields(
        read_appended_rows(lake, LOADED_STATS), "total_player_load"
    ).select(
        *LINEAGE_COLUMNS,
        "activity_id",
        "athlete_id",
        "athlete_key",
        "total_player_load",
        "synced_at",
    )


def stream_load_index(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally maintain one load-index run per pull, along with its activity rows.

    A pull may span several batches and a retry supersedes earlier attempts, so each batch
    recomputes the pulls it affects, and only those. Each response body is parsed once on arrival,
    and only a few metrics from it are stored. Returns the totals for all runs.
    """
    lake = Lake(spark, data_dir, store_dir)
    allowlist = load_allowlist(lake)
    allowlist.require(allowlist.tracking_kind)

    def process_batch(load: Load, batch_df: DataFrame) -> None:
        batch_df = load.shared(batch_df)
        is_valid_list = F.when(F.col("resource") == "activities", is_good())
        load.append(SEEN_CALLS, batch_df.withColumn("is_good_list", is_valid_list))
        load.append(SEEN_METRICS, load_index.answer_figures(batch_df, allowlist))
        affected_pulls = KeySet(load.written(SEEN_CALLS).select("pull_id"))
        calls_df, metrics_df = (
            load.written(table).unionByName(affected_pulls.keep(lake.read(table)))
            for table in (SEEN_CALLS, SEEN_METRICS)
        )
        windows_df = load_index.pull_windows(calls_df)
        eligible_metrics_df = load_index.counted_figures(
            calls_df, metrics_df, windows_df
        )
        activities_df = load.shared(load_index.by_activity(eligible_metrics_df))
        list_calls_df = calls_df.filter("is_good_list").join(
            answer_ids(calls_df), "response_id", "left_semi"
        )
        runs_df = load_index.run_totals(
            list_calls_df.select("pull_id").distinct(), windows_df, activities_df
        )
        for table, df in ((CURRENT_ACTIVITIES, activities_df), (CURRENT_RUNS, runs_df)):
            upsert(load, table, df, replacing=affected_pulls.keep(lake.read(table)))

    # Other resources are only needed to determine the pull date, so drop their bodies early.
    required_body = F.when(F.col("resource").isin(*LOAD_INDEX.resources), F.col("body"))
    responses_df = read_table_stream(lake, API_RESPONSES, files_per_batch).withColumn(
        "body", required_body
    )
    store_new_batches(lake, "load_index", responses_df, process_batch)
    return lake.read(CURRENT_RUNS)
