"""Arrival order, batch sizes, stops and restarts do not change what a stream ends up with."""

from __future__ import annotations

import random

import pytest
from pyspark.errors import AnalysisException, StreamingQueryException

from squadlake.definitions import get_job_sql
from squadlake.sources.lake import Lake
from squadlake.streaming import movement, responses, wearable
from tests.support.by_hand import ReferenceJobs
from tests.support.compare import assert_same_rows, collect_sorted_column, query
from tests.support.files import count_scanned_rows
from tests.support.made_up import (
    Landing,
    add_valid_pull,
    write_single_athlete_dataset,
    write_rows,
)


@pytest.mark.parametrize(
    ("job", "table", "stream"),
    [
        (responses.stream_stats_ingest, "api_responses", "stats"),
        (responses.stream_load_index, "api_responses", "load_index"),
        (wearable.stream_drop_repulls, "wearable_raw", "wearable_changes"),
        (wearable.stream_wearable_upsert, "wearable_raw", "wearable_latest"),
        (movement.stream_sensor_windows, "sensor_samples", "sensor_windows"),
        (movement.stream_jump_bouts, "jump_events", "jump_bouts"),
    ],
)
def test_a_stream_in_pieces_equals_the_whole(
    spark, tmp_path, store, stopped_at, dirty_tables, dirty_dir, job, table, stream
):
    for static in ("roster_sheet", "athlete_identity"):
        write_rows(tmp_path / f"{static}.parquet", static, dirty_tables[static])
    rows = random.Random(0).sample(dirty_tables[table], len(dirty_tables[table]))

    def land(piece: int) -> None:
        write_rows(
            tmp_path / f"{table}.parquet" / f"{piece}.parquet", table, rows[piece::3]
        )

    land(0)
    land(1)
    with stopped_at(f"{stream}-batch-1"), pytest.raises(StreamingQueryException):
        job(spark, str(tmp_path), store, files_per_batch=1)
    land(2)
    sql = get_job_sql(job)
    expected = (
        query(dirty_dir, sql)
        if sql
        else getattr(ReferenceJobs(dirty_dir), job.__name__)()
    )
    assert_same_rows(job(spark, str(tmp_path), store), expected)
    assert_same_rows(job(spark, str(tmp_path), store), expected)


def test_a_failed_retry_takes_a_run_away_again(spark, tmp_path, store):
    club = write_single_athlete_dataset(tmp_path / "club", [])
    for static in ("roster_sheet", "athlete_identity"):
        (tmp_path / f"{static}.parquet").symlink_to(f"{club}/{static}.parquet")
    landing = add_valid_pull(Landing()).add("activities", "busy", 503)
    write_rows(
        tmp_path / "api_responses.parquet" / "0.parquet", "api_responses", landing[:-1]
    )
    assert (
        responses.stream_load_index(spark, str(tmp_path), store).first()["load_index"]
        == 25
    )
    lake = Lake(spark, str(tmp_path), store)
    assert collect_sorted_column(
        lake.read(responses.CURRENT_ACTIVITIES), "jump_count"
    ) == [4]
    write_rows(
        tmp_path / "api_responses.parquet" / "1.parquet", "api_responses", landing[-1:]
    )
    assert responses.stream_load_index(spark, str(tmp_path), store).isEmpty()
    assert lake.read(responses.CURRENT_ACTIVITIES).isEmpty()


def test_a_small_batch_with_many_users_reads_a_small_share_of_the_digests(
    spark, dirty_dir, store
):
    def versions(night: int, users: int):
        day = f"date_add(date'2024-01-04', {night})"
        return wearable.to_versions(
            spark.range(users).selectExpr(
                *(
                    "'cycle' AS resource",
                    "string(id) AS user_id",
                    f"'{night}' AS record_id",
                ),
                f"to_json(named_struct('start', {day})) AS payload",
            )
        )

    lake = Lake(spark, dirty_dir, store)
    nights = (0, 7, 14, 15, 16, 17)
    for night in nights:
        with lake.load("night") as load:
            load.append(wearable.CHANGES, versions(night, 2000))
    earlier = wearable.find_stored_versions(
        lake, versions(17, 100).union(versions(18, 100))
    )
    assert len(earlier.inputFiles()) == 4
    assert earlier.count() == 100 and count_scanned_rows(earlier) == 2000


def test_a_missing_table_is_an_error_and_not_an_empty_stream(spark, tmp_path):
    with pytest.raises(AnalysisException):
        movement.stream_jump_bouts(spark, str(tmp_path))
