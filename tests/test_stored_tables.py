"""Tests for jobs that maintain stored tables: idempotency, incremental loads and job options."""

from __future__ import annotations

import math
from datetime import date, datetime
from functools import partial

import pyarrow.parquet as pq
import pytest

from squadlake.definitions import get_job_sql, add_shared_definitions
from squadlake.plans import marts, people, roster, sensor, silver, strength
from squadlake.plans.audits import load_history
from squadlake.sources.lake import Lake
from squadlake.sources.tables import ATHLETE_IDENTITY, ROSTER
from tests.support.compare import (
    assert_same_rows,
    collect_sorted_column,
    query,
    collect_rows,
)
from tests.support.files import unreadable
from tests.support.made_up import (
    HEADER,
    SAM_SHEET_ROW,
    write_single_athlete_dataset,
    sheet,
    make_uuid,
    write_rows,
    write_tables,
)


@pytest.fixture
def lake(spark, dirty_dir, store) -> Lake:
    return Lake(spark, dirty_dir, store)


def run(job, lake: Lake, **options):
    return job(lake.spark, lake.data_dir, lake.store_dir, **options)


JANUARY_RANGE = {"start": date(2024, 1, 1), "end": date(2024, 1, 21)}


@pytest.mark.parametrize(
    "job",
    [
        silver.wearable_daily_metrics,
        partial(marts.daily_load_backfill, **JANUARY_RANGE),
        roster.account_links_upsert,
    ],
)
def test_job_is_idempotent(lake, job):
    first_run_rows = collect_rows(run(job, lake))
    assert_same_rows(run(job, lake), first_run_rows)


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (silver.stats_silver_merge, "stats_raw"),
        (silver.wearable_daily_metrics, "wearable_raw"),
    ],
)
def test_merge_handles_newer_older_and_equal_ingestion_times(
    spark, tmp_path, store, dirty_tables, job, table
):
    rows = dirty_tables[table]
    ingestion_times = sorted({row["etl_ingested_at"] for row in rows})
    initial_rows = [
        row for row in rows[20:] if row["etl_ingested_at"] in ingestion_times[1::3]
    ]
    for index, source_rows in enumerate((initial_rows, rows[20:], rows[:-20])):
        data_dir = write_tables(tmp_path / str(index), **{table: source_rows})
        assert_same_rows(job(spark, data_dir, store), query(data_dir, get_job_sql(job)))
    history_count = load_history(spark, data_dir, store).count()
    job(spark, data_dir, store)
    assert load_history(spark, data_dir, store).count() == history_count


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (silver.stats_silver_merge, "stats_raw"),
        (silver.wearable_daily_metrics, "wearable_raw"),
    ],
)
def test_merge_does_not_reread_processed_files(
    spark, tmp_path, store, dirty_tables, job, table
):
    rows = dirty_tables[table]
    landing_dir = tmp_path / f"{table}.parquet"
    data_dir = str(tmp_path)
    first_batch_times = sorted({row["etl_ingested_at"] for row in rows})[::2]
    first_batch = [row for row in rows if row["etl_ingested_at"] in first_batch_times]
    write_rows(landing_dir / "first.parquet", table, first_batch)
    job(spark, data_dir, store)
    write_rows(
        landing_dir / "second.parquet",
        table,
        [row for row in rows if row not in first_batch],
    )
    with unreadable(landing_dir, "first.parquet"):
        job(spark, data_dir, store)
    with unreadable(landing_dir, "*.parquet"):
        merged_rows = collect_rows(job(spark, data_dir, store))
    full_data_dir = write_tables(tmp_path / "whole", **{table: rows})
    assert_same_rows(merged_rows, query(full_data_dir, get_job_sql(job)))


def test_silver_sets_apply_new_files_and_crosswalk_changes_without_rereading_raw_data(
    spark, tmp_path, store, dirty_tables, stopped_at
):
    set_rows = dirty_tables["strength_sets"]
    identity_rows = dirty_tables["athlete_identity"]
    landing_dir = tmp_path / "strength_sets.parquet"
    crosswalk_dir = tmp_path / "athlete_identity.parquet"
    lake = Lake(spark, str(tmp_path), store)
    job = silver.strength_sets_silver

    def compute_full_refresh(dir_name: str, identities: list[dict]) -> list[dict]:
        full_data_dir = write_tables(
            tmp_path / dir_name, strength_sets=set_rows, athlete_identity=identities
        )
        return query(full_data_dir, get_job_sql(job))

    first_batch_times = sorted({row["etl_ingested_at"] for row in set_rows})[::2]
    first_batch = [
        row for row in set_rows if row["etl_ingested_at"] in first_batch_times
    ]
    second_batch = [
        row for row in set_rows if row["etl_ingested_at"] not in first_batch_times
    ]
    assert {row["set_reference"] for row in first_batch} & {
        row["set_reference"] for row in second_batch
    }
    write_rows(crosswalk_dir / "all.parquet", "athlete_identity", identity_rows)
    write_rows(landing_dir / "first.parquet", "strength_sets", first_batch)
    run(job, lake)
    write_rows(landing_dir / "second.parquet", "strength_sets", second_batch)
    with unreadable(landing_dir, "first.parquet"):
        merged_rows = collect_rows(run(job, lake))
    assert_same_rows(merged_rows, compute_full_refresh("before", identity_rows))

    deleted_key, renamed_key, *_ = sorted(
        {row["internal_key"] for row in merged_rows} - {None}
    )
    updated_identity_rows = [
        row | {"internal_key": "0"} if row["internal_key"] == renamed_key else row
        for row in identity_rows
        if row["internal_key"] != deleted_key
    ]
    write_rows(crosswalk_dir / "all.parquet", "athlete_identity", updated_identity_rows)
    with unreadable(landing_dir, "*.parquet"):
        with stopped_at(silver.SET_OWNERS.name), pytest.raises(OSError):
            run(job, lake)
        restated_rows = collect_rows(run(job, lake))
        history_count = lake.history().count()
        run(job, lake)
    assert lake.history().count() == history_count
    assert "0" in {row["internal_key"] for row in restated_rows}
    assert_same_rows(
        restated_rows, compute_full_refresh("after", updated_identity_rows)
    )


def test_initial_backfill_matches_current_daily_load(lake):
    backfilled_df = run(marts.daily_load_backfill, lake, **JANUARY_RANGE).drop(
        "backfilled"
    )
    expected_sql = add_shared_definitions("SELECT * EXCLUDE (distance) FROM daily_load")
    assert_same_rows(backfilled_df, query(lake.data_dir, expected_sql))


def test_crosswalk_import_reports_conflicts_and_is_idempotent(spark, tmp_path, store):
    duplicate_profile_id = make_uuid(3, 5)
    existing_tracking_id = make_uuid(2, 9)
    sheet_rows = [
        HEADER,
        SAM_SHEET_ROW,
        ["B", "", 2, duplicate_profile_id],
        ["C", "", 3, duplicate_profile_id],
        ["D", "", 4, None, existing_tracking_id],
        ["E", "", 5],
    ]
    identity_rows = [
        {
            "internal_key": "K1",
            "identity_id": "i1",
            "strength_id": 1,
            "display_name": "Sammy",
            "profile_id": " ",
        },
        {
            "internal_key": "SHEET-5",
            "identity_id": "i2",
            "tracking_id": existing_tracking_id.upper(),
        },
    ]
    data_dir = write_single_athlete_dataset(
        tmp_path, [], roster_sheet=sheet(sheet_rows), athlete_identity=identity_rows
    )
    lake = Lake(spark, data_dir, store)
    imported_df = run(people.crosswalk_import, lake)
    assert sorted(
        imported_df["internal_key", "display_name", "profile_id", "action"].collect()
    ) == [
        ("K1", "Sammy", make_uuid(3, 1), "filled"),
        ("SHEET-2", "B", None, "inserted"),
        ("SHEET-3", "C", None, "inserted"),
        ("SHEET-5", None, None, "kept"),
    ]
    assert sorted(
        lake.read(people.IMPORT_PROBLEMS)["strength_id", "field"].collect()
    ) == [
        (2, "profile_id"),
        (3, "profile_id"),
        (4, "internal_key"),
        (4, "tracking_id"),
        (5, "internal_key"),
    ]
    stored_rows = collect_rows(lake.read(ATHLETE_IDENTITY))
    assert len({row["identity_id"] for row in stored_rows} - {None}) == 4
    assert set(collect_sorted_column(run(people.crosswalk_import, lake), "action")) == {
        "kept"
    }
    assert_same_rows(lake.read(ATHLETE_IDENTITY), stored_rows)


def test_roster_sync_preserves_rows_on_failure_and_is_idempotent(lake, stopped_at):
    original_rows = collect_rows(lake.read(ROSTER))
    with stopped_at("roster_sync"), pytest.raises(OSError):
        run(roster.roster_sync, lake)
    assert_same_rows(lake.read(ROSTER), original_rows)
    sync_job = partial(roster.roster_sync, run_time=datetime(2024, 2, 1))
    synced_rows = collect_rows(run(sync_job, lake).drop("action"))
    assert_same_rows(run(sync_job, lake).drop("action"), synced_rows)
    assert set(
        collect_sorted_column(
            run(roster.roster_sync, lake, delete_missing=True), "action"
        )
    ) == {"updated"}


def test_upsert_preserves_existing_link_ids_and_assigns_unique_new_ids(
    lake, dirty_tables
):
    link_ids = {
        row["user_id"]: row["link_id"]
        for row in collect_rows(run(roster.account_links_upsert, lake))
    }
    existing_link_ids = {
        link["user_id"]: link["link_id"] for link in dirty_tables["account_links"]
    }
    assert existing_link_ids.items() < link_ids.items()
    assert len(set(link_ids.values()) - {None}) == len(link_ids)


def test_archive_reads_only_new_files_and_manifest_covers_all_samples(
    lake, tmp_path, dirty_tables, stopped_at
):
    samples = dirty_tables["sensor_samples"]
    landing_dir = tmp_path / "sensor_samples.parquet"
    run_archive = partial(
        sensor.sensor_archive_manifest, lake.spark, tmp_path, lake.store_dir
    )
    write_rows(landing_dir / "0.parquet", "sensor_samples", samples[:-30])
    run_archive()
    write_rows(landing_dir / "1.parquet", "sensor_samples", samples[-60:])
    with unreadable(landing_dir, "0.parquet"):
        with stopped_at("sensor_archive"), pytest.raises(OSError, match="on purpose"):
            run_archive()
        run_archive()
    with unreadable(landing_dir, "*.parquet"):
        manifest = collect_rows(run_archive())
    archive_loads = (
        lake.history().filter("table_name = 'sensor_archive'").orderBy("load").collect()
    )
    assert len(archive_loads) == 2 and archive_loads[1].n_rows < archive_loads[0].n_rows
    assert lake.read(sensor.ARCHIVE).count() == sum(
        entry["row_count"] for entry in manifest
    )
    for entry in manifest:
        key_filters = [
            (column, "=", entry[column]) for column in ("activity_id", "athlete_id")
        ]
        assert (
            pq.read_table(entry.pop("storage_url"), filters=key_filters).num_rows
            == entry["row_count"]
        )
    assert_same_rows(
        manifest,
        query(
            lake.data_dir,
            """
        SELECT activity_id, athlete_id, count(*) AS row_count, max(stream_type) AS stream_type,
               make_timestamp(min(ts * 100 + cs) * 10000) AS first_at,
               make_timestamp(max(ts * 100 + cs) * 10000) AS last_at, max(synced_at) AS synced_at
        FROM (SELECT DISTINCT * FROM sensor_samples WHERE ts < 1e11 AND cs IS NOT NULL)
        GROUP BY ALL
    """,
        ),
    )
    invalid_timestamp_rows = query(
        lake.data_dir,
        "SELECT DISTINCT * FROM sensor_samples WHERE (ts < 1e11 AND cs IS NOT NULL) IS NOT TRUE",
    )
    assert lake.read(sensor.UNTIMED_ROWS).count() == len(invalid_timestamp_rows)


def test_downsample_bucket_width_is_configurable(lake):
    bucket_starts = collect_sorted_column(
        run(sensor.sensor_downsample, lake, bucket_seconds=60), "bucket_start"
    )
    assert {start.second for start in bucket_starts} == {0}


def test_audit_tables_account_for_rows_excluded_from_marts(lake):
    assigned_count = sum(
        collect_sorted_column(run(marts.athlete_day_mart, lake), "n_sets")
    )
    (set_counts,) = collect_rows(
        lake.read(marts.UNASSIGNED_ROWS).filter("source = 'sets'")
    )
    assert set_counts["n_rows"] == len(
        query(lake.data_dir, "SELECT DISTINCT set_reference FROM strength_sets")
    )
    assert (
        set_counts["without_owner"]
        <= set_counts["n_rows"] - assigned_count
        <= set_counts["without_owner"] + set_counts["without_day"]
    )

    run(marts.wellness_overlay, lake)
    reasons = set(collect_sorted_column(lake.read(marts.WELLNESS_QUARANTINE), "reason"))
    assert reasons == {"no athlete", "no date", "score off the scale", "unknown metric"}

    shared_count = (
        run(people.athlete_external_ids, lake).filter("n_holders > 1").count()
    )
    assert (
        shared_count
        and sum(collect_sorted_column(lake.read(people.SHARED_IDS), "n_holders"))
        == shared_count
    )


def test_group_members_can_be_filtered(lake):
    expected_row = max(
        collect_rows(run(people.profile_group_members, lake)),
        key=lambda row: (row["group_size"], row["profile_id"]),
    )
    filtered_df = run(
        people.profile_group_members,
        lake,
        tenant_id=expected_row["tenant_id"],
        group_id=expected_row["group_id"],
        profile_ids=[expected_row["profile_id"].upper()],
    )
    assert collect_rows(filtered_df) == [expected_row]


def test_cursor_is_optional_and_lookback_is_at_least_one_day(lake):
    cutoff = datetime(2024, 1, 15)
    get_changed_sets = partial(
        run, strength.strength_sets_changed_since, lake, **JANUARY_RANGE
    )
    assert get_changed_sets().count() > get_changed_sets(cursor=cutoff).count()
    get_volume = partial(run, strength.strength_lookback_volume, lake, as_of=cutoff)
    assert_same_rows(get_volume(lookback_days=-3), get_volume(lookback_days=1))


@pytest.mark.parametrize(
    "job",
    [
        strength.strength_sets_changed_since,
        strength.strength_chunk_counts,
        marts.daily_load_backfill,
    ],
)
def test_rejects_end_date_before_start_date(lake, job):
    with pytest.raises(ValueError, match="before the start"):
        run(job, lake, start=date(2024, 1, 2), end=date(2024, 1, 1))
