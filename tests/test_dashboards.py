"""Tests for the incremental mart refresh after nightly pulls, and for the star schema."""

from __future__ import annotations

from importlib.resources import files
from unittest.mock import Mock

import pytest

from squadlake.definitions import get_job_sql, add_shared_definitions
from squadlake.domain.facts import jump_shares
from squadlake.plans import star_schema
from squadlake.plans.dashboards import NIGHTLY_REPORT, dashboard_refresh
from squadlake.plans.marts import athlete_day_mart
from squadlake.sources.lake import Lake
from squadlake.sources.tables import ATHLETE_IDENTITY
from tests.support.by_hand import ReferenceJobs
from tests.support.compare import (
    assert_same_rows,
    collect_sorted_column,
    query,
    collect_rows,
)
from tests.support.made_up import (
    PULL_DATE,
    PULL_TIME,
    SEASON_START,
    SESSION_ID,
    Landing,
    add_valid_pull,
    write_single_athlete_dataset,
    make_uuid,
    write_tables,
)

MART_SQL = get_job_sql(athlete_day_mart)


def test_refreshed_mart_matches_full_rebuild_after_all_pulls(
    spark, data_dir, tmp_path, store
):
    existing_keys = {
        (row["internal_key"], row["day"]) for row in query(data_dir, MART_SQL)
    }
    rebuilt_rows = query(
        write_tables(tmp_path, **ReferenceJobs(data_dir).tables_after_pulls()), MART_SQL
    )
    expected = [
        row | {"is_new": (row["internal_key"], row["day"]) not in existing_keys}
        for row in rebuilt_rows
    ]
    assert any(row["is_new"] for row in expected)
    assert_same_rows(dashboard_refresh(spark, data_dir, store), expected)
    assert_same_rows(athlete_day_mart(spark, data_dir, store), rebuilt_rows)


def test_date_correction_applies_after_failed_run_and_noop_rerun_writes_nothing(
    spark, tmp_path, store, stopped_at
):
    sam_id = make_uuid(2, 1)
    existing_stats = {
        "ingest_id": 1,
        "activity_id": SESSION_ID,
        "athlete_id": sam_id,
        "stats_payload": '{"date":"2023-12-01"}',
    }
    responses = (
        Landing()
        .add("activities", [{"id": SESSION_ID}, {"id": make_uuid(1, 2)}])
        .add(
            "stats",
            [{"athlete_id": sam_id, "athlete_jersey": "A1", "date": str(PULL_DATE)}],
            activity_id=SESSION_ID,
        )
        .add("stats", "busy", 503, activity_id=make_uuid(1, 2))
    )

    def run_refresh(internal_key: str) -> list:
        identity_rows = [{"internal_key": internal_key, "tracking_id": sam_id}]
        dataset_dir = write_single_athlete_dataset(
            tmp_path,
            responses,
            stats_raw=[existing_stats],
            athlete_identity=identity_rows,
        )
        return dashboard_refresh(spark, dataset_dir, store)[
            "internal_key", "day", "n_sessions", "is_new"
        ].collect()

    with stopped_at("dashboard"), pytest.raises(OSError):
        run_refresh("K")
    assert run_refresh("K") == [("K", PULL_DATE, 1, True)]
    lake = Lake(spark, str(tmp_path), store)
    assert lake.read(NIGHTLY_REPORT).filter("step = 'tracking'").collect() == [
        (PULL_DATE, "tracking", 1, 1)
    ]
    load_count = lake.history().count()
    assert (
        run_refresh("K") == [("K", PULL_DATE, 1, True)]
        and lake.history().count() == load_count
    )
    assert run_refresh("L") == [("L", PULL_DATE, 1, True)]


def test_pulled_jumps_without_event_time_remove_stored_jumps_from_mart(spark, tmp_path):
    sam_id = make_uuid(2, 1)
    responses = add_valid_pull(Landing())
    existing_jump = {
        "activity_id": SESSION_ID,
        "athlete_id": sam_id,
        "event_time": SEASON_START,
    }
    dataset_dir = write_single_athlete_dataset(
        tmp_path,
        [response for response in responses if response["resource"] != "stats"],
        jump_events=[existing_jump | {"jump_attribute": 1}],
        athlete_identity=[{"internal_key": "K", "tracking_id": sam_id}],
    )
    assert dashboard_refresh(spark, dataset_dir).collect() == []


def test_stored_jumps_are_reread_only_after_failed_run(
    spark, tmp_path, store, stopped_at, monkeypatch
):
    jump_shares_spy = Mock(wraps=jump_shares)
    sam_id = make_uuid(2, 1)
    responses = Landing()
    monkeypatch.setattr("squadlake.domain.facts.jump_shares", jump_shares_spy)

    def add_pull_and_refresh(pull_id: int) -> list:
        # Each synthetic pull has its own session, with one duplicated jump and one missing a timestamp.
        request_params = {"pull_id": pull_id, "activity_id": make_uuid(1, pull_id)}
        start = {"start_time": PULL_TIME.timestamp()}
        jump = {"jump_attribute": 1}
        responses.add(
            "activities",
            [{"id": request_params["activity_id"]} | start],
            pull_id=pull_id,
        )
        responses.add("participants", [{"id": sam_id}, {"id": None}], **request_params)
        responses.add(
            "events",
            [jump | start, jump | start, jump],
            athlete_id=sam_id,
            **request_params,
        )
        responses.add("events", None, athlete_id=None, **request_params)
        identity_rows = [{"internal_key": "K", "tracking_id": sam_id}]
        dataset_dir = write_single_athlete_dataset(
            tmp_path, responses, athlete_identity=identity_rows
        )
        return dashboard_refresh(spark, dataset_dir, store)["day", "jumps"].collect()

    with stopped_at("dashboard"), pytest.raises(OSError):
        add_pull_and_refresh(1)
    input_files = jump_shares_spy.call_args.args[0].inputFiles()
    assert input_files and not any("/jump_events" in path for path in input_files)
    assert add_pull_and_refresh(2) == [(PULL_DATE, 2)]


def test_facts_resolve_surrogate_keys_and_dimensions_are_complete(
    spark, data_dir, store
):
    facts_df = star_schema.dashboard_star_schema(spark, data_dir, store)
    facts_sql = (files("squadlake.plans") / "sql" / "star_schema_facts.sql").read_text(
        "utf-8"
    )
    assert_same_rows(
        facts_df.drop("athlete_sk", "day_sk"),
        query(data_dir, add_shared_definitions(facts_sql)),
    )
    rows = collect_rows(facts_df)
    for surrogate_key, natural_key in (
        ("athlete_sk", "internal_key"),
        ("day_sk", "day"),
    ):
        key_pairs = {(row[surrogate_key], row[natural_key]) for row in rows}
        assert (
            len(key_pairs)
            == len(dict(key_pairs).keys() - {None})
            == len({row[natural_key] for row in rows})
        )

    lake = Lake(spark, data_dir, store)
    assert (
        lake.read(star_schema.DIM_ATHLETE).count()
        == lake.read(ATHLETE_IDENTITY).count() + 1
    )
    days = [row["day"] for row in rows if row["day"]]
    assert lake.read(star_schema.DIM_DAY).count() == (max(days) - min(days)).days + 2
    unknown_athlete_counts = collect_sorted_column(
        lake.read(star_schema.UNKNOWN_MEMBERS), "unknown_athlete"
    )
    assert sum(unknown_athlete_counts) == sum(
        row["internal_key"] is None for row in rows
    )
