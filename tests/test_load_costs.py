"""Test what a load broadcasts and how much stored data it reprocesses."""

from __future__ import annotations

import re
from datetime import timedelta
from squadlake.plans.athlete_days import DASHBOARD_MART, CONTRIBUTIONS
from squadlake.plans.catch_up import catch_up_raw_tables
from squadlake.plans.dashboards import NIGHTLY_REPORT, dashboard_refresh
from squadlake.sources.lake import Lake, Load
from tests.support.made_up import (
    PULL_DATE,
    PULL_TIME,
    SEASON_START,
    SESSION_ID,
    Landing,
    add_valid_pull,
    write_single_athlete_dataset,
    make_uuid,
)


def test_catch_up_does_not_broadcast_response_metadata_or_reparse_stats(
    spark, tmp_path, store, monkeypatch
):
    plans, original_append = [], Load.append

    def spy_append(load, table, df, **options):
        plans.append((table.name, df._jdf.queryExecution().executedPlan().toString()))
        original_append(load, table, df, **options)

    monkeypatch.setattr(Load, "append", spy_append)
    data_dir = write_single_athlete_dataset(tmp_path, add_valid_pull(Landing()))
    first, second = (
        sorted(catch_up_raw_tables(spark, data_dir, store).collect()) for _ in range(2)
    )
    assert first == second and len({row.table_name for row in first}) == 4
    unbounded_broadcast_pattern = (
        r"BroadcastHashJoin \[[^\]]*(response_id|activity_id|tenant_id)"
    )
    assert not {
        name for name, plan in plans if re.search(unbounded_broadcast_pattern, plan)
    }
    tables_parsing_json = {name for name, plan in plans if "from_json" in plan}
    assert not tables_parsing_json & {"stats_raw", "session_metrics"}


def test_nightly_jump_load_does_not_rewrite_other_weeks_of_contributions_or_mart(
    spark, tmp_path, store
):
    athlete_id = make_uuid(2, 1)
    old_jump = {
        "activity_id": make_uuid(1, 9),
        "athlete_id": athlete_id,
        "event_time": SEASON_START,
    }
    new_jumps = [{"start_time": PULL_TIME.timestamp(), "jump_attribute": 1}]
    data_dir = write_single_athlete_dataset(
        tmp_path,
        add_valid_pull(Landing()).add(
            "events", new_jumps, activity_id=SESSION_ID, athlete_id=athlete_id
        ),
        jump_events=[old_jump | {"jump_attribute": 1}],
        athlete_identity=[{"internal_key": "K", "tracking_id": athlete_id}],
    )
    mart_df = dashboard_refresh(spark, data_dir, store)["day", "jumps", "is_new"]
    assert sorted(mart_df.collect()) == [
        (SEASON_START.date(), 1, False),
        (PULL_DATE, 1, True),
    ]
    for table in (CONTRIBUTIONS, DASHBOARD_MART):
        assert (
            Lake(spark, data_dir, store).folders(table)[0].startswith("load=000000001_")
        )


def test_nightly_loads_do_not_rescan_landing_table(spark, tmp_path, store, monkeypatch):
    input_files, original_append = set(), Load.append

    def spy_append(load, table, df, **options):
        input_files.update(df.inputFiles())
        original_append(load, table, df, **options)

    monkeypatch.setattr(Load, "append", spy_append)
    next_day = PULL_DATE + timedelta(days=1)
    # Synthetic data: pull 1 gets its date from a response no step reads, and has malformed rows.
    responses = (
        add_valid_pull(add_valid_pull(Landing(), 1), 2)
        .add("sensor", [{"ts": 1}], pull_date=next_day)
        .add(None, None, None)
        .add("cycle", None, user_id=None)
        .add("cycle", None, None, user_id="u2")
    )
    data_dir = write_single_athlete_dataset(tmp_path, [*responses, responses[1]])
    dashboard_refresh(spark, data_dir, store)
    assert input_files and not any("api_responses" in name for name in input_files)
    report_df = (
        Lake(spark, data_dir, store).read(NIGHTLY_REPORT).filter("step <> 'jumps'")
    )
    assert sorted(report_df.collect()) == [
        (day, step, 1, int((day, step) == (next_day, "wearable")))
        for day in (PULL_DATE, next_day)
        for step in ("strength", "tracking", "wearable")
    ]
