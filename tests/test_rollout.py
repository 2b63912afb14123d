"""Test that a new workbook restates the stored mart using the updated roster and crosswalk."""

from __future__ import annotations

import shutil

import pyarrow.parquet as pq
import pytest

from squadlake.definitions import get_job_sql
from squadlake.plans import rollout
from squadlake.plans.athlete_days import DASHBOARD_MART
from squadlake.plans.marts import athlete_day_mart
from squadlake.sources.lake import Lake
from tests.support.by_hand import ReferenceJobs
from tests.support.compare import (
    assert_same_rows,
    query,
    run_duckdb_query,
    collect_rows,
)
from tests.support.files import unreadable
from tests.support.made_up import write_tables

MART_SQL = get_job_sql(athlete_day_mart)
RAW_TABLES = ("stats_raw", "strength_sets", "wearable_raw", "jump_events")


def test_interrupted_rollout_resumes_and_restates_mart_without_rereading_raw_tables(
    spark, data_dir, tmp_path, store, stopped_at
):
    reference = ReferenceJobs(data_dir)
    input_dir = tmp_path / "club"
    updated_dir = write_tables(
        tmp_path / "changed",
        **{
            name: pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
            for name in RAW_TABLES
        },
        roster=reference.roster_sync(),
        athlete_identity=reference.crosswalk_import(),
    )
    before, after = (query(folder, MART_SQL) for folder in (data_dir, updated_dir))
    expected = run_duckdb_query(
        "restated_athletes", mart_before=before, mart_after=after
    )
    assert any(row["days_added"] or row["days_changed"] for row in expected)

    shutil.copytree(data_dir, input_dir, copy_function=shutil.copyfile)
    with stopped_at("crosswalk_import"), pytest.raises(OSError, match="on purpose"):
        rollout.roster_change_rollout(spark, input_dir, store)
    with unreadable(input_dir, "*_raw.parquet"):
        assert_same_rows(
            rollout.roster_change_rollout(spark, input_dir, store), expected
        )
    lake = Lake(spark, input_dir, store)
    assert_same_rows(lake.read(DASHBOARD_MART), after)
    (set_counts,) = collect_rows(
        lake.read(rollout.UNMATCHED_ROW_COUNTS).filter("source = 'sets'")
    )
    assert (
        0
        < set_counts["without_owner"]
        <= set_counts["n_rows"] - sum(row["n_sets"] for row in after)
    )
    history_count = lake.history().count()
    assert_same_rows(rollout.roster_change_rollout(spark, input_dir, store), expected)
    assert lake.history().count() == history_count
