"""Test the side effects of ingest jobs. All responses are synthetic."""

from __future__ import annotations

import json
import os

import pytest

from squadlake.domain import stats
from squadlake.operators import keys
from squadlake.plans import roster
from squadlake.plans.dashboards import dashboard_refresh
from squadlake.plans.handoff import export_upload_handoff
from squadlake.plans.reconciliation import load_reconciliation
from squadlake.streaming.responses import stream_stats_ingest
from tests.support.made_up import (
    HEADER,
    SAM_SHEET_ROW,
    Landing,
    write_single_athlete_dataset,
    sheet,
    make_uuid,
)


@pytest.fixture
def wearable_dir(tmp_path) -> str:
    responses = Landing()
    for user, workout_id in (("u1", make_uuid(4, 1)), ("u2", "tmp-1")):
        responses.add("cycle", {"records": [{"id": 0}]}, user_id=user)
        responses.add("workout", {"records": [{"id": workout_id}]}, user_id=user)
    return write_single_athlete_dataset(
        tmp_path, responses.add("tenants", [], pull_id=2)
    )


def test_invalid_roster_rows_are_reported_with_a_reason(spark, tmp_path):
    rows = [
        HEADER,
        SAM_SHEET_ROW,
        ["Birch", "Ré", "ask coach"],
        ["Cedar", "Jo", True],
        ["Elm"],
        [None],
        [],
    ]
    sheets = [*sheet(rows), *sheet([HEADER[1:], SAM_SHEET_ROW[1:]], sheet_id=2)]
    problems_df = roster.roster_sheet_problems(
        spark, write_single_athlete_dataset(tmp_path, [], roster_sheet=sheets)
    )
    assert sorted(problems_df.select("sheet_id", "row_no", "problem").collect()) == [
        (1, 2, "strength id is no integer"),
        (1, 3, "strength id is no integer"),
        (1, 4, "no strength id"),
        (2, 1, "sheet lacks a name column"),
    ]
