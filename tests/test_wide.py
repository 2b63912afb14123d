"""Tests for the wide table and its views with JSON columns, whose formatting SQL cannot match."""

from __future__ import annotations

import json
from collections import defaultdict
from datetime import datetime

import pytest

from squadlake.definitions import add_shared_definitions
from squadlake.plans import views
from tests.support.compare import (
    assert_same_rows,
    collect_sorted_column,
    plain,
    query,
    collect_rows,
)


@pytest.fixture(scope="module")
def newest_sets_first(data_dir) -> list[dict]:
    return query(
        data_dir,
        add_shared_definitions(
            "FROM typed_sets ORDER BY etl_ingested_at DESC, ingest_id DESC"
        ),
    )


def assert_set_references_match(
    rows: list[dict], all_sets: list[dict], *join_keys: str
) -> None:
    sets_by_key = defaultdict(list)
    for set_row in all_sets:
        if all(set_row[key] is not None for key in join_keys):
            sets_by_key[tuple(set_row[key] for key in join_keys)].append(set_row)
    assert any(row["sets_json"] for row in rows)
    for row in rows:
        expected_sets = sets_by_key[tuple(row[key] for key in join_keys)]
        assert row.pop("n_sets", len(expected_sets)) == len(expected_sets)
        assert row.pop("set_references") == (
            ",".join(set_row["set_reference"] for set_row in expected_sets) or None
        )
        for actual, expected in zip(
            json.loads(row.pop("sets_json") or "[]"), expected_sets, strict=True
        ):
            assert len(actual) == 6
            assert (
                plain(datetime.fromisoformat(actual["etl_ingested_at"]))
                == expected["etl_ingested_at"]
            )
            assert all(
                actual[field] == expected[field]
                for field in ("set_reference", "exercise_name", "mean_power")
            )


def test_same_day_sets_are_listed_newest_first(spark, data_dir, newest_sets_first):
    rows = collect_rows(views.stats_same_day_sets(spark, data_dir))
    assert_set_references_match(rows, newest_sets_first, "strength_id", "day")
    remaining_columns_sql = """
        SELECT ingest_id, day, strength_id FROM typed_stats JOIN resolved_stats USING (ingest_id)
    """
    assert_same_rows(
        rows, query(data_dir, add_shared_definitions(remaining_columns_sql))
    )


def test_roster_only_rows_include_all_sets_for_athletes_without_jersey(
    spark, data_dir, newest_sets_first
):
    rows = collect_rows(views.roster_only_rows(spark, data_dir))
    assert_set_references_match(rows, newest_sets_first, "strength_id")
    assert_same_rows(
        rows,
        query(
            data_dir,
            add_shared_definitions("""
        SELECT DISTINCT ON (row_key)
            concat('roster:', strength_id, ':', internal_key) AS row_key, identity_id, internal_key,
            display_name, strength_id, coalesce(i.profile_id, r.profile_id) AS profile_id,
            wearable_user_id, display_label AS roster_label, jersey AS roster_jersey, given_name,
            family_name, email, date_of_birth, p.etl_ingested_at AS profile_ingested_at,
            payload AS sleep_payload, w.etl_ingested_at AS sleep_ingested_at
        FROM roster r
        LEFT JOIN athlete_identity i USING (strength_id)
        LEFT JOIN latest_profiles p
            ON profile_key = lower(trim(coalesce(i.profile_id, r.profile_id)))
        LEFT JOIN wearable_rows w
            ON resource = 'sleep' AND user_id = wearable_user_id AND trim(user_id) <> ''
        WHERE coalesce(trim(jersey), '') = ''
        ORDER BY w.etl_ingested_at DESC, w.ingest_id DESC
    """),
        ),
    )


def test_wide_table_matches_joined_component_views(spark, data_dir):
    views.wide_athlete_table(spark, data_dir)
    wide_df = spark.table("wide_athlete_table")
    expected = defaultdict(dict)
    component_views = (
        views.stats_flat_view,
        views.stats_identity_resolution,
        views.stats_same_day_sets,
        views.stats_same_day_sleep,
        views.roster_only_rows,
    )
    for row in (
        row for view in component_views for row in collect_rows(view(spark, data_dir))
    ):
        key = row.get("row_key") or f"stats:{row['ingest_id']}"
        expected[key].update(row, row_key=key)
    assert_same_rows(
        wide_df,
        [
            {column: row.get(column) for column in wide_df.columns}
            for row in expected.values()
        ],
    )


def test_each_wearable_resource_has_a_cohort_view(spark, dirty_dir):
    resources = collect_sorted_column(
        views.cohort_wearable(spark, dirty_dir), "resource"
    )
    assert collect_sorted_column(spark.table("cohort_sleep"), "resource") == [
        r for r in resources if r == "sleep"
    ]
