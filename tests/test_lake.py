"""Test that loads are atomic and never modify the source data."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException

from squadlake import session
from squadlake.sources.lake import Lake
from squadlake.sources.merging import find_matching_rows, upsert
from squadlake.sources.tables import ROSTER, STATS_RAW, Table
from tests.support.compare import collect_sorted_column

NOTES = Table("notes", "id BIGINT, note STRING")
SCORES = Table("scores", "id BIGINT, score BIGINT", key=("id",))


@pytest.fixture
def lake(spark, dirty_dir, store) -> Lake:
    return Lake(spark, dirty_dir, store)


def test_failed_write_leaves_entire_load_uncommitted(spark, lake):
    with pytest.raises(PySparkException), lake.load("broken") as load:
        load.append(NOTES, spark.range(3))
        upsert(load, SCORES, spark.range(3).selectExpr("id", "1 div (id - 2) AS score"))
    assert lake.read(NOTES).isEmpty() and not lake.has_load("broken")
    assert any("/notes/" in folder for folder in lake.unused_folders())


def test_appends_accumulate_and_overwrite_supersedes_them(spark, lake):
    for _ in range(2):
        with lake.load("notes") as load:
            load.append(NOTES, spark.range(2))
    snapshot_df = lake.read(NOTES)
    lake.publish(NOTES, spark.range(5, 6))
    assert collect_sorted_column(lake.read(NOTES), "id") == [5]
    assert collect_sorted_column(snapshot_df, "id") == [0, 0, 1, 1]
    assert collect_sorted_column(lake.history(), "n_rows") == [1, 2, 2]


def test_size_estimate_includes_source_and_appended_rows(lake):
    initial_bytes = session.input_bytes(lake.read(STATS_RAW))
    with lake.load("stats") as load:
        load.append(STATS_RAW, lake.read(STATS_RAW).limit(1))
    assert session.input_bytes(lake.read(STATS_RAW)) > initial_bytes


def test_writes_are_isolated_to_their_store(spark, lake, dirty_dir):
    source_ids = collect_sorted_column(lake.read(ROSTER), "strength_id")
    with lake.load("roster") as load:
        upsert(load, ROSTER, spark.range(500, 501).toDF("strength_id"))
    assert collect_sorted_column(lake.read(ROSTER), "strength_id") == [*source_ids, 500]
    assert (
        collect_sorted_column(Lake(spark, dirty_dir).read(ROSTER), "strength_id")
        == source_ids
    )


def test_row_counts_fall_back_to_files_when_observed_metrics_are_missing(
    spark, lake, monkeypatch
):
    monkeypatch.setattr(session, "observed", lambda observation: None)
    with lake.load("scores") as load:
        upsert(load, SCORES, spark.range(1, 3).selectExpr("id", "10 * id AS score"))
    assert load.row_counts() == {"scores": 2}
    assert collect_sorted_column(
        find_matching_rows(lake, SCORES, spark.range(2), ["id"]), "score"
    ) == [10]
