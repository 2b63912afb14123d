"""Test that a merge rewrites only the affected partitions and does not read the others."""

from __future__ import annotations

import random
import re
from dataclasses import replace

import pytest

from squadlake.operators import keys
from squadlake.sources import merging
from squadlake.sources.lake import Lake
from squadlake.sources.tables import Table
from tests.support.files import unreadable

SCORES = Table("scores", "id BIGINT, week BIGINT, score BIGINT", key=("id",))
PARTITIONED_BY_KEY = replace(SCORES, partition="id DIV 10")
PARTITIONED_BY_WEEK = replace(SCORES, partition="week", lookup=("id",))


@pytest.fixture
def lake(spark, dirty_dir, store) -> Lake:
    return Lake(spark, dirty_dir, store)


def upsert_scores(
    lake: Lake, table: Table, updates: dict[int, tuple], **options
) -> int:
    """Upsert a (week, score) pair for each id and return the number of rows written."""
    rows = [dict(zip(table.columns, (key, *values))) for key, values in updates.items()]
    with lake.load("scores") as load:
        merging.upsert(load, table, table.constant_rows(lake.spark, rows), **options)
    return load.row_counts().get(table.name, 0)


def stored(lake: Lake, table: Table) -> dict[int, tuple]:
    rows = lake.read(table).collect()
    assert len({row.id for row in rows}) == len(rows)
    return {row.id: row[1:] for row in rows}


@pytest.mark.parametrize(
    "table",
    [SCORES, PARTITIONED_BY_KEY, PARTITIONED_BY_WEEK],
    ids=["whole", "by key", "by week"],
)
def test_upserts_and_deletes_match_dict_semantics(lake, table):
    rng, expected = random.Random(1), {}
    for delete_filter in ("false", "id % 4 = 0", None):
        updates = {
            key: (rng.choice([None, -1, 1, 2]), rng.choice([None, 1]))
            for key in rng.sample(range(30), 12)
        }
        upsert_scores(
            lake,
            table,
            updates,
            replacing=delete_filter and lake.read(table).filter(delete_filter),
        )
        retained = {
            key: row for key, row in expected.items() if key % 4 or not delete_filter
        }
        assert stored(lake, table) == (expected := retained | updates)
    plan = lake.read(table)._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Exchange|Window|Join|Aggregate|Filter ", plan)


@pytest.mark.parametrize(
    "table", [PARTITIONED_BY_KEY, PARTITIONED_BY_WEEK], ids=["by key", "by week"]
)
def test_batch_with_many_keys_prunes_unaffected_partitions(lake, monkeypatch, table):
    monkeypatch.setattr(keys, "MAX_SPELLED_KEYS", 0)
    initial = {key: (key // 10, 0) for key in range(40)}
    upsert_scores(lake, table, initial)
    batch = {key: (key // 10, 1) for key in (0, *range(35, 50))}
    with unreadable(lake.store_dir, "scores/*/part=[12]/*.parquet"):
        assert upsert_scores(lake, table, batch) == 30
    assert stored(lake, table) == initial | batch
    stale_partitions = sorted(
        folder.rpartition("/")[2] for folder in lake.unused_folders()
    )
    assert stale_partitions == ["part=0", "part=3"]


def test_unchanged_rows_are_not_rewritten_and_empty_partitions_are_dropped(lake):
    initial = {1: (1, 10), 2: (1, None), 3: (2, 30)}
    upsert_scores(lake, PARTITIONED_BY_WEEK, initial)
    folders = lake.folders(PARTITIONED_BY_WEEK)
    assert (
        upsert_scores(
            lake, PARTITIONED_BY_WEEK, initial, replacing=lake.read(PARTITIONED_BY_WEEK)
        )
        == 0
    )
    assert lake.folders(PARTITIONED_BY_WEEK) == folders
    assert (
        upsert_scores(
            lake,
            PARTITIONED_BY_WEEK,
            {},
            replacing=lake.read(PARTITIONED_BY_WEEK).filter("id = 3"),
        )
        == 0
    )
    assert lake.folders(PARTITIONED_BY_WEEK) == folders[:1]
