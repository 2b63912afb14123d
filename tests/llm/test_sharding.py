"""Test minimax sharding against a dynamic programming solution over all split points."""

from __future__ import annotations

import random
import zlib
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql import functions as F

from squadlake.llm import sharding
from squadlake.llm.jobs import balanced_shards
from squadlake.llm.ordering import KeyRanges
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    read_sample_rows,
    to_sorted_tuples,
    add_colliding_columns,
)


def optimal_max_shard_size(sizes: list[int], num_shards: int) -> int:
    prefix_sums = np.cumsum([0, *sizes])
    best = prefix_sums
    for _ in range(num_shards - 1):
        best = np.array(
            [
                np.maximum(best[: n + 1], total - prefix_sums[: n + 1]).min()
                for n, total in enumerate(prefix_sums)
            ]
        )
    return best[-1]


def assert_minimax(assignments: list[tuple], num_shards: int) -> Counter:
    """Assert that (shard, slot, group, size) rows form an optimal sharding; return shard sizes."""
    assignments = sorted(assignments)
    shard_sizes = Counter()
    group_sizes = Counter()
    for shard, _, group, size in assignments:
        shard_sizes[shard] += size
        group_sizes[group] += size
    for _, rows in groupby(assignments, key=lambda row: row[0]):
        slots = [slot for _, slot, _, _ in rows]
        assert slots == list(range(len(slots)))
    assert len(list(groupby(assignments, key=lambda row: (row[0], row[2])))) == len(
        group_sizes
    )
    assert (
        sorted(shard_sizes) == list(range(len(shard_sizes)))
        and len(shard_sizes) <= num_shards
    )
    assert max(shard_sizes.values()) == optimal_max_shard_size(
        list(group_sizes.values()), num_shards
    )
    return shard_sizes


@pytest.mark.parametrize(("shards", "hot_share"), [(1, 0), (7, 0), (7, 0.34), (200, 0)])
def test_minimises_largest_shard_over_all_contiguous_splits(
    spark, monkeypatch, shards, hot_share
):
    monkeypatch.setattr(sharding, "MAX_PAGE_BYTES", 2000)
    rng = random.Random(shards)
    groups = [
        None if rng.random() < hot_share else rng.randrange(150) for _ in range(400)
    ]
    rows = [(n, group, rng.randint(1, 300)) for n, group in enumerate(groups)]
    df = add_colliding_columns(
        spark.createDataFrame(rows, "n int, family int, weight int")
    )
    result = sharding.assign_shards(
        df, shards, F.col("weight"), F.col("family"), F.col("n")
    )
    assert result.columns == [*df.columns, "shard", "slot"]
    result = sorted(result.collect(), key=lambda row: (row.shard, row.slot))
    assert [row[:3] for row in result] == sorted(
        rows, key=lambda row: groups.index(row[1])
    )
    shard_sizes = assert_minimax(
        [(row.shard, row.slot, row.family, row.weight) for row in result], shards
    )
    assert shards > 7 or len(shard_sizes) == shards


def test_assigns_all_edge_case_rows_and_colocates_duplicate_texts(spark):
    result = sharding.shard_documents(documents(spark, EDGE_CASE_ROWS), 3).collect()
    texts = [(doc_id, (text or "").encode()) for doc_id, text in EDGE_CASE_ROWS]
    expected = [(doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in texts]
    assert to_sorted_tuples(row[:3] for row in result) == to_sorted_tuples(expected)
    assert_minimax(
        [(row.shard, row.slot, row.text_crc32, row.size) for row in result], 3
    )


def test_empty_corpus_has_no_shards(spark):
    assert sharding.shard_documents(documents(spark, []), 16).collect() == []


def test_key_ranges_split_skewed_leading_key_evenly(spark):
    df = spark.range(20_000).selectExpr("IF(id % 3 = 0, 0, id) AS family", "id")
    key = F.struct("family", "id")
    counts = df.groupBy(KeyRanges(df, key, 1000).range_of(key)).count().collect()
    assert len(counts) >= 20 and max(row["count"] for row in counts) < 2000


def test_job_balances_shards_on_sample_corpus(spark, sample_dir):
    texts = dict(read_sample_rows(sample_dir))
    result = balanced_shards(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in result) == sorted(texts)
    shard_sizes = assert_minimax(
        [(row.shard, row.slot, texts[row.doc_id], row.size) for row in result], 16
    )
    assert len(shard_sizes) == 16 and min(shard_sizes.values()) > 0.8 * max(
        shard_sizes.values()
    )
