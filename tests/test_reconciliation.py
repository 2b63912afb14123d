"""Test that reconciliation accounts for every landed record. All responses are synthetic."""

from __future__ import annotations

from datetime import date

import pytest
from squadlake.plans import reconciliation
from tests.support.made_up import Landing, add_valid_pull, write_single_athlete_dataset


def test_reconciles_all_pulls_while_loading_incrementally(spark, tmp_path, store):
    def count_stored_by_pull(builder: Landing) -> list:
        data_dir = write_single_athlete_dataset(tmp_path, builder)
        counts_df = reconciliation.load_reconciliation(spark, data_dir, store)
        return sorted(
            counts_df.filter("outcome = 'stored'").groupBy("pull_id").count().collect()
        )

    responses = Landing()
    assert count_stored_by_pull(responses) == []
    assert count_stored_by_pull(add_valid_pull(responses, 1)) == [(1, 4)]
    assert count_stored_by_pull(add_valid_pull(responses, 2)) == [(1, 4), (2, 4)]
