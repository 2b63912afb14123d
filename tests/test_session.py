"""Test checkpoint directory resolution and Spark session configuration."""

from __future__ import annotations

from pathlib import Path
from unittest.mock import Mock

import pytest

from squadlake import session


def mock_session_without_checkpoint_dir(master: str) -> Mock:
    context = Mock(master=master, **{"getCheckpointDir.return_value": None})
    return Mock(sparkContext=context, conf={})


def test_cluster_requires_explicit_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.get_checkpoint_dir(mock_session_without_checkpoint_dir("yarn"))


def test_local_mode_defaults_to_temporary_checkpoint_dir():
    local_session = mock_session_without_checkpoint_dir("local[2]")
    checkpoint_dir = session.get_checkpoint_dir(local_session)
    assert Path(checkpoint_dir).is_dir()
    local_session.sparkContext.setCheckpointDir.assert_called_once_with(checkpoint_dir)


def test_configure_session_keeps_user_tuning_but_forces_utc(spark):
    new_session = spark.newSession()
    new_session.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    new_session.conf.set("spark.sql.parquet.columnarReaderBatchSize", "99")
    session.configure_session(new_session)
    assert new_session.conf.get("spark.sql.session.timeZone") == "UTC"
    assert new_session.conf.get("spark.sql.parquet.columnarReaderBatchSize") == "99"
    assert new_session.conf.get("spark.sql.adaptive.forceOptimizeSkewedJoin") == "true"


def test_shuffle_partitions_scale_with_input_and_never_decrease(spark):
    new_session = spark.newSession()
    for partitions in (20, 10):
        session.scale_shuffle_partitions(
            new_session, partitions * session.BYTES_PER_PARTITION
        )
    assert (
        new_session.conf.get(
            "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
        )
        == "20"
    )
