"""Tests for the CLI, which exposes each job and its options."""

from __future__ import annotations

from datetime import date

import pyarrow.parquet as pq
import pytest

from squadlake import cli


def test_job_writes_result_to_output_path(spark, dirty_dir, tmp_path):
    output_path = str(tmp_path / "chunks")
    date_args = ["--start", "2024-01-01", "--end", "2024-01-30"]
    cli.main(["strength_chunk_counts", dirty_dir, *date_args, "--output", output_path])
    assert sorted(pq.read_table(output_path)["chunk_no"].to_pylist()) == [1, 2]
