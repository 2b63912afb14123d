"""Deterministic, size-bounded sampling of training data."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def stratified_sample(
    df: DataFrame, strata: Sequence[str], row_hash: Column, quota: Column, limit: int
) -> pa.Table:
    """Sample about ``quota`` rows per stratum (all rows of smaller ones), up to ``limit`` in total.

    Stratum sizes are broadcast, so the number of strata must be small. Each row is selected
    independently by its ``row_hash``, so no stratum is ever shuffled into a single task.
    """
    stratum_sizes = F.broadcast(
        df.groupBy(*strata).agg(F.count("*").alias("stratum_size"))
    )
    bucket = F.pmod(row_hash, F.col("stratum_size"))
    sampled = df.join(stratum_sizes, list(strata)).filter(bucket < quota)
    return sampled.orderBy(bucket, row_hash, *strata).limit(limit).toArrow()
