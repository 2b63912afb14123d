"""Repartitioning helpers that parallelize small inputs and bound task size on large ones.

JSON compresses so well that a single Parquet row group can take minutes to parse. For that work
the scan already splits a large input well enough, so :func:`spread` does not shuffle it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from squadlake.session import input_bytes

# Below this many bytes of row data per core, an input tends to have fewer row groups than cores.
SMALL_BYTES_PER_CORE = 128 * 2**20

# Minimum input size that justifies a separate task.
MIN_BYTES_PER_TASK = 512 * 2**10

# Target input size for a task that groups and sorts its rows in memory.
BYTES_PER_PORTION = 16 * 2**20
MAX_PARTITIONS = 100_000

# Above this many shuffle partitions, a task buffers its entire input in memory by default.
MAX_UNBUFFERED_PARTITIONS = 200

# Spark reports a size above this threshold when it has no statistics for the input.
_UNKNOWN_BYTES = 2**55


def spread(rows: DataFrame, *keys: str, source: DataFrame | None = None) -> DataFrame:
    """Repartition rows from a few small files by ``keys`` to parallelize expensive per-row work.

    If ``rows`` also depends on other tables, pass the DataFrame it was selected from as ``source``.
    Its size only affects the number of tasks, never how the rows are computed.
    """
    source = rows if source is None else source
    size_bytes = input_bytes(source)
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(num_cores, size_bytes // MIN_BYTES_PER_TASK + 1)
    is_small = size_bytes < num_cores * SMALL_BYTES_PER_CORE and num_partitions > max(
        len(source.inputFiles()), 1
    )
    return rows.repartition(num_partitions, *keys) if is_small else rows


def estimate_partition_count(rows: DataFrame) -> int | None:
    """Return the partition count an input needs, or ``None`` if unknown or at most one per core."""
    size_bytes = input_bytes(rows)
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(size_bytes // BYTES_PER_PORTION + 1, MAX_PARTITIONS)
    return (
        num_partitions
        if size_bytes < _UNKNOWN_BYTES and num_partitions > num_cores
        else None
    )


def configure_split_size(rows: DataFrame) -> None:
    """Reduce the file split size if shuffling ``rows`` would buffer entire splits in memory.

    Spark's default split can hold over ten million sensor samples. The split size is a session
    setting, so it outlasts the job. A value already set on the session is not overridden.
    """
    conf = rows.sparkSession.conf
    conf_key = "spark.sql.files.maxPartitionBytes"
    is_buffered = (estimate_partition_count(rows) or 0) > MAX_UNBUFFERED_PARTITIONS
    if is_buffered and conf.get(conf_key, None) is None:
        conf.set(conf_key, BYTES_PER_PORTION)


def portioned(
    rows: DataFrame, *keys: str, source: DataFrame | None = None
) -> DataFrame:
    """Repartition by ``keys``, scaling the partition count with the input to keep task size steady.

    Adaptive query execution sizes tasks by compressed bytes. Rows that repeat long ids compress so
    well that it would assign millions of them to one task. See :func:`spread` for ``source``.
    """
    source = rows if source is None else source
    configure_split_size(source)
    num_partitions = estimate_partition_count(source)
    return (
        rows.repartition(num_partitions, *keys)
        if num_partitions
        else rows.repartition(*keys)
    )
