"""Spark session configuration and checkpointing helpers."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

# These settings affect results, so every job applies them.
REQUIRED_SETTINGS = {
    # All day boundaries in the data model are at midnight UTC.
    "spark.sql.session.timeZone": "UTC",
    # Accept vendor JSON with duplicate keys; the last value is used.
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# These only affect performance and memory use. Values already set on the session take precedence.
TUNING_SETTINGS = {
    # JSON rows are many times their on-disk size; without this Spark would broadcast large tables.
    "spark.sql.sources.fileCompressionFactor": "8",
    # Sizes measured at runtime are more reliable than estimates, so allow a larger broadcast.
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "32m",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Let AQE coalesce the partitions of cached DataFrames to avoid writing small files.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # 1 MB of compressed JSON takes seconds to parse, so only coalesce much smaller partitions.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Keys are long, high-cardinality IDs, for which the first-level hash map only adds overhead.
    "spark.sql.codegen.aggregate.map.twolevel.enabled": "false",
    # Response bodies can be several megabytes; a batch of 4096 would not fit in task memory.
    "spark.sql.parquet.columnarReaderBatchSize": "256",
    # JVM case mappings produce the same keys as ICU and save seconds of startup per executor.
    "spark.sql.icu.caseMappings.enabled": "false",
}

# Target input size per initial shuffle partition, and the cap on partitions per core.
BYTES_PER_PARTITION = 64 * 2**20
MAX_PARTITIONS_PER_CORE = 24

OBSERVATION_WAIT_S = 20

# These can only be set at session startup.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session for the jobs. If ``master`` is omitted, ``spark-submit`` sets it."""
    builder = SparkSession.builder.appName("squadlake")
    if master:
        builder = builder.master(master)
    return builder.config(map={**STARTUP_SETTINGS, **(settings or {})}).getOrCreate()


def configure_session(spark: SparkSession) -> None:
    """Apply the required settings and any tuning settings that are not already set."""
    defaults = {
        name: value
        for name, value in TUNING_SETTINGS.items()
        if spark.conf.get(name, None) is None
    }
    for name, value in {**defaults, **REQUIRED_SETTINGS}.items():
        spark.conf.set(name, value)


def input_bytes(rows: DataFrame) -> int:
    """Return Spark's total size estimate for the source tables of ``rows``. Triggers no job."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )


def scale_shuffle_partitions(spark: SparkSession, size: int) -> None:
    """Increase the initial shuffle partition count if it is too low for ``size`` bytes of input.

    AQE coalesces small partitions, but never splits the partitions of an aggregation.
    """
    config_key = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    max_partitions = MAX_PARTITIONS_PER_CORE * spark.sparkContext.defaultParallelism
    target_partitions = min(size // BYTES_PER_PARTITION, max_partitions)
    current_partitions = spark.conf.get(config_key, None) or spark.conf.get(
        "spark.sql.shuffle.partitions"
    )
    if target_partitions > int(current_partitions):
        spark.conf.set(config_key, target_partitions)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach: ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="squadlake-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_checkpoint_path(spark: SparkSession) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/squadlake-{uuid.uuid4().hex}"


def checkpointed(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage, so that they survive executor loss."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def written_out(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as Parquet, so that Spark estimates their size from the files.

    Use this instead of :func:`checkpointed` in iterative algorithms. A checkpoint retains its
    plan's size estimate, which every self-join squares, so that after about a dozen iterations
    query planning spends minutes on big-integer arithmetic.
    """
    path = new_checkpoint_path(rows.sparkSession)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_partitioned(rows: DataFrame, name: str) -> DataFrame:
    """Like :func:`written_out`, but partitioned by column ``name`` to enable partition pruning."""
    path = new_checkpoint_path(rows.sparkSession)
    rows.write.partitionBy(name).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def run_concurrently[T](
    spark: SparkSession, tasks: Sequence[Callable[[], T]]
) -> list[T]:
    """Run tasks concurrently and return their results. All finish before any error is raised."""
    with ThreadPoolExecutor(len(tasks)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(task)) for task in tasks
        ]
    return [future.result() for future in futures]


def observed(observation: Observation) -> dict | None:
    """Return the observed metrics of a completed action, or ``None`` on timeout.

    Metrics are delivered through the listener event queue, which can drop events on a busy
    cluster. Calling ``observation.get`` directly would then block forever.
    """
    results: list[dict] = []
    thread = threading.Thread(
        target=lambda: results.append(observation.get), daemon=True
    )
    thread.start()
    thread.join(OBSERVATION_WAIT_S)
    return results[0] if results else None


def checkpointed_with_totals(
    rows: DataFrame,
    store: Callable[[DataFrame], DataFrame] = checkpointed,
    /,
    **totals: Column,
) -> tuple[DataFrame, dict]:
    """Materialize ``rows`` with ``store`` and compute the ``totals`` aggregates in one pass."""
    observation = Observation()
    agg_exprs = [expr.alias(name) for name, expr in totals.items()]
    materialized_df = store(rows.observe(observation, *agg_exprs))
    return (
        materialized_df,
        observed(observation) or materialized_df.agg(*agg_exprs).first().asDict(),
    )
