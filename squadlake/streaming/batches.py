"""Process all available files of a stream, writing each micro-batch exactly once.

Records can arrive days late and duplicates long after the original, so no watermark is safe.
Streams therefore persist their state in tables rather than in Spark's state store, where it
would grow without bound.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import DataFrame

from squadlake.sources.lake import Lake, Load
from squadlake.sources.tables import Table


def read_table_stream(
    lake: Lake, table: Table, files_per_batch: int | None = None
) -> DataFrame:
    """Read a source table as a file stream."""
    # The batch reader fails on a missing table, whereas the stream would silently stay empty.
    reader = lake.spark.readStream.schema(lake.delivered(table).schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # A plain path must be a directory, but a glob pattern can also match a single file.
    escaped_path = re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", lake.delivered_path(table))
    return reader.parquet(f"{escaped_path[:-1]}[{escaped_path[-1]}]")


def store_new_batches(
    lake: Lake,
    name: str,
    stream_df: DataFrame,
    process_batch: Callable[[Load, DataFrame], None],
) -> None:
    """Call ``process_batch`` on each uncommitted micro-batch, and return when none remain.

    On restart, Spark replays the interrupted batch. Each batch is one atomic load labelled with
    its batch ID, so the replay finds it either fully committed or absent.
    """

    def process_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        label = f"{name}-batch-{batch_id}"
        if not lake.has_load(label):
            with lake.load(label) as load:
                process_batch(load, batch_df)

    query = (
        stream_df.writeStream.foreachBatch(process_batch_once)
        .option("checkpointLocation", f"{lake.store_dir}/_streams/{name}")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
