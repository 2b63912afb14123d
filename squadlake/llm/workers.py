"""Helpers for running Arrow code on the executors in size-bounded batches."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterator
from importlib.resources import files
from importlib.resources.abc import Traversable
from itertools import batched
from weakref import WeakSet

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from squadlake.filesystem import StoragePath
from squadlake.llm.arrays import find_run_starts, slice_by_weight
from squadlake.llm.corpus import apply_conf_defaults
from squadlake.session import new_checkpoint_path

SLICE_BYTES = 2**20

# Per-row overhead added to the text size, so that a batch of empty texts is also bounded.
_ROW_BYTES = 16
_ROW_BATCH_SIZE = 64

_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def _iter_source_files(
    directory: Traversable, path: str
) -> Iterator[tuple[str, bytes]]:
    for entry in directory.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{path}/{entry.name}")
        elif entry.name.endswith((".py", ".sql")):
            yield f"{path}/{entry.name}", entry.read_bytes()


def ship_package_to_executors(spark: SparkSession) -> None:
    """Make this package importable on all current and future executors, once per application."""
    apply_conf_defaults(spark)
    if spark.sparkContext in _shipped_contexts:
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for name, content in _iter_source_files(files("squadlake"), "squadlake"):
            archive.writestr(name, content)
    zip_path = StoragePath(spark, f"{new_checkpoint_path(spark)}.zip")
    zip_path.create(zip_buffer.getvalue())
    spark.sparkContext.addPyFile(zip_path.uri())
    _shipped_contexts.add(spark.sparkContext)


def map_texts(
    spark: SparkSession,
    text: Column,
    init_fn: Callable[[], Callable[[pa.Array], pa.Array]],
    return_type: str,
) -> Column:
    """Apply an Arrow UDF to a column of non-null texts: strings, bytes or token lists.

    Each task calls ``init_fn`` once. The function it returns receives batches of whole texts
    totalling about :data:`SLICE_BYTES`, and must return one ``return_type`` value per text.
    """
    ship_package_to_executors(spark)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        map_fn = None
        for texts in batches:
            map_fn = map_fn or init_fn()
            length_fn = (
                pc.list_value_length
                if pa.types.is_list(texts.type)
                else pc.binary_length
            )
            for chunk in slice_by_weight(length_fn(texts).to_numpy(), SLICE_BYTES):
                yield map_fn(texts[chunk])

    # The UDF is deterministic. The flag only stops Spark from re-evaluating it for each reference.
    return F.arrow_udf(process_batches, return_type).asNondeterministic()(text)


def map_rows(
    df: DataFrame,
    map_fn: Callable[[Iterator[dict]], Iterator[dict]],
    output_schema: str,
) -> DataFrame:
    """Stream each partition through ``map_fn`` as nested dicts, producing ``output_schema``."""
    ship_package_to_executors(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(output_schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = map_fn(row for batch in batches for row in batch.to_pylist())
        for chunk in batched(results, _ROW_BATCH_SIZE):
            yield pa.RecordBatch.from_pylist(list(chunk), arrow_schema)

    return df.mapInArrow(process_batches, output_schema)


def rebatch_by_size(
    batches: Iterator[pa.RecordBatch], text_col: str, target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches of about ``target_bytes`` of whole, non-null texts."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        row_sizes = pc.binary_length(batch[text_col]).to_numpy() + _ROW_BYTES
        for chunk in slice_by_weight(row_sizes, max(target_bytes // 4, 1)):
            buffer.append(batch[chunk])
            if (
                buffered_bytes := buffered_bytes + row_sizes[chunk].sum()
            ) >= target_bytes:
                yield pa.concat_batches(buffer)
                buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def rebatch_by_group(
    batches: Iterator[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Regroup rows sorted by a numeric ``key`` so that no group is split across batches."""
    buffer = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*buffer, batch])
        last_group_start = find_run_starts(batch[key].to_numpy())[-1]
        if last_group_start:
            yield batch[:last_group_start]
        buffer = [batch[last_group_start:]]
    yield from buffer
