"""Helpers for reading a corpus, building document keys and materializing intermediate tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from squadlake.session import written_out

# These only affect performance and memory use. Existing session values take precedence.
SPARK_CONF_DEFAULTS = {
    # Documents can be megabytes in size, so keep Parquet reader and Arrow batches small.
    "spark.sql.parquet.columnarReaderBatchSize": "256",
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def apply_conf_defaults(spark: SparkSession) -> None:
    """Apply :data:`SPARK_CONF_DEFAULTS` for keys that are not already set on the session."""
    for key, value in SPARK_CONF_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table: ``documents``, ``labels``, ``pages``, ``benchmark`` or ``conversations``."""
    apply_conf_defaults(spark)
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def text_as_bytes() -> Column:
    """Return the ``text`` column as binary, with null replaced by empty bytes."""
    return F.coalesce(F.col("text").cast("binary"), F.lit(b""))


def text_as_utf8() -> Column:
    """Return the ``text`` column, empty if null, with invalid UTF-8 replaced by U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit("")))


def document_key() -> Column:
    """Return a non-null join key made of the document id and a hash of the text.

    The id alone is ambiguous when it is null or duplicated. Rows with the same id and text share
    a key, and therefore a result.
    """
    return F.struct("doc_id", F.xxhash64(text_as_bytes()).alias("text_hash"))


def to_keyed_rows(docs_df: DataFrame) -> DataFrame:
    """Return each document's ``key``, with its columns nested in ``row`` to avoid name collisions."""
    return docs_df.select(document_key().alias("key"), F.struct("*").alias("row"))


def stored(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` to the shared directory and clean up its shuffle files."""
    conf = rows.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return written_out(rows)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
