"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate, redact and tokenize.

Each stage is a function of ``(spark, docs, data_dir)`` that processes the full output of the
previous stage. All stages except the last preserve the input schema. An empty input produces an
empty result. Rows with a null or duplicate id are evaluated on their own text, and null text is
treated as an empty string.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from squadlake.llm import bpe
from squadlake.llm.corpus import read_table, stored
from squadlake.llm.decontamination import drop_contaminated
from squadlake.llm.jobs import BYTE_RANKS_FILE, tokenizer_file, with_token_digests
from squadlake.llm.pii import train_pii_detector
from squadlake.llm.quality import train_quality_classifier
from squadlake.llm.simhash import drop_near_duplicates


def filter_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop low-quality and toxic documents using a classifier co-trained from ``labels``."""
    return train_quality_classifier(docs, read_table(spark, data_dir, "labels")).filter(
        docs
    )


def deduplicate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the lowest id in each group of exact or near duplicates, and collapse repeated rows."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table."""
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Replace PII with placeholders. No documents are dropped."""
    return train_pii_detector(docs).redact(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return each document's token ``ids``, token count and round-trip digests."""
    return with_token_digests(
        bpe.round_trip(docs, bpe.read_ranks(tokenizer_file(BYTE_RANKS_FILE)))
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("pii_redaction", redact_personal_data),
    ("byte_bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir))
    return docs
