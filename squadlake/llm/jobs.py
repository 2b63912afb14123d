"""Jobs that run the corpus operators with production settings on full tables in ``data_dir``.

Results contain digests instead of texts and token ids, so runs are cheap to compare.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from squadlake.llm import bpe
from squadlake.llm.corpus import read_table
from squadlake.llm.decontamination import find_contamination
from squadlake.llm.expressions import to_padded_hex
from squadlake.llm.language_model import train_language_model
from squadlake.llm.pii import train_pii_detector
from squadlake.llm.pii_candidates import BASE_KINDS
from squadlake.llm.prefix_trie import build_prefix_trie
from squadlake.llm.quality import train_quality_classifier
from squadlake.llm.repeats import remove_repeats
from squadlake.llm.sharding import shard_documents
from squadlake.llm.simhash import cluster_near_duplicates
from squadlake.llm.spelling import count_words, group_variants, extract_word_occurrences
from squadlake.llm.token_files import TokenFormat, read_token_files, write_token_files
from squadlake.llm.urls import (
    Rule,
    classify_urls,
    generate_seed_labels,
    train_url_model,
)
from squadlake.session import new_checkpoint_path

BYTE_RANKS_FILE = "byte_bpe_50k.tiktoken"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"

# Allow and block rules for the crawl, by host and path.
URL_RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)

# Hostname keywords that indicate gambling, adult, pharmacy, advertising and spam sites.
ABUSE_WORDS = tuple(
    "bet bets betting casino poker slots adult escort porn xxx pills viagra"
    " ads adserver phishing spam warez".split()
)


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file. The directory defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def detect_pii_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect PII per document, returning counts and a digest of strict spans, plus all spans."""
    docs = read_table(spark, data_dir, "documents")
    base_spans = F.filter("spans", lambda span: span["base"])

    def count_spans(kind: str) -> Column:
        return F.size(F.filter(base_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])
        )
        return F.array_join(formatted, ",")

    detections = train_pii_detector(docs).find(docs)
    return detections.select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in BASE_KINDS),
        F.sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def with_token_digests(encoded: DataFrame) -> DataFrame:
    """Summarise a BPE round trip: token count, digests of the ids and decoded text, and ``ids``."""
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
    )


def byte_bpe_round_trip(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte-level BPE token count and digests of its ids and decoded text."""
    ranks = bpe.read_ranks(tokenizer_file(BYTE_RANKS_FILE, tokenizer_dir))
    encoded = bpe.round_trip(read_table(spark, data_dir, "documents"), ranks)
    return with_token_digests(encoded).drop("ids")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for low quality and toxicity, and flag whether to keep it."""
    docs = read_table(spark, data_dir, "documents")
    return train_quality_classifier(
        docs, read_table(spark, data_dir, "labels")
    ).own_scores()


def classify_page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page URL by rule, falling back to a tree model trained on the crawl."""
    pages = read_table(spark, data_dir, "pages")
    return classify_urls(
        pages,
        train_url_model(generate_seed_labels(pages, URL_RULES, ABUSE_WORDS)),
        URL_RULES,
    )


def token_file_index(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus to token files and read back each document's offset, length and checksum."""
    folder = folder or new_checkpoint_path(spark)
    tokenizer_json = Path(tokenizer_file(WORD_TOKENIZER_FILE, tokenizer_dir)).read_text(
        "utf-8"
    )
    token_format = TokenFormat(tokenizer_json, end_id=1, by_word=True)
    write_token_files(read_table(spark, data_dir, "documents"), folder, token_format)
    return read_token_files(spark, folder).selectExpr(
        "doc_id", "start", "length(ids) DIV 4 AS n_tokens", "crc32(ids) AS ids_crc32"
    )


def detect_benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, verbatim or with substituted values."""
    return find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def balanced_shards(
    spark: SparkSession, data_dir: str, *, shards: int = 16
) -> DataFrame:
    """Assign each document a shard and slot so that shards have roughly equal byte sizes.

    ``law`` names the balanced metric. ``grown_shard`` is null because adding a shard moves every
    shard boundary.
    """
    return shard_documents(read_table(spark, data_dir, "documents"), shards).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def repeated_passages(
    spark: SparkSession, data_dir: str, *, length: int = 400, words: int = 51
) -> DataFrame:
    """Return how much of each document is duplicated, and a digest of the deduplicated text.

    Repeats of at least ``length`` bytes are removed. ``has_repeats`` is also set if a run of
    ``words`` consecutive words occurs elsewhere; such runs are often too short to be removed.
    """
    docs = read_table(spark, data_dir, "documents")
    return remove_repeats(docs, length, words=words).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
        "has_repeats",
        "zeroifnull(try_divide(n_bytes - length(kept), n_bytes)) AS removed_share",
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the lowest id in its near-duplicate cluster."""
    clusters = cluster_near_duplicates(read_table(spark, data_dir, "documents"))
    return clusters.withColumn("fingerprint", to_padded_hex(F.col("fingerprint")))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a model trained on 6/7 of the corpus.

    The remaining 1/7, selected by a checksum of the id, is flagged ``held_out``. Its scores show
    how the model performs on unseen text.
    """
    docs = read_table(spark, data_dir, "documents")
    is_held_out = F.expr("crc32(string(doc_id)) % 7 <=> 2")
    model = train_language_model(docs.filter(~is_held_out))
    return model.score(docs).select(
        "doc_id",
        is_held_out.alias("held_out"),
        *("n_tokens", "n_known"),
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        *("base_score", "score"),
    )


def conversation_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct conversation prefix, its frequency and the savings from caching it."""
    return build_prefix_trie(
        read_table(spark, data_dir, "conversations")
    ).with_ending_digests()


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each long word in the corpus to the much more frequent spelling it is a variant of."""
    return group_variants(
        count_words(extract_word_occurrences(read_table(spark, data_dir, "documents")))
    )
